"""Preparation of text corpora for training language models.

Filters, de-duplication, extraction and packing of documents, each a function of
DataFrames that returns a DataFrame. Nothing else in the library imports this
package.
"""
