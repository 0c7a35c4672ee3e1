"""Readers and writers for raw, processed and report tables."""
