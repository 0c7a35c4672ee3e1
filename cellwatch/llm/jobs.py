"""Ready-to-run corpus jobs: functions of (spark, folder) over the folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm import (
    byte_pairs,
    decontamination,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_passages,
    token_alignment,
    toxicity,
    url_cascade,
    warc,
    whitening,
)
from cellwatch.llm.storage import table

# The longest rule that fits a URL decides.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Words in a domain's name that put it on the block list.
BLOCKED_DOMAIN_WORDS = ("adult", "ads-track", "casino", "free-bets", "pills", "spam")


def tokenizer_folder() -> str:
    """Where the tokenizer files lie, as the environment says."""
    return os.environ["TOKENIZER_DIR"]


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the URL of every page by rules and a list of unwanted domains."""
    pages = table(spark, folder, "pages")
    return url_cascade.judge_urls(pages, URL_RULES, url_cascade.domains_with_words(pages, BLOCKED_DOMAIN_WORDS))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item found."""
    documents, benchmark = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    return decontamination.find_leaks(documents, benchmark, "doc_id")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return quality.judge_documents(table(spark, folder, "documents"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.report_personal_data(table(spark, folder, "documents"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates.group_near_duplicates(table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that earlier documents have."""
    return repeated_passages.remove_repeated_passages(table(spark, folder, "documents")).drop("kept")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a web archive, normalised and read back."""
    return warc.archive_round_trip(table(spark, folder, "pages"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_folder())


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones.

    Returns doc_id, held_out (never used for training), score and predicted.
    """
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labelled = table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.train(documents, labelled)
    scored = toxicity.score_documents(documents, model)
    predicted = F.when(F.col("score") >= 0.7, 1).otherwise(0)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight strongest principal components, scaled to unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the bytes decoded from them."""
    ranks = os.path.join(tokenizer_folder(), "byte_bpe_50k.tiktoken")
    return byte_pairs.summarise_round_trip(byte_pairs.encode_and_decode(table(spark, folder, "documents"), ranks))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond on every document."""
    files = token_alignment.tokenizer_files(tokenizer_folder())
    return token_alignment.align_documents(table(spark, folder, "documents"), *files)
