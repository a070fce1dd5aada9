"""Ready-to-run jobs over a folder of corpus tables.

Each function takes a ``SparkSession`` and a folder with ``documents.parquet``
and, where a job says so, other tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comove.llm import (
    dialogues, fingerprints, id_files, languages, leaks, mixing, near_copies, packing, phrases, private_data, quality, search,
)
from comove.llm.tokens import read_vocabulary, tokenizer_path


def table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and compare it with its edited text and with the next document."""
    return fingerprints.compare_with_edits(table(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    return mixing.copies(table(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and say whether the quality rules keep it."""
    return quality.verdicts(table(spark, folder))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as bit planes, and read them back."""
    corpus = id_files.write_ids(table(spark, folder), read_vocabulary(tokenizer_path()))
    return id_files.read_ids(corpus, with_ids=False)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in the packed training sequences."""
    return packing.placements(packing.pack(table(spark, folder), read_vocabulary(tokenizer_path())))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, on three-word shingles at 0.85."""
    return near_copies.near_copies(table(spark, folder), words=3, percent=85)


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with the terms that reveal it."""
    return private_data.private_spans(table(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that a third of them had no part in."""
    return languages.identify_held_out(table(spark, folder))


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the perspective of each of its speakers; reads ``conversations.parquet``."""
    return dialogues.perspectives(table(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """What every document leaks of a benchmark; reads ``benchmark.parquet`` too."""
    return leaks.leak_report(table(spark, folder), table(spark, folder, "benchmark"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together."""
    return phrases.collocations(table(spark, folder))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each item of a benchmark best; reads ``benchmark.parquet`` too."""
    return search.search(table(spark, folder), table(spark, folder, "benchmark"))
