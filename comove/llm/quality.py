"""Quality rules as a ledger of bits.

Every rule is evaluated once for each document. The ledger keeps what was
measured and one bit for each rule that failed; policies are masks over those
bits. Changing a policy, or asking what each of its rules removes, reads the
ledger and never the texts again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from comove.llm.shared import columns, parts

WINDOW = 8
_SYMBOLS = re.compile(r"[#*$%&|<>]+")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]+")
_SPACES = " \t\n\v\f\r"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclaims",
            "n_echoes")

#: A rule fails where its condition over the measures holds. Its place is its bit: add rules at the end.
RULES = (
    ("too_few_words", "n_words < 20"),
    ("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_lines >= 4 and 100 * n_dup_lines > 40 * n_lines"),
    ("capitals", "100 * n_capitals > 40 * word_chars"),
    ("exclamations", "3 * n_exclaims > n_words"),
    ("long_words", "word_chars > 15 * n_words"),
    ("echoed_words", "100 * n_echoes > 20 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A named version of what is rejected: the rules that count."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {name: 1 << i for i, (name, _) in enumerate(RULES)}
        return sum(bits[x] for x in set(self.rules))


BASE = Policy("base", ("too_few_words", "repeated_passages"))
STRICT = Policy("2", tuple(name for name, _ in RULES))


def _repeated(batch: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the words in windows that it has twice or more, and the words equal to the one before."""
    sizes = np.array([len(x) for x in batch], np.int64)
    if not sizes.sum():
        return np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(batch)), sizes)
    words = pd.factorize(pa.array([w for x in batch for w in x], pa.large_binary()).dictionary_encode().indices.to_numpy())[0]
    words = words.astype(np.int64)
    echo = np.zeros(len(words), bool)
    echo[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    # Equal numbers for equal runs of 1, 2, 4 and then 8 words: exact, without hashes.
    run, width = words, 1
    while width < WINDOW:
        n = len(run) - width
        if n <= 0:
            return np.zeros(len(batch), np.int64), np.bincount(text[echo], minlength=len(batch))
        run = pd.factorize(run[:n] * (int(run.max()) + 1) + run[width : width + n])[0].astype(np.int64)
        width *= 2
    start = np.flatnonzero(text[: len(run)] == text[WINDOW - 1 : WINDOW - 1 + len(run)])
    found = pd.factorize(run[start] * len(batch) + text[start])[0]
    twice = start[np.bincount(found)[found] > 1] if len(found) else start
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return covered[ends] - covered[ends - sizes], np.bincount(text[echo], minlength=len(batch))


def measure(texts: list[str | None]) -> dict[str, list[int]]:
    """The measures of whole texts; a null text has no words."""
    given = [x or "" for x in texts]
    words = [x.encode().split() for x in given]
    repeats, echoes = _repeated(words)
    out: dict[str, list[int]] = {k: [] for k in MEASURES} | {"n_repeat_words": repeats.tolist(), "n_echoes": echoes.tolist()}
    for text, own in zip(given, words, strict=True):
        lines = [x for x in text.split("\n") if x.strip(_SPACES)]
        out["n_words"].append(len(own))
        out["word_chars"].append(len(text) - sum(text.count(c) for c in _SPACES))
        out["n_symbols"].append(sum(map(len, _SYMBOLS.findall(text))))
        out["n_lines"].append(len(lines))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        out["n_capitals"].append(sum(map(len, _CAPITALS.findall(text))))
        out["n_exclaims"].append(text.count("!"))
    return out


def _entries(given: DataFrame, text_of: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """The column ``row`` of ``given``, with the measures of the texts and ``failed``."""
    fields = [given.schema["row"], *(StructField(m, LongType()) for m in MEASURES)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in parts(batch, text_of(batch)):
                found = measure(texts.to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(found[m], pa.int64()) for m in MEASURES)], names=["row", *MEASURES])

    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, rule) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return given.mapInArrow(rows, StructType(fields)).withColumn("failed", failed.cast("long"))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the measures and ``failed``, the bits of the rules that fail.

    A null or empty text has only zeros and fails the first rule. Rows are
    independent, so repeated rows and ids give repeated entries. Columns of
    ``docs`` that are called like a measure are replaced; others may have any name.
    """
    row = F.struct(*columns(docs, text, "failed", *MEASURES)).alias("row")
    entries = _entries(docs.select(row, F.col(text).cast("string").alias("text")), lambda batch: batch.column(1))
    return entries.select("row.*", *MEASURES, "failed")


def passes(policy: Policy) -> Column:
    """Whether a ledger's entry has none of the failures that the policy counts."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(entries: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of ``policy``: the documents that fail it, and those that only it rejects.

    Entries are first counted by their bits, so at most one row for each
    combination of rules is shuffled by a task.
    """
    counts = entries.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    bit = {name: 1 << i for i, (name, _) in enumerate(RULES)}
    rules = F.explode(F.array(*(F.struct(F.lit(x).alias("rule"), F.lit(bit[x]).cast("long").alias("bit")) for x in policy.rules)))
    fails = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return counts.select("bits", "n", rules.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(fails, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only"),
    )


def verdicts(docs: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """Measures and verdicts of all documents, by ``doc_id``."""
    return ledger(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long").alias("doc_id"), *MEASURES[:5],
        (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(policy)).alias("kept"), "failed",
    )


def keep_good(docs: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The documents that pass, with the columns they came with, whatever these are called.

    Null, empty and blank texts have too few words and go. Repeated rows are
    judged alike, so all or none of them stay. No documents give none. Measures
    are taken beside the text, in one pass and without a join.
    """
    at = docs.columns.index("text")
    rows = docs.select(F.struct(*columns(docs)).alias("row"))
    return _entries(rows, lambda batch: batch.column(0).field(at)).where(passes(BASE) & passes(policy)).select("row.*")
