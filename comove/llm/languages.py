"""Language identification in two steps: the family, then the language within it.

Both steps use linear support vector machines, one for each two choices, over
how often hashed runs of three bytes occur in the whole text. Close languages
are told apart by machines that never saw any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Languages by family. One that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
#: About so many labelled documents of each language are learned from.
SAMPLE = 1_000
FEATURES = 2_048
#: Steps and weight decay of the machines' training.
STEPS, DECAY = 300, 1e-4
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_BATCH_BYTES, _BATCH_TEXTS = 4_000_000, 2_000


def family(language: str) -> str:
    return next((name for name, own in FAMILIES.items() if language in own), language)


def features(texts: list[str]) -> Iterator[np.ndarray]:
    """Rows of feature weights, some texts at a time; each row has length 1, or 0 for under three bytes."""
    at = 0
    while at < len(texts):
        batch, size = [], 0
        while at < len(texts) and len(batch) < _BATCH_TEXTS and (not batch or size < _BATCH_BYTES):
            batch.append(texts[at].lower().encode())
            size += len(batch[-1])
            at += 1
        codes = np.frombuffer(b"".join(batch) + b"\0\0", np.uint8).astype(np.uint32)
        # A fixed hash of three bytes; runs over a text's end are left out.
        runs = ((codes[:-2] * 0x9E3779B1 ^ codes[1:-1] * 0x85EBCA6B ^ codes[2:] * 0xC2B2AE35) * np.uint32(0x27D4EB2F)) >> np.uint32(21)
        sizes = np.array([len(x) for x in batch], np.int64)
        owner = np.repeat(np.arange(len(batch)), sizes)
        inside = np.arange(len(owner)) + 2 < np.repeat(np.cumsum(sizes), sizes)
        counts = np.bincount((owner * FEATURES + runs)[inside], minlength=len(batch) * FEATURES).reshape(-1, FEATURES)
        weights = np.sqrt(counts)
        yield weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)


@dataclass
class Choice:
    """One of several names, by a machine for each two of them."""

    names: list[str]
    machines: dict[tuple[int, int], tuple[np.ndarray, float]] = field(default_factory=dict)

    def decide(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row, the name that wins most comparisons, and how surely it wins the closest one."""
        n = len(self.names)
        sure = np.full((len(rows), n, n), 1.0)
        for (a, b), (weights, bias) in self.machines.items():
            sure[:, a, b] = 1 / (1 + np.exp(-2 * np.clip(rows @ weights + bias, -20, 20)))
            sure[:, b, a] = 1 - sure[:, a, b]
        wins = (sure > 0.5).sum(axis=2) + sure.mean(axis=2) / 2
        best = wins.argmax(axis=1)
        return best, sure.min(axis=2)[np.arange(len(rows)), best]


@dataclass
class Model:
    families: Choice
    languages: dict[str, Choice]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and certainty of each text; unknown, with certainty 0, without any letter."""
        known = [i for i, x in enumerate(texts) if x and _LETTER.search(x)]
        names, scores, at = [UNKNOWN] * len(texts), [0.0] * len(texts), 0
        for rows in features([texts[i] for i in known]) if self.families.names else ():
            of, sure = self.families.decide(rows)
            for i, name in enumerate(self.families.names):
                own = np.flatnonzero(of == i)
                best, next_sure = self.languages[name].decide(rows[own])
                for row, language, score in zip(own.tolist(), best.tolist(), (sure[own] * next_sure).tolist(), strict=True):
                    names[known[at + row]], scores[known[at + row]] = self.languages[name].names[language], score
            at += len(rows)
        return names, scores


def machine(rows: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """A linear support vector machine for labels of 1 and -1: squared hinge loss, by accelerated gradient steps.

    Rows have length 1 and a constant of 1 for the bias, so the loss curves by at most 4 and steps of a quarter are safe.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    # Both sides count alike, however many rows they have.
    share = np.where(labels > 0, 0.5 / max(1, (labels > 0).sum()), 0.5 / max(1, (labels < 0).sum()))
    now = ahead = np.zeros(rows.shape[1])
    for step in range(STEPS):
        short = np.maximum(0, 1 - labels * (rows @ ahead))
        last, now = now, ahead - 0.25 * (DECAY * ahead - 2 * (share * labels * short) @ rows)
        ahead = now + step / (step + 3) * (now - last)
    return now[:-1], float(now[-1])


def _fit(rows: np.ndarray, labels: np.ndarray, names: list[str]) -> Choice:
    choice = Choice(names)
    for a, b in combinations(range(len(names)), 2):
        two = np.isin(labels, [names[a], names[b]])
        choice.machines[a, b] = machine(rows[two], np.where(labels[two] == names[a], 1.0, -1.0))
    return choice


def learn(labelled: DataFrame) -> Model:
    """Fit on ``doc_id, text, lang``; rows without a language, or without text, teach nothing.

    The machines are fitted on a bounded sample: ``SAMPLE`` documents of each
    language are expected, or all if there are fewer, chosen by a hash of their
    ids. The same rows give the same model.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row for each language
    if not counts:
        return Model(Choice([]), {})
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, SAMPLE / n)))
    place = F.pmod(F.xxhash64(F.lit("learn"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found in features(batch.column(1).to_pylist()):
                flat = pa.array(found.astype(np.float32).ravel())
                ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * FEATURES)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(found)), pa.ListArray.from_arrays(ends, flat)],
                                                 names=["lang", "weights"])
                at += len(found)

    sample = rows.where(place < share[F.col("lang")]).select("lang", F.col("text").cast("string").alias("text"))
    # The sample's features are all that reaches the driver: 8 KB for each of its documents.
    found = sample.mapInArrow(weigh, "lang string, weights array<float>").toArrow()
    weights = found["weights"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    labels = np.array(found["lang"].to_pylist(), object)
    of = np.array([family(x) for x in labels], object)
    names = sorted(set(of))
    return Model(_fit(weights, of, names), {x: _fit(weights[of == x], labels[of == x], sorted(set(labels[of == x]))) for x in names})


def held_out() -> Column:
    """A third of all documents, by their ids, that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, from its whole text alone.

    Null texts and texts without a letter are ``und`` with score 0. Repeated
    rows get equal answers. Other columns are not used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return given.mapInArrow(rows, "doc_id long, lang_pred string, score double")


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Learn from two thirds of the documents, and identify all of them: ``doc_id, held_out, lang_pred, score``."""
    found = identify(docs, learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
