"""Words of whole Arrow columns of text, as numbers, without a Python object for each.

A text's bytes say which of them belong to words. What a column has is kept as
one array of words, equal words having equal numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def word_bytes(others: bytes) -> np.ndarray:
    """Which of the 256 bytes belong to words: all but ``others``. Bytes of letters outside ASCII always do."""
    own = np.ones(256, bool)
    own[list(others)] = False
    return own


#: Letters and digits; white space, marks and control characters part words.
ALPHANUMERIC = word_bytes(bytes(x for x in range(128) if not chr(x).isalnum()))


@dataclass
class Words:
    """The words of some texts, one after another."""

    #: For each word, the place of its spelling in ``spellings``.
    codes: np.ndarray
    #: The distinct words, as binary.
    spellings: pa.Array
    #: Where each text's words begin in ``codes``, and where the last one's end.
    bounds: np.ndarray
    #: For each word, the number of breaks before it in all texts.
    breaks: np.ndarray | None = None

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return word_hashes(self.spellings)[self.codes]


def word_hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(x) for x in words.to_pylist()), np.uint64, len(words))


def split(texts: pa.Array, belongs: np.ndarray = ALPHANUMERIC, breaks: np.ndarray | None = None) -> Words:
    """The words of ``texts``, with A-Z in lower case. A null text has none.

    ``belongs`` says for each byte whether it is part of a word, ``breaks``
    whether it is a break, such as the end of a sentence, which no phrase crosses.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = _LOWER[np.frombuffer(data, np.uint8)[at[0] : at[-1]]] if data else np.zeros(0, np.uint8)
    at = at - at[0]
    inside = belongs[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    # Texts touch each other, words of two texts don't.
    opens = at[:-1][at[:-1] < len(data)]
    first[opens] = inside[opens]
    starts = np.flatnonzero(first)
    before = np.cumsum(inside, dtype=np.int64)
    offsets = np.append(before[starts] - 1, before[-1] if len(before) else 0).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    passed = np.cumsum(breaks[data])[starts] if breaks is not None else None
    return Words(coded.indices.to_numpy().astype(np.int64), coded.dictionary, np.searchsorted(starts, at), passed)


_MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def scatter(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64-bit numbers, each to its own."""
    for shift, factor in zip((30, 27), _MIX, strict=True):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of so many neighbouring words, by its first word; runs may reach into the next text."""
    found = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for i in range(length):
        found = scatter(found + hashes[i : i + len(found)])
    return found
