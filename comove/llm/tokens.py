"""Tokenize whole Arrow columns of text with a ``tokenizers`` vocabulary file.

A byte-level vocabulary splits text before every single space, so a text's ids
are the ids of its space-separated words, one after another. Each distinct word
of a batch is therefore encoded once and its ids are copied to every place
where it stands. Runs of white space can be one id, so texts that have a space
after other white space are encoded as they are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from comove.llm.shared import release_memory

#: Code points handled at once, which bounds a task's memory; one longer text is handled alone.
BATCH_CHARS = 12_000_000
#: Ids put in place at once.
_SLICE_WORDS = 250_000
#: Distinct words joined into one string for the tokenizer.
_JOINED_WORDS = 2_000
_HELD_TEXTS = 16
_WHITE = r"[\s\p{Z}\x0b\x{85}]"


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes columns of text; special tokens in a text are ordinary text."""

    def __init__(self, vocabulary: str):
        # One thread: the cores belong to Spark's other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        size = self._tokenizer.get_vocab_size()
        self._opens_word = np.zeros(size, bool)
        for piece, number in self._tokenizer.get_vocab().items():
            self._opens_word[number] = piece.startswith("Ġ")  # a space, as byte-level vocabularies write it

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        # The tokenizer's own results are many times larger than the ids, so only a few are held at once.
        out = []
        for at in range(0, len(texts), _HELD_TEXTS):
            found = self._tokenizer.encode_batch_fast(texts[at : at + _HELD_TEXTS], add_special_tokens=False)
            out += [np.array(x.ids, np.uint32) for x in found]
        return out

    def _words(self, column: pa.Array, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of `` word`` for every word, joined, and the number of ids of each."""
        # Beside another word, white space at a word's start could become part of one id; few words have it.
        alone = pc.match_substring_regex(column, f"^({_WHITE}|$)").to_numpy(zero_copy_only=False)
        joined = [w for w, x in zip(words, alone.tolist(), strict=True) if not x]
        texts = [" " + " ".join(joined[i : i + _JOINED_WORDS]) for i in range(0, len(joined), _JOINED_WORDS)]
        single = self._plain([" " + words[i] for i in np.flatnonzero(alone)])
        ids = np.concatenate([np.zeros(0, np.uint32), *self._plain(texts)])
        counts = np.zeros(len(words), np.int64)
        counts[~alone] = np.diff(np.flatnonzero(self._opens_word[ids]), append=len(ids))
        if not single:
            return ids, counts
        counts[alone] = [len(x) for x in single]
        out, of = np.empty(counts.sum(), np.uint32), np.repeat(alone, counts)
        out[of], out[~of] = np.concatenate(single), ids
        return out, counts

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text has none."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        at = 0
        while at < len(texts):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + BATCH_CHARS, "right")))
            yield from self._encode_batch(texts[at:end])
            at = end
            release_memory()

    def _encode_batch(self, texts: pa.Array) -> Iterator[np.ndarray]:
        spaced = pc.match_substring_regex(texts, _WHITE + " ").to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(spaced), "", texts), " ")
        bounds = split.offsets.to_numpy().astype(np.int64)
        coded = split.flatten().dictionary_encode()
        words, places = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        first = places[bounds[:-1] - bounds[0]]
        # A text's first word has no space before it.
        opening = np.unique(first)
        openings = dict(zip(opening.tolist(), self._plain([words[i] for i in opening]), strict=True))
        ids, counts = self._words(coded.dictionary, words)
        starts = np.cumsum(counts) - counts
        base = bounds[0]
        at, n = 0, len(texts)
        while at < n:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _SLICE_WORDS, "right")) - 1)
            which = places[bounds[at] - base : bounds[end] - base]
            size = counts[which].copy()
            size[bounds[at:end] - bounds[at]] = 0
            upto = np.cumsum(size)
            out = ids[np.repeat(starts[which] - upto + size, size) + np.arange(upto[-1] if len(upto) else 0)]
            stops = upto[bounds[at + 1 : end + 1] - bounds[at] - 1]
            begin = 0
            for i, stop in zip(range(at, end), stops.tolist(), strict=True):
                if spaced[i]:
                    yield self._plain([texts[i].as_py()])[0]
                else:
                    yield np.concatenate([openings[int(first[i])], out[begin:stop]])
                begin = stop
            at = end


@lru_cache(1)
def encoder(vocabulary: str) -> TextEncoder:
    """The encoder of a vocabulary file's content, made once for each Python worker."""
    return TextEncoder(vocabulary)


def read_vocabulary(path: str) -> str:
    """A vocabulary file's content, which travels with the tasks, as executors may not have the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
