"""Fingerprints and quality rules against plain versions."""

import hashlib
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from comove.llm import fingerprints, quality

TEXT = st.text(st.sampled_from("ab \n., é"), max_size=80)


@settings(deadline=None)
@given(TEXT, TEXT)
def test_equal_fingerprints_mean_equal_texts(a, b):
    left, right = fingerprints.fingerprint(a), fingerprints.fingerprint(b)
    assert (left == right) == (a == b)
    assert (fingerprints.likeness(left, right) == 1) == (a == b)
    assert 0 <= fingerprints.likeness(left, right) <= 1


def test_the_first_changed_paragraph_is_found():
    lines = [f"Paragraph {i}, with words." for i in range(40)]
    changed = lines[:23] + ["Something else."] + lines[24:]
    a, b = (fingerprints.fingerprint("\n".join(x)) for x in (lines, changed))
    assert fingerprints.first_difference(a, b) == 23
    assert 0.9 < fingerprints.likeness(a, b) < 1


def test_documents_are_compared_with_their_edits(odd_docs, no_docs):
    found = fingerprints.compare_with_edits(odd_docs).collect()
    given_rows = sorted(odd_docs.collect(), key=lambda r: (-1 if r.doc_id is None else r.doc_id, r.text or ""))
    assert len(found) == len(given_rows)
    want = Counter()
    for own, following in zip(given_rows, given_rows[1:] + given_rows[:1]):
        text, ahead = own.text or "", following.text or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + ahead[:half]
        want[own.doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), fingerprints.fingerprint(text)] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256, r.fingerprint) for r in found) == want
    assert fingerprints.compare_with_edits(no_docs).count() == 0


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


@settings(deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from("ab# \n\t\x1c "), max_size=120)), max_size=6))
def test_measures_equal_a_plain_count(texts):
    found = quality.measure(texts)
    assert list(zip(*(found[m] for m in quality.MEASURES[:5]))) == [plain_measures(t) for t in texts]


def test_verdicts_and_ablations(odd_docs, no_docs):
    found = {(r.doc_id, r.n_words): r for r in quality.verdicts(odd_docs).collect()}
    assert found[0, 0].base_failed and not found[0, 0].kept
    assert found[4, 60].kept and not found[4, 60].base_failed
    assert found[6, 30].base_failed  # one line, 30 times
    assert quality.verdicts(no_docs).count() == 0
    entries = quality.ledger(odd_docs)
    by_rule = {r.rule: r for r in quality.ablations(entries, quality.STRICT).collect()}
    bits = [r.failed for r in entries.collect()]
    assert by_rule["too_few_words"].n_failed == sum(b & 1 for b in bits)
    assert by_rule["too_few_words"].n_only == sum(b == 1 for b in bits)


def test_good_documents_keep_their_columns(odd_docs):
    kept = quality.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {4, 5, 8}
