"""Near copies, private data, licences, dialogues and languages on small made-up rows."""

import re
from importlib import resources

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from comove.llm import dialogues, languages, licences, near_copies, private_data

from .conftest import SCHEMA, prose, rows


def plain_groups(texts, words, percent):
    """Every pair of documents compared on whole sets."""
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_copies_equal_a_comparison_of_all_pairs(spark, odd_docs, no_docs):
    texts = [None, "", "One", "one", "one two", "ONE two"]
    for family in range(12):
        words = prose(family, 30 + 20 * family).split()
        for edit in range(8):
            changed = list(words)
            for i in range(edit // 2):
                changed[(7 * i + edit) % len(words)] = f"new{edit}x{i}"
            texts.append(" ".join(changed + ["end"] * (edit % 2)))
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    for words, percent in ((3, 85), (5, 80)):
        found = {r.doc_id: r.component_id for r in near_copies.near_copies(docs, words, percent).collect()}
        assert [found[i] for i in range(len(texts))] == plain_groups(texts, words, percent)
    kept = near_copies.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    # Document 4 stands there twice, and 5 is a copy of it.
    assert 5 not in {r.doc_id for r in kept.collect()} and kept.count() == odd_docs.count() - 2
    assert near_copies.near_copies(no_docs).count() == 0


def test_sketches_miss_no_pair_that_is_just_alike_enough():
    # The second set lies inside the first and has 80 of each 100 of its values.
    r, missed = np.random.default_rng(5), 0
    for _ in range(50_000):
        whole = np.cumsum(r.integers(1, 1 << 40, 3 * near_copies.SKETCH, np.uint64), dtype=np.uint64)
        part = whole[r.random(len(whole)) < 0.8]
        pair = [x[: near_copies.SKETCH] for x in (whole, part)]
        missed += not near_copies.promising(pair, 0.8 - near_copies.MARGIN).all()
    assert missed == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (prose(900 + i, 60) for i in range(4))
    given_rows = [(1, a), (None, a + " end"), (None, "alone without an id"), (2, b), (2, a + " more"), (3, c), (3, c), (None, d), (None, d + " end"), (4, None), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", str(k), 0) for k, (i, t) in enumerate(given_rows)], SCHEMA)
    kept = sorted((r.doc_id or 0, r.text or "") for r in near_copies.keep_one(docs).collect())
    unnamed = [t for i, t in kept if i == 0]
    assert len(unnamed) == 2 and "alone without an id" in unnamed and {d, d + " end"} & set(unnamed)
    assert [x for x in kept if x[0]] == [(1, a), (2, b), (3, c), (4, ""), (4, "")]
    assert sum(r.kept for r in near_copies.near_copies(docs).collect()) == len(kept)


PATTERNS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
)


def plain_entities(text):
    out = []
    for i, (kind, pattern) in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(c) if k % 2 == 0 else sum(map(int, str(2 * int(c)))) for k, c in enumerate(reversed(digits)))
            if {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), i, m.end()))
    return sorted(out)


PARTS = st.sampled_from(["a", "b@", "@", ".", "c.d", " ", "-", "1", "25", "255.", "0.", "+1", "4111111111111111", "(555) 0100 ", "é"])


@settings(deadline=None, max_examples=400)
@given(st.lists(PARTS, max_size=25).map("".join))
def test_entities_equal_the_plain_patterns(text):
    assert private_data.entities(text) == plain_entities(text)


def test_terms_that_reveal_an_entity_are_private_everywhere(spark, odd_docs, no_docs):
    # Made-up people: the nickname stands only beside one address, in different surroundings.
    texts = [f"{prose(i, 12)} zorblax wrote from zed@mail.example.com {prose(100 + i, 12)}" for i in range(6)]
    texts += [f"{prose(200 + i, 30)} wrote from home" for i in range(20)] + ["Zorblax alone"]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    found = {r.doc_id: r for r in private_data.private_spans(docs).collect()}
    assert found[26].spans == "term:0:7" and found[26].n_email == 0
    assert found[0].n_email == 1 and "email:" in found[0].spans and "term:" in found[0].spans
    assert found[10].spans == ""
    cleaned = {r.doc_id: r.text for r in private_data.redact(docs).collect()}
    assert cleaned[26] == "[TERM] alone" and cleaned[10] == texts[10] and "@" not in cleaned[0]
    assert private_data.private_spans(odd_docs).count() == private_data.redact(odd_docs).count() == odd_docs.count()
    assert private_data.redact(odd_docs).columns == odd_docs.columns
    assert private_data.private_spans(no_docs).count() == 0


def test_terms_far_from_the_entity_reveal_it_too(spark):
    # Made-up letters: a name in the greeting, the address in a signature that is always the same.
    letters = [f"Dear Quibbly, {prose(300 + i, 60)} Kind regards from all of us at the office {'and so on ' * 20} quib@mail.example.com" for i in range(5)]
    # Near copies of one letter are no evidence for its words.
    copies = [f"onlyhere {prose(400, 80)} edit{'abcdef'[i]} {prose(401, 20)} copy@mail.example.com" for i in range(6)]
    others = [f"{prose(500 + i, 30)} Kind regards from all of us at the office and so on" for i in range(20)]
    docs = spark.createDataFrame(rows([*letters, *copies, *others, "Quibbly was onlyhere"]), SCHEMA)
    cleaned = {r.doc_id: r.text for r in private_data.redact(docs).collect()}
    assert cleaned[31] == "[TERM] was onlyhere" and "Quibbly" not in cleaned[0] and "regards" in cleaned[0]


def test_licences_are_found_and_inherited(spark):
    files = [
        ("a/LICENSE", "Some Project\nReleased under the MIT License.\n"), ("a/b/c/main.py", "print(1)"), ("a/b/x.py", None),
        ("a/b/own.py", "# Licensed under the Apache License, Version 2.0\nimport os"), ("z/free.txt", "A driver's licence was lost."),
        ("a/d/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("a/d/e/f.c", "int x;"), (None, "x"),
    ]
    found = licences.scan(spark.createDataFrame(files, "path string, text string"))
    got = {r.path: (r.licence, r.source, r.from_path) for r in found.collect()}
    assert got == {
        "a/LICENSE": ("MIT", "notice", "a/LICENSE"), "a/b/c/main.py": ("MIT", "inherited", "a/LICENSE"),
        "a/b/x.py": ("MIT", "inherited", "a/LICENSE"), "a/b/own.py": ("Apache-2.0", "notice", "a/b/own.py"),
        "z/free.txt": (None, None, None), "a/d/COPYING": ("GPL-3.0", "notice", "a/d/COPYING"),
        "a/d/e/f.c": ("GPL-3.0", "inherited", "a/d/COPYING"), None: (None, None, None),
    }
    assert licences.scan(spark.createDataFrame([], "path string, text string")).count() == 0


def test_whole_licence_texts_and_headers_are_known(spark):
    def text(name):
        return (resources.files("comove.llm") / "licence_texts" / f"{name}.txt").read_text("utf-8")

    # Made-up owners.
    owner = "Copyright (c) 2020, Example Authors\nAll rights reserved.\n\n"
    gnu = licences.HEADERS["GPL-2.0"].replace("\n", "\n * ")
    files = [(f"{name}/LICENSE", owner + text(name)) for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "GPL-2.0", "GPL-3.0", "LGPL-3.0")]
    files += [("BSD-3-Clause/src/a.py", "x = 1"), ("MIT/b.c", f"/* b.c: sorts numbers\n * {owner.strip()}\n *\n * {gnu}\n */\nint main() {{}}\n"),
              ("MIT/c.py", "# " + (owner + text("ISC")).replace("\n", "\n# ") + "\nimport os\n"), ("own/LICENSE", owner)]
    found = {r.path: r.licence for r in licences.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    want = {path: path.split("/")[0] for path, _ in files} | {"MIT/b.c": "GPL-2.0", "MIT/c.py": "ISC", "own/LICENSE": "Proprietary"}
    assert found == want


def test_every_speaker_becomes_the_assistant(spark):
    # A made-up conversation of three.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|end|>"), (1, 2, "Bo B", None), (1, 3, None, "Who?"), (2, 0, "system", "x"), (None, 0, "Ann", "y")]
    found = dialogues.perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert len(found) == 4 * 3
    for row in found:
        learned = row.rendered[row.learn_from : row.learn_to]
        assert bool(learned) == (row.name == row.perspective) == (row.role == "assistant")
    ann = {r.turn: r.rendered for r in found if r.perspective == "Ann"}
    assert ann[1] == "<|assistant|>\nHi < |end|><|end|>\n" and ann[2] == "<|user name=Bo_B|>\n<|end|>\n"


def test_languages_of_held_out_documents(spark, no_docs):
    words = {"en": "the and thing with from", "de": "der und nicht schön über", "fr": "le être très où garçon", "es": "el niño según así qué"}
    given_rows = [(i, " ".join(prose(i, 5).split() + own.split() * 3), lang, None, 0) for i in range(400)
                  for k, (lang, own) in enumerate(words.items()) if i % 4 == k]
    odd = [(900, None, "en", None, 0), (901, "12 !", "de", None, 0), (902, "x", None, None, 0)]
    found = languages.identify_held_out(spark.createDataFrame(given_rows + odd, SCHEMA)).collect()
    want = {r[0]: r[2] for r in given_rows}
    tested = [r for r in found if r.held_out and r.doc_id in want]
    assert len(tested) > 80 and sum(r.lang_pred == want[r.doc_id] for r in tested) >= 0.97 * len(tested)
    by_id = {r.doc_id: r for r in found}
    assert by_id[900].lang_pred == by_id[901].lang_pred == "und" and by_id[902].lang_pred in words
    assert all(0 <= r.score <= 1 for r in found)
    assert languages.identify_held_out(no_docs).count() == 0
