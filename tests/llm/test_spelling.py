"""Spelling variants against a comparison of all pairs of words. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from isoterma.llm import spelling


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(texts: list[str]) -> dict:
    count = Counter(w for t in texts for w in t.lower().split() if len(w) >= 5)
    count = Counter({w: n for w, n in count.items() if n >= 3})
    near = {w: [v for v in count if edits(v, w) == 1] for w in count}
    best = {w: min(vs, key=lambda v: (-count[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if count[v] >= 2 * count[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {w: (form.get(w), root(w), count[w], len(near[w]), count[form[w]] if w in form else None) for w in count}


@pytest.mark.parametrize("block", [1 << 16, 64])
def test_variants_match_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_CHARS", block)
    pick = random.Random(5)
    words = {"".join(pick.choice("abé") for _ in range(pick.choice((4, 5, 6, 7)))) for _ in range(120)}
    words |= {"kitten", "kittens", "sitten", "kitte", "kittten", "aaaaaa", "a" * 5000, "a" * 5001}
    said = [w for w in sorted(words) for _ in range(pick.choice((1, 3, 4, 7, 15, 40)))]
    pick.shuffle(said)
    texts = [" ".join(said[i : i + 50]).replace("kitten", "Kitten") for i in range(0, len(said), 50)]
    docs = spark.createDataFrame([(t, "x") for t in [*texts, None, "", "12 !"]], "text string, word string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    assert found == brute_force(texts)
    assert any(f and f != r for f, r, *_ in found.values())


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 7)
    text = "Órbita alpha BETA gammadelta epsilon"
    assert "".join(spelling.pieces(text.encode())) == "Órbita alpha beta gammadelta epsilon"
    assert all(p in text.lower() or p in "Órbita alpha" for p in spelling.pieces(text.encode()))


def test_no_texts_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
