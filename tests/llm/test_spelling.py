"""Spelling variants against a comparison of all pairs of words, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quayside.llm import spelling

SCHEMA = "doc_id long, text string, word string, n string"


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:at] + b[at + 1 :] for at in range(len(b)))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(2)
    words = ["".join(rng.choices("abÉé", k=rng.randint(4, 9))) for _ in range(250)]
    uses = [word for word in words for _ in range(rng.choice([1, 5, 6, 40, 900]))]
    rng.shuffle(uses)
    odd = [None, "", " ", "1 2-3", "aaaaaa " * 30, "aaaaaaa " * 5, "AAAaaa漢aaaaab?aaaaab aaaaab×aaaaab÷aaaaab", "b" * 5000 + " ", *["b" * 5001] * 6]
    return [*(" ".join(uses[at : at + 70]) for at in range(0, len(uses), 70)), *odd, *odd]


@pytest.mark.parametrize("block", [spelling.BLOCK_WORDS, 7])
def test_variants_match_comparison_of_all_pairs(spark, texts, block, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    docs = spark.createDataFrame([(at, text, "clash", "clash") for at, text in enumerate(texts)], SCHEMA)
    runs = Counter(re.sub("[A-Z]", lambda c: c[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    uses = {word: n for word, n in runs.items() if len(word) >= 6 and n >= 5}
    forms, expected = {}, {}
    for word, n in uses.items():
        others = sorted((-uses[other], other) for other in uses if near(word, other))
        forms[word] = others[0][1] if others and -others[0][0] >= 5 * n else None
        expected[word] = (n, len(others), forms[word], forms[word] and uses[forms[word]])
    found = {row.word: row for row in spelling.group_variants(docs).collect()}
    assert {word: (row.n, row.n_near, row.form, row.form_n) for word, row in found.items()} == expected
    for word, row in found.items():
        while forms[word]:
            word = forms[word]
        assert row.root == word


def test_no_texts_have_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], SCHEMA)).collect() == []
