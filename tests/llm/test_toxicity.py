"""Toxic spans on made-up texts, and marginals against the sum over all taggings."""

from __future__ import annotations

import itertools
import random

import numpy as np

from quayside.llm import toxicity
from quayside.llm.texts import hash_sample

SCHEMA = "doc_id long, text string, score string, toxic string"
INSULTS = ["zorgish", "blathwit", "grumpfel"]  # made-up words that stand for insults


def test_marginals_match_sum_over_all_taggings(monkeypatch):
    monkeypatch.setattr(toxicity, "CHAIN", 4)
    rng = np.random.default_rng(1)
    steps, starts, odds = rng.normal(size=(2, 2)), rng.normal(size=2), 2 * rng.normal(size=14)
    sizes = [5, 1, 8]
    first = np.zeros(14, bool)
    first[[0, 5, 6]] = True
    expected, at = [], 0
    for size in sizes:
        total, toxic = 0.0, np.zeros(size)
        for states in itertools.product([0, 1], repeat=size):
            weight = np.exp(starts[states[0]] + odds[at : at + size] @ states + sum(steps[pair] for pair in zip(states, states[1:])))
            total, toxic = total + weight, toxic + weight * np.array(states)
        expected += list(toxic / total)
        at += size
    assert np.allclose(toxicity.marginals(odds, first, steps, starts), expected)


def test_long_texts_with_certain_words_have_finite_marginals():
    odds = np.tile([40.0, -40.0, 0.0], 5_000)  # many chains, each of certain and open words
    first = np.zeros(len(odds), bool)
    first[[0, 9_000]] = True
    chances = toxicity.marginals(odds, first, np.zeros((2, 2)), np.zeros(2))
    assert np.allclose(chances, np.tile([1.0, 0.0, 0.5], 5_000))


def made_up_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    known = ["".join(random.Random(at).choices("abcdeimnorst", k=6)) for at in range(500)]
    texts, marks = [], []
    for at in range(count):
        words = rng.choices(known, k=rng.randint(5, 60))
        marks.append(int(at % 4 == 0))
        if marks[-1]:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS).capitalize() + rng.choice(["", ",", "!"]))
        texts.append(" ".join(words))
    return texts, marks


def test_held_out_texts_and_places(spark):
    texts, marks = made_up_texts(1, 600)
    docs = spark.createDataFrame([(at, text, "clash", "clash") for at, text in enumerate([*texts, None, "", "x" * 200_000])], SCHEMA)
    labels = spark.createDataFrame([*enumerate(marks), (None, 1), (3, None), (600, 0), (601, 0), (5, marks[5])], "doc_id long, toxic int")
    field = toxicity.fit_toxicity(docs, labels)
    texts, marks = made_up_texts(2, 200)
    others = [None, "", "Ünï zorgish é ZORGISH-blathwit. ok", " \n", "?" * 9, "abcdei " * 100_000]
    rows = toxicity.score_toxicity(spark.createDataFrame([(at, text, None, None) for at, text in enumerate([*texts, *others])], SCHEMA), field).collect()
    found = {row.doc_id: row for row in rows}
    assert np.mean([(found[at].score >= 0.5) == mark for at, mark in enumerate(marks)]) > 0.97
    for at, text in enumerate(texts):
        words = " ".join(text[span.start : span.end] for span in found[at].spans).lower()
        assert sum(words.count(insult) for insult in INSULTS) == sum(text.lower().count(insult) for insult in INSULTS)
    assert found[200].score == found[201].score == found[204].score < 0.5 and not found[200].spans
    assert (found[202].spans[0].start, found[202].spans[-1].end) == (4, 30)
    assert found[205].score < 0.5


def test_without_toxic_rows_or_texts_every_score_is_low(spark):
    labels = spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(0, "one two", None, None), (1, None, None, None)], SCHEMA)
    assert all(row.score < 0.5 for row in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect())
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit_toxicity(docs.limit(0), labels.limit(0))).collect() == []


def test_labelled_documents_are_found_once(spark, tmp_path, monkeypatch):
    texts, marks = made_up_texts(3, 60)
    rows = [*enumerate(texts), (7, texts[7]), (8, None), (None, texts[9])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    labels = spark.createDataFrame([*enumerate(marks), (7, 1), (8, None), (None, 1), (99, 1)], "doc_id long, toxic int")
    read, sampled = [], []

    def watched(known, *args):
        read.extend(known.inputFiles())
        sampled.extend(row.doc_id for row in known.collect())
        return hash_sample(known, *args)

    monkeypatch.setattr(toxicity, "hash_sample", watched)
    toxicity.fit_toxicity(docs, labels)
    assert read and not set(read) & set(docs.inputFiles())  # texts are not read again for each sample
    assert sorted(sampled) == list(range(60))
