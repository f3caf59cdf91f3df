"""Toxic spans by a linear-chain conditional random field with two states, learnt from labelled documents.

Labels mark whole documents, so the words to learn from are found first: those that
occur in toxic documents in more different places than chance allows.  The field then learns word forms and
word endings together with how states follow each other, and its marginals give spans and a document's score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.texts import CACHED_WORDS, hash_sample, map_batches, slices, store

LABELLED_ROWS = 3_000
LABELLED_CHARS = 20_000
FEATURES = 1 << 17
WINDOW = 8
LEAST_CHANCE = 0.3
CHAIN = 256
_WORD = re.compile(rb"[^ ]+")
_PLAIN = bytes(ord(chr(code).lower()) if code < 0x80 and chr(code).isalpha() else code if code >= 0x80 else 0x20 for code in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Words of UTF-8 text: runs of letters and other characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(_PLAIN).split()


def features(word: bytes) -> list[int]:
    """Places of a word's features: the word, two beginnings and an ending."""
    return [zlib.crc32(part, kind) % FEATURES for kind, part in enumerate((word, word[:4], word[:8], word[-5:]))] if word else []


class WordOdds(dict):
    """Log odds of each word to be toxic, computed when first seen."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.tolist()

    def __missing__(self, word: bytes) -> float:
        if len(self) > CACHED_WORDS:
            self.clear()
        value = self[word] = sum(map(self.weights.__getitem__, features(word)))
        return value


@dataclass
class ToxicField:
    """``weights`` of the features, ``steps`` from state to state, ``starts``, and the line that turns toxic words into odds."""

    weights: np.ndarray
    steps: np.ndarray
    starts: np.ndarray
    line: np.ndarray

    def score(self, amount: np.ndarray) -> np.ndarray:
        """Chance that a document with ``amount`` toxic words is labelled toxic."""
        return 1 / (1 + np.exp(-(self.line[0] + self.line[1] * np.log1p(4 * amount))))


def marginals(odds: np.ndarray, first: np.ndarray, steps: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Chance of the toxic state for every word of several texts, one after another; ``first`` marks where texts begin.

    Forward and backward sums run over ``CHAIN`` words of all parts of the chain at once: products of
    the parts' transfer matrices give the sums at their borders.
    """
    count = -(-len(odds) // CHAIN)
    begins = np.pad(first, (0, count * CHAIN - len(odds)), constant_values=True)
    moves = np.where(begins, np.exp(starts)[None, :, None], np.exp(steps)[:, :, None])
    moves[:, 1] *= np.exp(np.clip(np.pad(odds, (0, count * CHAIN - len(odds))), -30, 30))
    moves = np.ascontiguousarray((moves / moves.sum((0, 1))).reshape(2, 2, count, CHAIN).transpose(3, 0, 1, 2))
    whole = moves[0]
    for at in range(1, CHAIN):
        whole = _scaled(whole, moves[at])
    ahead, behind = np.empty((1, 2, count)), np.empty((2, 1, count))
    parts = whole.transpose(2, 0, 1).tolist()
    clean = toxic = 0.5
    for part, ((a, b), (c, d)) in enumerate(parts):
        ahead[0, :, part] = clean, toxic
        clean, toxic = clean * a + toxic * c, clean * b + toxic * d
        clean, toxic = clean / (clean + toxic), toxic / (clean + toxic)
    clean = toxic = 0.5
    for part, ((a, b), (c, d)) in reversed([*enumerate(parts)]):
        behind[:, 0, part] = clean, toxic
        clean, toxic = a * clean + b * toxic, c * clean + d * toxic
        clean, toxic = clean / (clean + toxic), toxic / (clean + toxic)
    forward = np.empty((CHAIN, 2, count))
    for at in range(CHAIN):
        ahead = _scaled(ahead, moves[at])
        forward[at] = ahead[0]
    for at in reversed(range(CHAIN)):
        forward[at] *= behind[:, 0]
        behind = _scaled(moves[at], behind)
    return (forward[:, 1] / forward.sum(1)).T.reshape(-1)[: len(odds)]


def _scaled(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Products of many small matrices, which lie along the last axis, each scaled to a sum of 1."""
    product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
    return product / product.sum((0, 1))


def telling_words(texts: list[np.ndarray], toxic: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` numbered words: 1 if it is in clearly more places of toxic texts than their share of all explains.

    A place is the word before the first use in a text: neither copies of a text nor repeats in one add places.
    Of the others, words of clean texts get 0 and words of toxic texts alone -1: these may be either.
    """
    places = [np.empty(0, np.int64)]
    for words, label in zip(texts, toxic.tolist()):
        used, first = np.unique(words, return_index=True)
        before = np.where(first > 0, words[first - 1], count) if len(words) else first
        places.append((used * (count + 1) + before) * 2 + label)
    places = np.unique(np.concatenate(places))
    counts = np.stack([np.bincount(places[places % 2 == label] // (2 * count + 2), minlength=count) for label in (0, 1)], 1).astype(float)
    share = counts.sum(0) / max(counts.sum(), 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = np.nansum(counts * np.log(counts / (counts.sum(1)[:, None] * share)), 1)
    chosen = (surprise > np.log(count + 1) + 2) & (counts[:, 1] > 5 * share[1] / max(share[0], 1e-9) * counts[:, 0]) & (counts[:, 1] >= 3)
    return np.where(chosen, 1, np.where(counts[:, 0] > 0, 0, -1))


def fit_field(texts: list[bytes], toxic: np.ndarray, clean_weight: float = 1.0, passes: int = 40, rate: float = 0.3) -> ToxicField:
    """Learn from texts and their labels 0 and 1; ``clean_weight`` is how many texts each clean one stands for."""
    numbers: dict[bytes, int] = {b"": 0}
    split = [np.array([numbers.setdefault(word, len(numbers)) for word in split_words(text)], np.int64) for text in texts]
    telling = telling_words(split, toxic, len(numbers))
    windows, answers = [], []
    for place, words in enumerate(split):
        hits = np.flatnonzero(telling[words] > 0)[:20] if toxic[place] else words[:0]
        for at in hits if len(hits) else [zlib.crc32(texts[place]) % max(len(words), 1)]:
            window = words[max(at - WINDOW // 2, 0) :][:WINDOW]
            windows.append(np.pad(window, (0, WINDOW - len(window))))
            answers.append(telling[windows[-1]] if toxic[place] else np.zeros(WINDOW, int))
    used, window = np.unique(np.concatenate([np.empty(0, np.int64), *windows]), return_inverse=True)
    forms = np.array(list(numbers), object)[used]
    known = np.array([(features(word) or [FEATURES] * 4) for word in forms], int).reshape(-1, 4)[window]  # the last weight, of no word, stays 0
    taught, wanted = (np.concatenate([np.empty(0, int), *answers]) >= 0), np.maximum(np.concatenate([np.empty(0, int), *answers]), 0)
    first = np.arange(len(wanted)) % WINDOW == 0
    weights, moves = np.zeros(FEATURES + 1), np.zeros((3, 2))  # the last row of moves: from the start of a text
    weights_seen, moves_seen = np.full(FEATURES + 1, 1e-3), np.full((3, 2), 1e-3)
    before = np.where(first, 2, np.r_[0, wanted[:-1]]).astype(int) if len(wanted) else wanted
    for _ in range(passes if len(wanted) else 0):
        odds = weights[known].sum(1)
        chance = marginals(odds, first, moves[:2], moves[2])
        slope = np.bincount(known.ravel(), np.repeat(taught * (wanted - chance), 4), FEATURES + 1) - 0.01 * weights
        slope[FEATURES] = 0
        weights_seen += slope**2
        weights += rate * slope / np.sqrt(weights_seen)
        expected = moves[before] + np.stack([np.zeros(len(odds)), odds], 1)  # next state, given the labelled one before
        toxic_next = 1 / (1 + np.exp(np.clip(expected[:, 0] - expected[:, 1], -30, 30)))
        slope = np.bincount(before, taught * (wanted - toxic_next), 3)[:, None] * np.array([-0.5, 0.5]) - 0.1 * moves
        moves_seen += slope**2
        moves += rate * slope / np.sqrt(moves_seen)
    field = ToxicField(weights[:FEATURES], moves[:2], moves[2], np.zeros(2))
    odds = WordOdds(field.weights)
    amounts = [toxic_words(word_chances(field, odds, texts[at : at + 100])) for at in range(0, len(texts), 100)]
    field.line = _fit_line(np.log1p(4 * np.concatenate([np.empty(0), *amounts])), toxic, np.where(toxic > 0, 1.0, clean_weight))
    return field


def _fit_line(amount: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression on one feature, by Newton steps; slightly held back, so that any labels will do."""
    rows = np.stack([np.ones(len(amount)), amount], 1)
    line = np.zeros(2)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-rows @ line))
        slope = rows.T @ (weight * (toxic - chance)) - 0.5 * line
        line = line + np.linalg.solve((rows.T * (weight * chance * (1 - chance))) @ rows + 0.5 * np.eye(2), slope)
    return line


def word_chances(field: ToxicField, known: WordOdds, texts: list[bytes]) -> list[np.ndarray]:
    """For each text, the chance of each of its words to be toxic."""
    split = [split_words(text) for text in texts]
    ends = np.cumsum([0, *map(len, split)])
    if not ends[-1]:
        return [np.empty(0)] * len(texts)
    odds = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), float, ends[-1])
    first = np.zeros(ends[-1] + 1, bool)
    first[ends[:-1]] = True
    chances = marginals(odds, first[:-1], field.steps, field.starts)
    return [chances[low:high] for low, high in zip(ends[:-1], ends[1:])]


def toxic_words(chances: list[np.ndarray]) -> np.ndarray:
    """Toxic words expected in each text, without the many unlikely ones of a long text."""
    return np.array([chance[chance >= LEAST_CHANCE].sum() for chance in chances], float)


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_ROWS, chars: int = LABELLED_CHARS) -> ToxicField:
    """Learn from up to about ``limit`` toxic and as many clean labelled documents of up to ``chars`` characters.

    Rows without label, key or text teach nothing; of several labels of a document the highest counts.
    Without any toxic document every score is low.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = store(known.join(docs.where(F.length("text") <= chars).select("doc_id").distinct(), "doc_id"), "labelled")
    toxic, clean = hash_sample(known.where("toxic > 0"), limit, "doc_id"), hash_sample(known.where("toxic <= 0"), limit, "doc_id")
    chosen = F.broadcast(toxic.unionByName(clean))
    rows = docs.select("doc_id", "text").where(F.length("text") <= chars).join(chosen, "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    marks = (rows["toxic"].to_numpy() > 0).astype(int)
    texts = [text.encode() for text in rows["text"].to_pylist()]
    everywhere = known.where("toxic <= 0").count()
    return fit_field(texts, marks, max(everywhere / max((marks == 0).sum(), 1), 1.0))


def score_toxicity(docs: DataFrame, field: ToxicField) -> DataFrame:
    """(doc_id, score, spans) of every row: ``score`` from 0 to 1, ``spans`` the start and end of each run of toxic words.

    Places are code points, ends exclusive.  Null and empty texts have no spans and the score of a text without toxic words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = sent.value
        known = WordOdds(field.weights)
        for part, texts in slices(batches):
            chances = word_chances(field, known, texts)
            spans = [toxic_spans(text, chance) for text, chance in zip(texts, chances)]
            scores = field.score(toxic_words(chances))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    return map_batches(docs.select("doc_id", "text"), score, "doc_id long, score double, spans array<struct<start: int, end: int>>")


def toxic_spans(text: bytes, chances: np.ndarray) -> list[dict[str, int]]:
    """Runs of words that are toxic rather than not."""
    toxic = np.flatnonzero(chances >= 0.5)
    if not len(toxic):
        return []
    words = [found.span() for found in _WORD.finditer(text.translate(_PLAIN))]
    runs = np.split(toxic, np.flatnonzero(np.diff(toxic) > 1) + 1)
    return [{"start": len(text[: words[run[0]][0]].decode()), "end": len(text[: words[run[-1]][1]].decode())} for run in runs]
