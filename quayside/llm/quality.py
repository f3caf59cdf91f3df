"""Keep or drop documents by quality: fixed rules first, then boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.boosting import Trees, fit
from quayside.llm.texts import hash_sample, map_batches, slices, window_hashes, word_hashes

LEAST_WORDS = 50
MOST_REPEATED = 0.5
LABELLED_ROWS = 20_000
LEAST_QUALITY = 0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("words", "word_length", "symbols", "duplicate_lines", "repeated_words", "capitals", "digits", "marks")
# The odds of good quality never rise with these shares.
MONOTONE = {2: -1, 3: -1, 4: -1}

_SYMBOLS = b"#*$%&|<>"
_INSIDE = bytes(range(0x80, 0xC0))
_SPACE = b" \t\n\r\x0b\x0c"
_CAPITALS = bytes(range(0x41, 0x5B))
_DIGITS = bytes(range(0x30, 0x3A))
_MARKS = b"!?=+_~^@{}[]\\/"


def text_statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Counts (columns as in ``COUNTS``) and features (as in ``FEATURES``) of UTF-8 texts."""
    counts, shares = np.zeros((len(texts), len(COUNTS)), np.int64), np.zeros((len(texts), len(FEATURES)))
    hashes, numbers = word_hashes(texts)
    ends = np.cumsum(numbers)
    for row, text in enumerate(texts):
        words = hashes[ends[row] - numbers[row] : ends[row]]
        if not len(words):
            counts[row, 2] = len(text) - len(text.translate(None, _SYMBOLS))
            continue
        lines = [line for line in text.split(b"\n") if line.strip()]
        without = lambda marks: len(text) - len(text.translate(None, marks))
        chars = len(text.translate(None, _INSIDE + _SPACE))
        counts[row] = len(words), chars, without(_SYMBOLS), len(lines) - len(set(lines)), repeated_words(words)
        shares[row] = (
            np.log1p(len(words)), chars / len(words), counts[row, 2] / chars, counts[row, 3] / len(lines), counts[row, 4] / len(words),
            without(_CAPITALS) / chars, without(_DIGITS) / chars, without(_MARKS) / chars,
        )
    return counts, shares


def repeated_words(words: np.ndarray) -> int:
    """Words inside windows of 3 that occur twice or more, the first occurrence included."""
    windows = window_hashes(words, 3)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    repeated = np.zeros(len(words), bool)
    starts = np.union1d(order[1:][same], order[:-1][same])
    for offset in range(3):
        repeated[starts + offset] = True
    return int(repeated.sum())


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_ROWS) -> Trees:
    """Trees for the chance that a labelled document is of good quality, from about ``limit`` labelled rows."""
    known = hash_sample(labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality")), limit, "doc_id")
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            features = pa.array(text_statistics(texts)[1].tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), features], ["doc_id", "quality", "features"])

    table = map_batches(rows, measure, "doc_id long, quality int, features array<double>").toArrow().to_pandas().sort_values("doc_id", kind="stable")
    features = np.array(table["features"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(features, table["quality"].to_numpy(float), MONOTONE)


def judge_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """(doc_id, the counts of ``COUNTS``, base_failed, quality, kept), one row per input row.

    ``quality`` is the trees' probability.  Null and empty texts have no words and fail the base rules.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            counts, features = text_statistics(texts)
            failed = (counts[:, 0] < LEAST_WORDS) | (counts[:, 4] > MOST_REPEATED * counts[:, 0])
            quality = trees.probability(features)
            columns = [*counts.T, failed, quality, ~failed & (quality >= LEAST_QUALITY)]
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], ["doc_id", *COUNTS, "base_failed", "quality", "kept"])

    counts = ", ".join(f"{name} long" for name in COUNTS)
    return map_batches(docs.select("doc_id", "text"), judge, f"doc_id long, {counts}, base_failed boolean, quality double, kept boolean")
