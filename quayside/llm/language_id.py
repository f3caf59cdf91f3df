"""Language identification by rank-order profiles of letter n-grams.

Each language has a profile: its most frequent n-grams in order.  A document's
own most frequent n-grams are compared with every profile by out-of-place
distance, the sum of how many places each n-gram is away from its place in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.texts import map_batches, prepare, slices

PROFILE = 400
UNKNOWN = "und"
STEPS = 10_000  # scores are counted in steps of this part, so any number of texts gives a table of bounded size
HELD_GRAMS = 1 << 20
CUTS = (8, 16, 32, 64, 128, 256, 512)  # held-out texts are also scored when cut to so many characters
BANDS = np.array([1 / 32, 1 / 16, 1 / 8, 1 / 4, 3 / 8, 1 / 2, 3 / 4, 1])  # text lengths, as distinct n-grams for each place of a profile
BLOCK_CHARS = 1 << 20
_LETTERS = np.frompyfunc(lambda c: chr(c).isalpha(), 1, 1)


class Letters:
    """Which code points are letters, looked up once."""

    table: np.ndarray | None = None

    @classmethod
    def of(cls, codes: np.ndarray) -> np.ndarray:
        if cls.table is None:
            cls.table = _LETTERS(np.arange(0x110000)).astype(bool)
        return cls.table[codes]


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to 3 letters (a space marks word edges) and their counts, in code order."""
    parts = []
    for at in range(0, len(text), BLOCK_CHARS):
        codes = np.frombuffer((" " + text[at : at + BLOCK_CHARS].lower() + " ").encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        letters = Letters.of(codes)
        codes = np.where(letters, codes, 32)
        two = codes[:-1] << 21 | codes[1:]
        three = two[:-1] << 21 | codes[2:]
        parts.append(np.unique(np.concatenate([codes[letters], two[letters[:-1] | letters[1:]], three[letters[1:-1]]]), return_counts=True))
    return add_counts(parts)


def add_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum of several results of ``ngram_counts``."""
    if len(parts) == 1:
        return parts[0]
    grams, place = np.unique(np.concatenate([p[0] for p in parts] or [np.empty(0, np.int64)]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([p[1] for p in parts] or [np.empty(0)]), len(grams)).astype(np.int64)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, ties in code order."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


@dataclass
class Profiles:
    """Places of n-grams (sorted) in each language's profile; ``size`` where a profile lacks one."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray
    size: int

    def scores(self, text: str) -> tuple[int, np.ndarray]:
        """Length band of a text and its score for each language: 1 for its very profile, 0 for no common n-gram."""
        own = most_frequent(*ngram_counts(text), self.size)
        if not len(own) or not self.languages:
            return 0, np.zeros(0)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        places = np.where((self.grams[at] == own)[:, None], self.places[at], self.size)
        distance = np.where(places < self.size, np.abs(places - np.arange(len(own))[:, None]), self.size).sum(0)
        return int(np.searchsorted(BANDS * self.size, len(own), side="right")), 1 - distance / (self.size * len(own))

    def identify(self, text: str, least: np.ndarray | None = None) -> tuple[str, float]:
        """The nearest language and its score; ``und`` without letters, or if the score is under ``least`` of the text's band."""
        band, scores = self.scores(text)
        if not len(scores):
            return UNKNOWN, 0.0
        best = int(scores.argmax())
        return self.languages[best] if least is None or scores[best] >= least[band] else UNKNOWN, float(scores[best])


def fit_profiles(labelled: DataFrame, size: int = PROFILE) -> Profiles:
    """Profiles from the texts and ``lang`` of all labelled documents."""
    rows = labelled.where("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        held = 0
        for part, texts in slices(batches):
            by_language: dict[str, list[str]] = {}
            for language, text in zip(part.column(1).to_pylist(), texts):
                by_language.setdefault(language, []).append(text.decode("utf-8", "replace"))
            for language, own in by_language.items():
                parts.setdefault(language, []).append(ngram_counts("\n".join(own)))
                held += len(parts[language][-1][0])
            if held > HELD_GRAMS:
                yield from counted(parts)
                parts, held = {}, 0
        yield from counted(parts)

    def counted(parts: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
        for language, own in parts.items():
            grams, counts = add_counts(own)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    counts = map_batches(rows.select("text", "lang"), count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    top = counts.withColumn("place", place).where(F.col("place") < size).select("lang", "gram", "place").toArrow().to_pandas()
    languages = sorted(top["lang"].unique())
    grams = np.unique(top["gram"].to_numpy(np.int64))
    places = np.full((len(grams), len(languages)), size)
    places[np.searchsorted(grams, top["gram"].to_numpy(np.int64)), np.searchsorted(languages, top["lang"]) if languages else []] = top["place"]
    return Profiles(languages, grams, places, size)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """(doc_id, lang_pred, score), one row per input row; ``und`` and 0 for texts that are null or have no letter."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            found = [profiles.identify(text.decode("utf-8", "replace")) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    return map_batches(docs.select("doc_id", "text"), identify, "doc_id long, lang_pred string, score double")


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, to be left out of the profiles and given to ``fit_least_scores``."""
    return F.pmod(F.xxhash64(F.lit("held out"), F.col(key)), F.lit(5)) == 0


def fit_least_scores(labelled: DataFrame, profiles: Profiles) -> np.ndarray:
    """The score, by length band, that a text needs to count as one of the learnt languages.

    Labelled texts that the profiles were not learnt from show what texts score for their own
    language, and for the nearest other one, which is how a language without a profile looks.
    All of them count.
    """
    rows = labelled.where(F.col("lang").isin(profiles.languages) & F.col("text").isNotNull())
    shape = (len(BANDS) + 1, 2, STEPS + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for part, texts in slices(batches):
            for language, text in zip(part.column(1).to_pylist(), texts):
                text = text.decode("utf-8", "replace")
                for cut in (*(c for c in CUTS if c < len(text)), len(text)):
                    band, scores = profiles.scores(text[:cut])
                    if len(scores):
                        at = profiles.languages.index(language)
                        total[band, 0, int(scores[at] * STEPS)] += 1
                        total[band, 1, int(np.delete(scores, at).max(initial=0) * STEPS)] += 1
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "n"])

    found = map_batches(rows.select("text", "lang"), score, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    total = np.zeros(shape, np.int64)
    total.ravel()[found["cell"].to_numpy(np.int64)] = found["n"]
    return least_scores(total)


def quantile(counts: np.ndarray, share: float) -> float:
    """The score that ``share`` of the texts stay under, given how many texts have each step."""
    place = share * (counts.sum() - 1)
    low, high = np.searchsorted(np.cumsum(counts), [np.floor(place), np.ceil(place)], side="right")
    return (low + (high - low) * (place % 1)) / STEPS


def least_scores(total: np.ndarray) -> np.ndarray:
    """For each band, half-way from the high scores for other languages to the low ones for the own, if that keeps nearly all texts."""
    bands = [band for band, (own, _) in enumerate(total) if own.any()]
    least = [min((quantile(own, 0.01) + quantile(other, 0.99)) / 2, quantile(own, 0.002)) for own, other in total[bands]]
    return np.interp(np.arange(len(total)), bands, least) if bands else np.zeros(len(total))


def keep_known_languages(docs: DataFrame, profiles: Profiles, least: np.ndarray | None = None) -> DataFrame:
    """``docs`` in one of the learnt languages, with that language in ``lang``; other columns unchanged.

    Texts that are null, have no letter or resemble no profile are dropped.  ``least`` is
    what ``fit_least_scores`` returns, by default for the labelled ones of ``docs``.
    """
    least = fit_least_scores(docs, profiles) if least is None else least
    prepare(docs.sparkSession)

    @F.pandas_udf("string")
    def language(texts):
        found = [profiles.identify(text or "", least)[0] for text in texts]
        return pd.Series([name if name != UNKNOWN else None for name in found], dtype=object)

    language = language.asNondeterministic()  # or the filter would run it a second time
    return docs.withColumn("lang", language("text")).where("lang is not null").select(docs.columns)
