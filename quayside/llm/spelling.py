"""Spelling variants of a corpus: words one edit apart, each led to its much more frequent form.

The vocabulary is searched with FM-indexes over delimited words.  With one edit,
either the first or the second half of a word is left as it is, so a search
matches one half exactly, from its delimiter on, and crosses the other half with
one error.  A search from the front needs the words indexed backwards, one from the
back needs them forwards; these two directions lie in different blocks.  All words that can
match a half share its outer three letters, and are dealt to blocks by these.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.texts import CACHED_WORDS, map_batches, slices, store

LEAST_LETTERS = 6
LEAST_USES = 5
TIMES_MORE = 5
BLOCK_WORDS = 25_000
SHARED = 3

_TO_WORDS = bytes(code if code >= 0xC0 else ord(chr(code).lower()) if code < 0x80 and chr(code).isalpha() else 0x20 for code in range(256))


def letter_runs(text: str) -> bytes:
    """The text with A-Z lower-cased and everything but letters up to U+00FF made a space; one byte a code point."""
    return text.encode("latin-1", "replace").translate(_TO_WORDS)


class WordIndex:
    """FM-index of distinct words, sorted and delimited by 0; a row of it that starts a word has the word's number."""

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\0" + b"\0".join(words), np.uint8).astype(np.int64)
        self.size = len(text)
        each = np.arange(self.size)
        ranks, width = text, 1
        while True:  # order of all rotations, by ever longer starts
            starts, ranks = np.unique(ranks * (self.size + 256) + ranks[(each + width) % self.size], return_inverse=True)
            width *= 2
            if len(starts) == self.size:
                break
        self.before = text[np.argsort(ranks) - 1]
        order = np.argsort(self.before, kind="stable")
        self.keys = self.before[order] * self.size + order
        self.moved = np.argsort(order)

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank intervals of the matches that have ``letter`` before them."""
        return np.searchsorted(self.keys, letter * self.size + low), np.searchsorted(self.keys, letter * self.size + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """(state, letter, low, high) for each letter that occurs before a match of each state."""
        spans, which = np.unique(low * (self.size + 1) + high, return_inverse=True)  # many states share an interval
        first, last = np.divmod(spans, self.size + 1)
        span, at = _ranges(first, last)
        order = np.lexsort((at, self.before[at], span))
        span, at = span[order], at[order]
        letter = self.before[at]
        starts = np.flatnonzero(np.r_[True, (span[1:] != span[:-1]) | (letter[1:] != letter[:-1])][: len(span)])
        counts = np.diff(np.r_[starts, len(span)])
        heads = np.searchsorted(span[starts], np.arange(len(spans) + 1))
        state, branch = _ranges(heads[which], heads[which + 1])
        to = self.moved[at[starts]]
        return state, letter[starts][branch], to[branch], (to + counts)[branch]

    def one_error(self, words: list[bytes], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, number of an indexed word) that differ by one edit outside the last ``exact`` letters."""
        sizes = np.array([len(word) for word in words])
        letters = np.zeros((len(words), sizes.max() + 1), np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            letters[rows, :size] = np.frombuffer(b"".join(words[row] for row in rows), np.uint8).reshape(-1, size)[:, ::-1]
        clean = np.arange(len(words)), *self.extend(np.zeros(len(words), np.int64), np.full(len(words), self.size), np.zeros(len(words), np.int64))
        wrong = tuple(np.empty(0, np.int64) for _ in range(3))
        found = []
        for at in range(letters.shape[1]):
            clean = _kept(clean, at <= sizes[clean[0]])
            crossing = _kept(clean, at >= exact[clean[0]])
            state, letter, low, high = self.branches(*crossing[1:])
            word = crossing[0][state]
            other = (letter != 0) & (letter != letters[word, at])
            inside = at < sizes[word]
            inserted = _kept((word, low, high), other)
            skipped = _kept(crossing, at < sizes[crossing[0]])
            wrong = self._matched(_joined(wrong, inserted), letters[:, at])
            done = at == sizes[wrong[0]]
            found.append(_kept(wrong, done)[:2])
            wrong = _joined(_kept(wrong, ~done), _kept((word, low, high), other & inside), skipped)
            clean = self._matched(clean, letters[:, at])
        pairs = np.unique(np.concatenate([word * self.size + row for word, row in found]))
        return np.divmod(pairs, self.size)

    def _matched(self, states: tuple[np.ndarray, ...], letters: np.ndarray) -> tuple[np.ndarray, ...]:
        low, high = self.extend(states[1], states[2], letters[states[0]])
        return _kept((states[0], low, high), low < high)


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``first`` to below its ``last``, with the place of their range."""
    sizes = last - first
    owner = np.repeat(np.arange(len(first)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)


def _kept(states: tuple[np.ndarray, ...], which: np.ndarray) -> tuple[np.ndarray, ...]:
    return tuple(column[which] for column in states)


def _joined(*states: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    return tuple(np.concatenate(columns) for columns in zip(*states))


def vocabulary(docs: DataFrame) -> DataFrame:
    """(word, n): lower-cased runs of letters in all texts, of ``LEAST_LETTERS`` letters and ``LEAST_USES`` uses or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for _, texts in slices(batches):
            for text in texts:
                counts.update(letter_runs(text.decode()).split())
            if len(counts) > CACHED_WORDS:
                yield _counted(counts)
                counts = Counter()
        yield _counted(counts)

    uses = map_batches(docs.select("text"), count, "word string, n long")
    return uses.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_USES)


def _counted(counts: Counter) -> pa.RecordBatch:
    long = {word.decode("latin-1"): n for word, n in counts.items() if len(word) >= LEAST_LETTERS}
    return pa.RecordBatch.from_arrays([pa.array(list(long), pa.string()), pa.array(list(long.values()), pa.int64())], ["word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n): for each word of (word, n) with near ones, their number and the most frequent of them.

    Words with the same outer letters that exceed a block are indexed in several, each searched for all of them.
    """
    ends = F.explode(F.array(F.struct(F.lit(False).alias("back"), F.substring("word", 1, SHARED).alias("outer")), F.struct(F.lit(True).alias("back"), F.substring("word", -SHARED, SHARED).alias("outer"))))
    dealt = words.select("word", "n", ends.alias("end")).select("word", "n", "end.*")
    large = dealt.groupBy("back", "outer").count().where(F.col("count") > BLOCK_WORDS)  # at most two rows for each full block
    parts = F.coalesce(F.ceil(F.col("count") / BLOCK_WORDS), F.lit(1)).cast("int")
    dealt = dealt.join(F.broadcast(large), ["back", "outer"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    dealt = dealt.withColumn("indexed", F.pmod(F.xxhash64("word"), parts) == F.col("part"))
    blocks = max(words.sparkSession.sparkContext.defaultParallelism, 2 * words.count() // BLOCK_WORDS + 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        table = pa.Table.from_batches(held) if held else None
        for back in (False, True) if held else ():
            side = table.filter(pa.compute.equal(table["back"], back))
            turn = (lambda word: word) if back else (lambda word: word[::-1])
            texts = [turn(word.encode("latin-1")) for word in side["word"].to_pylist()]
            uses = dict(zip(texts, side["n"].to_pylist()))
            indexed = sorted(word for word, is_in in zip(texts, side["indexed"].to_pylist()) if is_in)
            if indexed:
                yield from _best(sorted(uses), indexed, uses, turn, back)

    schema = "word string, n_near long, form string, form_n long"
    found = map_batches(dealt.select("back", "word", "n", "indexed", "outer", "part").repartition(blocks, "back", "outer", "part"), search, schema)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def _best(words: list[bytes], indexed: list[bytes], uses: dict[bytes, int], turn, back: bool) -> Iterator[pa.RecordBatch]:
    """Near words of ``words`` in one index, counted, with the most frequent of them."""
    index = WordIndex(indexed)
    halves = np.array([len(word) - len(word) // 2 if back else len(word) // 2 for word in words])
    near: dict[bytes, list] = {}
    for place, number in zip(*(side.tolist() for side in index.one_error(words, halves))):
        word, other = words[place], indexed[number]
        if back and other.startswith(word[: len(word) // 2]):
            continue  # found from the front too
        best = near.setdefault(word, [0, (0, b"")])
        best[0] += 1
        best[1] = min(best[1], (-uses[other], turn(other)))
    columns = [[turn(word).decode("latin-1") for word in near], [n for n, _ in near.values()], [form.decode("latin-1") for _, (_, form) in near.values()], [-n for _, (n, _) in near.values()]]
    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))], ["word", "n_near", "form", "form_n"])


def group_variants(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``vocabulary``.

    ``form`` is the most frequent word one edit away (of equals the least in code-point order) if it is used
    ``TIMES_MORE`` times as often or more, else null; ``root`` is where the forms lead in the end, the word itself
    without one.  Null and empty texts have no words; repeated rows count each time.
    """
    words = store(vocabulary(docs), "vocabulary")
    far_more = F.col("form_n") >= TIMES_MORE * F.col("n")
    linked = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(far_more, F.col("form")).alias("form"), F.when(far_more, F.col("form_n")).alias("form_n")
    )
    linked = store(linked, "spelling-links")
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each pass doubles the steps taken; uses grow fivefold with a step, so few are needed
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return linked.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
