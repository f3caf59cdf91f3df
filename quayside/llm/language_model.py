"""Class-based bigram language model: score how likely each text is.

Every word used ``LEAST_USES`` times is a unit of its own; rarer and unknown ones belong to
the unit of their ending.  Exchange clustering moves units between classes as long as that
makes the corpus likelier.  It starts with the most frequent words, whose neighbours one table
of fixed size can count.  All other words have their neighbours' classes in a table by word,
and tasks move each to its best class, given how often classes follow each other.
A token's probability is that of its class after the class before, times that of
its unit in the class, times that of the word in the unit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.texts import binary_array, binary_items, map_batches, shuffles_freed, slices, span_hashes, store, word_counts, word_hashes, word_spans

OWN_UNITS = 6_000
ENDINGS = 1_000
CLASSES = 96
SWEEPS = 4
LEAST_USES = 5
LISTED_SWEEPS = 1  # how often known words outside the first units choose a class before all words do
USES_AT_ONCE = 1 << 20
MEMBERS = OWN_UNITS + 1 + ENDINGS  # from here on, one unit stands for all other words of a class
KNOWN_WORDS = 300_000  # words whose counts every task holds; all others are joined
BACKOFF = 20.0
TOKENS_AT_ONCE = 1 << 20
UNITS_A_BLOCK = 64
CRC_STEPS = np.array([zlib.crc32(bytes([255 - i])) ^ 0xFF000000 for i in range(256)], np.uint32)


def endings(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The units, after those of frequent words, that the last three bytes of words put them in: by their CRC-32.

    The words stand between ``starts`` and ``ends``.
    """
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    for back in (3, 2, 1):
        long = ends - starts >= back
        crc = np.where(long, CRC_STEPS[(crc ^ codes[ends - np.where(long, back, 1)]) & 255] ^ (crc >> 8), crc)
    return OWN_UNITS + 1 + (~crc % ENDINGS).astype(np.int64)


@dataclass
class Counts:
    """Token counts of the training texts. Unit 0 ends a text, the next ones are the most frequent words."""

    tokens: int
    distinct: int
    texts: int
    words: list[bytes]
    counts: np.ndarray

    def units(self) -> np.ndarray:
        own = min(OWN_UNITS, len(self.words))
        return np.r_[np.arange(1, own + 1), endings(*word_spans([b" ".join(self.words[own:])])[:3])].astype(np.int16)


def count_tokens(table: DataFrame, texts: int) -> Counts:
    """Sums over all counted words, and the most frequent of them."""
    total = table.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    top = table.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow().to_pandas()
    return Counts((total.n or 0) + texts, total.v + (texts > 0), texts, [bytes(w) for w in top["word"]], top["n"].to_numpy(np.int64))


class Places:
    """Finds words by their hashes: sorted hashes, and where those with the same first bits begin."""

    BITS = 20

    def __init__(self, words: list[bytes]) -> None:
        hashes = word_hashes([b" ".join(words)])[0]
        self.order = np.r_[np.argsort(hashes), -1].astype(np.int32)
        self.hashes = np.r_[np.sort(hashes), np.uint64(0xFFFFFFFFFFFFFFFF)]
        self.first = np.searchsorted(self.hashes[:-1], np.arange(1 << self.BITS, dtype=np.uint64) << np.uint64(64 - self.BITS)).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word, -1 for others."""
        at = self.first[hashes >> np.uint64(64 - self.BITS)]
        behind = np.flatnonzero(self.hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        return np.where(self.hashes[at] == hashes, self.order[at], np.int32(-1))


def encode_units(docs: DataFrame, held_out: Column, counts: Counts) -> DataFrame:
    """Units of every text, and which words are behind those that are no frequent word.

    ``listed`` has their places among the known words, or -1; the hashes of the latter are in ``rest``.
    """
    sent = docs.sparkSession.sparkContext.broadcast((Places(counts.words), np.log10(counts.counts + 1.0), counts.units()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, logs, units = sent.value
        for part, texts in slices(batches):
            codes, starts, ends, numbers = word_spans([text.lower() for text in texts])
            hashes = span_hashes(codes, starts, ends)
            at = places.find(hashes)
            known, rest = np.flatnonzero(at >= 0), np.flatnonzero(at < 0)
            unit = np.zeros(len(at), np.int16)
            unit[known] = units[at[known]]
            unit[rest] = endings(codes, starts[rest], ends[rest])
            bounds, text = np.r_[0, np.cumsum(numbers)], np.repeat(np.arange(len(texts)), numbers)
            listed = np.flatnonzero(unit > OWN_UNITS)
            columns = [
                pa.array(numbers + 1, pa.int64()),
                pa.array(np.bincount(text[known], minlength=len(texts)), pa.int64()),
                pa.array(np.bincount(text[known], logs[at[known]], len(texts)), pa.float64()),
                binary_array(np.insert(unit, bounds[1:], 0), bounds + np.arange(len(bounds))),
                binary_array(at[listed], np.searchsorted(listed, bounds)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(rest, bounds), pa.int32()), pa.array(hashes[rest].view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(3)), *columns], ["row", "doc_id", "held_out", "n_tokens", "n_known", "known_logs", "units", "listed", "rest"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out.alias("held_out"), "text")
    return map_batches(
        rows, encode, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, known_logs double, units binary, listed binary, rest array<long>"
    )


def place_known(units: np.ndarray, listed: np.ndarray, own: np.ndarray) -> np.ndarray:
    """``units`` with known words under the members of the class they chose; ``own`` ends with -1, for words that are not known."""
    group = own[listed]
    chose = group >= 0
    units = units.copy()
    units[np.flatnonzero(units > OWN_UNITS)[chose]] = MEMBERS + group[chose]
    return units


def word_contexts(encoded: DataFrame, classes: np.ndarray, own: np.ndarray, listed_only: bool = False) -> DataFrame:
    """(known, word, unit, around): classes before and after the uses of each word that is no frequent one, in parts.

    With ``listed_only``, of known words alone.

    ``word`` is a place among the known words or a hash.  ``around`` has two bytes
    for each use: the class before, and ``CLASSES`` plus the class after.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(own)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, uses = [], 0
        for batch in batches:
            units, listed = binary_items(batch.column(0), np.int16)[0], binary_items(batch.column(1), np.int32)[0]
            at = np.flatnonzero(units > OWN_UNITS)
            units = place_known(units, listed, sent.value)
            word, known = listed.astype(np.int64), listed >= 0
            if listed_only:
                known, word, at = known[known], word[known], at[known]
            else:
                word[~known] = batch.column(2).flatten().to_numpy()
            group = classes[units].astype(np.uint8)
            before = np.where(at > 0, group[at - 1], np.uint8(classes[0]))  # a text follows the end of another
            parts.append((known, word, units[at], np.column_stack([before, CLASSES + group[at + 1]]).astype(np.uint8)))
            uses += len(at)
            if uses >= USES_AT_ONCE:
                yield by_word(parts)
                parts, uses = [], 0
        if parts:
            yield by_word(parts)

    def by_word(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        known, word, unit, around = (np.concatenate(p) for p in zip(*parts))
        order = np.concatenate([places[np.argsort(word[places])] for places in (np.flatnonzero(~known), np.flatnonzero(known))])
        known, word, unit, around = known[order], word[order], unit[order], around[order]
        first = np.flatnonzero(new_word(known, word))
        return pa.RecordBatch.from_arrays(
            [pa.array(known[first]), pa.array(word[first]), pa.array(unit[first].astype(np.int32)), binary_array(around.ravel(), np.r_[first, len(word)] * 2)],
            ["known", "word", "unit", "around"],
        )

    return map_batches(encoded.where("not held_out").select("units", "listed", *["rest"] * (not listed_only)), count, "known boolean, word long, unit int, around binary")


def new_word(known: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Which rows, sorted by word, are the first of their word."""
    return np.r_[True, (word[1:] != word[:-1]) | (known[1:] != known[:-1])][: len(word)]


def choose_classes(around: DataFrame, contexts: np.ndarray, classes: np.ndarray) -> DataFrame:
    """(known, word, unit, n, class) of each word in ``word_contexts``: its uses and best class; -1 for too rare ones."""
    neighbours, bias = class_gains(contexts, classes)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:  # sorted by word; the last word of a batch may go on in the next
            whole = pa.Table.from_batches([*kept, batch]).combine_chunks()
            new = np.flatnonzero(new_word(*(whole[c].to_numpy() for c in ("known", "word"))))
            cut = int(new[-1]) if len(new) else 0
            if cut:
                yield best(whole.slice(0, cut))
            kept = whole.slice(cut).to_batches()
        if kept:
            yield best(pa.Table.from_batches(kept))

    def best(rows: pa.Table) -> pa.RecordBatch:
        known, word, unit = (rows[c].to_numpy() for c in ("known", "word", "unit"))
        cells, edges = binary_items(rows["around"].combine_chunks(), np.uint8)
        first = np.flatnonzero(new_word(known, word))
        sizes = np.diff(edges[np.r_[first, len(word)]])
        uses = sizes // 2
        often = uses >= LEAST_USES
        chosen = np.full(len(first), -1, np.int32)
        if often.any():
            place = np.repeat(np.arange(often.sum()), sizes[often])
            table = np.bincount(place * 2 * CLASSES + cells[np.repeat(often, sizes)], minlength=int(often.sum()) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            chosen[often] = (table @ neighbours + uses[often, None] * bias).argmax(1)
        return pa.RecordBatch.from_arrays([pa.array(known[first]), pa.array(word[first]), pa.array(unit[first]), pa.array(uses), pa.array(chosen)], ["known", "word", "unit", "n", "class"])

    dealt = around.repartition("known", "word").sortWithinPartitions("known", "word")
    return map_batches(dealt, choose, "known boolean, word long, unit int, n long, class int")


def known_choices(chosen: DataFrame, counts: Counts) -> np.ndarray:
    """The class that each known word chose, or -1, and a last -1 for all words that are not known."""
    own = np.full(len(counts.words) + 1, -1, np.int16)
    found = chosen.where("known and class >= 0").select("word", "class").toArrow().to_pandas()
    own[found["word"].to_numpy(np.int64)] = found["class"]
    return own


def place_words(encoded: DataFrame, chosen: DataFrame, counts: Counts, own: np.ndarray) -> DataFrame:
    """``encoded`` with words of a class of their own choice under the unit of that class's members.

    Adds to each text: what only ``chosen`` has to ``n_known`` and ``known_logs``, and ``word_logs``, the part of
    the probability that depends on a word's uses.
    """
    sent = encoded.sparkSession.sparkContext.broadcast((own, np.r_[counts.counts, 0]))
    others = chosen.where("not known").select("word", "n", "class")
    chose = F.col("class") >= 0
    rest = encoded.select("row", F.posexplode("rest").alias("at", "word")).join(others, "word").groupBy("row").agg(
        F.collect_list(F.when(chose, F.col("at").cast("long") * CLASSES + F.col("class"))).alias("found"),  # most are too rare to choose
        F.count("*").alias("more_known"),
        F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"),
        F.sum(F.log10(F.col("n") + F.when(chose, 0.5).otherwise(1.0))).alias("rest_logs"),
    )
    kept = ["doc_id", "held_out", "n_tokens", "n_known", "known_logs", "word_logs"]
    texts = encoded.drop("rest").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("known_logs") + F.coalesce("more_logs", F.lit(0.0))).alias("known_logs"),
        F.coalesce("rest_logs", F.lit(0.0)).alias("word_logs"),
        "units", "listed", F.coalesce("found", F.array().cast("array<long>")).alias("found"),
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, numbers = sent.value
        for batch in batches:
            (units, edges), (word, bounds) = binary_items(batch.column(6), np.int16), binary_items(batch.column(7), np.int32)
            group, rare = own[word], np.flatnonzero(word < 0)
            found = batch.column(8)
            at, chosen = np.divmod(found.flatten().to_numpy(), CLASSES)
            group[rare[np.repeat(np.searchsorted(rare, bounds[:-1]), found.value_lengths().to_numpy()) + at]] = chosen
            units = units.copy()
            units[np.flatnonzero(units > OWN_UNITS)[group >= 0]] = MEMBERS + group[group >= 0]
            logs = np.where(word >= 0, np.log10(numbers[word] + np.where(group >= 0, 0.5, 1.0)), 0.0)
            text = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            total = batch.column(5).to_numpy() + np.bincount(text, logs, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(5)), pa.array(total), binary_array(units, edges)], [*kept, "units"])

    return map_batches(texts, place, "doc_id long, held_out boolean, n_tokens long, n_known long, known_logs double, word_logs double, units binary")


def class_contexts(encoded: DataFrame, classes: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
    """How often each unit comes before and after each class: one sum over all training texts.

    ``own`` has the classes that known words chose, where ``encoded`` does not have them yet.
    """
    width = 2 * CLASSES
    sent = encoded.sparkSession.sparkContext.broadcast(own)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(classes) * width, np.int64)
        for units in runs_of_units(batches, sent.value):
            group = classes[units]
            total += np.bincount(np.r_[units[:-1] * width + group[1:], units[1:] * width + CLASSES + group[:-1]], minlength=len(total))
        step = UNITS_A_BLOCK * width
        blocks = [total[i : i + step] for i in range(0, len(total), step)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, numbers in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + np.frombuffer(numbers.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([b.tobytes() for b in sums.values()], pa.binary())], ["block", "counts"])

    columns = ["units"] if own is None else ["units", "listed"]
    parts = map_batches(encoded.where("not held_out").select(columns), count, "block int, counts binary")
    sums = map_batches(parts.repartition("block"), add, "block int, counts binary").toArrow().sort_by("block")["counts"].to_pylist()
    return np.frombuffer(b"".join(sums), np.int64).astype(float).reshape(-1, width) if sums else np.zeros((len(classes), width))


def runs_of_units(batches: Iterator[pa.RecordBatch], own: np.ndarray | None) -> Iterator[np.ndarray]:
    """Units of many texts in a row (each text ends with unit 0, which also stands before the first), about a million at a time."""
    end = np.zeros(1, np.int16)
    parts, size = [end], 0
    for batch in batches:
        units = binary_items(batch.column(0), np.int16)[0]
        parts.append(units if own is None else place_known(units, binary_items(batch.column(1), np.int32)[0], own))
        size += len(units)
        if size > TOKENS_AT_ONCE:
            yield np.concatenate(parts).astype(np.int64)
            parts, size = [end], 0
    if size:
        yield np.concatenate(parts).astype(np.int64)


def class_gains(contexts: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each class gains from one neighbour before and after, and from one use."""
    before, after = contexts[:, CLASSES:], contexts[:, :CLASSES]
    member = np.zeros((CLASSES, len(classes)))
    member[classes, np.arange(len(classes))] = 1
    follow, precede, total = member @ after + 0.1, member @ before + 0.1, member @ before.sum(1) + 1
    # Beyond its neighbours, a unit pays for its share of the class and gains what the class is frequent.
    bias = np.log(total / total.sum()) - np.log(total)
    return np.vstack([np.log(precede / precede.sum(1, keepdims=True)).T, np.log(follow / follow.sum(1, keepdims=True)).T]), bias


def exchange(contexts: np.ndarray, classes: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Move every unit to the class under which its neighbours are likeliest, until few moves are left."""
    around = np.hstack([contexts[:, CLASSES:], contexts[:, :CLASSES]])
    size = contexts[:, CLASSES:].sum(1)
    for _ in range(rounds):
        neighbours, bias = class_gains(contexts, classes)
        gain = around @ neighbours + size[:, None] * bias
        best = np.where(size > 0, gain.argmax(1), classes)
        best[0] = 0  # the end of a text stays in the first class
        best[MEMBERS:] = classes[MEMBERS:]  # their words choose one by one
        moved = (best != classes).sum()
        classes = best
        if moved <= len(classes) // 200:
            break
    return classes


def learn_classes(encoded: DataFrame, counts: Counts) -> tuple[DataFrame, DataFrame, np.ndarray, np.ndarray]:
    """Texts with all words placed, the words' choices, the class of each unit, and the class contexts under these classes.

    Known words choose first, from a table that every task holds.  Then all words choose, next to
    neighbours that are mostly placed, so texts are joined with their rare words, and written again, only once.
    """
    units = np.arange(MEMBERS)
    classes = np.r_[np.where(units < CLASSES // 2, units, CLASSES // 2 + units % (CLASSES // 2)), np.arange(CLASSES)]
    for _ in range(SWEEPS):
        classes = exchange(class_contexts(encoded, classes), classes)
    contexts = class_contexts(encoded, classes)
    own = np.full(len(counts.words) + 1, -1, np.int16)
    for _ in range(LISTED_SWEEPS):
        own = known_choices(store(choose_classes(word_contexts(encoded, classes, own, listed_only=True), contexts, classes), "word-classes"), counts)
        classes = exchange(class_contexts(encoded, classes, own), classes)
        contexts = class_contexts(encoded, classes, own)
    chosen = store(choose_classes(word_contexts(encoded, classes, own), contexts, classes), "word-classes")
    placed = store(place_words(encoded, chosen, counts, known_choices(chosen, counts)), "placed-units", "zstd")
    classes = exchange(class_contexts(placed, classes), classes)
    return placed, chosen, classes, class_contexts(placed, classes)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of every text; rows where ``held_out`` holds are not learnt from.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (single words,
    add-one smoothing) and score (the class model), one row per input row.  Tokens are
    words with A-Z in lower case, then one end; null and empty texts have only the end.
    """
    training = docs.where(~held_out)
    with shuffles_freed(docs.sparkSession):
        table = store(word_counts(training), "word-counts")
        counts = count_tokens(table, training.count())
        encoded = store(encode_units(docs, held_out, counts), "units", "zstd")
        placed, chosen, classes, contexts = learn_classes(encoded, counts)
        members = chosen.where("class >= 0").groupBy("class").count().collect()
        rare = chosen.where("class < 0").groupBy("unit").agg(F.sum(F.col("n") + 1).alias("n")).collect()

    uses = contexts[:, CLASSES:].sum(1)
    member = np.zeros((CLASSES, len(classes)))
    member[classes, np.arange(len(classes))] = 1
    pairs, size = member @ contexts[:, :CLASSES], member @ uses
    share = (size + 1) / (size + 1).sum()
    move = np.log10((pairs + BACKOFF * share) / (pairs.sum(1, keepdims=True) + BACKOFF))
    number = member[:, :MEMBERS].sum(1)  # units of each class
    for r in members:
        number[r["class"]] += r["count"]
    emit = np.log10(uses + 0.5)
    emit[MEMBERS:] = 0  # each of these words has its own share, in word_logs
    emit -= np.log10(size + 0.5 * number)[classes]
    spread = np.zeros(len(classes))  # words and distinct words of an ending share its probability
    for r in rare:
        spread[r.unit] = r.n
    emit[OWN_UNITS + 1 : MEMBERS] -= np.log10(spread[OWN_UNITS + 1 : MEMBERS] + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, edges = binary_items(batch.column(6), np.int16)
            if batch.num_rows:
                group = classes[units]
                logs = move[np.r_[0, group[:-1]], group] + emit[units]
                total = np.add.reduceat(logs, edges[:-1]) + batch.column(5).to_numpy()  # each text has its end at least
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(5)), pa.array(total)], [*batch.schema.names[:5], "score"])

    end = float(np.log10(counts.texts + 1))
    floor = float(np.log10(counts.tokens + counts.distinct + 1))
    return map_batches(placed, score, "doc_id long, held_out boolean, n_tokens long, n_known long, known_logs double, score double").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + int(counts.texts > 0)).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("known_logs") + end - F.col("n_tokens") * floor).alias("base_score"),
        "score",
    )
