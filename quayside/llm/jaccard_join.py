"""Groups of documents whose word shingles are alike, by a sparse product of documents and shingles.

The overlap of two documents is the product of their rows in the incidence
matrix of documents and shingles.  The product is formed in blocks and only where it can matter: documents of similarity
0.8 share one of their rarest shingles, so each document enters only the columns of
its rarest fifth, and a pair is left out as soon as the two sizes and the places
of the common shingle show that the overlap cannot suffice.  Overlaps of the remaining pairs are counted in full.

Equal sets are one node.  In each column the nodes are first compared with the one that has
the fewest rarer shingles; after that only nodes of different components are, so a
column of thousands of near copies costs about one comparison for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import connected
from quayside.llm.texts import UNSURE, map_batches, mixed, settled, slices, store, window_hashes, word_hashes

SHINGLE = 5
PERCENT = 80
COMMON = 500_000  # most frequent shingles, which come last in the order; others are taken for rare
PIVOTS = 256
_COUNTED = 2_000_000
MARKS = 1 << 24
QUARTER = np.uint64(1 << 62)


def shingles(texts: list[bytes]) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of 5 lower-case words; fewer words are one run; no words, none."""
    words, numbers = word_hashes([text.lower() for text in texts])
    runs = window_hashes(words, SHINGLE)
    end = 0
    for number in numbers.tolist():
        start, end = end, end + number
        if 0 < number < SHINGLE:
            yield mixed(window_hashes(words[start:end], number) + np.uint64(number))
        else:
            yield np.unique(runs[start : max(start, end - SHINGLE + 1)])


def _node(own: np.ndarray) -> int:
    """The hash that stands for a whole set."""
    return xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")


def common_shingles(docs: DataFrame, limit: int = COMMON) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent shingles, sorted, and their ranks from rare to frequent.

    Each task reports the shingles that several of its documents share.  The
    counts only set the order of shingles; any order finds the same links.
    At most ``limit`` are returned: those above the least count that so many reach.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for _, texts in slices(batches):
            for own in shingles(texts):
                parts.append(own)
                size += len(own)
            if size > _COUNTED:
                yield _repeated(parts)
                parts, size = [], 0
        yield _repeated(parts)

    counts = store(map_batches(docs.select("text"), count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "shingle-counts")
    reached = counts.groupBy("n").agg(F.count("*").alias("shingles")).toArrow().to_pandas().sort_values("n", ascending=False)
    kept = reached["n"][reached["shingles"].cumsum() <= limit]
    table = counts.where(F.col("n") >= int(kept.min() if len(kept) else 1 << 62)).toArrow().to_pandas().sort_values(["n", "shingle"])
    values = table["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], order.astype(np.int32)


def _repeated(parts: list[np.ndarray]) -> pa.RecordBatch:
    values, counts = np.unique(np.concatenate(parts or [np.empty(0, np.uint64)]), return_counts=True)
    several = counts > 1
    return pa.RecordBatch.from_arrays([pa.array(values[several].view(np.int64)), pa.array(counts[several])], ["shingle", "n"])


def rarest(own: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The shingles of which any document alike has at least one, from rare to frequent."""
    values, ranks = common
    rank = np.full(len(own), -1)
    if len(values):
        at = np.minimum(np.searchsorted(values, own), len(values) - 1)
        rank = np.where(values[at] == own, ranks[at], -1)
    needed = -(-PERCENT * len(own) // 100)
    return own[np.argsort(rank, kind="stable")][: len(own) - needed + 1]


def shingle_nodes(docs: DataFrame) -> DataFrame:
    """(row, doc_id, n_shingles, node, columns): the set of every document as a hash, null without words.

    ``columns`` are its rarest shingles; a task gives them once for equal sets.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for part, texts in slices(batches):
            sizes, nodes, columns = [], [], []
            for own in shingles(texts):
                node = _node(own) if len(own) else None
                sizes.append(len(own))
                nodes.append(node)
                columns.append(rarest(own, common.value).view(np.int64) if node is not None and node not in seen else ())
                seen.add(node)
            arrays = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(columns, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *arrays], ["row", "doc_id", "n_shingles", "node", "columns"])

    return map_batches(_keyed(docs), measure, "row long, doc_id long, n_shingles long, node long, columns array<long>")


def shared_columns(nodes: DataFrame) -> DataFrame:
    """(shingle, place, n_shingles, node, first, open): what there is to compare in columns that several nodes enter.

    ``first`` is the first node of the column, null where the overlap with it cannot suffice.  Columns
    of two nodes have no other pair; ``open`` marks the rows of larger ones.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun = np.empty((4, 0), np.int64)  # the first node of the last column, which may go on in the next batch
        for batch in batches:
            rows = np.array([column.to_numpy() for column in batch.columns], np.int64)
            same = np.diff(np.r_[begun[0], rows[0]]) == 0
            rows = rows[:, (np.r_[True, same] | np.r_[same, True])[begun.shape[1] :]]
            rows = np.hstack([begun, rows[:, np.lexsort(rows[::-1])]])
            shingle, place, size, node = rows = rows[:, np.r_[True, np.any(np.diff(rows[[0, 3]]) != 0, 0)]]  # tasks can give the same set
            starts = np.flatnonzero(np.r_[True, np.diff(shingle) != 0])
            counts = np.diff(np.r_[starts, len(shingle)])
            first = np.repeat(starts, counts)
            larger = counts > 2
            larger[[0, -1]] = True  # these may have rows in other batches
            larger = np.repeat(larger, counts)
            near = (node != node[first]) & can_suffice(size, place, size[first], place[first])
            told = np.flatnonzero(near | larger)[begun.shape[1] :]
            begun = rows[:, starts[-1:]]
            columns = [*map(pa.array, (shingle[told], place[told].astype(np.int32), size[told].astype(np.int32), node[told]))]
            columns += [pa.array(node[first][told], mask=~near[told]), pa.array(larger[told])]
            yield pa.RecordBatch.from_arrays(columns, ["shingle", "place", "n_shingles", "node", "first", "open"])

    entries = nodes.select(F.posexplode("columns").alias("place", "shingle"), F.col("n_shingles").cast("int").alias("n_shingles"), "node")
    dealt = entries.select("shingle", "place", "n_shingles", "node").repartition("shingle").sortWithinPartitions("shingle")
    return map_batches(dealt, shared, "shingle long, place int, n_shingles int, node long, first long, open boolean")


def can_suffice(size: np.ndarray, place: np.ndarray, other_size: np.ndarray, other_place: np.ndarray) -> np.ndarray:
    """Whether sets that first agree at these places can be alike."""
    return 180 * np.minimum(size - place, other_size - other_place) >= PERCENT * (size + other_size)


def column_pairs(entries: DataFrame, skip: int = 0, pivots: int = 1) -> DataFrame:
    """Pairs (a, b) of different components in the same column whose overlap can suffice, of which one is a pivot.

    ``entries`` has shingle, outside, place, n_shingles, node and component.  In each column the first
    nodes are pivots: ``pivots`` of them, after ``skip`` that earlier calls have dealt with.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = last = None
        count, held = 0, []
        for batch in batches:
            a, b = [], []
            for value, outside, place, size, node, component in zip(*(c.to_pylist() for c in batch.columns)):
                if value != current:
                    current, last, count, held = value, None, 0, []
                if node == last:
                    continue
                last = node
                count += 1
                if count <= skip:
                    continue
                for other, p, s, c in held:
                    if c != component and 180 * min(size - place, s - p) >= PERCENT * (size + s):
                        a.append(node)
                        b.append(other)
                if len(held) < pivots and (outside or not held):
                    held.append((node, place, size, component))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    dealt = entries.select("shingle", "outside", "place", "n_shingles", "node", "component").repartition("shingle")
    ordered = dealt.sortWithinPartitions("shingle", F.desc("outside"), "place", "n_shingles", "node")
    return distinct_pairs(map_batches(ordered, pair, "a long, b long"))


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def node_sets(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, whole: bool) -> DataFrame:
    """(node, size, part): for the ``wanted`` nodes the size of the set and its hashes.

    Unless ``whole`` is set, ``part`` has only the least quarter of them, cut to 32 bits.

    A table of ``MARKS`` bits tells tasks which rows can be among them, so that only
    parts of their sets are shuffled and no texts.
    """
    chosen = nodes.groupBy("node").agg(F.min("row").alias("row")).join(wanted, "node").select(F.pmod("row", F.lit(MARKS)).cast("int").alias("mark"))
    table = chosen.groupBy((F.col("mark") / 32).cast("int").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, mark % 32)")).alias("bits")).toArrow().to_pandas()
    bits = np.zeros(MARKS // 32, np.uint32)
    bits[table["at"]] = table["bits"]
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_numpy() % MARKS
            marked = batch.filter(pa.array((sent.value[at // 32] >> (at % 32).astype(np.uint32)) & 1 > 0))
            for _, texts in slices(iter([marked])):
                own = [s for s in shingles(texts) if len(s)]
                parts = [(s if whole else s[s < QUARTER].astype(np.uint32)).tobytes() for s in own]
                arrays = [pa.array([_node(s) for s in own], pa.int64()), pa.array([len(s) for s in own], pa.int64()), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["node", "size", "part"])

    sets = map_batches(_keyed(docs).select("row", "text"), collect, "node long, size long, part binary")
    return sets.dropDuplicates(["node"])  # rows that share a mark with a wanted one can repeat its set


def alike(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose full overlap is at least 80 percent of their union."""

    def overlap(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            enough = []
            for size, other_size, one, other in zip(*(batch.column(i).to_pylist() for i in (2, 3)), batch.column(4), batch.column(5)):
                one, other = (np.frombuffer(x.as_buffer(), kind) for x in (one, other))
                # Hashes outside the given parts can be common too, at most as many as the smaller set has;
                # short hashes can only agree more often.
                common = len(np.intersect1d(one, other, assume_unique=True)) + min(size - len(one), other_size - len(other))
                enough.append(100 * common >= PERCENT * (size + other_size - common))
            yield batch.filter(pa.array(enough, pa.bool_())).select([0, 1])

    for name, kind in (("likely", np.uint32), ("alike", np.uint64)):  # most pairs fail on a quarter of the hashes
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        sets = node_sets(docs, nodes, wanted, kind == np.uint64)
        one, other = (sets.select(F.col("node").alias(node), F.col("size").alias(f"size_{node}"), F.col("part").alias(f"part_{node}")) for node in "ab")
        both = pairs.join(one, "a").join(other, "b").select("a", "b", "size_a", "size_b", "part_a", "part_b")
        pairs = store(map_batches(both, partial(overlap, kind=kind), "a long, b long"), name)
    return pairs


def find_groups(docs: DataFrame) -> DataFrame:
    """(row, doc_id, n_shingles, group): the component of every row's set; null without words."""
    nodes = store(shingle_nodes(docs), "nodes")
    entries = store(shared_columns(nodes), "columns")
    first = entries.where("first is not null").select(F.col("node").alias("a"), F.col("first").alias("b"))
    links = alike(docs, nodes, store(distinct_pairs(first), "pairs"))
    groups = connected(links)

    # What is left: columns with several components, of which all but the first node's are compared with all others.
    placed = entries.where("open").select("shingle", "place", "n_shingles", "node").join(groups, "node", "left").withColumn("component", F.coalesce("root", "node")).drop("root")
    centre = placed.groupBy("shingle").agg(F.min_by("component", F.struct("place", "n_shingles", "node")).alias("centre"), F.min("component").alias("x"), F.max("component").alias("y"))
    open_ = store(placed.join(centre.where("x != y"), "shingle").withColumn("outside", F.col("component") != F.col("centre")).drop("centre", "x", "y"), "open")
    most = open_.where("outside").groupBy("shingle").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    more = False
    for skip in range(0, most, PIVOTS):
        pairs = store(column_pairs(open_, skip, PIVOTS), "pairs")
        if not pairs.isEmpty():
            links, more = links.unionByName(alike(docs, nodes, pairs)), True
    if more:
        groups = connected(links)
    return nodes.join(groups, "node", "left").select("row", "doc_id", "n_shingles", F.coalesce("root", "node").alias("group"))


def group_alike(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents linked by a similarity of 0.8 or more.

    ``component_id`` is the least ``doc_id`` that links lead to, over any number of steps.
    Documents without words are linked with nothing.  One row per input row.
    """
    named = find_groups(docs)
    least = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return named.join(least, "group", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of least ``doc_id`` of each group; columns unchanged.

    Documents without words stay; rows that repeat both id and text stay once.
    """
    rows = find_groups(docs)
    least = rows.where("group is not null").groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    kept = least.select("first.row").unionByName(rows.where("group is null").select("row"))
    both = rows.select("row", F.lit(1).alias("n"), F.lit(0).alias("kept")).unionByName(kept.select("row", F.lit(0).alias("n"), F.lit(1).alias("kept")))
    counted = both.groupBy("row").agg(F.sum("n").alias("n"), F.max("kept").alias("kept"))
    # Repeated rows of which one stays have no single answer.
    values = store(counted.select("row", F.when((F.col("kept") == 0) | (F.col("n") == 1), F.col("kept")).alias("value")), "kept")
    own = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row")).withColumn("value", settled(values)("row"))
    unsure = own.where(F.col("value") == UNSURE).join(values.where("value is null or value = 1"), "row", "left_semi").dropDuplicates(["row"])
    return own.where("value = 1").unionByName(unsure.select(own.columns)).select("document.*")
