"""Remove passages that an earlier document already has, by factoring documents against reference blocks.

Every document is cut into *blocks* at places that its own words choose: the windows of
``WINDOW`` words whose least ``ANCHOR``-word hash is the same anchor form one
block, so equal passages are cut alike in every document.  The index holds each
distinct block once, with the first document that has it.  A document is then
factored against it: a block that an earlier document has is copied as a
whole.  At the ends of such factors the neighbouring blocks differ although
they share an anchor; only there, windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.texts import map_batches, mixed, slices, store, window_hashes, word_hashes

WINDOW = 50
ANCHOR = 16
_OTHER_STEP = 0xD6E8FEB86659FD93


def blocks_of(words: np.ndarray, ends: np.ndarray, window: int = WINDOW, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Blocks of several documents whose word hashes follow each other; ``ends`` are the documents' ends.

    Returns document, first and last window start, anchor hash and content hash of each block.
    """
    whole = window_hashes(words, window)
    if not len(whole):
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = window_hashes(words, anchor)
    reach = window - anchor + 1
    # Upper half: the hash; lower half: the place, so that the leftmost of equal ones is least.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while size < reach:  # least of `size` neighbours, then of twice as many
        shift = min(size, reach - size)
        least = np.minimum(least[:-shift], least[shift:])
        size += shift
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    document = np.searchsorted(ends, np.arange(len(whole)), side="right")
    inside = np.arange(window, len(words) + 1) <= ends[document]
    starts = np.flatnonzero(inside)
    if not len(starts):
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    first = starts[np.r_[True, (chosen[starts][1:] != chosen[starts][:-1]) | (document[starts][1:] != document[starts][:-1])]]
    last = np.r_[starts[np.searchsorted(starts, first[1:]) - 1], starts[-1]]
    content = mixed(whole[first] + np.uint64(3) * mixed(whole[last]) + (last - first).astype(np.uint64))
    return document[first], first, last, grams[chosen[first]], content


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with a key of their own, as ids can repeat; a null id counts as later than all others."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("place"), "doc_id", "text")


def index_blocks(docs: DataFrame) -> DataFrame:
    """(row, place, first, last, anchor, content) of every block of every document, in words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            words, numbers = word_hashes(texts)
            ends = np.cumsum(numbers)
            document, first, last, anchor, content = blocks_of(words, ends)
            offset = (ends - numbers)[document]
            columns = [part.column(0).take(pa.array(document)), part.column(1).take(pa.array(document))]
            columns += [pa.array((x - offset).astype(np.int32)) for x in (first, last)] + [pa.array(x.view(np.int64)) for x in (anchor, content)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "place", "first", "last", "anchor", "content"])

    return map_batches(_keyed(docs).select("row", "place", "text"), cut, "row long, place long, first int, last int, anchor long, content long")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(row, spans): runs of window starts (first, last) that an earlier document has too."""
    blocks = store(index_blocks(docs), "blocks")
    known = blocks.groupBy("anchor", "content").agg(F.min("place").alias("origin"), F.max("place").alias("latest"))
    shared = blocks.groupBy("anchor").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a != b").select("anchor", F.lit(True).alias("varied"))
    known = known.join(shared, "anchor", "left").where("latest > origin or varied")
    factors = store(
        blocks.join(known.drop("latest"), ["anchor", "content"])
        .where("origin < place or varied")
        .select("row", "place", "first", "last", (F.col("origin") < F.col("place")).alias("copied")),
        "factors",
    )
    span = F.struct("first", "last")
    ends = factors.where("not copied").groupBy("row", "place").agg(F.collect_list(span).alias("spans"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            for row, place, spans, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(3).to_pylist(), texts):
                words = word_hashes([text])[0]
                starts = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans])
                one, two = (window_hashes(words, WINDOW, *step)[starts].view(np.int64) for step in ((), (_OTHER_STEP,)))
                same = len(starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(same, row)), pa.array(np.full(same, place)), pa.array(starts.astype(np.int32)), pa.array(one), pa.array(two)],
                    ["row", "place", "first", "one", "two"],
                )

    compared = store(
        map_batches(_keyed(docs).select("row", "place", "text").join(ends.drop("place"), "row").select("row", "place", "text", "spans"), windows, "row long, place long, first int, one long, two long"),
        "windows",
    )
    origins = compared.groupBy("one", "two").agg(F.min("place").alias("origin"), F.max("place").alias("latest")).where("latest > origin")
    found = compared.join(origins, ["one", "two"]).where("origin < place").select("row", "first", F.col("first").alias("last"))
    return factors.where("copied").select("row", "first", "last").unionByName(found).groupBy("row").agg(F.collect_set(span).alias("spans"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text): documents without the words of repeated windows.

    A word goes if any window of ``WINDOW`` words around it also starts in a document
    with a smaller id; all windows are judged on the input.  Kept words are joined
    by one space.  One row per input row; null and empty texts have no words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches):
            rows = []
            for text, spans in zip(texts, part.column(2).to_pylist()):
                words = text.split()
                edges = np.zeros(len(words) + 1, np.int64)
                for s in spans or ():
                    edges[s["first"]] += 1
                    edges[s["last"] + WINDOW] -= 1
                keep = np.cumsum(edges[:-1]) == 0
                rows.append((len(words), len(words) - int(keep.sum()), b" ".join(compress(words, keep.tolist()))))
            n, removed, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    marked = _keyed(docs).join(repeated_windows(docs), "row", "left").select("doc_id", "text", "spans")
    return map_batches(marked, cut, "doc_id long, n_words long, n_removed long, kept_text string")
