"""Document fingerprints: all shingle hashes below a fixed fraction of the hash range.

A shingle is a run of ``SHINGLE`` bytes of UTF-8 text.  The threshold is the same for every
document, so the fingerprint of a union is the union of fingerprints, and the
share of common hashes estimates how much of the smaller text the larger one
contains, however unequal their sizes.  A text with few hashes below the threshold keeps its least ``LEAST`` ones, so near copies
of a single line have hashes in common too; two fingerprints are compared up to where both are complete.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.texts import map_batches, slices, window_hashes

SHINGLE = 8
FRACTION = 1 / 64
LEAST = 24
BLOCK = 1 << 20


def sketch(text: bytes, fraction: float = FRACTION, width: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes kept for a text; a text shorter than a shingle is one shingle; an empty one has none."""
    if not text:
        return np.empty(0, np.uint64)
    width = min(width, len(text))
    limit = np.uint64(int(fraction * 2**64))
    kept = np.empty(0, np.uint64)
    for at in range(0, len(text) - width + 1, BLOCK):
        hashes = window_hashes(np.frombuffer(text, np.uint8, min(BLOCK + width - 1, len(text) - at), at).astype(np.uint64) + np.uint64(1), width)
        below = hashes[hashes < limit]
        if len(below) + len(kept) < LEAST:
            below = np.unique(hashes)[:LEAST]
        kept = np.unique(np.append(kept, below))
    return kept[: max(LEAST, int(np.searchsorted(kept, limit)))]


def complete_to(sketch: np.ndarray, fraction: float = FRACTION) -> np.uint64:
    """The hash up to which a fingerprint has all of its text."""
    return max(np.uint64(int(fraction * 2**64)), sketch[-1])


def merge(*sketches: np.ndarray) -> np.ndarray:
    """Fingerprint of several texts together."""
    sketches = [each for each in sketches if len(each)]
    if not sketches:
        return np.empty(0, np.uint64)
    together = np.unique(np.concatenate(sketches))
    return together[together <= min(map(complete_to, sketches))]


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of the smaller document's shingles found in the other; 1 for two empty texts."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    end = min(complete_to(one), complete_to(other))
    one, other = one[one <= end], other[other <= end]
    return len(np.intersect1d(one, other, assume_unique=True)) / max(min(len(one), len(other)), 1)


def to_text(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8").astype(np.uint64)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every document; null and empty texts have an empty fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([to_text(sketch(t)) for t in texts], pa.string())], ["doc_id", "fingerprint"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, fingerprint string")


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many first characters of ``following``."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def with_successor(docs: DataFrame) -> DataFrame:
    """Deal documents out by ranges of ``doc_id``; each range also gets the first document after it as a guest.

    Returns doc_id, text, guest, bucket, sorted inside each partition by guest,
    doc_id and text.  The last range gets the first document of all.  Only one
    id for each range reaches the Spark driver.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"))
    cuts = sorted(set(ids.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0] or []))

    def bucket(column) -> F.Column:
        bounds = F.array(*[F.lit(c).cast("long") for c in cuts])
        return F.size(F.filter(bounds, lambda b: b <= column)) if cuts else F.lit(0)

    firsts = {r.bucket: r.first for r in ids.groupBy(bucket(F.col("doc_id")).alias("bucket")).agg(F.min("doc_id").alias("first")).collect()}
    order = sorted(firsts)
    guests = {firsts[b]: order[i - 1] for i, b in enumerate(order)}  # order[-1] hosts the first document of all
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    host = F.create_map(*[F.lit(x).cast(t) for pair in guests.items() for x, t in zip(pair, ("long", "int"))])[key] if guests else F.lit(None).cast("int")
    places = F.filter(
        F.array(F.struct(bucket(key).cast("int").alias("bucket"), F.lit(False).alias("guest")), F.struct(host.alias("bucket"), F.lit(True).alias("guest"))),
        lambda p: p.bucket.isNotNull(),
    )
    placed = docs.select("doc_id", "text", F.explode(places).alias("p")).select("doc_id", "text", "p.guest", "p.bucket")
    return placed.repartitionById(max(order, default=0) + 1, F.col("bucket")).sortWithinPartitions("guest", "doc_id", "text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, the same with its last quarter replaced from the next document, and compare.

    The next document is the following one by ``doc_id`` (rows that repeat an id:
    by text), and the first one after the last.  Returns doc_id, n_chars, edited_text,
    fingerprint, edited_fingerprint, near_edited, near_next, one row per input row.  A null text is empty.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        before = None
        for rows, texts in slices(batches):
            for doc_id, guest, text in zip(rows.column(0).to_pylist(), rows.column(2).to_pylist(), texts):
                now = (doc_id, text.decode("utf-8", "replace"), sketch(text))
                if before is not None:
                    yield before, now
                before = None if guest else now  # guests come last; only the first of them follows a document
        if before is not None:
            yield before, before

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for (doc_id, text, own), (_, following, after) in pairs(batches):
            changed = edited(text, following)
            new = own if changed == text else sketch(changed.encode())
            out.append((doc_id, len(text), changed, to_text(own), to_text(new), containment(own, new), containment(own, after)))
            size += len(changed)
            if size > 4 << 20:
                yield _rows(out)
                out, size = [], 0
        yield _rows(out)

    return map_batches(
        with_successor(docs), run,
        "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def _rows(out: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    columns = list(zip(*out)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
