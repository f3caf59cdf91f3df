"""Shared steps of the corpus jobs: Arrow batches of texts, word hashes, stored tables.

A word is a run of characters other than space and U+0009..U+000D, which is
what ``bytes.split()`` returns for UTF-8 text.
"""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import shared_dir, ship_package

SLICE_BYTES = 2 << 20
HASHED_BYTES = 1 << 18
CACHED_WORDS = 300_000
PLACES = 1 << 26
BATCH_ROWS = 2_000
BATCH_BYTES = 2 << 20  # texts can be long: a batch is held several times, by Spark and by Python
UNSURE = 3


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor; a finished task gives its memory back."""
    prepare(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return rows.mapInArrow(run, schema)


def prepare(spark: SparkSession) -> None:
    """Make this package importable on executors, and hand texts to Python in small batches."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def release_memory() -> None:
    """Return freed memory to the system: Python workers live on for later tasks of any job."""
    gc.collect()  # objects that refer to each other are still there
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def store(rows: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to a new folder of the shared checkpoint folder and read them back."""
    spark = rows.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of every query made and run in here as soon as the query ends.

    Otherwise they stay until the driver collects its garbage.  Meant for queries that run once.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into runs of rows with about ``limit`` bytes of text (one row at least).

    Yields each run with its texts as UTF-8 bytes; a null text is empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4))
        first = 0
        total = 0
        for row, size in enumerate(sizes.tolist()):
            if total and total + size > limit:
                yield batch.slice(first, row - first), _values(texts, first, row)
                first, total = row, 0
            total += size
        yield batch.slice(first), _values(texts, first, len(texts))


def _values(texts: pa.Array, first: int, last: int) -> list[bytes]:
    return [text or b"" for text in texts.slice(first, last - first).to_pylist()]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of several texts, one after another, and the number of words of each text.

    """
    codes, starts, ends, numbers = word_spans(texts)
    return span_hashes(codes, starts, ends), numbers


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of several texts, where each word starts and ends in them, and the number of words of each text."""
    data = b"\n".join([*texts, b""])
    codes = np.frombuffer(data, np.uint8)
    space = _IS_SPACE[codes]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1 if len(space) else np.empty(0, np.int64)
    if len(space) and not space[0]:
        edges = np.r_[0, edges]
    edges = edges[: len(edges) // 2 * 2]
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return codes, starts, ends, np.diff(np.searchsorted(starts, offsets))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words between ``starts`` and ``ends``.

    All bytes are hashed together: with prefix sums of a polynomial, a word's
    hash is the difference of two of them, moved to the same power.
    """
    parts, at = [], 0
    while at < len(starts):  # about HASHED_BYTES at a time, whole words
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + HASHED_BYTES, side="right")))
        low, high = int(starts[at]), int(ends[to - 1])
        powers, inverses = _powers(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[codes[low:high]] * powers[: high - low], out=sums[1:])
        parts.append((sums[ends[at:to] - low] - sums[starts[at:to] - low]) * inverses[starts[at:to] - low])
        at = to
    return mixed(np.concatenate(parts)) if parts else np.empty(0, np.uint64)


_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def window_hashes(items: np.ndarray, width: int, step: int = _STEP) -> np.ndarray:
    """Polynomial hash (modulo 2**64) of every run of ``width`` items, by doubling the run length."""
    count = len(items) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    done, block, length, power = 0, items, 1, step
    while width:
        if width & 1:
            out = out * np.uint64(power) + block[done : done + count]
            done += length
        width >>= 1
        if width:
            block = block[: len(block) - length] * np.uint64(power) + block[length:]
            length *= 2
            power = power * power & _MASK
    return mixed(out)


_TABLES: list[np.ndarray] = []


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte polynomial's base and of its inverse, kept for later calls."""
    if not _TABLES or len(_TABLES[0]) < count:
        size = max(count, HASHED_BYTES + 4096)
        _TABLES[:] = [np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)]) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _TABLES[0], _TABLES[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BASE = 0xC2B2AE3D27D4EB4F
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def settled(values: DataFrame, size: int = PLACES) -> Callable[[Column], Column]:
    """A function that gives the value of most rows without a join.

    ``values`` has ``row`` (a 64-bit hash) and ``value`` (0, 1, 2 or null).  Rows share
    ``size`` places of two bits, by default 16 MB, which every task gets whatever the size of the data.  A place
    whose rows all have one value holds it; any other holds ``UNSURE``, and the
    caller has to join those rows.
    """
    value = F.coalesce("value", F.lit(UNSURE)).cast("long")
    places = values.groupBy(F.pmod("row", F.lit(size)).alias("place")).agg(F.min(value).alias("low"), F.max(value).alias("high"))
    held = places.select("place", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(UNSURE).cast("long").alias("held"))
    packed = held.groupBy(F.shiftright("place", 5).alias("at")).agg(F.bit_or(F.expr("shiftleft(held, cast(2 * (place % 32) as int))")).alias("bits"))
    found = packed.toArrow().to_pandas()
    table = np.zeros(size // 32, np.uint64)
    table[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    sent = values.sparkSession.sparkContext.broadcast(table)
    prepare(values.sparkSession)

    @F.pandas_udf("int")
    def look_up(rows):
        place = rows.to_numpy(np.int64) % size
        return pd.Series((sent.value[place // 32] >> (2 * (place % 32)).astype(np.uint64) & np.uint64(3)).astype(np.int32))

    return look_up.asNondeterministic()  # filters on the result must not look up again


def hash_sample(rows: DataFrame, limit: int, key: str) -> DataFrame:
    """About ``limit`` rows, chosen by a hash of ``key``: the same rows on every run; all if there are fewer."""
    count = rows.count()
    if count <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < int(1_000_000 * limit / count))


def word_counts(docs: DataFrame, lower: bool = True) -> DataFrame:
    """(word, n): how often each word occurs in all texts; A-Z lower-cased if ``lower``.

    Words are counted per task first, so frequent words add few rows to the shuffle.
    Tasks tell words apart by their hashes.  Null and empty texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for _, texts in slices(batches):
            codes, starts, ends, _ = word_spans([text.lower() for text in texts] if lower else texts)
            hashes = span_hashes(codes, starts, ends)
            first, numbers = _summed(hashes, np.ones(len(hashes), np.int64))
            parts.append((hashes[first], numbers, cut_words(codes, starts[first], ends[first])))
            size += len(first)
            if size > 4 * CACHED_WORDS:
                parts = [_merged(parts)]
                size = len(parts[0][0])
                if size > CACHED_WORDS:
                    yield _counted(parts[0])
                    parts, size = [], 0
        if parts:
            yield _counted(_merged(parts))

    return map_batches(docs.select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _summed(hashes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct hash, and the sum of its numbers."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
    return order[first], np.add.reduceat(numbers[order], first) if len(first) else numbers


def _merged(parts: list[tuple[np.ndarray, np.ndarray, pa.Array]]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    hashes, numbers = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
    first, numbers = _summed(hashes, numbers)
    return hashes[first], numbers, pa.concat_arrays([part[2] for part in parts]).take(pa.array(first))


def _counted(part: tuple[np.ndarray, np.ndarray, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([part[2], pa.array(part[1])], ["word", "n"])


def cut_words(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes between ``starts`` and ``ends``."""
    offsets = np.r_[0, np.cumsum(ends - starts)]
    taken = codes[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return binary_array(taken, offsets)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow values made of the items of ``data`` between one of ``offsets`` and the next."""
    edges = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))])


def binary_items(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All items of a column of ``binary_array``, one value after another, and the offsets of the values."""
    edges = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4) if len(column) else np.zeros(1, np.int32)
    size = np.dtype(kind).itemsize
    count = int(edges[-1] - edges[0]) // size
    items = np.frombuffer(column.buffers()[2], kind, count, int(edges[0])) if count else np.empty(0, kind)
    return items, (edges - edges[0]).astype(np.int64) // size
