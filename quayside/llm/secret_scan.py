"""Find credentials in texts: fixed patterns, and values that would be costly to guess.

Besides the patterns, every value that stands where a credential would
(``password: ...``, ``client_key=...``) is split into the cheapest sequence of
common words, dates, repeats, keyboard walks and brute-force runs.  If even that
sequence takes many guesses, the value is taken for a real secret.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.texts import map_batches, prepare, slices, word_counts

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
HEX = re.compile(rb"[0-9a-f]{32,}")
CONTEXT = re.compile(
    rb"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth(?:orization)?|(?:api|access|private|client)key|[_-]key)["']?\x20*[:=]\x20*["']?(?:(?:bearer|basic|token)\x20+)?([^\x00-\x20"'<>]{8,})""",
    re.I,
)
HINTS = (b"pass", b"pwd", b"secret", b"token", b"credential", b"auth", b"key")
_HEX_MARKS = bytes(0x78 if chr(b) in "0123456789abcdef" else 0x20 for b in range(256))
_CONTINUATION = bytes(range(0x80, 0xC0))

COMMON_WORDS = 20_000
LONGEST_WORD = 20
GUESSES = 10.0  # decimal exponent from which a value counts as a secret
DATE = re.compile(r"(?:19|20)\d\d[-/.]?[01]\d[-/.]?[0-3]\d|[0-3]\d[-/.]?[01]\d[-/.]?(?:19|20)\d\d|(?:19|20)\d\d")
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")


def _neighbours() -> dict[str, set[str]]:
    near: dict[str, set[str]] = {}
    for r, row in enumerate(KEY_ROWS):
        for c, key in enumerate(row):
            near[key] = {
                KEY_ROWS[y][x] for y in (r - 1, r, r + 1) for x in (c - 1, c, c + 1)
                if 0 <= y < len(KEY_ROWS) and 0 <= x < len(KEY_ROWS[y]) and (y, x) != (r, c)
            }
    return near


NEAR = _neighbours()


def _run_ends(value: str, joined: Callable[[str, str], bool]) -> list[int]:
    """For each position, where the run of characters ends that are each ``joined`` to the one before."""
    ends = [len(value)] * len(value)
    for i in range(len(value) - 2, -1, -1):
        ends[i] = ends[i + 1] if joined(value[i], value[i + 1]) else i + 1
    return ends


def _stops(start: int, least: int, end: int) -> Iterator[int]:
    """Where a segment of a run that ends at ``end`` may stop.

    Stops in the middle of a long run are left out: the next segment would lie in the
    run too, and one longer segment is cheaper than both.
    """
    yield from range(start + least, min(end, start + 2 * LONGEST_WORD) + 1)
    yield from range(max(start + 2 * LONGEST_WORD + 1, end - LONGEST_WORD), end + 1)


def guess_cost(value: str, ranks: dict[str, int], enough: float = math.inf) -> float:
    """Decimal exponent of the guesses that the cheapest segmentation of ``value`` needs; infinite from ``enough`` on.

    ``ranks`` gives common words their place in order of frequency.  Each position
    takes the least of: the best cost before a segment, plus the segment's own.
    The search ends as soon as no segmentation below ``enough`` is left, so a long
    random value is settled by its first characters.
    """
    size = len(value)
    low = value.lower()[:size]  # a few letters become two
    same = _run_ends(value, lambda a, b: a == b)
    walk = _run_ends(low, lambda a, b: b in NEAR.get(a, ()))
    best = [0.0] + [math.inf] * size
    reach = 0
    for start in range(size):
        if start > reach:
            break
        base = best[start]
        if base == math.inf:
            continue

        def offer(end: int, cost: float, base: float = base) -> None:
            nonlocal reach
            if base + cost < min(best[end], enough):
                best[end] = base + cost
                reach = max(reach, end)

        c = value[start]
        offer(start + 1, 1.0 if c.isdigit() else math.log10(26) if c.islower() else math.log10(52) if c.isalpha() else math.log10(95))
        for end in range(start + 3, min(size, start + LONGEST_WORD) + 1):
            rank = ranks.get(low[start:end])
            if rank:
                offer(end, math.log10(rank + 1) + (0.3 if value[start:end] != low[start:end] else 0))
        if date := DATE.match(value, start):
            offer(date.end(), math.log10(200 * 366) if len(date[0]) > 4 else math.log10(200))
        for end in _stops(start, 3, same[start]):
            offer(end, math.log10(95 * (end - start)))
        for end in _stops(start, 4, walk[start]):
            offer(end, math.log10(47 * 4 * (end - start)))
    return best[size]


def find_secrets(text: bytes, ranks: dict[str, int]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets in a UTF-8 text, in code points, by start, then kind as in ``KINDS``."""
    found = []
    if text.translate(_HEX_MARKS).find(b"x" * 32) >= 0:
        found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    if b"AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    low = text.lower()
    if any(hint in low for hint in HINTS):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        for m in CONTEXT.finditer(text):  # also where a pattern has found part of the value
            if guess_cost(m[1].decode("utf-8", "replace"), ranks, GUESSES) >= GUESSES:
                found.append((m.start(1), m.end(1), 3))
    out = []
    at = points = 0
    for place in sorted({p for start, end, _ in found for p in (start, end)}):
        points += len(text[at:place].translate(None, _CONTINUATION))
        at = place
        out.append((place, points))
    point = dict(out)
    return [(point[start], point[end], KINDS[kind]) for start, end, kind in sorted(found, key=lambda s: (s[0], s[2]))]


def common_words(docs: DataFrame, limit: int = COMMON_WORDS) -> dict[str, int]:
    """Rank of the ``limit`` most frequent lower-case words of 3 to 20 letters in all texts."""
    word = F.regexp_extract(F.col("word").cast("string"), r"^[^\p{L}]*(\p{L}{3,20})[^\p{L}]*$", 1)
    top = word_counts(docs).groupBy(word.alias("w")).agg(F.sum("n").alias("n")).where("w != ''").orderBy(F.desc("n"), "w").limit(limit)
    return {row.w: rank for rank, row in enumerate(top.collect(), 1)}


def scan_secrets(docs: DataFrame, ranks: dict[str, int] | None = None) -> DataFrame:
    """(doc_id, spans): the secrets of every document, one row per input row.

    ``spans`` is an array of (kind, start, end) in code points, end exclusive.
    Null and empty texts have none.
    """
    ranks = common_words(docs) if ranks is None else ranks

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for rows, texts in slices(batches):
            spans = [[{"kind": k, "start": s, "end": e} for s, e, k in find_secrets(text, ranks)] for text in texts]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return map_batches(docs.select("doc_id", "text"), scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def redact_secrets(docs: DataFrame, mark: str = "[secret]", ranks: dict[str, int] | None = None) -> DataFrame:
    """``docs`` with every secret of ``text`` replaced by ``mark`` and ``n_chars``, if there, counted anew; a null text stays null."""
    ranks = common_words(docs) if ranks is None else ranks

    prepare(docs.sparkSession)

    @F.pandas_udf("string")
    def redact(texts):
        return texts.map(lambda text: _redacted(text, ranks, mark), na_action="ignore")

    out = docs.withColumn("text", redact("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def _redacted(text: str, ranks: dict[str, int], mark: str) -> str:
    parts, at = [], 0
    for start, end, _ in find_secrets(text.encode(), ranks):
        if end > at:
            parts += [text[at:start], mark] if start >= at else []
            at = end
    return "".join([*parts, text[at:]])
