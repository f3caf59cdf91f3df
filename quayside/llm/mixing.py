"""Mix sources to target word counts by entropy balancing.

Of all document rates between 0 and 2 copies that meet each source's target, the
method picks those closest to one copy each (in relative entropy).  They
have the form ``2 / (1 + exp(-tilt * size))``: one tilt for each source, found by Newton steps on the convex dual.
Rates are then rounded to whole copies, from the longest document to the
shortest, each taking over the error of those before it.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.texts import UNSURE, settled, store

MOST_COPIES = 2
WORDS = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 2_000
STEPS = 60


def sized(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): the words of each document; null texts have none."""
    return docs.select("doc_id", "source", _size().alias("size"))


def _size(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def share_out(sizes: dict, weights: dict, total: float) -> dict:
    """Split ``total`` by weight; no source takes more than ``MOST_COPIES`` times its size, the others share the excess."""
    targets: dict = {}
    open_ = [s for s in sizes]
    while open_:
        rest = total - sum(targets.values())
        weight = sum(weights[s] for s in open_)
        full = [s for s in open_ if rest * weights[s] / weight > MOST_COPIES * sizes[s]]
        for s in full or open_:
            targets[s] = float(MOST_COPIES * sizes[s]) if full else rest * weights[s] / weight
        open_ = [s for s in open_ if s not in targets]
    return targets


def solve_tilts(histogram: DataFrame, sizes: dict, targets: dict) -> dict:
    """For each source the tilt whose rates meet its target.

    Each Newton step on the dual is one distributed sum over (source, size, n).
    From 0 the steps approach the solution from one side, as the sum of rates bends one way on
    each side of 0, so none needs to be held back.
    """
    spark = histogram.sparkSession
    tilts = {s: math.inf if t >= MOST_COPIES * sizes[s] else -math.inf if t <= 0 else 0.0 for s, t in targets.items() if sizes[s]}
    moving = {s for s, t in tilts.items() if math.isfinite(t)}
    rate = MOST_COPIES / (1 + F.exp(-F.col("tilt") * F.col("size")))
    for _ in range(STEPS):
        if not moving:
            break
        now = spark.createDataFrame([(s, tilts[s]) for s in moving], "moving string, tilt double")
        sums = (
            histogram.join(F.broadcast(now), F.col("source").eqNullSafe(F.col("moving")))
            .groupBy("moving")
            .agg(
                F.sum(F.col("n") * F.col("size") * rate).alias("taken"),
                F.sum(F.col("n") * F.col("size") * F.col("size") * rate * (1 - rate / MOST_COPIES)).alias("slope"),
            )
            .collect()
        )
        for r in sums:
            error = r.taken - targets[r.moving]
            if abs(error) <= 1e-4 * targets[r.moving] or not r.slope:
                moving.discard(r.moving)
            else:
                tilts[r.moving] -= error / r.slope
    return tilts


def round_copies(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies of each document, longest first; what one is over or under its rate goes to the next."""
    group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    copies, carried = [], 0.0
    for size, rate in zip(group["size"].tolist(), group["rate"].tolist()):
        wanted = size * rate + carried
        taken = min(MOST_COPIES, max(0, math.floor(wanted / size + 0.5))) if size else 1
        carried = wanted - taken * size
        copies.append(taken)
    return group.assign(copies=copies)[["doc_id", "source", "size", "copies"]]


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5) -> DataFrame:
    """How often a mix takes each document: doc_id, source, size, source_size, target, copies.

    Sources, in order of code points with null last, get ``weights`` in turn and
    share ``total`` times all words; see :func:`share_out` for the limit.  One row per input row.
    Documents without words keep one copy.  The Spark driver holds a few numbers
    for each source.  Reruns give the same copies.
    """
    sizes = store(sized(docs), "mix-sizes")
    histogram = store(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), "mix-histogram")
    totals = {r.source: r for r in histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words"), F.sum("n").alias("docs")).collect()}
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    words = {s: totals[s].words for s in order}
    targets = share_out(words, {s: weights[i % len(weights)] for i, s in enumerate(order)}, total * sum(words.values()))
    tilts = solve_tilts(histogram, words, targets)
    plan = sizes.sparkSession.createDataFrame(
        [(s, words[s], targets[s], tilts.get(s, 0.0), -(-totals[s].docs // GROUP_ROWS)) for s in order],
        "plan_source string, source_size long, target double, tilt double, groups long",
    )
    rated = sizes.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan_source")))
    rate = F.when(F.col("size") == 0, 1.0).otherwise(MOST_COPIES / (1 + F.exp(-F.col("tilt") * F.col("size"))))
    group = F.pmod(F.xxhash64("doc_id", "size"), F.col("groups"))
    copies = (
        rated.select("doc_id", "source", "size", rate.alias("rate"), group.alias("part"))
        .groupBy("source", "part")
        .applyInPandas(round_copies, "doc_id long, source string, size long, copies int")
    )
    return copies.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def take_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: rows repeated or left out by their number of copies, columns unchanged.

    Rows with the same ``doc_id`` and word count all get the copies of the one with the fewest.
    """
    copies = mix_sources(docs, **options).groupBy(F.col("doc_id").alias("_id"), F.col("size").alias("_size")).agg(F.min("copies").alias("copies"))
    copies = store(copies, "copies")
    look_up = settled(copies.select(F.xxhash64("_id").alias("row"), F.col("copies").alias("value")))
    own = docs.select(F.struct("*").alias("row"), "doc_id", look_up(F.xxhash64("doc_id")).alias("value"))
    unsure = own.where(F.col("value") == UNSURE).select("row", "doc_id", _size("row.text").alias("size"))
    joined = unsure.join(copies.where("copies > 0"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("size") == F.col("_size")))
    taken = own.where(F.col("value").isin(1, 2)).select("row", F.col("value").alias("copies")).unionByName(joined.select("row", "copies"))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")
