"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of times the mix takes it,
between 0 and ``cap``. Among all rates that give each source its target number
of words, entropy balancing takes those closest to even: the odds of a rate,
``r / (cap - r)``, are then an exponential in the document's size. The one
multiplier per source minimises a convex dual, solved for all sources at once
by Newton steps whose sums are Spark aggregations. Rates are then rounded to
whole copies, carrying each remainder on to the next document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.common import words
from barflow.sources.storage import cut_lineage

#: Documents rounded together; larger sources are split into groups of about this many.
GROUP_ROWS = 2048


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.size(words(text)).cast("long")


def targets(sizes: DataFrame, weights: list[float], total_share: float, cap: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order, NULL last, get the weights in turn and share
    ``total_share`` of all words. No target exceeds ``cap`` times its source;
    what a capped source leaves is shared by the others, by weight.

    A source is capped exactly when its size per weight is at most the common
    level, so running sums over that order give the level without a loop.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.select(
        "source", "source_size",
        F.get(turn, (F.row_number().over(order) - 1) % len(weights)).alias("w"),
        (F.col("source_size") * cap).alias("most"),
    )
    fill = Window.orderBy(F.col("most") / F.col("w"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = ranked.select(
        "*",
        ((F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
         / F.sum("w").over(after)).alias("level"),
    ).withColumn("open", F.col("level") * F.col("w") <= F.col("most"))
    return levels.select(
        "source", "source_size",
        F.least(
            "most",
            F.coalesce(F.max(F.when(F.col("open"), F.col("level"))).over(everything) * F.col("w"), F.col("most")),
        ).alias("target"),
    )


def _rate(tilt: Column, x: Column, cap: float) -> Column:
    return F.lit(cap) / (1 + F.exp(-tilt * x))


def balance(sizes: DataFrame, goals: DataFrame, cap: float, steps: int = 60, near: float = 1e-6) -> DataFrame:
    """``source, tilt``: the multiplier with which each source meets its target.

    ``sizes`` has the number of documents ``n`` per ``source, size``. Each step
    sums words taken and their derivative per source, takes a Newton step, and
    falls back to halving the bracket when that step would leave it.
    """
    scale = F.col("n_words") / F.col("n_docs")
    state = goals.join(
        sizes.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n")).alias("n_words"), F.sum("n").alias("n_docs")),
        "source_key",
    ).select("source_key", "target", scale.alias("unit"), F.lit(0.0).alias("tilt"), F.lit(-1000.0).alias("lo"), F.lit(1000.0).alias("hi"))
    state = cut_lineage(state.where("unit > 0"))
    for _ in range(steps):
        x = F.col("size") / F.col("unit")
        r = _rate(F.col("tilt"), x, cap)
        sums = sizes.join(state, "source_key").groupBy("source_key", "target", "unit", "tilt", "lo", "hi").agg(
            F.sum(r * F.col("size") * F.col("n")).alias("taken"),
            F.sum(r * (1 - r / cap) * x * F.col("size") * F.col("n")).alias("slope"),
        )
        gap = F.col("taken") - F.col("target")
        lo = F.when(gap < 0, F.col("tilt")).otherwise(F.col("lo"))
        hi = F.when(gap > 0, F.col("tilt")).otherwise(F.col("hi"))
        step = F.col("tilt") - gap / F.greatest("slope", F.lit(1e-300))
        done = F.abs(gap) <= near * F.greatest("target", F.lit(1.0))
        state = cut_lineage(
            sums.select(
                "source_key", "target", "unit",
                F.when(done, F.col("tilt")).when((step > lo) & (step < hi), step).otherwise((lo + hi) / 2).alias("tilt"),
                lo.alias("lo"), hi.alias("hi"), (done | (hi - lo < 1e-9)).alias("done"),
            )
        )
        if state.where("not done").isEmpty():
            break
        state = state.drop("done")
    return state.select("source_key", F.round("tilt", 9).alias("tilt"), "unit")


def _round_group(group: pa.Table, cap: int) -> pa.Table:
    """Whole copies, largest documents first; what rounding one document leaves
    over or short is carried on to the next, so the sum stays on target."""
    group = group.take(pc.sort_indices(group, [("size", "descending"), ("doc_id", "ascending")]))
    copies, carry = np.zeros(len(group), np.int64), 0.0
    for i, (size, rate) in enumerate(zip(group["size"].to_pylist(), group["rate"].to_pylist(), strict=True)):
        if size:
            carry += size * rate
            copies[i] = min(cap, max(0, int(np.floor(carry / size + 0.5))))
            carry -= copies[i] * size
    return group.drop(["source_key", "bucket"]).append_column("copies", pa.array(copies))


def mix(
    docs: DataFrame, weights: list[float], total_share: float = 1.5, cap: int = 2,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often a mix at the given source weights takes each document.

    Returns ``doc_id, size, source, source_size, target, rate, copies`` per row
    of ``docs``; sizes are words. NULL texts have size 0 and, like all texts
    without words, 0 copies. NULL is a source of its own, last in order. Rows
    with equal id, source and size get equal treatment up to rounding, which
    orders them by content only, so reruns agree. An empty table gives no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = cut_lineage(
        docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    ).withColumn("source_key", key)
    sizes = cut_lineage(rows.groupBy("source", "source_key", "size").agg(F.count(F.lit(1)).alias("n")))
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("n_rows"))
    goals = cut_lineage(
        targets(totals.select("source", "source_size"), weights, total_share, float(cap)).withColumn("source_key", key)
    )
    full = F.col("target") >= F.col("source_size") * (cap - 1e-9)
    tilts = balance(sizes.where("size > 0"), goals.where(~full).select("source_key", "target"), float(cap))
    plan = cut_lineage(
        goals.drop("source")
        .join(tilts, "source_key", "left")
        .join(totals.select(key.alias("source_key"), "n_rows"), "source_key")
    )
    rate = F.when(full, F.lit(float(cap))).otherwise(_rate(F.col("tilt"), F.col("size") / F.col("unit"), float(cap)))
    rated = rows.join(plan, "source_key").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce(rate, F.lit(0.0)).alias("rate"), "source_key",
        F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("n_rows") / GROUP_ROWS)).alias("bucket"),
    )
    return rated.groupBy("source_key", "bucket").applyInArrow(
        lambda group: _round_group(group, cap),
        "doc_id long, source string, size long, source_size long, target double, rate double, copies long",
    )
