"""ATR backtest as table operators.

A long trade opens at the close of every Buy bar except the last bar in
range, with target ``e * (1 + tm * atr / e)`` and stop ``e * (1 - sm * atr / e)``
(this operation order rounds differently from ``e + tm * atr`` and is kept).
A trade exits on the first strictly later bar whose high reaches the target
(a win, checked first) or whose low reaches the stop (a loss); untouched
trades stay open and are marked at the last close in range.

The first-touch search is exact and never pairs an entry with every later
bar. The first bar whose high reaches a level is always a record: a bar
higher than every bar between the entry and it. Bars are grouped into blocks
of ``block_size`` rows; for each block holding entries only the record
blocks after it are kept (a block whose maximum beats all earlier blocks
after it), and per block only its in-block record bars; neither depends on
the entry, so entries share them. A level then resolves with equi-joins on (series, entry) and (series,
block) plus a range predicate that matches exactly one record. Work per
series is about (blocks holding entries) x blocks + entries x block_size for
the structures, plus levels x (records per block chain + records per block). The stop side is the same search on the negated
low.

Every function takes ``keys``, the columns naming one series (by default
``["symbol"]``; a batch of report requests uses ``["request_id", "symbol"]``),
and target/stop multipliers as numbers or per-row columns.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.sources.storage import cut_lineage

DEFAULT_KEYS = ["symbol"]
DEFAULT_BLOCK = 64


def _mult(m: float | str | Column) -> Column:
    if isinstance(m, Column):
        return m
    if isinstance(m, str):
        return F.col(m)
    return F.lit(float(m))


def in_range(df: DataFrame, start=None, end=None, symbol: str | None = None) -> DataFrame:
    """Rows with trade_date in [start, end] (a NULL side is open) and, when
    given, one symbol. Apply after every indicator is computed."""
    out = df
    if symbol is not None:
        out = out.where(F.col("symbol") == F.lit(symbol))
    if start is not None:
        out = out.where(F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("trade_date") <= F.lit(end).cast("date"))
    return out


def number_bars(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add idx (1-based position in the series), n (its length), last_date and
    last_close (row n's values) in one window layer."""
    keys = keys or DEFAULT_KEYS
    w = Window.partitionBy(*keys).orderBy("trade_date")
    full = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.withColumns({
        "idx": F.row_number().over(w),
        "n": F.count(F.lit(1)).over(full),
        "last_date": F.last("trade_date").over(full),
        "last_close": F.last("close").over(full),
    })


def entry_levels(e: Column, atr: Column, tm: Column, sm: Column) -> tuple[Column, Column]:
    target = e * (F.lit(1.0) + F.try_divide(tm * atr, e))
    stop = e * (F.lit(1.0) - F.try_divide(sm * atr, e))
    return target, stop


def entries(numbered: DataFrame, tm: float | str | Column = 10.0,
            sm: float | str | Column = 5.0) -> DataFrame:
    """One row per Buy bar other than the last: entry price, target and stop.

    Keeps idx, last_date and last_close for the exit search and open marks.
    """
    e = F.col("close")
    target, stop = entry_levels(e, F.col("atr"), _mult(tm), _mult(sm))
    return numbered.where((F.col("signal") == "Buy") & (F.col("idx") < F.col("n"))).select(
        *[c for c in numbered.columns
          if c not in ("open", "high", "low", "close", "target", "stop_loss", "stop")],
        e.alias("entry_price"), target.alias("target"), stop.alias("stop"),
    )


def _at_least(v: Column, prev: Column, level: Column) -> Column:
    """``v`` is the first value of a running maximum to reach ``level``: the
    record whose predecessor is below it. Matches at most one record."""
    return (v >= level) & (prev.isNull() | (prev < level))


class SearchStructures(NamedTuple):
    within: DataFrame
    own: DataFrame
    later: DataFrame
    block_size: int


def _search_structures(bars: DataFrame, entry_rows: DataFrame, keys: list[str],
                       block_size: int) -> SearchStructures:
    """Record bars and record blocks for the two one-sided searches.

    ``up`` is the high and ``dn`` the negated low, so reaching a target is
    ``up >= target`` and reaching a stop is ``dn >= -stop``; a NULL never
    reaches anything. Returns

    * ``within``: per block, the bars that raise the block's running maximum
      of ``up`` or ``dn`` (independent of any entry);
    * ``own``: per entry, the bars after it in its own block that raise the
      running maximum counted from the entry;
    * ``later``: per block holding entries, the later blocks whose maximum
      raises the running maximum over the blocks after it.
    """
    unb = Window.unboundedPreceding
    block = F.floor((F.col("idx") - F.lit(1)) / F.lit(block_size)).cast("long")
    b = bars.select(*keys, "idx", "trade_date", F.col("high").alias("up"),
                    (-F.col("low")).alias("dn")).withColumn("block", block)

    wb = Window.partitionBy(*keys, "block").orderBy("idx").rowsBetween(unb, -1)
    within = b.withColumns({"prev_up": F.max("up").over(wb), "prev_dn": F.max("dn").over(wb)})
    within = within.where(
        (F.col("up") > F.coalesce(F.col("prev_up"), F.lit(float("-inf"))))
        | (F.col("dn") > F.coalesce(F.col("prev_dn"), F.lit(float("-inf")))))

    ent = entry_rows.select(*keys, "entry_idx").distinct().withColumn(
        "entry_block", F.floor((F.col("entry_idx") - F.lit(1)) / F.lit(block_size)).cast("long"))

    eo, bo = ent.alias("e"), b.alias("b")
    cond = [F.col(f"e.{k}") == F.col(f"b.{k}") for k in keys]
    cond += [F.col("b.block") == F.col("e.entry_block"), F.col("b.idx") > F.col("e.entry_idx")]
    own = eo.join(bo, cond, "inner").select(
        *[F.col(f"e.{k}").alias(k) for k in keys], "e.entry_idx", "b.idx", "b.trade_date",
        "b.up", "b.dn")
    wo = Window.partitionBy(*keys, "entry_idx").orderBy("idx").rowsBetween(unb, -1)
    own = own.withColumns({"prev_up": F.max("up").over(wo), "prev_dn": F.max("dn").over(wo)})
    own = own.where(
        (F.col("up") > F.coalesce(F.col("prev_up"), F.lit(float("-inf"))))
        | (F.col("dn") > F.coalesce(F.col("prev_dn"), F.lit(float("-inf")))))

    # Record blocks depend only on the block an entry sits in, so they are
    # built once per (series, block holding entries) and shared by its entries.
    stats = b.groupBy(*keys, "block").agg(F.max("up").alias("up"), F.max("dn").alias("dn"))
    so = stats.alias("s")
    starts = ent.select(*keys, "entry_block").distinct().alias("e")
    cond = [F.col(f"e.{k}") == F.col(f"s.{k}") for k in keys]
    cond.append(F.col("s.block") > F.col("e.entry_block"))
    later = starts.join(so, cond, "inner").select(
        *[F.col(f"e.{k}").alias(k) for k in keys], "e.entry_block", "s.block", "s.up", "s.dn")
    wl = Window.partitionBy(*keys, "entry_block").orderBy("block").rowsBetween(unb, -1)
    later = later.withColumns({"prev_up": F.max("up").over(wl), "prev_dn": F.max("dn").over(wl)})
    later = later.where(
        (F.col("up") > F.coalesce(F.col("prev_up"), F.lit(float("-inf"))))
        | (F.col("dn") > F.coalesce(F.col("prev_dn"), F.lit(float("-inf")))))
    return SearchStructures(within, own, later, block_size)


def _entry_block(block_size: int) -> Column:
    return F.floor((F.col("entry_idx") - F.lit(1)) / F.lit(block_size)).cast("long").alias(
        "entry_block")


def _first_reach(probes: DataFrame, structures, keys: list[str], ids: list[str], side: str,
                 level: Column) -> DataFrame:
    """First bar after each probe's entry whose ``side`` value reaches
    ``level``: its own-block record if any, else the record inside the first
    later record block that reaches the level."""
    within, own, later, block_size = structures
    p = probes.select(*ids, level.alias("level"), _entry_block(block_size)).where(
        F.col("level").isNotNull()).alias("p")

    o = own.alias("o")
    cond = [F.col(f"p.{k}") == F.col(f"o.{k}") for k in keys + ["entry_idx"]]
    cond.append(_at_least(F.col(f"o.{side}"), F.col(f"o.prev_{side}"), F.col("p.level")))
    own_hit = p.join(o, cond, "inner").select(
        *[F.col(f"p.{c}").alias(c) for c in ids], F.col("o.idx").alias("own_idx"),
        F.col("o.trade_date").alias("own_date"))

    lb = later.alias("l")
    cond = [F.col(f"p.{k}") == F.col(f"l.{k}") for k in keys + ["entry_block"]]
    cond.append(_at_least(F.col(f"l.{side}"), F.col(f"l.prev_{side}"), F.col("p.level")))
    blk = p.join(lb, cond, "inner").select(*[F.col(f"p.{c}").alias(c) for c in ids],
                                           "p.level", F.col("l.block").alias("block")).alias("q")
    w = within.alias("w")
    cond = [F.col(f"q.{k}") == F.col(f"w.{k}") for k in keys]
    cond.append(F.col("q.block") == F.col("w.block"))
    cond.append(_at_least(F.col(f"w.{side}"), F.col(f"w.prev_{side}"), F.col("q.level")))
    later_hit = blk.join(w, cond, "inner").select(
        *[F.col(f"q.{c}").alias(c) for c in ids], F.col("w.idx").alias("later_idx"),
        F.col("w.trade_date").alias("later_date"))
    hits = own_hit.join(later_hit, ids, "full_outer")
    return hits.select(
        *ids,
        F.coalesce(F.col("own_idx"), F.col("later_idx")).alias("exit_idx"),
        F.when(F.col("own_idx").isNotNull(), F.col("own_date"))
        .otherwise(F.col("later_date")).alias("exit_date"))


def first_touch(probes: DataFrame, bars: DataFrame, keys: list[str] | None = None,
                probe_cols: tuple[str, ...] = ("entry_idx",),
                block_size: int = DEFAULT_BLOCK, sides: tuple[str, ...] = ("target", "stop"),
                ) -> DataFrame:
    """Earliest bar strictly after each probe that touches its levels.

    ``probes`` holds ``keys``, ``probe_cols`` (which must include
    ``entry_idx``, the probe's own bar position), ``target`` and ``stop``; a
    NULL level never triggers. ``bars`` holds ``keys``, idx, trade_date, high
    and low. Returns ``keys``, ``probe_cols``, exit_idx, exit_date and win
    (true when the exit bar reaches the target, which wins over the stop);
    probes with no touch are absent.

    The target and stop searches run separately (the exit is the earlier of
    the two) over record bars and record blocks only (see
    ``_search_structures``), so no probe is ever paired with every later bar
    or block. Exact for every ``block_size``.
    """
    keys = keys or DEFAULT_KEYS
    ids = [*keys, *probe_cols]
    structures = _search_structures(bars, probes, keys, block_size)
    within, own, later, _ = structures
    if tuple(sides) != ("target", "stop"):
        side = "up" if "target" in sides else "dn"
        level = F.col("target") if side == "up" else -F.col("stop")
        one = _first_reach(probes, structures, keys, ids, side, level)
        return one.where(F.col("exit_idx").isNotNull()).withColumn("win", F.lit(side == "up"))

    p = probes.select(*ids, F.col("target").alias("lt"), (-F.col("stop")).alias("ls"),
                      _entry_block(block_size)).alias("p")

    def reach(alias: str, side: str, level: str) -> Column:
        return _at_least(F.col(f"{alias}.{side}"), F.col(f"{alias}.prev_{side}"), F.col(level))

    # Own block: one join serves both sides; each side matches at most one record.
    o = own.alias("o")
    cond = [F.col(f"p.{k}") == F.col(f"o.{k}") for k in keys + ["entry_idx"]]
    up_o, dn_o = reach("o", "up", "p.lt"), reach("o", "dn", "p.ls")
    cond.append(up_o | dn_o)
    own_hits = p.join(o, cond, "inner").groupBy(*[F.col(f"p.{c}").alias(c) for c in ids]).agg(
        F.min(F.when(up_o, F.col("o.idx"))).alias("own_t"),
        F.min_by(F.col("o.trade_date"), F.when(up_o, F.col("o.idx"))).alias("own_t_date"),
        F.min(F.when(dn_o, F.col("o.idx"))).alias("own_s"),
        F.min_by(F.col("o.trade_date"), F.when(dn_o, F.col("o.idx"))).alias("own_s_date"))

    # Later blocks: the first record block reaching each level, then the
    # record bar inside it; again one join per step for both sides.
    lb = later.alias("l")
    cond = [F.col(f"p.{k}") == F.col(f"l.{k}") for k in keys + ["entry_block"]]
    up_l, dn_l = reach("l", "up", "p.lt"), reach("l", "dn", "p.ls")
    cond.append(up_l | dn_l)
    blocks = p.join(lb, cond, "inner").select(
        *[F.col(f"p.{c}").alias(c) for c in ids], "p.lt", "p.ls",
        F.col("l.block").alias("block"), up_l.alias("for_t"), dn_l.alias("for_s")).alias("q")
    w = within.alias("w")
    up_w = F.col("q.for_t") & reach("w", "up", "q.lt")
    dn_w = F.col("q.for_s") & reach("w", "dn", "q.ls")
    cond = [F.col(f"q.{k}") == F.col(f"w.{k}") for k in keys]
    cond += [F.col("q.block") == F.col("w.block"), up_w | dn_w]
    later_hits = blocks.join(w, cond, "inner").groupBy(
        *[F.col(f"q.{c}").alias(c) for c in ids]).agg(
        F.min(F.when(up_w, F.col("w.idx"))).alias("later_t"),
        F.min_by(F.col("w.trade_date"), F.when(up_w, F.col("w.idx"))).alias("later_t_date"),
        F.min(F.when(dn_w, F.col("w.idx"))).alias("later_s"),
        F.min_by(F.col("w.trade_date"), F.when(dn_w, F.col("w.idx"))).alias("later_s_date"))

    both = own_hits.join(later_hits, ids, "full_outer")
    t_idx = F.coalesce(F.col("own_t"), F.col("later_t"))
    t_date = F.when(F.col("own_t").isNotNull(), F.col("own_t_date")).otherwise(F.col("later_t_date"))
    s_idx = F.coalesce(F.col("own_s"), F.col("later_s"))
    s_date = F.when(F.col("own_s").isNotNull(), F.col("own_s_date")).otherwise(F.col("later_s_date"))
    win = t_idx.isNotNull() & (s_idx.isNull() | (t_idx <= s_idx))
    return both.select(
        *ids,
        F.when(win, t_idx).otherwise(s_idx).alias("exit_idx"),
        F.when(win, t_date).otherwise(s_date).alias("exit_date"),
        win.alias("win")).where(F.col("exit_idx").isNotNull())


def first_touch_exits(numbered: DataFrame, entry_rows: DataFrame, keys: list[str] | None = None,
                      block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Exit bar and outcome (1 win, -1 loss) of every entry that is touched."""
    keys = keys or DEFAULT_KEYS
    probes = entry_rows.select(*keys, F.col("idx").alias("entry_idx"), "target", "stop")
    touched = first_touch(probes, numbered, keys, block_size=block_size)
    return touched.select(*keys, "entry_idx", "exit_idx", "exit_date",
                          F.when(F.col("win"), F.lit(1)).otherwise(F.lit(-1)).alias("outcome"))


def trades(numbered: DataFrame, entry_rows: DataFrame, keys: list[str] | None = None,
           block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Every entry with its exit date, outcome (1, -1 or 0 for open) and return."""
    keys = keys or DEFAULT_KEYS
    exits = first_touch_exits(numbered, entry_rows, keys, block_size)
    e = F.col("entry_price")
    joined = entry_rows.withColumnRenamed("idx", "entry_idx").join(
        exits, [*keys, "entry_idx"], "left")
    outcome = F.coalesce(F.col("outcome"), F.lit(0))
    ret = (F.when(outcome == 1, F.try_divide(F.col("target") - e, e))
           .when(outcome == -1, F.try_divide(F.col("stop") - e, e))
           .otherwise(F.try_divide(F.col("last_close") - e, e)))
    return joined.select(
        *keys, F.col("trade_date").alias("entry_date"), "entry_idx", "entry_price", "target",
        "stop", F.coalesce(F.col("exit_date"), F.col("last_date")).alias("exit_date"),
        outcome.cast("int").alias("outcome"), ret.alias("trade_return"))


def ledger(numbered: DataFrame, trade_rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per-bar exit ledger: each trade's result on its exit bar, the latest
    entry winning when trades share an exit bar; entry price on entry bars,
    zeros elsewhere."""
    keys = keys or DEFAULT_KEYS
    results = trade_rows.groupBy(*keys, F.col("exit_date").alias("trade_date")).agg(
        F.max_by("outcome", "entry_date").alias("r_outcome"),
        F.max_by("trade_return", "entry_date").alias("r_return"))
    is_entry = (F.col("signal") == "Buy") & (F.col("idx") < F.col("n"))
    return numbered.join(results, [*keys, "trade_date"], "left").select(
        *keys, "trade_date", "signal", "close",
        F.coalesce(F.col("r_outcome"), F.lit(0)).cast("int").alias("outcome"),
        F.when(F.col("r_outcome").isNull(), F.lit(0.0)).otherwise(F.col("r_return"))
        .alias("trade_return"),
        F.when(is_entry, F.col("close")).otherwise(F.lit(0.0)).alias("entry_price"),
    )


METRIC_COLUMNS = ["total_trades", "win_trades", "loss_trades", "open_trades", "win_rate",
                  "avg_win", "avg_loss", "profit_factor", "total_return", "avg_trade_return"]


def metric_aggs() -> list[Column]:
    o, r = F.col("outcome"), F.col("trade_return")
    return [
        F.coalesce(F.sum(F.abs(o)), F.lit(0)).cast("long").alias("total_trades"),
        F.count_if(o == 1).alias("win_trades"),
        F.count_if(o == -1).alias("loss_trades"),
        F.count_if(o == 0).alias("open_trades"),
        F.avg(F.when(o == 1, r)).alias("avg_win"),
        F.avg(F.when(o == -1, r)).alias("avg_loss"),
        F.coalesce(F.sum(r), F.lit(0.0)).alias("total_return"),
    ]


def finish_metrics(agg: DataFrame, keys: list[str]) -> DataFrame:
    """Ratios from the aggregated counts, following the report's rules: win
    rate 0 without trades, infinite profit factor without losses, NULL average
    return without trades."""
    total, wins, losses = F.col("total_trades"), F.col("win_trades"), F.col("loss_trades")
    denom = F.col("avg_loss") * losses
    pf = (F.when(losses > 0, F.abs(F.try_divide(F.col("avg_win") * wins, denom)))
          .otherwise(F.lit(float("inf"))))
    return agg.select(
        *keys, "total_trades", "win_trades", "loss_trades", "open_trades",
        F.coalesce(F.try_divide(wins.cast("double"), total) * F.lit(100.0), F.lit(0.0)).alias("win_rate"),
        "avg_win", "avg_loss", pf.alias("profit_factor"), "total_return",
        F.try_divide(F.col("total_return"), total).alias("avg_trade_return"),
    )


def metrics(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Backtest metrics per series over ledger rows or over per-trade rows."""
    keys = keys or DEFAULT_KEYS
    return finish_metrics(rows.groupBy(*keys).agg(*metric_aggs()), keys)


def backtest(rows: DataFrame, tm: float | str | Column = 10.0, sm: float | str | Column = 5.0,
             keys: list[str] | None = None, basis: str = "ledger",
             block_size: int = DEFAULT_BLOCK) -> dict[str, DataFrame]:
    """Entries, trades, ledger and metrics for analysis rows already restricted
    to the wanted range. The numbered rows feed four branches (block stats,
    entries, candidate bars and the ledger), so they are checkpointed once. ``basis`` chooses whether metrics read the ledger (as
    the report shows them) or the lossless per-trade table."""
    keys = keys or DEFAULT_KEYS
    numbered = cut_lineage(number_bars(rows, keys))
    ent = entries(numbered, tm, sm)
    tr = trades(numbered, ent, keys, block_size)
    led = ledger(numbered, tr, keys)
    return {
        "numbered": numbered, "entries": ent, "trades": tr, "ledger": led,
        "metrics": metrics(led if basis == "ledger" else tr, keys),
    }
