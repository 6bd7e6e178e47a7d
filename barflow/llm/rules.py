"""Quality rules whose cutoffs carry a guarantee.

Each document is measured once. Fixed base rules drop texts that are too short
or mostly repetition. Further rules compare a measured share with a cutoff, and
labelled documents decide the cutoffs: one is used only when an exact binomial
bound shows that it rejects at most ``limit`` of the good documents of its
stratum. Cutoffs are tested from the most lenient on, so one error level holds
for the whole sequence; it is divided by the number of sequences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.common import words
from barflow.sources.storage import cut_lineage

SYMBOLS = "#*$%&|<>"
#: Shares that are compared with a cutoff, each a fraction from 0 to 1.
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeats": "n_repeat_words / n_words",
    "dup_lines": "n_dup_lines / n_lines",
}
#: Cutoffs are multiples of one over this.
GRID = 50


def _repeat_words(w: Column) -> Column:
    """Words that lie in a 3-word window found at least twice in the array.

    A window is its 64-bit hash. Hash and position are packed into one integer,
    so that one sort of plain integers brings equal windows together.
    """
    bits = F.ceil(F.log2(F.size(w) + 1)).cast("int")
    key = lambda x: F.call_function("shiftrightunsigned", x, bits)
    windows = F.slice(
        F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))),
        1, F.greatest(F.size(w) - 2, F.lit(0)),
    )
    packed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i)))
    twice = lambda s: F.filter(
        s, lambda x, k: (key(x) == key(F.get(s, k + 1))) | (key(x) == key(F.get(s, k - 1)))
    )
    places = lambda s: F.array_sort(
        F.transform(twice(s), lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1))
    )
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    covered = lambda p: F.aggregate(
        p, start,
        lambda a, i: F.struct((a.n + i + 3 - F.greatest(i, a.upto)).alias("n"), (i + 3).alias("upto")),
    ).n
    # One-element arrays bind a value to a name, so that it is computed once.
    bound = lambda value, use: F.get(F.transform(F.array(value), use), 0)
    return bound(
        windows,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            bound(packed(h), lambda s: covered(places(s)))
        ),
    )


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """The counts behind all rules, one row per row of ``docs``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    shorter = lambda drop: F.length(F.translate(text, drop, "")).cast("long")
    return (
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(stratum_col).cast("string").alias("stratum"), words(text).alias("w"),
            shorter(" \t\n\x0b\x0c\r").alias("word_chars"),
            (F.length(text) - shorter(SYMBOLS)).alias("n_symbols"), lines.alias("l"),
        )
        .select(
            "doc_id", "stratum", F.size("w").cast("long").alias("n_words"), "word_chars", "n_symbols",
            F.size("l").cast("long").alias("n_lines"),
            (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
            _repeat_words(F.col("w")).alias("n_repeat_words"),
        )
        .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    )


def _log_gamma(x: Column) -> Column:
    """Stirling's series, eight steps up, where it is exact to double precision."""
    y = x + 8
    series = (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - reduce(lambda a, b: a + b, [F.log(x + i) for i in range(8)])


def binomial_tail(k: Column, n: Column, p: float, terms: int = 2000) -> Column:
    """P(X <= k) of n trials at rate p, for k below n * p; elsewhere 1.

    Terms are summed downwards from k, each smaller than the one before; what a
    sum of ``terms`` terms leaves out is bounded by a geometric series, so the
    result is never too small.
    """
    top = F.exp(
        _log_gamma(n + 1.0) - _log_gamma(k + 1.0) - _log_gamma(n - k + 1.0)
        + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    )
    ratio = lambda j: j * (1 - p) / ((n - j + 1) * p)
    total = F.aggregate(
        F.sequence(F.lit(0), F.least(k, F.lit(terms)).cast("int")),
        F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
        lambda a, i: F.struct((a["sum"] + a["term"]).alias("sum"), (a["term"] * ratio(k - i)).alias("term")),
    )
    rest = total["term"] / (1 - ratio(k.cast("double")))
    return F.when(k < n * p, F.least(F.lit(1.0), top * (total["sum"] + rest))).otherwise(1.0)


def _shares() -> Column:
    """Each rule's name and its share in steps of the grid, rounded up, so that
    a share exceeds cutoff j exactly when its step does."""
    return F.explode(
        F.array(*[
            F.struct(F.lit(name).alias("rule"), F.coalesce(F.ceil(F.expr(f"try_divide({e.replace(' / ', ', ')})") * GRID), F.lit(0)).cast("int").alias("step"))
            for name, e in RULES.items()
        ])
    )


def certified_cutoffs(labelled: DataFrame, limit: float = 0.005, error: float = 0.05) -> DataFrame:
    """``stratum, rule, cutoff``: the chosen step of the grid per rule.

    ``labelled`` holds measured documents with ``good``. Of the cutoffs shown to
    reject at most ``limit`` of a stratum's good documents, the one catching most
    bad documents is taken, the more lenient of equals. A rule without such a
    cutoff has no row.
    """
    rows = labelled.where("not base_failed and good is not null").select("stratum", "good", _shares().alias("s")).select("stratum", "good", "s.*")
    totals = rows.groupBy("stratum", "rule").agg(F.sum(F.col("good").cast("long")).alias("n"))
    grid = totals.select("stratum", "rule", F.explode(F.sequence(F.lit(0), F.lit(GRID - 1))).alias("cutoff"))
    over = rows.where("step > 0").groupBy("stratum", "rule", "good", "step").count().select(
        "stratum", "rule", "good", "count", F.explode(F.sequence(F.lit(0), F.least("step", F.lit(GRID)) - 1)).alias("cutoff")
    )
    rejected = over.groupBy("stratum", "rule", "cutoff").agg(
        F.sum(F.when(F.col("good"), F.col("count"))).alias("lost"), F.sum(F.when(~F.col("good"), F.col("count"))).alias("caught")
    )
    tested = (
        grid.alias("g")
        .join(rejected.alias("r"), [F.col(f"g.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("stratum", "rule", "cutoff")], "left")
        .join(totals.alias("t"), [F.col(f"g.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("stratum", "rule")])
        .select("g.*", "t.n", F.coalesce("r.lost", F.lit(0)).alias("lost"), F.coalesce("r.caught", F.lit(0)).alias("caught"))
    )
    sequences = max(totals.count(), 1)
    return (
        tested.where(binomial_tail(F.col("lost"), F.col("n"), limit) <= error / sequences)
        .where("caught > 0")
        .groupBy("stratum", "rule")
        .agg(F.max(F.struct("caught", "cutoff")).cutoff.alias("cutoff"))
    )


def apply_rules(
    docs: DataFrame, labels: DataFrame, limit: float = 0.005, error: float = 0.05,
    id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
) -> DataFrame:
    """Measure, and judge, every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good documents. Returns
    ``doc_id, stratum``, the counts, ``base_failed`` and ``kept``. A rule applies in
    a stratum only with a cutoff certified on the stratum's own labels, as a cutoff
    that spares most documents together may reject all good ones of a small stratum;
    elsewhere only the base rules apply. NULL texts count as empty, a NULL stratum is a stratum, repeated rows each give a row, and other
    columns are not read.
    """
    measured = cut_lineage(measure(docs, id_col, text_col, stratum_col))
    marks = labels.select("doc_id", (F.col("quality") == 1).alias("good"))
    labelled = cut_lineage(measured.join(marks, "doc_id"))
    key = F.coalesce(F.concat(F.lit("="), "stratum"), F.lit(""))
    cutoffs = cut_lineage(certified_cutoffs(labelled.withColumn("stratum", key), limit, error))
    row = [F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"cut_{r}") for r in RULES]
    per_stratum = cutoffs.groupBy("stratum").agg(*row).withColumnRenamed("stratum", "key")
    judged = measured.withColumn("key", key).join(per_stratum, "key", "left")
    bad = F.col("base_failed")
    for r, share in RULES.items():
        step = F.coalesce(F.ceil(F.expr(f"try_divide({share.replace(' / ', ', ')})") * GRID), F.lit(0))
        bad = bad | F.coalesce(step > F.col(f"cut_{r}"), F.lit(False))
    return judged.select(*measured.columns, (~bad).alias("kept"))
