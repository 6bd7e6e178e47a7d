"""Removal of lines that nearly repeat a line seen elsewhere.

A line is the set of its character shingles: the nine characters from every
position on, or the whole line if it is shorter. Candidates are found on the nine
bytes from every position on: the five smallest hashes of these are a line's MinHash
sketch, and lines that share any three of the five are candidates, which finds
almost every pair as similar as ``SIMILARITY``. Candidates are verified by the exact
Jaccard similarity of their shingles, linked, and of each connected component one
line stays.

Equal lines are one line from the start. Within a bucket every line is first
compared with two heads, which covers all pairs of up to three lines, and the links
found are joined to groups. Only lines still apart from the bucket's largest group
are then held against the rest of the bucket, each pair in one of its buckets only,
and only pairs pass whose shingle counts and marks allow the similarity, so a large
bucket of similar lines never becomes all of its pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.components import components
from barflow.sources.storage import cut_lineage

#: Characters of a shingle, and bytes of one that only the search uses.
SHINGLE = 9
SKETCH = 5
SIMILARITY = 0.8
#: Words of 64 bits that mark a line's shingles.
MARKS = 8
#: Bits that tell which documents may lose a line.
FILTER_BITS = 1 << 26


def _windows(data: Column, size: int, step: int, hashed: Callable[[Column], Column]) -> Column:
    """Hashes of the ``size`` bytes from every ``step``-th byte on, repeated ones
    too, or of all bytes if they are fewer."""
    starts = lambda b: F.sequence(F.lit(1), F.greatest(F.lit(1), F.octet_length(b) - size + 1), F.lit(step))
    # An array binds the bytes to a name, so that they are made once, not per window.
    return F.get(F.transform(F.array(data), lambda b: F.transform(starts(b), lambda i: hashed(F.substring(b, i, F.lit(size))))), F.lit(0))


def shingles(line: Column) -> Column:
    """Hashes of a line's character shingles, repeated ones too."""
    return _windows(F.encode(line, "UTF-32"), 4 * SHINGLE, 4, F.xxhash64)


def _sketched(lines: DataFrame) -> DataFrame:
    """``line`` and its smallest hashes s0, s1, ..., each once."""
    # The smallest hashes are mostly distinct, so that not all need be told apart.
    first = F.array_distinct(F.slice("every", 1, 4 * SKETCH))
    return (
        lines.select("line", F.sort_array(_windows(F.col("text").cast("binary"), SHINGLE, 1, F.hash)).alias("every"))
        .select("line", "every", first.alias("first"))
        .select("line", F.when(F.size("first") >= SKETCH, F.col("first")).otherwise(F.array_distinct("every")).alias("least"))
        .select("line", *[F.get("least", F.lit(i)).alias(f"s{i}") for i in range(SKETCH)])
    )


def _buckets(least: list[Column]) -> Column:
    """One key per three sketch values, or one of all values if they are fewer."""
    keys = [F.when(c[-1].isNotNull(), F.xxhash64(*c)) for c in combinations(least, 3)]
    return F.array_compact(F.array(F.when(least[2].isNull(), F.xxhash64(*least)), *keys))


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs a, b whose shingle sets reach the similarity."""
    both = pairs.join(texts.select(F.col("line").alias("a"), F.col("text").alias("x")), "a").join(
        texts.select(F.col("line").alias("b"), F.col("text").alias("y")), "b"
    )
    # In ASCII, a character is a byte.
    plain = (F.octet_length("x") == F.char_length("x")) & (F.octet_length("y") == F.char_length("y"))
    grams = lambda c: F.when(plain, _windows(F.col(c).cast("binary"), SHINGLE, 1, F.xxhash64)).otherwise(shingles(F.col(c))).alias(c)
    # A generator makes both lists of shingles once; the filter would repeat a plain column.
    sets = both.select(*pairs.columns, F.inline(F.array(F.struct(grams("x"), grams("y")))))
    near = F.size(F.array_intersect("x", "y")) >= similarity * F.size(F.array_union("x", "y"))
    return sets.where(near).drop("x", "y")


def _marks(grams: Column) -> list[Column]:
    """Bits that each tell whether an odd number of shingles falls on it.
    Two sets differ in at least as many shingles as their marks differ in bits."""
    bit = lambda found, h: found.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int")))
    part = lambda i: F.filter(grams, lambda h: F.shiftright(h, 6).bitwiseAND(F.lit(MARKS - 1)) == i)
    return [F.aggregate(part(i), F.lit(0).cast("long"), bit).alias(f"m{i}") for i in range(MARKS)]


def _ordered(a: Column, b: Column) -> Column:
    return F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))


def similar_groups(lines: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``line, root`` for the lines that are linked to others, where ``root``
    stands for all lines that links reach.

    ``lines`` has each distinct line's hash and the keys of its buckets, ``texts``
    hash and text of every line, repeated or not.
    """
    # Heads are as good as random for each key, so a line meets several.
    mixed, bucket = F.col("line").bitwiseXOR(F.col("key")), Window.partitionBy("key")
    met = cut_lineage(
        lines.select("line", F.explode("keys").alias("key"))
        .select("line", "key", F.count(F.lit(1)).over(bucket).alias("n"), F.min(mixed).over(bucket).alias("low"), F.max(mixed).over(bucket).alias("high"))
        .where("n > 1")
        .select("line", "key", "n", *[F.col(c).bitwiseXOR(F.col("key")).alias(c) for c in ("low", "high")])
    )
    to_heads = met.select(F.explode(F.array(*[_ordered(F.col("line"), F.col(c)) for c in ("low", "high")])).alias("p"))
    pairs = cut_lineage(to_heads.select("p.*").where("a <> b").distinct())
    candidates = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    texts = cut_lineage(
        texts.join(candidates.hint("shuffle_hash"), "line", "left_semi").groupBy("line").agg(F.first("text").alias("text"))
    )
    near = cut_lineage(components(_similar(pairs, texts, similarity)))

    # Whatever a bucket of more than three still holds apart from its largest
    # group is compared with all other groups of the bucket.
    placed = cut_lineage(
        met.where("n > 3").join(near.select(F.col("node").alias("line"), "root"), "line", "left").withColumn("root", F.coalesce("root", "line"))
    )
    sizes = placed.groupBy("key", "root").agg(F.count(F.lit(1)).alias("n"))
    mixed_keys = cut_lineage(
        sizes.groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1").select("key", "main")
    )
    # Heads have met every line of their bucket.
    held = cut_lineage(placed.join(mixed_keys, "key").where("line <> low and line <> high").select("key", "line", "root", (F.col("root") == F.col("main")).alias("in_main")))
    grams = cut_lineage(
        texts.join(held.groupBy("line").agg(F.collect_set("key").alias("keys")), "line").select("line", "text", "keys", F.array_distinct(shingles(F.col("text"))).alias("grams"))
        .select("line", "text", "keys", F.size("grams").alias("n"), *_marks(F.col("grams")))
    )
    marked = held.join(grams.drop("text"), "line")
    nodes = near.select(F.col("node").alias("line"), "root")
    # Most lines of a large group meet a similar one among a sixteenth of it, so
    # few are left to be held against everything.
    for share in (16, 1):
        marked = cut_lineage(marked)
        links = _similar(_across_groups(marked, share, similarity), grams, similarity)
        joined = cut_lineage(components(links, "a_root", "b_root").select(F.col("node").alias("root"), F.col("root").alias("whole")))
        marked = _regrouped(marked, joined)
        nodes = _regrouped(nodes.unionByName(joined.select(F.col("root").alias("line"), "root")), joined).distinct()
    return nodes


def _regrouped(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """``rows`` with each root replaced by the whole that it became part of."""
    return rows.join(joined, "root", "left").withColumn("root", F.coalesce("whole", "root")).drop("whole")


def _across_groups(marked: DataFrame, share: int, similarity: float) -> DataFrame:
    """Pairs of lines of a bucket that lie in two groups and may be similar, where
    one line is outside the main group and the other among one in ``share`` lines."""
    taken = lambda side: F.pmod(F.col(f"{side}.line"), F.lit(share)) == 0
    one, other = marked.where("not in_main").alias("x"), marked.alias("y").where(taken("y"))
    differ = sum((F.bit_count(F.col(f"x.m{i}").bitwiseXOR(F.col(f"y.m{i}"))) for i in range(MARKS)), F.lit(0))
    most = (1 - similarity) / (1 + similarity) * (F.col("x.n") + F.col("y.n"))
    possible = (
        (F.col("x.key") == F.col("y.key")) & (F.col("x.root") != F.col("y.root")) & (differ <= most + 1e-6)
        & (F.least("x.n", "y.n") >= similarity * F.greatest("x.n", "y.n"))
        # Once from either side, and in the first of the buckets that both are in.
        & (F.col("y.in_main") | ~taken("x") | (F.col("x.line") < F.col("y.line")))
        & (F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key"))
    )
    return one.join(other, possible).select(
        F.least("x.line", "y.line").alias("a"), F.greatest("x.line", "y.line").alias("b"),
        F.when(F.col("x.line") < F.col("y.line"), F.col("x.root")).otherwise(F.col("y.root")).alias("a_root"),
        F.when(F.col("x.line") < F.col("y.line"), F.col("y.root")).otherwise(F.col("x.root")).alias("b_root"),
    )


def _listed(key: Column, rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with ``__listed``: true where ``key`` is among ``keys``, and for a few
    others. A bit stands for each hash, so what every task gets is at most 8 MB."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS)) + 1
    bits = keys.select(place(F.col(keys.columns[0])).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("__bits")
    )
    bit = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring(F.col("__bits"), (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.call_function("shiftright", byte, bit.bitwiseAND(F.lit(7)).cast("int")).bitwiseAND(F.lit(1)) == 1
    return rows.join(F.broadcast(bits), F.bitmap_bucket_number(place(key)) == F.col("__bucket"), "left").withColumn(
        "__listed", F.coalesce(found, F.lit(False))
    ).drop("__bucket", "__bits")


def drop_similar_lines(
    docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without lines that repeat, or nearly repeat, another one, plus
    ``n_lines`` and ``n_removed``.

    Of each group of similar lines the first stays, by document id and place.
    Blank lines stay. A text may end up empty; NULL stays NULL. Rows with a NULL
    id are returned as they are and rows with equal ids and texts are treated
    alike. Lines are told apart by a 64-bit hash.
    """
    text, key = F.col(text_col), "__doc"
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias(key), F.posexplode(F.split(text, "\n")).alias("place", "text")
    ).where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(key, "place", "text", F.xxhash64("text").alias("line"))
    # Equal lines have equal sketches, so any of them will do.
    least = [f"s{i}" for i in range(SKETCH)]
    distinct = cut_lineage(
        _sketched(lines).groupBy("line").agg(*[F.first(c).alias(c) for c in least], F.count(F.lit(1)).alias("n"))
    )
    linked = similar_groups(distinct.select("line", _buckets([F.col(c) for c in least]).alias("keys")), lines.select("line", "text"), similarity)
    # Lines in a group are those linked to a root, the roots, and other lines that occur again.
    linked = linked.unionByName(linked.select(F.col("root").alias("line"), "root").distinct())
    again = distinct.where("n > 1").select("line", F.col("line").alias("root"))
    roots = cut_lineage(again.join(linked, "line", "left_anti").unionByName(linked))
    repeated = cut_lineage(lines.select(key, "place", "line").join(roots.hint("shuffle_hash"), "line").select(key, "place", "root"))
    first = repeated.groupBy("root").agg(F.min(F.struct(key, "place")).alias("first"))
    removed = (
        repeated.join(first, "root").where(F.struct(key, "place") != F.col("first"))
        .groupBy(key).agg(F.collect_set("place").alias("__gone"))
    )
    every = F.split(text, "\n")
    kept = F.filter(F.transform(every, lambda x, i: F.when(~F.array_contains("__gone", i), x)), lambda x: x.isNotNull())
    removed = cut_lineage(removed)
    changed = _listed(F.col(id_col), docs, removed.select(key))
    # Only texts that may lose a line are dealt out to meet their list.
    met = changed.where("__listed").join(removed, F.col(id_col) == F.col(key), "left").drop(key)
    return (
        met.unionByName(changed.where("not __listed").withColumn("__gone", F.lit(None).cast(removed.schema["__gone"].dataType)))
        .withColumn("n_lines", F.coalesce(F.size(every), F.lit(0)).cast("long"))
        .withColumn("n_removed", F.coalesce(F.size("__gone"), F.lit(0)).cast("long"))
        .withColumn(text_col, F.when(F.col("__gone").isNull(), text).otherwise(F.array_join(kept, "\n")))
        .drop("__listed", "__gone")
    )
