"""Placement of documents in the shards of a cluster by a weighted hash tree.

A cluster is a tree of regions, racks and shards. A document descends it: at each
node every child draws a number from the hash of its name and the document's key,
divided by the child's weight, and the least draw wins. A child is so chosen in
proportion to its weight, and a draw depends on nothing but its own child. When a
weight changes, documents therefore move only into or out of the subtrees whose
weights have changed. No table of positions is kept.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.sources.storage import cut_lineage

#: Weights of the shards, by region and rack.
Cluster = list[list[list[float]]]


def cluster_of(shards: int, regions: int = 3, racks: int = 2, per_rack: int = 4) -> Cluster:
    """A cluster of equal shards: full regions first, then one region for each
    shard that was added later. A shard added so takes documents from all others,
    and none move between the others."""
    full = regions * racks * per_rack
    if shards < full:
        raise ValueError(f"at least {full} shards")
    return [[[1.0] * per_rack for _ in range(racks)] for _ in range(regions)] + [[[1.0]] for _ in range(shards - full)]


def _children(cluster: Cluster) -> list[dict[str, list[tuple[str, float]]]]:
    """For each level, the name and weight of the children of every node. Shards
    are numbered in order; a node of weight 0 takes no documents."""
    number, levels = count(), [{}, {}, {}]
    for r, region in enumerate(cluster):
        for k, rack in enumerate(region):
            levels[2][f"{r}/{k}"] = [(f"{r}/{k}/{next(number)}", w) for w in rack]
            levels[1].setdefault(f"{r}", []).append((f"{r}/{k}", sum(rack)))
        levels[0].setdefault("", []).append((f"{r}", sum(map(sum, region))))
    return [{node: kept for node, found in level.items() if (kept := [c for c in found if c[1] > 0])} for level in levels]


def shard_path(key: Column, cluster: Cluster) -> Column:
    """``region/rack/shard`` of each key; all NULL keys share one place."""
    key, node = F.coalesce(key.cast("string"), F.lit("")), F.lit("")

    def draw(child: Column) -> Column:
        # 53 bits of the hash as a number above 0 and below 1
        even = (F.shiftrightunsigned(F.xxhash64(child["name"], key), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(even) / child["weight"]).alias("draw"), child["name"].alias("name"))

    for level in _children(cluster):
        pairs = [(F.lit(name), F.array(*[F.struct(F.lit(c).alias("name"), F.lit(float(w)).alias("weight")) for c, w in found])) for name, found in level.items()]
        children = F.element_at(F.create_map(*[x for pair in pairs for x in pair]), node)
        node = F.array_min(F.transform(children, draw))["name"]
    return node


def shard_number(path: Column) -> Column:
    return F.substring_index(path, "/", -1).cast("int")


def number_slots(placed: DataFrame, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """``placed`` with each row's place in its shard, from 0 without gaps.

    Rows are numbered within their shard's part of an input partition, and each
    part starts where the one before it ends, so a large shard spreads over many
    tasks. A column named ``slot_col`` is replaced; NULL shards count as one.
    """
    row, part, first = "__row", "__part", "__first"
    rows = cut_lineage(placed.drop(slot_col).withColumn(row, F.monotonically_increasing_id()))
    rows = rows.withColumn(part, F.shiftright(row, 33))  # the upper bits of the id name the partition
    before = Window.partitionBy("__shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(F.col(shard_col).alias("__shard"), part).agg(F.count(F.lit(1)).alias("n")).select(
        "__shard", F.col(part).alias("__of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias(first)
    )
    within = F.row_number().over(Window.partitionBy(shard_col, part).orderBy(row)) - 1
    same = F.col(shard_col).eqNullSafe(F.col("__shard")) & (F.col(part) == F.col("__of"))
    return rows.withColumn(slot_col, within).join(starts, same).withColumn(slot_col, (F.col(slot_col) + F.col(first)).cast("long")).drop(
        row, part, first, "__shard", "__of"
    )


def write_shards(docs: DataFrame, path: str, cluster: Cluster, id_col: str = "doc_id", tasks_per_shard: int = 8) -> None:
    """Write whole documents to one folder per shard under ``path``, which must not
    exist; several tasks share each shard. A column ``shard`` is replaced."""
    placed = docs.withColumn("shard", shard_number(shard_path(F.col(id_col), cluster)))
    spread = F.pmod(F.monotonically_increasing_id(), F.lit(tasks_per_shard))
    shards = sum(len(rack) for region in cluster for rack in region)
    placed.withColumn("__task", spread).repartition(shards * tasks_per_shard, "shard", "__task").drop("__task").write.partitionBy("shard").parquet(path)
