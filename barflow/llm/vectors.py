"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors again and again by a random direction, at the
median of the node. A vector close to a split goes to both sides, so that close
neighbours rarely part, and several trees make up for each other's misses.
Vectors are compared exactly, but only within the leaves they share.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import components
from barflow.sources.storage import cut_lineage

#: Vectors that are compared in one task; larger leaves are compared in blocks.
BLOCK_ROWS = 1024


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of unit length, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # keeps very large and very small numbers in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Forest:
    """Random-projection trees, fitted to a bounded sample of the vectors.

    A node's split is the sample's median there. Nodes that hold few sample
    rows take the median of their level, and nodes that a direction does not
    spread pass all rows on to the next direction.
    """

    def __init__(self, sample: np.ndarray, depth: int, trees: int, cosine: float, seed: int = 11):
        dim = sample.shape[1]
        directions = np.random.default_rng(seed).normal(size=(dim, trees, depth))
        self.directions = directions / np.linalg.norm(directions, axis=0)
        #: Half the usual distance of two linked vectors along a random direction.
        self.margin = 0.5 * math.sqrt(2 * (1 - cosine) / dim)
        self.depth, self.splits = depth, []
        for tree in range(trees):
            node, levels = np.zeros(len(sample), np.int64), []
            for level in range(depth):
                along = sample @ self.directions[:, tree, level]
                cuts = np.full(1 << level, np.median(along))
                order = np.argsort(node, kind="stable")
                at = np.searchsorted(node[order], np.arange((1 << level) + 1))
                for i in np.flatnonzero(np.diff(at) >= 8):
                    inside = along[order[at[i] : at[i + 1]]]
                    cuts[i] = np.median(inside)
                    if np.mean(np.abs(inside - cuts[i]) < self.margin) > 0.3:
                        cuts[i] = np.inf
                levels.append(cuts)
                node = 2 * node + (along >= cuts[node])
            self.splits.append(levels)

    def leaves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and the leaves they fall in, one entry per pair."""
        found = []
        for tree, levels in enumerate(self.splits):
            row, node = np.arange(len(rows)), np.zeros(len(rows), np.int64)
            for level, cuts in enumerate(levels):
                past = (rows @ self.directions[:, tree, level])[row] - cuts[node]
                left, right = past < self.margin, past >= -self.margin
                row = np.r_[row[left], row[right]]
                node = np.r_[2 * node[left], 2 * node[right] + 1]
            found.append((row, node + (tree << 48)))
        row, leaf = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(row, kind="stable")
        return row[order], leaf[order]


def _leaves(vector: Column, forests: dict[int, Forest]) -> Column:
    """The leaves of each vector in the forest for its length; lengths without a
    forest have one leaf."""

    @F.arrow_udf("array<long>")
    def run(vectors: pa.Array) -> pa.Array:
        sizes = np.diff(np.asarray(vectors.offsets))
        rows = [np.flatnonzero(~np.isin(sizes, list(forests)))]
        leaves = [np.zeros(len(rows[0]), np.int64)]
        for size in set(sizes.tolist()) & forests.keys():
            here = np.flatnonzero(sizes == size)
            row, leaf = forests[size].leaves(_matrix(vectors.take(pa.array(here))))
            rows.append(here[row])
            leaves.append(leaf)
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        order = np.argsort(row, kind="stable")
        ends = np.searchsorted(row[order], np.arange(len(vectors) + 1))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(leaf[order]))

    return run(vector)


def _compare(cosine: float):
    def pairs(group: pa.Table) -> pa.Table:
        ids, block = group["node"].to_numpy(), group["block"].to_numpy()
        first, second = group["x"][0].as_py(), group["y"][0].as_py()
        unit = _matrix(group["vector"])
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        i, j = np.nonzero(unit[left] @ unit[right].T >= cosine)
        a, b = ids[left[i]], ids[right[j]]
        keep = a < b if first == second else a != b
        return pa.table({"a": np.minimum(a, b)[keep], "b": np.maximum(a, b)[keep]})

    return pairs


def link_vectors(
    vectors: DataFrame, cosine: float = 0.98, trees: int = 5, leaf_rows: int = 256, sample_rows: int = 10000,
    id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors link when their group is equal and not NULL and their cosine is at
    least ``cosine``. ``component_id`` is the smallest id reachable by links and
    ``kept`` marks the row that carries it. Vectors that are NULL, empty, all
    zero or hold NULL or non-finite numbers link with nothing. Vectors of different
    lengths do not link; each length has a forest of its own. Equal vectors are
    compared once and count each time. Ids must be unique; a row with a NULL id links with nothing.
    """
    rows = cut_lineage(
        vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(group_col).alias("label"))
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    distinct = cut_lineage(valid.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    forests = {}
    for dim, n in distinct.groupBy(F.size("vector")).count().where(F.col("count") > leaf_rows).collect():
        sample = distinct.where(F.size("vector") == dim).orderBy(F.xxhash64("node")).limit(sample_rows).select("vector").toArrow()
        forests[dim] = Forest(_matrix(sample["vector"]), math.ceil(math.log2(n / leaf_rows)), trees, cosine)

    # Leaves are told apart by label and length.
    kind = F.struct("label", F.size("vector").alias("dim")).alias("label")
    placed = cut_lineage(distinct.select("node", kind, F.explode(_leaves(F.col("vector"), forests)).alias("leaf")))
    sizes = placed.groupBy("label", "leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = (
        placed.join(cut_lineage(sizes.where("blocks > 1")), ["label", "leaf"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .select("node", "label", "leaf", block.alias("block"), partner.alias("other"))
        .select("node", "label", "leaf", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    )
    pairs = cut_lineage(
        spread.join(distinct.select("node", "vector"), "node")
        .groupBy("label", "leaf", "x", "y").applyInArrow(_compare(cosine), "a long, b long").distinct()
    )
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")
    partners = both.join(distinct.select(F.col("node").alias("b"), "copies"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("near"))
    classes = cut_lineage(
        distinct.join(partners, "node", "left").join(components(pairs), "node", "left").select(
            "label", "vector", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("component_id"),
        )
    )
    return _result(rows, classes)


def _result(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Bring what distinct vectors have found back to every row."""
    found = rows.join(classes, ["label", "vector"], "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
    )
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
