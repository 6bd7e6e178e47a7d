"""Near-duplicate documents by SimHash fingerprints.

Each fingerprint is placed by the bit counts of its thirty-two 2-bit segments.
The Manhattan distance of two placements never exceeds the number of differing
bits, so a range join on the grid of placements drops every fingerprint that
has no neighbour. Survivors are then verified exactly: two fingerprints differ
in at most two bits exactly when one is reached from both by flipping at most
one bit. Both steps give each distinct fingerprint a fixed number of rows, so
a large group of copies never becomes all of its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.components import components
from barflow.sources.storage import cut_lineage

SEGMENTS = 32
MAX_BITS = 2


def simhash(text: str | None, width: int = 3) -> int:
    """64-bit fingerprint: a bit is set when more than half of the word
    shingles' hashes have it. Repeated shingles count each time; a text shorter
    than a shingle is one shingle; a text without words has fingerprint 0."""
    line = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not line:
        return 0
    at = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(at + 1).tolist()]
    ends = [*at.tolist(), len(line)]
    pieces = zip(starts, ends[width - 1 :], strict=False) if len(starts) >= width else [(0, len(line))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], 42) for i, j in pieces], dtype=np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, width: int = 3) -> Column:
    """The SimHash of each text, as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(t.as_py(), width) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return run(text)


def _segment_counts(x: Column) -> Column:
    """The bit count of each 2-bit segment, in that segment's two bits."""
    low, high = (F.shiftrightunsigned(x, i).bitwiseAND(F.lit(0x5555555555555555)) for i in (0, 1))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _cells(counts: Column) -> Column:
    """The placement itself and every one a single step away. Placements within
    distance two of each other share at least one of these cells."""
    cells = [counts]
    for i in range(SEGMENTS):
        here = F.shiftrightunsigned(counts, 2 * i).bitwiseAND(F.lit(3))
        one, three = (F.shiftleft(F.lit(n).cast("long"), 2 * i) for n in (1, 3))
        cells += [F.when(here != 2, counts.bitwiseXOR(one)), F.when(here != 0, counts.bitwiseXOR(three))]
    return F.array_compact(F.array(*cells))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most two bits apart.

    ``prints`` has one row per distinct fingerprint: ``fp`` and the ``node``
    that stands for it. Fingerprints sharing a one-flip neighbour are all linked
    to the smallest node among them, which is within two bits of each.
    """
    placed = prints.select("fp", F.explode(_cells(_segment_counts(F.col("fp")))).alias("cell"))
    met = F.count(F.lit(1)).over(Window.partitionBy("cell"))
    near = placed.withColumn("n", met).where("n > 1").select("fp").distinct()
    flips = F.array(
        F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)]
    )
    spread = cut_lineage(near.join(prints, "fp")).select(
        "fp", "node", F.explode(flips).alias("flip")
    ).select("node", "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("mid"))
    hubs = spread.groupBy("mid").agg(
        F.min(F.struct("node", "fp")).alias("hub"), F.count(F.lit(1)).alias("n")
    ).where("n > 1")
    return (
        spread.join(hubs, "mid")
        .where("node <> hub.node")
        .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("hub.fp"))) <= MAX_BITS)
        .select(F.col("node").alias("a"), F.col("hub.node").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most two bits are linked;
    ``component_id`` is the smallest id reachable over links. NULL and empty
    texts have fingerprint 0 and are linked like any other. Rows with a NULL id
    take the component of their fingerprint, or NULL when no row with an id
    shares it. Repeated rows each give a row; other columns are not read.
    """
    rows = cut_lineage(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), width).alias("fp"))
    )
    prints = cut_lineage(rows.groupBy("fp").agg(F.min("doc_id").alias("node")))
    roots = components(fingerprint_links(prints.where("node is not null")))
    groups = cut_lineage(
        prints.join(roots, "node", "left").select(
            "fp", F.coalesce("root", "node").alias("component_id")
        )
    )
    return rows.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
