"""Token counts per document from flat token files without an index.

A flat token file holds nothing but token ids, with one fixed id ending each
document. Files are read in blocks, in parallel and from any position; each
block finds its end-of-document ids in one vectorised comparison. Documents
that cross blocks are stitched by a prefix scan over the blocks: it tells each
block where the document that enters it began and how many ended before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.sources.storage import cut_lineage


def _open(path: str):
    """An input file for random reads; Spark writes local paths as ``file:/``."""
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def document_lengths(
    spark: SparkSession, path: str, end_id: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """``file, document, start, n_tokens`` for every document of the flat token
    files under ``path``: its number within the file from 0, the position of its
    first token, and its length without the end-of-document id.

    ``dtype`` is the numpy type of an id. Consecutive end ids enclose an empty
    document; tokens after the last end id are a document of their own; an empty
    file has none. The store must be one that pyarrow opens on the executors. A
    file whose size is not a whole number of ids is refused.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    size = F.when(F.col("length") % width == 0, F.col("length") / width).otherwise(
        F.raise_error(F.concat(F.lit("not a whole number of token ids: "), "path")).cast("double")
    )
    blocks = (
        files.where("length > 0")
        .select("path", size.cast("long").alias("size"))
        .select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_tokens).cast("long"))).alias("at"))
        .repartition("path", "at")
    )

    def find_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with _open(row["path"]) as source:
                    ids = np.frombuffer(source.read_at(block_tokens * width, row["at"] * width), dtype)
                ends = row["at"] + np.flatnonzero(ids == end_id)
                yield pa.RecordBatch.from_pylist([row | {"ends": ends.tolist()}], schema=schema)

    schema = pa.schema([("path", pa.string()), ("size", pa.int64()), ("at", pa.int64()), ("ends", pa.list_(pa.int64()))])
    found = cut_lineage(blocks.mapInArrow(find_ends, "path string, size long, at long, ends array<long>"))

    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    entering = found.select("path", "at", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "at",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("begun"),
    )
    # The last block also closes a document that no end id closes.
    last = F.col("at") + block_tokens >= F.col("size")
    open_end = last & (F.coalesce(F.array_max("ends") + 1, F.col("begun")) < F.col("size"))
    return (
        found.join(entering, ["path", "at"])
        .withColumn("ends", F.when(open_end, F.array_append("ends", F.col("size"))).otherwise(F.col("ends")))
        .select("path", "earlier", "begun", "ends", F.posexplode("ends").alias("i", "end"))
        .withColumn("start", F.when(F.col("i") == 0, F.col("begun")).otherwise(F.get("ends", F.col("i") - 1) + 1))
        .select(
            F.col("path").alias("file"), (F.col("earlier") + F.col("i")).alias("document"),
            "start", (F.col("end") - F.col("start")).alias("n_tokens"),
        )
    )
