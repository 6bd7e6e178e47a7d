"""Pieces shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a maximal run of anything but a space and the control characters
#: from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text, in order; NULL has none."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACES)
    return F.filter(parts, lambda w: w != "")


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold number of a document, from the checksum of its id."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def block_count(docs: DataFrame, text_col: str, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` the texts fill, at least one
    per shuffle partition."""
    size = docs.select(F.sum(F.octet_length(text_col))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-size // block_bytes))


def slices(ends: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Runs of rows with about ``size`` entries each; a longer row is a run of its own."""
    cuts = np.unique(np.r_[np.searchsorted(ends, np.arange(ends[0], ends[-1], size)), len(ends) - 1])
    return list(zip(np.r_[0, cuts[cuts > 0]].tolist(), cuts[cuts > 0].tolist(), strict=False))
