"""Table storage: the shared work folder, atomic publishing and size scans.

Published tables follow one small protocol so readers never see a partly
written table: each write goes to a fresh version folder
``<root>/v=<sequence>-<tag>`` and Spark's job commit writes ``_SUCCESS`` only
once every file is in place. Readers take the highest complete version. A
step whose input is unchanged finds its version already complete and skips the
work, which makes reruns after a stop resume instead of repeating.
Old versions are left in place for the caller's retention policy.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows that one task sorts or groups in memory with ease.
PARTITION_ROWS = 500_000

_VERSION = re.compile(r"^v=(\d{8})-([0-9a-zA-Z_.-]+)$")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write tables or streaming checkpoints put them here, never
    in a machine-local temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = opt.get() if opt.isDefined() else None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_versions(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """(sequence, tag, complete) for each version folder under ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory():
            done = fs.exists(status.getPath().suffix("/_SUCCESS"))
            out.append((int(m.group(1)), m.group(2), bool(done)))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    complete = [(seq, tag) for seq, tag, done in list_versions(spark, root) if done]
    return complete[-1] if complete else None


def version_path(root: str, seq: int, tag: str) -> str:
    return f"{root.rstrip('/')}/v={seq:08d}-{tag}"


def publish(df: DataFrame, root: str, tag: str) -> str:
    """Write ``df`` as a new complete version of the table at ``root``.

    If the current version already carries ``tag`` (the same input), nothing is
    written and its path is returned: a rerun is a no-op.
    """
    spark = df.sparkSession
    versions = list_versions(spark, root)
    cur = current_version(spark, root)
    if cur is not None and cur[1] == tag:
        return version_path(root, *cur)
    seq = (versions[-1][0] + 1) if versions else 1
    path = version_path(root, seq, tag)
    df.write.mode("overwrite").parquet(path)
    return path


def publish_unless_empty(df: DataFrame, root: str, tag: str) -> bool:
    """Write ``df`` once as a new version of the table at ``root``, and complete the
    version only if it has rows. Returns whether it did.

    Without its marker a version is never read, so the rows can be checked where
    they already lie.
    """
    spark = df.sparkSession
    if has_version(spark, root, tag):
        return True
    versions = list_versions(spark, root)
    path = version_path(root, versions[-1][0] + 1 if versions else 1, tag)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    if spark.read.schema(df.schema).parquet(path).isEmpty():
        return False
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    fs.create(marker).close()
    return True


def has_version(spark: SparkSession, root: str, tag: str) -> bool:
    """Whether the current version of the table at ``root`` carries ``tag``."""
    cur = current_version(spark, root)
    return cur is not None and cur[1] == tag


def read_published(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The current complete version of a published table."""
    cur = current_version(spark, root)
    if cur is None:
        raise FileNotFoundError(f"no complete version under {root}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(root, *cur))


def store_member(df: DataFrame, root: str, name: str, tag: str) -> DataFrame:
    """Write one table of the set at ``root`` and return a scan of it.

    Readers of the set do not see it before ``release_set``. A table that an
    earlier run with the same input has completed is read, not written again.
    """
    return df.sparkSession.read.schema(df.schema).parquet(publish(df, f"{root}/{name}", tag))


def release_set(manifest: DataFrame, root: str, tag: str) -> None:
    """Make the tables that ``manifest`` names (``table_name``, ``path``) the
    current ones at ``root``, all at once: the manifest is a published table of its
    own, complete or invisible, and is written after every table it names."""
    publish(manifest.coalesce(1), f"{root}/manifest", tag)


def read_member(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the current set at ``root``."""
    found = read_published(spark, f"{root}/manifest").where(F.col("table_name") == name).first()
    if found is None:
        raise KeyError(f"the set at {root} has no table {name}")
    return spark.read.parquet(found.path)


def fingerprint(*parts: str) -> str:
    """Short stable tag for a set of inputs."""
    h = hashlib.sha256("\x1f".join(parts).encode("utf-8")).hexdigest()
    return h[:16]


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Tag of a file or folder from its listing: names, sizes and modification
    times, so a changed input gives a new tag. The listing is a DataFrame,
    reduced on the executors; file contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    seen = files.select(F.xxhash64("path", "length", "modificationTime").alias("h"), "length").agg(
        F.count(F.lit(1)), F.sum("length"), F.bit_xor("h")).first()
    return fingerprint(*map(str, seen))


def dataset_size(spark: SparkSession, path: str) -> DataFrame:
    """Stored size of a table's Parquet data files, in MiB.

    The scan uses the binary-file source with only path metadata selected, so
    file contents are never read; checksum and marker files are left out.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("length")
    )
    return files.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("size_bytes"),
    ).select("files", "size_bytes", (F.col("size_bytes") / F.lit(2.0**20)).alias("size_mib"))


def spread(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` dealt by ``keys`` into partitions of about ``PARTITION_ROWS`` rows where
    the session's number of shuffle partitions would make larger ones.

    Grouping, windows and joins on these keys then sort in memory, whatever the size
    of the table. ``rows`` saves the count of a table whose size is known.
    """
    parts = -(-(df.count() if rows is None else rows) // PARTITION_ROWS)
    if parts <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(parts, *keys)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once as a Parquet table in the shared folder and
    return a scan of it.

    Used where several branches of one job read the same intermediate rows:
    they then scan the written table, with column pruning, instead of each
    recomputing the whole upstream plan (shuffles included), and a lost
    executor costs a re-read, not a recompute. The table lives under
    ``<shared>/barflow/stage/`` with a fresh name per call; that folder is
    scratch space for the cluster's retention policy.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/barflow/stage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
