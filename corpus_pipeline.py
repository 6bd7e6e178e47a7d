"""From raw documents to token ids of a deduplicated, weighted corpus.

Each stage takes the documents that its predecessor kept and returns the
documents it keeps, with the same columns; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import bpe, fuzzy_lines, mixing, quality_model, simhash
from barflow.llm.common import table
from barflow.llm.jobs import MIX_WEIGHTS, vocabulary
from barflow.sources.storage import cut_lineage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = quality_model.train(docs, table(spark, sf_dir, "labels"))
    return quality_model.classify(docs, model).where("quality_predicted = 1").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that nearly repeat another line, and count characters anew."""
    kept = fuzzy_lines.drop_similar_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = simhash.near_duplicates(docs.select("doc_id", "text"))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    copies = mixing.mix(docs, MIX_WEIGHTS).where("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("__copies"))
    taken = docs.join(cut_lineage(copies), "doc_id")
    return taken.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__copies")))).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The packed token ids of each document."""
    ranks = bpe.read_ranks(spark, vocabulary())
    return docs.select("doc_id", "source", bpe.encode(F.col("text"), ranks).alias("ids")).withColumn(
        "n_tokens", (F.octet_length("ids") / 4).cast("long")
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-level bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written once and
    read again by the next stage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
