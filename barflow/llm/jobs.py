"""Jobs that run the corpus operators over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import alignment, bpe, fuzzy_lines, lm, mixing, quality_model, repeats, rules, sharding, simhash, vectors
from barflow.llm.common import fold, table

#: Sources in code-point order weigh these in turn.
MIX_WEIGHTS = [3.0, 1.0, 2.0]


def vocabulary(folder: str | None = None) -> str:
    """The rank file of the byte-level vocabulary, by default in the folder that
    the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _held_out(folds: int) -> Column:
    return (fold(F.col("doc_id"), folds) == 0).alias("held_out")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable a recurrent language model finds every document, next to a
    unigram model of the same training documents."""
    return lm.score_documents(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being of good quality, from a model that
    has seen no label of the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    model = quality_model.train(docs, table(spark, data_dir, "labels"))
    return quality_model.classify(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out(5), F.col("quality_score").alias("score"), F.col("quality_predicted").alias("predicted")
    )


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to
    compare tokenised corpora without moving them."""
    ranks = bpe.read_ranks(spark, vocabulary(tokenizer_dir))
    return bpe.tokenize(table(spark, data_dir, "documents"), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from every document when passages of 200 bytes or more
    that occur twice in the corpus go, and a digest of what is left."""
    return repeats.remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that nearly repeat another line."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return fuzzy_lines.drop_similar_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of 0.98 or more."""
    return vectors.link_vectors(table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix at the target weights takes."""
    mixed = mixing.mix(table(spark, data_dir, "documents"), MIX_WEIGHTS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "rate", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measured counts of every document and whether the rules keep it."""
    return rules.apply_rules(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Each document's shard, place and checksum in a cluster of ``shards``, and the
    shard it would have with one more, to plan a growth before moving texts."""
    path = lambda n: sharding.shard_path(F.col("doc_id"), sharding.cluster_of(n))
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.shard_number(path(shards)).alias("shard"), sharding.shard_number(path(shards + 1)).alias("grown_shard"), path(shards).alias("path"),
    )
    return sharding.number_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "path")


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the ids of two tokenizers correspond in every document."""
    read = lambda name: alignment.read_file(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
    aligned = alignment.align_tokens(table(spark, data_dir, "documents"), read("byte_bpe_50k.json"), read("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    counted = alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
