"""A quality classifier on learned subword embeddings.

A document is the average of the vectors of its words and of its character
4-grams, each looked up by hash; a softmax layer on that average gives the
probability of the good class. Vectors and weights are learned together by
stochastic gradient descent on labelled documents. A word equal to the word
before it also counts as a token of its own, as runs of one word carry a signal
that single words do not.

Scoring needs one number per hash bucket, the bucket's vector projected on the
difference of the two output weights, so every task works with a small table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.common import fold

BUCKETS = 1 << 16
#: Rows of the table: word buckets, n-gram buckets, one for a repeated word and
#: one for a text without words.
ROWS = 2 * BUCKETS + 2
_REPEAT, _EMPTY = 2 * BUCKETS, 2 * BUCKETS + 1
_ODD = np.uint64(0x9E3779B97F4A7C15)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Table rows and weights of a text's features. The words' weights add up
    to one, and so do the n-grams'."""
    line = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not line:
        return np.array([_EMPTY]), np.ones(1, np.float32)
    data = np.frombuffer(b" " + line + b" ", np.uint8)
    gaps = np.flatnonzero(data == 32)
    place = np.arange(len(data) - 1) - np.repeat(gaps[:-1], np.diff(gaps))
    mixed = (data[:-1].astype(np.uint64) + np.uint64(1)) * (_ODD ** (place % 64).astype(np.uint64) | np.uint64(1))
    words = np.add.reduceat(mixed * (place + 1).astype(np.uint64), gaps[:-1]) * _ODD >> np.uint64(48)
    again = np.count_nonzero(words[1:] == words[:-1])
    wide = data.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24 if len(wide) > 3 else wide[:1]
    grams = grams * np.uint32(2654435761) >> np.uint32(16)
    n = len(words) + again
    rows = np.concatenate([words.astype(np.int64), grams.astype(np.int64) + BUCKETS, [_REPEAT]])
    weights = np.concatenate([np.full(len(words), 1 / n), np.full(len(grams), 1 / len(grams)), [again / n]])
    return rows, weights.astype(np.float32)


class SubwordModel:
    """Vectors per table row and two output weights, trained by gradient descent."""

    def __init__(self, dim: int = 8, seed: int = 7):
        random = np.random.default_rng(seed)
        self.vectors = random.normal(0, 1 / dim, (ROWS, dim)).astype(np.float32)
        self.output = np.zeros((dim, 2), np.float32)
        self.bias = np.zeros(2, np.float32)

    def fit(self, texts: list[str | None], good: np.ndarray, epochs: int = 6, batch: int = 16, rate: float = 0.3, seed: int = 7) -> SubwordModel:
        docs = []
        for text in texts:
            rows, weights = features(text)
            kept, at = np.unique(rows, return_inverse=True)
            docs.append((kept.astype(np.int32), np.bincount(at, weights).astype(np.float32)))
        random, target = np.random.default_rng(seed), np.eye(2, dtype=np.float32)[good.astype(int)]
        seen = np.full(ROWS, 1e-8, np.float32)  # step sizes shrink per row, so rare rows learn as fast as common ones
        steps = epochs * max(1, len(docs) // batch)
        done = 0
        for _ in range(epochs):
            order = random.permutation(len(docs))
            for part in np.array_split(order, max(1, len(docs) // batch)):
                if not len(part):
                    continue
                rows = np.concatenate([docs[i][0] for i in part])
                weights = np.concatenate([docs[i][1] for i in part])[:, None]
                at = np.r_[0, np.cumsum([len(docs[i][0]) for i in part])]
                hidden = np.add.reduceat(self.vectors[rows] * weights, at[:-1])
                logits = hidden @ self.output + self.bias
                chance = np.exp(logits - logits.max(1, keepdims=True))
                error = (chance / chance.sum(1, keepdims=True) - target[part]) / len(part)
                back = np.repeat(error @ self.output.T, np.diff(at), axis=0) * weights
                speed = rate * (1 - done / steps)
                self.output -= speed * hidden.T @ error
                self.bias -= speed * error.sum(0)
                np.add.at(seen, rows, (back**2).mean(1))
                np.subtract.at(self.vectors, rows, speed * back / np.sqrt(seen[rows])[:, None] * 0.1)
                done += 1
        return self

    def table(self) -> tuple[np.ndarray, float]:
        """One number per table row and an offset: their weighted sum is the
        log-odds of the good class."""
        return self.vectors @ (self.output[:, 1] - self.output[:, 0]), float(self.bias[1] - self.bias[0])


def score(text: Column, model: SubwordModel) -> Column:
    """Probability from 0 to 1 that a text is good."""
    table, offset = model.table()

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        odds = np.empty(len(texts))
        for i, text in enumerate(texts):
            rows, weights = features(text.as_py())
            odds[i] = table[rows] @ weights + offset
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return run(text)


def train(
    docs: DataFrame, labels: DataFrame, max_docs: int = 4000, folds: int = 5,
    id_col: str = "doc_id", text_col: str = "text",
) -> SubwordModel:
    """A model fitted to at most ``max_docs`` labelled documents outside fold 0.

    The documents are those with the smallest hashes of their ids, so the bound
    holds at any size and reruns take the same ones. Labels other than 0 and 1
    are left out. Without labels every score is one half.
    """
    chosen = (
        labels.select("doc_id", "quality").where("quality in (0, 1) and doc_id is not null")
        .where(fold(F.col("doc_id"), folds) != 0)
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_docs)
    )
    rows = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "doc_id")  # at most max_docs rows
        .dropDuplicates(["doc_id"])
        .toArrow()
        .sort_by("doc_id")
    )
    return SubwordModel().fit(rows["text"].to_pylist(), rows["quality"].to_numpy())


def classify(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``quality_score`` and ``quality_predicted``, 1 from
    ``threshold`` on. NULL and empty texts get a score of their own; repeated
    rows each give a row."""
    scored = docs.withColumn("quality_score", score(F.col(text_col), model))
    return scored.withColumn("quality_predicted", (F.col("quality_score") >= threshold).cast("int"))
