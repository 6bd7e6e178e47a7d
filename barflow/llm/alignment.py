"""Alignment of the tokens that two tokenizers give the same text.

Both cut the text at byte offsets. Where both cut at the same offset, the tokens
before it say the same as each other, so these offsets part the tokens into the
smallest groups that translate one tokenizer's ids to the other's. The groups are
found by divide and conquer: in each interval the shared cut nearest the middle is
found by bisection, and both halves are searched alike, until no interval holds a
shared cut. The intervals of all texts of a chunk are searched together.

How many documents link two ids by overlapping bytes is counted over the whole
corpus. Each chunk of documents sends one list of its distinct pairs and gets their
totals back, so the traffic grows with the chunks' vocabularies rather than with
their tokens.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm import bpe
from barflow.sources.storage import cut_lineage

#: Characters of the texts that are aligned together; a longer text is a chunk of
#: its own.
CHUNK_SIZE = 1 << 20


def read_file(spark: SparkSession, path: str) -> bytes:
    """A tokenizer's file. Its size does not depend on the corpus."""
    return spark.read.format("binaryFile").load(path if "://" in path else f"file://{path}").first().content


def byte_pieces(vocabulary: dict[str, int]) -> list[bytes]:
    """Bytes of each id of a byte-level vocabulary. Printable Latin-1 characters
    stand for their own byte, the characters from U+0100 on for the others."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, number in vocabulary.items():
        pieces[number] = bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
    return pieces


def sentence_pieces(piece_model: bytes) -> list[bytes]:
    """Bytes of each id of a sentence-piece model: U+2581 is a space and ``<0x41>``
    a single byte."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=piece_model)
    names = [model.id_to_piece(i) for i in range(model.vocab_size())]
    if any("▁" in n.lstrip("▁") for n in names):
        raise ValueError("the model has pieces of several words")
    return [bytes([int(n[3:5], 16)]) if len(n) == 6 and n.startswith("<0x") else n.replace("▁", " ").encode() for n in names]


def runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as its size, in one array."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)


def encode_words(cut: pa.ListArray, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts that are cut into words, and how many each text has. Every
    distinct word is encoded once."""
    words = cut.flatten().dictionary_encode()
    ids, sizes = encode(words.dictionary.to_pylist())
    at = np.asarray(words.indices)
    ends = np.r_[0, np.cumsum(sizes[at])][np.asarray(cut.offsets) - cut.offsets[0].as_py()]
    return ids[runs((np.cumsum(sizes) - sizes)[at], sizes[at])].astype(np.int64), np.diff(ends)


def shared_groups(ends_a: np.ndarray, ends_b: np.ndarray, counts_a: np.ndarray, counts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each group ends, as numbers of tokens of both tokenizers.

    ``ends_a`` and ``ends_b`` are the tokens' end offsets over all texts joined;
    each text has ``counts`` of them and both tokenizers end it at one offset.
    """
    high_a, high_b = np.cumsum(counts_a), np.cumsum(counts_b)
    low_a, low_b = high_a - counts_a, high_b - counts_b
    keep = counts_a > 0
    low_a, high_a, low_b, high_b = (x[keep] for x in (low_a, high_a, low_b, high_b))
    done = []
    while len(low_a):
        middle = (low_a + high_a - 2) // 2
        cut = np.full(len(low_a), -1)
        other = np.zeros(len(low_a), np.int64)
        seeking = np.flatnonzero((high_a - low_a > 1) & (high_b - low_b > 1))
        away = 0
        while len(seeking):  # from the middle outwards, on both sides by turns
            for at in (middle[seeking] + away, middle[seeking] - away):
                inside = (at >= low_a[seeking]) & (at < high_a[seeking] - 1) & (cut[seeking] < 0)
                which, at = seeking[inside], at[inside]
                place = np.searchsorted(ends_b, ends_a[at])
                met = ends_b[place] == ends_a[at]
                cut[which[met]], other[which[met]] = at[met], place[met]
            away += 1
            left = cut[seeking] < 0
            seeking = seeking[left & ((middle[seeking] + away < high_a[seeking] - 1) | (middle[seeking] - away >= low_a[seeking]))]
        whole = cut < 0
        done.append((high_a[whole], high_b[whole]))
        low_a, cut_a, high_a = low_a[~whole], cut[~whole] + 1, high_a[~whole]
        low_b, cut_b, high_b = low_b[~whole], other[~whole] + 1, high_b[~whole]
        low_a, high_a, low_b, high_b = (  # both halves, in order
            np.stack(x, 1).ravel() for x in ((low_a, cut_a), (cut_a, high_a), (low_b, cut_b), (cut_b, high_b))
        )
    if not done:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.sort(np.concatenate(x)) for x in zip(*done, strict=True))


def links(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens whose bytes overlap: the number of the first tokenizer's
    token, and both ids in one number."""
    starts_a = np.r_[0, ends_a[:-1]]
    first = np.searchsorted(ends_b, starts_a, "right")
    sizes = np.searchsorted(ends_b, ends_a, "left") - first + 1
    token = np.repeat(np.arange(len(a)), sizes)
    return token, a[token].astype(np.int64) << 32 | b[runs(first, sizes)]


def written_groups(a: np.ndarray, b: np.ndarray, ends: tuple[np.ndarray, np.ndarray], counts_a: np.ndarray, counts_b: np.ndarray) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for each text: the ids of each group."""
    end_a, end_b = ends
    size_a, size_b = np.diff(np.r_[0, end_a]), np.diff(np.r_[0, end_b])
    group_a, group_b = np.repeat(np.arange(len(end_a)), size_a), np.repeat(np.arange(len(end_a)), size_b)
    place_a = np.arange(len(a)) + (end_b - size_b)[group_a]
    place_b = np.arange(len(b)) + end_a[group_b]
    ids, mark = np.zeros(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
    ids[place_a], ids[place_b] = a, b
    mark[place_a[end_a - 1]], mark[place_b[end_b - 1]] = 1, 2
    most = int(ids.max(initial=0)) + 1
    signs = [f"{i}{sign}" for sign in ",|;" for i in range(most)]
    written = list(map(signs.__getitem__, (ids + most * mark).tolist()))
    return ["".join(written[x:y])[:-1] for x, y in pairwise(np.r_[0, np.cumsum(counts_a + counts_b)].tolist())]


def _chunks(sizes: list[int]) -> Iterator[slice]:
    start, total = 0, 0
    for i, size in enumerate(sizes):
        total += size
        if total > CHUNK_SIZE and i > start:
            yield slice(start, i)
            start, total = i, size
    if sizes:
        yield slice(start, len(sizes))


def _align(pieces: list[list[bytes]], ranks: dict[bytes, int], piece_model: bytes):
    lengths, merges = [np.fromiter(map(len, side), np.int64) for side in pieces], bpe.Merges(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=piece_model)

        def merged(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            data = [w.encode() for w in words]
            return merges.fold(np.frombuffer(b"".join(data), np.uint8), np.fromiter(map(len, data), np.int64, len(data)))

        def modelled(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            # The model itself puts a space before each word, but not before an empty one.
            found = [x or [model.piece_to_id("▁")] for x in model.encode([w[1:] for w in words], num_threads=1)]
            return np.fromiter(chain.from_iterable(found), np.int64), np.fromiter(map(len, found), np.int64, len(found))

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in _chunks(batch.column("size").to_pylist()):
                here = batch.slice(part.start, part.stop - part.start)
                cuts = [here.column(c) for c in ("cut_a", "cut_b")]
                sides = [encode_words(cut, encode) for cut, encode in zip(cuts, (merged, modelled), strict=True)]
                want = [t.encode() for t in pc.binary_join(cuts[1], "").to_pylist()]
                right = np.ones(len(want), bool)
                for (ids, counts), side in zip(sides, pieces, strict=True):
                    spelt = iter(map(side.__getitem__, ids.tolist()))
                    right &= [b"".join(islice(spelt, n)) == t for n, t in zip(counts.tolist(), want, strict=True)]
                (a, counts_a), (b, counts_b) = ((ids[np.repeat(right, n)], n * right) for ids, n in sides)
                ends = [np.cumsum(size[ids]) for size, ids in zip(lengths, (a, b), strict=True)]
                groups = shared_groups(*ends, counts_a, counts_b)
                owner = np.repeat(np.arange(len(want)), counts_a)
                token, pairs = links(a, b, *ends)
                distinct, at = np.unique(pairs, return_inverse=True)
                once, times = np.unique(owner[token] * max(1, len(distinct)) + at, return_counts=True)
                doc, at = np.divmod(once, max(1, len(distinct)))
                places, times = at.astype(_width(len(distinct))), times.astype("<u4")
                stops = np.searchsorted(doc, np.arange(len(want) + 1)).tolist()
                per_doc = lambda x: np.bincount(x, minlength=len(want))
                first = lambda x: pa.array([x, *[None] * (len(want) - 1)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": here.column("doc_id"), "n_a": counts_a, "n_b": counts_b, "n_groups": per_doc(owner[groups[0] - 1]), "n_links": per_doc(owner[token]),
                    "groups": pa.array(written_groups(a, b, groups, counts_a, counts_b), pa.string()), "chunk": np.full(len(want), number),
                    "linked": pa.array([places[x:y].tobytes() for x, y in pairwise(stops)], pa.binary()),
                    "times": pa.array([times[x:y].tobytes() for x, y in pairwise(stops)], pa.binary()),
                    "pairs": first(distinct), "docs": first(np.bincount(at, minlength=len(distinct))),
                })
                number += 1

    return run


def _width(pairs: int) -> str:
    return "<u2" if pairs <= 1 << 16 else "<u4"


def align_tokens(docs: DataFrame, byte_level: bytes, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups`` for every row: how the ids of a
    byte-level tokenizer (a) and of a sentence-piece tokenizer (b) correspond.

    Texts are read as whole, with a space before them, and hold no special tokens.
    ``groups`` lists the ids of each group, as ``a1,a2|b1;a3|b2,b3``. Two tokens whose
    bytes overlap are a link. NULL and empty texts, and texts that either tokenizer
    does not spell out exactly, have no tokens. Repeated rows each give a row; other
    columns are not read. The further columns list the links for ``count_links``:
    ``linked`` and ``times`` hold the places of a document's distinct pairs in the list
    of its chunk, and how often it links them; the first document of a chunk carries
    that list, ``pairs``, and how many documents hold each, ``docs``.
    """
    described = json.loads(byte_level)
    pieces = [byte_pieces(described["model"]["vocab"]), sentence_pieces(piece_model)]
    special = {t["id"] for t in described["added_tokens"]}
    text = F.when(F.col(text_col) != "", F.concat(F.lit(" "), text_col)).otherwise("")
    # Merges never leave a match of the vocabulary's pattern, nor do pieces go on past a word into the next space.
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")).select(
        "doc_id", F.length("text").alias("size"), F.regexp_extract_all("text", F.lit(bpe.SPLIT_PATTERN), F.lit(0)).alias("cut_a"),
        F.regexp_extract_all("text", F.lit(" +[^ ]*"), F.lit(0)).alias("cut_b"),
    )
    run = _align(pieces, {p: i for i, p in enumerate(pieces[0]) if i not in special}, piece_model)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, chunk long, linked binary, times binary, pairs array<long>, docs array<long>"
    )


def _add_counts(docs: pa.Table, totals: pa.Table) -> pa.Table:
    order = np.argsort(totals["pair"].to_numpy())
    total, best = totals["total"].to_numpy()[order], totals["best"].to_numpy()[order]
    linked = docs["linked"].to_pylist()
    at = np.frombuffer(b"".join(linked), _width(len(order)))
    times = np.frombuffer(b"".join(docs["times"].to_pylist()), "<u4").astype(np.int64)
    ends = np.r_[0, np.cumsum([len(x) for x in linked])] // at.itemsize
    summed = lambda x: np.diff(np.r_[0, np.cumsum(x)][ends])
    return docs.drop_columns(["chunk", "linked", "times"]).append_column("n_best", [summed(times * best[at])]).append_column("count_sum", [summed(times * total[at])])


def count_links(aligned: DataFrame) -> DataFrame:
    """The rows of ``align_tokens`` with ``n_best`` and ``count_sum`` in place of their
    lists of links.

    A pair of ids counts once for each document of the table that links it.
    ``count_sum`` adds these counts over a document's links, and ``n_best`` is how many
    of its links have the highest count of their a, ties included. Leave out
    ``groups``, or hash it, before the call, and it is not moved.
    """
    rows = cut_lineage(aligned)
    seen = rows.where("pairs is not null").select(F.col("chunk").alias("of"), F.explode(F.arrays_zip("pairs", "docs")).alias("p")).select("of", F.col("p.pairs").alias("pair"), "p.docs")
    totals = seen.groupBy("pair").agg(F.sum("docs").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.shiftright("pair", 32)))  # at most one row per id of b
    totals = cut_lineage(totals.withColumn("best", F.col("total") == most))
    known = seen.select("of", "pair").join(totals, "pair")
    docs = rows.drop("pairs", "docs")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in ("chunk", "linked", "times")]
    return docs.groupBy("chunk").cogroup(known.groupBy("of")).applyInArrow(_add_counts, ", ".join([*kept, "n_best long", "count_sum long"]))
