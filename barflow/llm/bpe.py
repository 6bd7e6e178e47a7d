"""Byte-level BPE encoding and decoding of documents.

Spark splits each text into pieces with the vocabulary's pattern. Merging is
then done once per distinct piece of an Arrow batch: all of them are folded
together, each round joining in every piece its pair of lowest rank, until no
pair of neighbours is in the vocabulary. Token ids are kept packed, as
little-endian unsigned 32-bit integers, the layout of flat token files.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.common import slices as _slices

#: How texts are cut before merging: English clitics, letters, digits and other
#: signs, each with a leading space if there is one, and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)
#: Pieces that a task encodes at once, which bounds its memory for any batch.
SLICE = 1 << 19
_NEVER = np.int32(2**31 - 1)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 piece and its rank per line.
    Its size is fixed by the tokenizer, not by the corpus."""
    lines = spark.read.text(path if "://" in path else f"file://{path}").collect()
    pairs = (line.value.split() for line in lines if line.value)
    return {base64.b64decode(piece): int(rank) for piece, rank in pairs}


class Merges:
    """The vocabulary as sorted pairs of neighbouring ids and what they join to."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        found = {}
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        self.pairs = np.array(sorted(found), np.int64)
        self.joined = np.array([found[p] for p in self.pairs.tolist()], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.joined[at], _NEVER)

    def fold(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many pieces, given as their joined bytes and byte lengths:
        the joined ids and the number of ids of each piece."""
        ids, piece = self.byte_ids[data], np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(ids), _NEVER, np.int32)
        same = np.flatnonzero(piece[1:] == piece[:-1])
        rank[same] = self.rank(ids[same], ids[same + 1])
        done = []
        while len(ids):
            first = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            count = np.diff(np.r_[first, len(ids)])
            least = np.repeat(np.minimum.reduceat(rank, first), count)
            open_ = least != _NEVER
            if not open_.all():  # pieces without a pair left are finished
                done.append((piece[~open_], ids[~open_]))
                ids, piece, rank, least = ids[open_], piece[open_], rank[open_], least[open_]
                if not len(ids):
                    break
            hit = np.flatnonzero(rank == least)
            run = np.flatnonzero(np.r_[True, (hit[1:] != hit[:-1] + 1) | (piece[hit[1:]] != piece[hit[:-1]])])
            place = np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))
            hit = hit[place % 2 == 0]  # of overlapping pairs, every other one from the left
            ids[hit] = rank[hit]
            keep = np.ones(len(ids), bool)
            keep[hit + 1] = False
            at = np.cumsum(keep)[hit] - 1
            ids, piece, rank = ids[keep], piece[keep], rank[keep]
            for i in (at, at[at > 0] - 1):  # only pairs next to a join have changed
                inner = i + 1 < len(ids)
                rank[i[~inner]] = _NEVER
                i = i[inner]
                rank[i] = np.where(piece[i] == piece[i + 1], self.rank(ids[i], ids[i + 1]), _NEVER)
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(lengths), np.int64)
        piece, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(piece, kind="stable")
        return ids[order], np.bincount(piece, minlength=len(lengths))


def _gather(values: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``wanted`` of ``values``, whose runs have ``counts`` entries
    each, one after the other; and where each begins."""
    starts, sizes = np.r_[0, np.cumsum(counts)], counts[wanted]
    ends = np.r_[0, np.cumsum(sizes)]
    at = np.arange(ends[-1]) + np.repeat(starts[wanted] - ends[:-1], sizes)
    return values[at], ends


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    ).cast(pa.binary())


def _bytes_of(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Joined bytes and byte lengths of a text or binary array without NULLs."""
    array = array.cast(pa.large_binary())
    ends = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]] if len(array) else np.zeros(0, np.uint8)
    return data, np.diff(ends)


def _pack(merges: Merges, pieces: pa.Array) -> pa.Array:
    """Packed ids of rows of pieces."""
    ends = np.asarray(pieces.offsets)
    words = pieces.flatten().dictionary_encode()
    ids, counts = merges.fold(*_bytes_of(words.dictionary))
    found, at = _gather(ids.astype("<u4"), counts, np.asarray(words.indices))
    return _binary(found.view(np.uint8), 4 * at[ends - ends[0]])


class Pieces:
    """The bytes of every id, joined, and their lengths."""

    def __init__(self, ranks: dict[bytes, int]):
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        self.data, self.sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces])

    def unpack(self, packed: pa.Array) -> pa.Array:
        joined, lengths = _bytes_of(packed)
        found, at = _gather(self.data, self.sizes, joined.view("<u4"))
        return _binary(found, at[np.r_[0, np.cumsum(lengths // 4)]])


def _split(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of each text, packed; a NULL or empty text has none."""
    merges = Merges(ranks)

    @F.arrow_udf("binary")
    def run(pieces: pa.Array) -> pa.Array:
        parts = [_pack(merges, pieces[a:b]) for a, b in _slices(np.asarray(pieces.offsets), SLICE)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return run(_split(text))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Bytes of each packed id sequence: the pieces of its ids, concatenated."""
    pieces = Pieces(ranks)

    @F.arrow_udf("binary")
    def run(packed: pa.Array) -> pa.Array:
        return pieces.unpack(packed)

    return run(ids)


def _encode_and_decode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Both in one pass. As two functions, one on the other's result, Spark would
    encode every text twice."""
    merges, back = Merges(ranks), Pieces(ranks)

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def run(pieces: pa.Array) -> pa.Array:
        ids = [_pack(merges, pieces[a:b]) for a, b in _slices(np.asarray(pieces.offsets), SLICE)] or [pa.array([], pa.binary())]
        return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays([back.unpack(i) for i in ids])], ["ids", "decoded"])

    return run(_split(text))


def tokenize(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for every row of ``docs``: the packed
    token ids of its text and the bytes they decode to. NULL texts count as
    empty; repeated rows each give a row; other columns are not read."""
    return (
        docs.select(F.col(id_col).alias("doc_id"), _encode_and_decode(F.col(text_col), ranks).alias("both")).select("doc_id", "both.*")
        .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")
    )
