"""Removal of byte passages that occur more than once in the corpus.

A passage is repeated when a window of ``WINDOW`` bytes also starts elsewhere.
Windows are ordered by a radix sort, most significant digit first, that never
looks past the window and gives up a group as soon as one member is left. The
first digit is the window's anchor, its smallest hash of ``GRAM`` bytes:
neighbouring windows share it, so a run of them is one row. The second digit is
the run's whole content. Only runs that share an anchor but not their content
are taken apart into single windows, whose equal groups are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.sources.storage import cut_lineage

WINDOW, GRAM = 200, 32
#: Texts hashed together; a longer text is hashed alone.
CHUNK = 1 << 19
#: The windows of an anchor's runs are dealt by their hash into this many parts,
#: and into as many again for each further ``PART_RUNS`` runs that it has.
PARTS, PART_RUNS = 16, 1 << 16
#: Parts of several anchors are compared together, about so many windows at once.
GROUP_WINDOWS = 1 << 16
#: The filter for anchors seen twice has this many bits at any corpus size. When
#: it fills up, more single anchors get through, which costs time, not results.
FILTER_BITS = 26
_U = np.uint64
#: The bits of a gram's order that hold its place.
PLACE = _U(2**31 - 1)
_MIX = _U(0x9E3779B97F4A7C15)


class Hashes:
    """Hashes of any part of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        table = np.random.default_rng(17).integers(0, 2**64, 256, dtype=_U)
        base, back = 0xD1342543DE82EF95, pow(0xD1342543DE82EF95, -1, 2**64)
        up, self.down = (np.full(len(data) + 1, b, _U) for b in (base, back))
        up[0] = self.down[0] = 1
        np.cumprod(up, out=up)
        np.cumprod(self.down, out=self.down)
        self.sums = np.zeros(len(data) + 1, _U)
        np.cumsum(table[data] * up[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        found ^= found >> _U(29)
        found *= _MIX
        return found ^ found >> _U(32)

    def all(self, size: int) -> np.ndarray:
        """The hash of every part of ``size`` bytes."""
        count = len(self.sums) - size
        return self.of(slice(0, count), slice(size, size + count))


def _window_starts(sizes: np.ndarray) -> np.ndarray:
    """Where windows start in texts laid end to end; none crosses two texts."""
    ends = np.cumsum(sizes)
    counts = np.maximum(sizes - WINDOW + 1, 0)
    return np.arange(counts.sum()) + np.repeat(ends - sizes - np.r_[0, np.cumsum(counts)[:-1]], counts)


def runs(data: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one anchor: ``start``, number of windows
    ``n``, ``anchor``, content hash ``run`` and the length of that content.
    Equal runs in a row, as in text that repeats one word, are one with ``times``."""
    at = _window_starts(sizes)
    if not len(at):
        return {k: np.zeros(0, np.int64) for k in ("start", "n", "anchor", "run", "size", "times")}
    hashes = Hashes(data)
    grams = hashes.all(GRAM)
    # Ordered by 33 bits of the hash, then by place: a text has fewer than 2^31 bytes, so places never wrap.
    ordered = grams & ~PLACE | np.arange(len(grams)).astype(_U)
    width, done, least = WINDOW - GRAM + 1, 1, ordered
    while 2 * done <= width:
        least, done = np.minimum(least[:-done], least[done:]), 2 * done
    if width > done:
        least = np.minimum(least[: done - width], least[width - done :])
    least = least[at]
    first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)])
    n = np.diff(np.r_[first, len(at)])
    start, anchor = at[first], grams[least[first] & PLACE].astype(np.int64)
    run = hashes.of(start, start + n + WINDOW - 1).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (run[1:] != run[:-1]) | (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + n[:-1])])
    times = np.diff(np.r_[new, len(run)])
    return {"start": start[new], "n": np.add.reduceat(n, new), "anchor": anchor[new], "run": run[new], "size": n[new] + WINDOW - 1, "times": times}


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Keys, joined bytes and byte lengths of a handful of texts at a time."""
    for batch in batches:
        keys, texts, total = [], [], 0
        for key, text in zip(batch["key"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
            keys.append(key)
            texts.append(text)
            total += len(text)
            if total >= CHUNK:
                yield keys, np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
                keys, texts, total = [], [], 0
        if total:
            yield keys, np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])


def _slot(anchor: np.ndarray) -> np.ndarray:
    return (anchor.astype(_U) * _MIX >> _U(64 - FILTER_BITS)).astype(np.int64)


def _repeated_anchors(texts: DataFrame) -> np.ndarray:
    """A bit per hash slot, set when an anchor in it occurs more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, sizes in _chunks(batches):
            found = runs(data, sizes)
            anchors, at = np.unique(found["anchor"], return_inverse=True)
            yield pa.RecordBatch.from_pydict({"anchor": anchors, "slot": _slot(anchors), "n": np.bincount(at, found["times"], len(anchors)).astype(np.int64)})

    slots = texts.mapInArrow(count, "anchor long, slot long, n long").groupBy("anchor", "slot").agg(F.sum("n").alias("n")).where("n > 1")
    words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(63).cast("int"))).alias("bits")
    ).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits


def _candidates(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """Runs whose anchor may occur twice, with their content once per chunk."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, data, sizes in _chunks(batches):
            found = runs(data, sizes)
            slot = _slot(found["anchor"])
            keep = np.flatnonzero(bits[slot >> 6] >> (slot & 63) & 1)
            found = {k: v[keep] for k, v in found.items()}
            begin = np.cumsum(sizes) - sizes
            doc = np.searchsorted(begin, found["start"], side="right") - 1
            raw, once = data.tobytes(), np.zeros(len(keep), bool)
            once[np.unique(found["run"], return_index=True)[1]] = True
            content = [raw[s : s + n] if o else None for s, n, o in zip(found["start"].tolist(), found["size"].tolist(), once.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(keys, np.int64)[doc]), pa.array(found["start"] - begin[doc]), *(pa.array(found[k]) for k in ("n", "anchor", "run", "times")), pa.array(content, pa.binary())],
                names=["key", "start", "n", "anchor", "run", "times", "content"],
            )

    return texts.mapInArrow(find, "key long, start long, n long, anchor long, run long, times long, content binary")


def _take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each run, dealt into its anchor's parts by their hash."""
    for batch in batches:
        for i in range(0, len(batch), 1000):
            part = batch.slice(i, 1000)
            texts = part["content"].to_pylist()
            sizes = np.array([len(t) for t in texts])
            at = _window_starts(sizes)
            hashes = Hashes(np.frombuffer(b"".join(texts), np.uint8)).all(WINDOW)[at]
            run = np.repeat(np.arange(len(texts)), sizes - WINDOW + 1)
            parts = part["parts"].to_numpy()
            most = int(parts.max())
            dealt = run * most + (hashes % parts.astype(_U)[run]).astype(np.int64)
            order = np.argsort(dealt, kind="stable")
            dealt, place = dealt[order], (at - (np.cumsum(sizes) - sizes)[run])[order]
            first = np.flatnonzero(np.r_[True, dealt[1:] != dealt[:-1]])
            ends, of = pa.array(np.r_[first, len(dealt)].astype(np.int32)), dealt[first] // most
            yield pa.RecordBatch.from_arrays(
                [pa.array(part["anchor"].to_numpy()[of]), pa.array((dealt[first] % most).astype(np.int32)), pa.array(part["run"].to_numpy()[of]),
                 pa.ListArray.from_arrays(ends, pa.array(place.astype(np.int32))), pa.ListArray.from_arrays(ends, pa.array(hashes[order].view(np.int64)))],
                names=["anchor", "part", "run", "places", "hashes"],
            )


def _compare(group: pa.Table) -> pa.Table:
    """The places of windows that a group has twice, by run."""
    places = group["places"].combine_chunks()
    _, at, count = np.unique(group["hashes"].combine_chunks().flatten().to_numpy(), return_inverse=True, return_counts=True)
    twice = count[at] > 1
    row = np.repeat(np.arange(len(group)), places.value_lengths().to_numpy())[twice]
    found = np.unique(row)
    ends = np.searchsorted(row, np.r_[found, len(group)]).astype(np.int32)
    return pa.table({"run": group["run"].to_numpy()[found], "places": pa.ListArray.from_arrays(pa.array(ends), pa.array(places.flatten().to_numpy()[twice]))})


def _as_spans(places: Column) -> Column:
    """Window starts as a flat list of first and last ones."""

    @F.arrow_udf("array<long>")
    def run(rows: pa.Array) -> pa.Array:
        spans = []
        for row in rows:
            at = np.sort(np.asarray(row.values, np.int64))
            cut = np.flatnonzero(np.diff(at) > 1)
            spans.append(np.stack([at[np.r_[0, cut + 1]], at[np.r_[cut, len(at) - 1]]], 1).ravel())
        return pa.array(spans, pa.list_(pa.int64()))

    return run(places)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``key, spans``: per text the starts of its repeated windows, as arrays of
    first and last ones."""
    found = cut_lineage(_candidates(texts, _repeated_anchors(texts)))
    copies = cut_lineage(found.groupBy("run").agg(F.sum("times").alias("copies")))
    mixed = found.groupBy("anchor").agg(F.min("run").alias("lo"), F.max("run").alias("hi"), F.count(F.lit(1)).alias("n")).where("lo <> hi")
    parts = PARTS * (1 + F.floor(F.col("n") / PART_RUNS))
    apart = cut_lineage(
        found.where("content is not null").join(cut_lineage(mixed.select("anchor", parts.cast("long").alias("parts"))), "anchor")
        .groupBy("anchor", "run").agg(F.first("content").alias("content"), F.first("parts").alias("parts"))
    )
    windows = apart.agg(F.sum(F.octet_length("content").cast("long") - (WINDOW - 1))).first()[0] or 0
    # Many small groups would each cost a call; a few hundred keep all tasks busy.
    groups = 64 + windows // (PARTS * GROUP_WINDOWS)
    twice = apart.mapInArrow(
        _take_apart, "anchor long, part int, run long, places array<int>, hashes array<long>"
    ).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"), "part").applyInArrow(lambda group: _compare(group), "run long, places array<int>")
    partly = cut_lineage(
        twice.groupBy("run").agg(F.flatten(F.collect_list("places")).alias("places")).select("run", _as_spans(F.col("places")).alias("spans"))
    )
    known = cut_lineage(copies.join(partly, "run", "left").where("copies > 1 or spans is not null"))
    inside = F.transform("spans", lambda x: x + F.col("start"))
    return (
        found.select("key", "start", "n", "run").join(known, "run")
        .select("key", F.when(F.col("copies") > 1, F.array(F.col("start"), F.col("start") + F.col("n") - 1)).otherwise(inside).alias("spans"))
        .groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )


def _cut(text: Column, spans: Column) -> Column:
    """What is left of a text's bytes without its repeated windows."""

    @F.arrow_udf("struct<n_removed: long, n_spans: long, kept: binary>")
    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, span in zip(texts.cast(pa.binary()).to_pylist(), spans, strict=True):
            if not span.is_valid:
                rows.append({"n_removed": 0, "n_spans": 0, "kept": text})
                continue
            pairs = np.asarray(span.values).reshape(-1, 2)
            depth = np.zeros(len(text) + 1, np.int64)
            np.add.at(depth, pairs[:, 0], 1)
            np.add.at(depth, pairs[:, 1] + WINDOW, -1)
            gone = np.cumsum(depth[:-1]) > 0
            rows.append({
                "n_removed": int(gone.sum()), "n_spans": int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])),
                "kept": np.frombuffer(text, np.uint8)[~gone].tobytes(),
            })
        return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return run(text, spans)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    Every byte inside a window that also starts elsewhere is removed, all
    occurrences alike; windows do not cross texts. ``n_spans`` counts the removed
    stretches and ``kept`` holds the remaining bytes, which may end inside a
    character. NULL texts are empty. Repeated rows repeat each other. Windows are
    compared by 64-bit hashes. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    spans = cut_lineage(repeated_spans(texts.select("key", "text")))
    cut = texts.join(spans, "key", "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), _cut(F.col("text"), F.col("spans")).alias("c"))
    return cut.select("doc_id", "n_bytes", "c.*")
