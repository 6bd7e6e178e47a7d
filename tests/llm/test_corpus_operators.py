"""Corpus operators against brute force, round trips and held-out accuracy, on
small rows that each test makes up."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from barflow.llm import bpe, fuzzy_lines, mixing, quality_model, repeats, rules, simhash, token_files, vectors
from barflow.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, fp int, size int, key string"


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Plain texts, copies, near copies, repeats, and odd ones."""
    plain = [prose(i, 80 + i) for i in range(20)]
    odd = [None, "", " \n\t ", "one", "Ünï cödé ☃ 世界 don't  stop", "a a a a " * 120, prose(3, 3000)]
    return [*plain, *plain[:3], plain[4] + " end", "start " + plain[5], *odd, None, ""]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", 1, 2, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def groups(ids, linked):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_match_a_search(spark):
    rnd = random.Random(1)
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(rnd.randint(200, 260), rnd.randint(200, 260)) for _ in range(40)]
    want = groups({x for p in links for x in p}, links)
    found = {r.node: r.root for r in components(spark.createDataFrame([*links, *links, (7, 7)], "a long, b long")).collect()}
    assert found == {n: r for n, r in want.items() if n != r} | {n: n for n in found if n == want[n]}


def test_simhash_groups_match_all_pairs(docs, texts, empty):
    found = by_id(simhash.near_duplicates(docs))
    prints = {i: simhash.simhash(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in found.items()} == groups(prints, links)
    assert all(found[i].fingerprint == f"{p:016x}" for i, p in prints.items())
    assert simhash.near_duplicates(empty).count() == 0


def test_tokens_match_the_tokenizer_and_decode_back(spark, docs, texts, empty):
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    own = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for i, row in by_id(bpe.tokenize(docs, ranks)).items():
        assert np.frombuffer(row.ids, "<u4").tolist() == own.encode_ordinary(texts[i] or "")
        assert bytes(row.decoded) == (texts[i] or "").encode() and row.n_tokens == len(row.ids) // 4
    assert bpe.tokenize(empty, ranks).count() == 0
    alone = docs.select("text", bpe.encode(F.col("text"), ranks).alias("ids")).withColumn("back", bpe.decode(F.col("ids"), ranks))
    assert alone.where("back = cast(coalesce(text, '') as binary)").count() == len(texts)
    plan = bpe.tokenize(docs, ranks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1  # no text is encoded a second time to decode it


def test_slices_of_a_batch_are_bounded_and_whole():
    sizes = np.array([0, 3, 0, 9, 40, 1, 1, 1, 0, 0])
    for offset in (0, 7):
        runs = bpe._slices(offset + np.r_[0, np.cumsum(sizes)], 10)
        assert [i for a, b in runs for i in range(a, b)] == list(range(len(sizes)))
        assert all(b - a == 1 or sizes[a : b - 1].sum() < 10 for a, b in runs)
    assert bpe._slices(np.array([0]), 10) == []


@pytest.mark.parametrize("part_runs", [1, repeats.PART_RUNS])
def test_repeated_windows_match_a_count_of_all(docs, texts, empty, monkeypatch, part_runs):
    monkeypatch.setattr(repeats, "PART_RUNS", part_runs)
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    found = by_id(repeats.remove_repeats(docs))
    for i, t in enumerate(data):
        gone = np.zeros(len(t), bool)
        for at in range(len(t) - 199):
            if seen[t[at : at + 200]] > 1:
                gone[at : at + 200] = True
        assert bytes(found[i].kept) == np.frombuffer(t, np.uint8)[~gone].tobytes()
        assert (found[i].n_bytes, found[i].n_removed) == (len(t), gone.sum())
        assert found[i].n_spans == np.count_nonzero(np.diff(np.r_[0, gone.astype(int)]) == 1)
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_passages_are_found_anywhere_in_a_very_long_text(spark):
    rnd = np.random.default_rng(8)
    text = bytearray(rnd.integers(97, 123, (1 << 20) + 5000, np.uint8).tobytes())
    for at in (3000, 1 << 19, (1 << 20) - 120):  # a row of dashes repeats itself
        text[at : at + 250] = b"-" * 250
    found = repeats.remove_repeats(spark.createDataFrame([(1, text.decode())], "doc_id long, text string")).first()
    assert (found.n_removed, found.n_spans) == (750, 3)
    text = text[:-4000].replace(b"-", b"")
    text[(1 << 20) - 125 : (1 << 20) + 125] = b"-" * 250
    found = repeats.remove_repeats(spark.createDataFrame([(1, text.decode())], "doc_id long, text string")).first()
    assert (found.n_removed, found.n_spans) == (250, 1)


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_token_files_are_cut_at_end_ids(spark, tmp_path, block):
    files = {"a": [5, 6, 9, 9, 7, 9], "b": [9], "c": [1, 2, 3], "d": [], "e": [4] * 9 + [9, 4]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / name)
    found = {}
    for r in token_files.document_lengths(spark, str(tmp_path), 9, block_tokens=block).orderBy("file", "document").collect():
        found.setdefault(r.file[-1], []).append((r.document, r.start, r.n_tokens))
    assert found == {"a": [(0, 0, 2), (1, 3, 0), (2, 4, 1)], "b": [(0, 0, 0)], "c": [(0, 0, 3)], "e": [(0, 0, 9), (1, 10, 1)]}


def test_one_of_each_group_of_similar_lines_stays(spark, empty):
    line = prose(1, 40)
    near = line.replace(line.split()[20], "other", 1)
    rows = [(1, f"{line}\nown line here\n\n{line}"), (2, f"{near}\n{prose(2, 40)}"), (3, None), (4, ""), (None, line)]
    found = by_id(fuzzy_lines.drop_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1].text == f"{line}\nown line here\n" and found[1].n_removed == 1
    assert found[2].text == prose(2, 40)
    assert (found[3].text, found[4].text, found[None].text) == (None, "", line)
    assert fuzzy_lines.drop_similar_lines(empty).count() == 0


def similar_lines(lines):
    """The first line of each line's group, from all pairs."""
    sets = [{x[i : i + 9] for i in range(max(1, len(x) - 8))} for x in lines]
    return groups(range(len(lines)), [(a, b) for a in range(len(lines)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])])


def test_lines_without_spaces_are_compared_to_their_end(spark):
    """Made-up addresses, ids and sentences that start alike."""
    rnd = random.Random(6)
    han = lambda n: "".join(chr(rnd.randint(0x4E00, 0x9000)) for _ in range(n))
    start, long = han(9), han(90)
    lines = ["https://example.org/" + "".join(rnd.choices("abcdefgh/", k=30)) for _ in range(20)]
    lines += [start + han(n) for n in (1, 2, 12, 30, 60)] + ["𠀀𠀁" * 5 + han(20), "𠀀𠀁" * 5 + han(20)]
    lines += [long, long + "。", han(1) + long, long[:45] + long[46:], "abcdefgh ijklmnopq", "abcdefgh ijklmnopr", "short", "shore"]
    want = similar_lines(lines)
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = by_id(fuzzy_lines.drop_similar_lines(rows))
    assert {i for i, r in found.items() if not r.n_removed} == {i for i in want if want[i] == i}
    assert sum(r.n_removed for r in found.values()) == 4


def test_lines_of_a_large_group_are_linked_as_all_pairs_are(spark):
    base, rnd = prose(5, 60).split(), random.Random(4)
    edited = lambda k: " ".join("new" + str(rnd.random())[2:8] if i in at else w for at in [rnd.sample(range(60), k)] for i, w in enumerate(base))
    lines = sorted({edited(i % 5) for i in range(240)})
    want = similar_lines(lines)
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = {i for i, r in by_id(fuzzy_lines.drop_similar_lines(rows)).items() if not r.n_removed}
    first = {i for i in want if want[i] == i}
    assert first <= kept and len(kept - first) <= 0.05 * len(first) and len(first) < len(lines) / 2


def test_lines_with_edits_at_many_words_are_linked(spark):
    """Two made-up lines with 84 % of their shingles in common."""
    start = (
        "In ingattion es. Onat onanes ofthhaedhe is to enes st lyingly rendble thnttist tionnt be whorin to restwhly of the ou, ittiingti ha of "
        "and es it onat eden er. Ednd. Ofoningblely to thnd the inthtionhaor on thlyer thnteable onatre, and of thater thated thedwh. "
    )
    end = " aninti th thwher was tooneresst heed are, esorth. Erbleshly. Ndtionti ofhastble ed, rereen es for enreha ingeahe reinged the."
    lines = [start + "In thesti. Thenor thblestst tionedst aner" + end, start + "Ndheth thesti thinreer thblestst tionedst to" + end]
    assert similar_lines(lines)[1] == 0
    found = by_id(fuzzy_lines.drop_similar_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")))
    assert (found[0].n_removed, found[1].n_removed, found[1].text) == (0, 1, "")


def test_only_texts_that_may_lose_a_line_are_dealt_out(spark):
    rows = spark.range(3000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"))
    found = fuzzy_lines._listed(F.col("id"), rows, spark.range(5, 3000, 3).withColumnRenamed("id", "key")).collect()
    assert len(found) == 3000 and all(r["__listed"] for r in found if r.id and r.id % 3 == 2 and r.id >= 5)
    assert sum(r["__listed"] for r in found) < 1010


def test_lines_with_many_common_buckets_are_paired_once(spark):
    keys = [7, 8, 9]
    rows = [(key, line, line, line == key - 6, keys, 10, *[0] * fuzzy_lines.MARKS) for key in keys for line in (1, 2, 3)]
    marks = ", ".join(f"m{i} long" for i in range(fuzzy_lines.MARKS))
    marked = spark.createDataFrame(rows, f"key long, line long, root long, in_main boolean, keys array<long>, n int, {marks}")
    found = fuzzy_lines._across_groups(marked, 1, 0.8)
    assert sorted((r.a, r.b) for r in found.collect()) == [(1, 2), (1, 3), (2, 3)]
    assert "Aggregate" not in found._jdf.queryExecution().toString()  # no repeated pairs to take out


def test_vectors_link_exactly_as_all_pairs_do(spark):
    rnd = np.random.default_rng(2)
    base = rnd.normal(size=(1500, 16))
    base[900:1100] = base[:200] + rnd.normal(size=(200, 16)) * 0.1
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(base)]
    rows += [(5000, base[0].tolist(), 0), (5001, None, 0), (5002, [0.0] * 16, 0), (5003, [math.nan] * 16, 0), (5004, base[0].tolist(), None), (5005, [], 0)]
    found = by_id(vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), leaf_rows=64), "vec_id")
    good = [r for r in rows if r[0] not in range(5001, 5006)]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.98, 1))
    links = [(good[i][0], good[j][0]) for i, j in zip(a, b, strict=True) if good[i][2] == good[j][2]]
    degree = Counter(x for p in links for x in p)
    want = groups([r[0] for r in rows], links)
    assert len(links) > 10
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {i: (degree[i], want[i], want[i] == i) for i in found}


def test_vectors_of_each_length_link_among_themselves(spark):
    rnd = np.random.default_rng(4)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(rnd.normal(size=(400, 8)))] + [(500 + i, v.tolist(), 1) for i, v in enumerate(rnd.normal(size=(300, 5)))]
    rows += [(900, rows[7][1], 1), (901, rows[450][1], 1), (902, [1.0, 2.0], 1), (903, [2.0, 4.0], 1), (904, [1.0, 2.0, 0.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = by_id(vectors.link_vectors(df, cosine=0.9999, leaf_rows=64), "vec_id")
    linked = {i: r.component_id for i, r in found.items() if r.n_links}
    assert linked == {7: 7, 900: 7, 550: 550, 901: 550, 902: 902, 903: 902}
    assert vectors.link_vectors(df.limit(0)).count() == 0


def test_mix_meets_its_targets(spark, empty):
    rows = [(i, prose(i, 5 + i % 60), [None, "a", "b", "c"][min(3, i % 7)]) for i in range(600)] + [(1000, None, "a"), (1001, "", "z")]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), [3.0, 1.0, 2.0])
    taken = found.groupBy("source", "source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    total = sum(r.source_size for r in taken)
    assert sum(r.target for r in taken) == pytest.approx(1.5 * total)
    assert all(r.target <= 2 * r.source_size + 1e-6 and abs(r.taken - r.target) <= 0.01 * r.target + 5 for r in taken)
    assert found.where("copies not between 0 and 2").count() == 0
    assert sorted(map(str, found.collect())) == sorted(map(str, found.collect()))
    assert mixing.mix(empty, [1.0]).count() == 0


def test_measured_counts_match_plain_ones(docs, texts):
    for i, row in by_id(rules.measure(docs)).items():
        text = texts[i] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[j : j + 3]) for j in range(len(words) - 2))
        covered = {j + k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.n_dup_lines == len(lines) - len(set(lines))


def test_binomial_bound_is_exact(spark):
    for k, n in [(0, 10), (3, 2000), (30, 9000)]:
        want = sum(math.comb(n, j) * 0.005**j * 0.995 ** (n - j) for j in range(k + 1)) if k < n * 0.005 else 1.0
        found = spark.range(1).select(rules.binomial_tail(F.lit(k), F.lit(n), 0.005)).first()[0]
        assert want <= found * (1 + 1e-9) and found == pytest.approx(want, rel=0.05)


def test_rules_spare_good_documents(spark, empty):
    bad = lambda i: " ".join(w + "###" for w in prose(i, 90).split())
    rows = [(i, bad(i) if i % 10 == 0 else prose(i, 90), "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    kept = rules.apply_rules(docs, labels).groupBy((F.col("doc_id") % 10 == 0).alias("bad"), "kept").count().collect()
    assert {(r.bad, r.kept) for r in kept} == {(True, False), (False, True)}
    assert rules.apply_rules(docs.limit(20), labels.limit(0)).where("not kept").count() == 0
    assert rules.apply_rules(empty, labels).count() == 0


def test_rules_of_a_large_stratum_do_not_reach_a_small_one(spark):
    marked = lambda i: " ".join(w + "###" for w in prose(i, 90).split())
    rows = [(i, marked(i) if i % 10 == 0 else prose(i, 90), "en") for i in range(4000)]
    rows += [(i, marked(i), lang) for i, lang in [(4001, "xx"), (4002, "xx"), (4003, None)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", ((F.col("doc_id") % 10 != 0) | (F.col("doc_id") > 4000)).cast("int").alias("quality"))
    lost = {r.doc_id for r in rules.apply_rules(docs, labels).where("not kept").collect()}
    assert lost == set(range(0, 4000, 10))


def test_quality_model_holds_out(spark, docs):
    good, bad = [prose(i, 60) for i in range(300)], [prose(i, 60).upper().replace(" ", "!! ") for i in range(300)]
    model = quality_model.SubwordModel().fit(good[:200] + bad[:200], np.repeat([1, 0], 200))
    rest = spark.createDataFrame([(i, t) for i, t in enumerate(good[200:] + bad[200:])], "doc_id long, text string")
    wrong = quality_model.classify(rest, model).where("(quality_predicted = 1) != (doc_id < 100)").count()
    assert wrong <= 4
    assert quality_model.classify(docs, model).where("quality_score between 0 and 1").count() == docs.count()
