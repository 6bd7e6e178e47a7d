"""Sharding, token alignment and conversation repair against brute force, on small
rows that each test makes up."""

from __future__ import annotations

import hashlib
import heapq
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from barflow.llm import alignment, conversations, sharding

SIGNS = re.compile(r"[^\x20\x09-\x0D]")


# --- sharding

def placed(df, cluster):
    path = sharding.shard_path(F.col("doc_id"), cluster)
    return {r.doc_id: r.path for r in df.select("doc_id", path.alias("path")).collect()}


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(6000).withColumnRenamed("id", "doc_id")


def test_an_added_shard_only_takes_documents(keys):
    before, after, later = (placed(keys, sharding.cluster_of(n)) for n in (24, 25, 26))
    assert {after[k] for k in before if before[k] != after[k]} == {"3/0/24"}
    assert {later[k] for k in after if after[k] != later[k]} == {"4/0/25"}
    assert all(150 < n < 350 for n in Counter(before.values()).values())


def test_changed_weights_move_documents_only_through_their_subtrees(keys):
    even = [[[1.0, 1.0], [1.0]], [[1.0], [2.0, 1.0]]]
    heavier = [[[1.0, 1.0], [1.0]], [[1.0], [2.0, 4.0]]]
    before, after = placed(keys, even), placed(keys, heavier)
    moved = [(before[k], after[k]) for k in before if before[k] != after[k]]
    assert moved and all(new.startswith("1/") for _, new in moved)
    assert not [1 for old, new in moved if old.startswith("1/0") and new.startswith("1/0")]
    shares = Counter(after.values())
    assert abs(shares["1/1/5"] / 6000 - 0.4) < 0.04 and abs(shares["1/1/4"] / 6000 - 0.2) < 0.03
    assert "0/0/1" not in placed(keys, [[[1.0, 0.0]]]).values()


def test_slots_are_gapless_with_one_key_on_most_rows(spark):
    rows = [(None if i % 3 else i, "x", i % 2 or None, -1) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int, slot int").repartition(7)
    slots = defaultdict(list)
    for r in sharding.number_slots(df).collect():
        slots[r.shard].append(r.slot)
    assert {k: sorted(v) for k, v in slots.items()} == {1: list(range(450)), None: list(range(450))}
    assert sharding.number_slots(df.limit(0)).count() == 0


def test_written_shards_hold_every_document_once(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}", 5) for i in range(200)] + [(None, None, 5)], "doc_id long, text string, shard int")
    cluster = sharding.cluster_of(24)
    sharding.write_shards(docs, f"{scratch}/shards", cluster)
    found = spark.read.parquet(f"{scratch}/shards").collect()
    want = {k: int(p.split("/")[-1]) for k, p in placed(docs, cluster).items()}
    assert {r.doc_id: r.shard for r in found} == want and len(found) == 201


# --- token alignment

@pytest.fixture(scope="module")
def tokenizers():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned_one_by_one(a, b, pieces_a, pieces_b):
    """Groups and links of one text, token by token."""
    groups, links, group, i, j, end_a, end_b = [], [], ([], []), 0, 0, 0, 0
    while i < len(a):
        links.append((a[i], b[j]))
        next_a, next_b = end_a + len(pieces_a[a[i]]), end_b + len(pieces_b[b[j]])
        if next_a <= next_b:
            group[0].append(a[i])
            i, end_a = i + 1, next_a
        if next_b <= next_a:
            group[1].append(b[j])
            j, end_b = j + 1, next_b
        if next_a == next_b:
            groups.append("|".join(",".join(map(str, side)) for side in group))
            group = ([], [])
    return groups, links


def test_alignment_matches_a_token_by_token_search(spark, tokenizers):
    import sentencepiece
    from tokenizers import Tokenizer

    rnd = random.Random(3)
    texts = [
        None, "", " ", "one", "Two words", "Two words", "  spaces   and\n\nlines\t", "<|endoftext|> and <s>", "a ▁ b", "☃ 世界 naïve 👩‍👩‍👧", "-" * 700, "é" * 300,
        " ".join("".join(rnd.choices("etaoin shrdlu", k=9)) for _ in range(4000)),
        *["".join(rnd.choices("abc é世.-\n'1", k=60)) for _ in range(40)],
    ]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, chunk int, pairs string").repartition(3)
    files = [alignment.read_file(spark, path) for path in tokenizers]
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    got = {r.doc_id: tuple(r[c] for c in columns) for r in alignment.count_links(alignment.align_tokens(docs, *files)).collect()}

    first, second = Tokenizer.from_file(tokenizers[0]), sentencepiece.SentencePieceProcessor(model_file=tokenizers[1])
    first.encode_special_tokens = True
    pieces_a = alignment.byte_pieces(first.get_vocab())
    pieces_b = alignment.sentence_pieces(files[1])
    found = {}
    for i, text in enumerate(texts):
        if text:
            a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
            spelt = {b"".join(pieces_a[x] for x in a), b"".join(pieces_b[x] for x in b)}
            if spelt == {f" {text}".encode()}:
                found[i] = (a, b, *aligned_one_by_one(a, b, pieces_a, pieces_b))
    assert 8 not in found and len(found) > 40  # the piece's own sign for a space does not survive
    count = Counter(p for *_, links in found.values() for p in set(links))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    want = {i: (0, 0, 0, 0, 0, 0, "") for i in range(len(texts))} | {
        i: (len(a), len(b), len(groups), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links), ";".join(groups))
        for i, (a, b, groups, links) in found.items()
    }
    assert got == want
    assert alignment.count_links(alignment.align_tokens(docs.limit(0), *files)).count() == 0


# --- conversations

def cheapest_repair(turns):
    """Edits and repaired turns of one conversation by a search over all of them."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        signs = SIGNS.findall(text)
        faults.append("blank" if not signs else "duplicate" if (role, text) in seen else "truncated" if signs[-1] not in ".!?" else "")
        seen.add((role, text))
    may_follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, closed = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            break
        if (i, last) in closed:
            continue
        closed.add((i, last))
        due = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", i, due[0], (*lines, f"{due}:")))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, lines))
            if faults[i] in ("", "truncated"):
                more = 3 * (faults[i] == "truncated")
                heapq.heappush(heap, (cost + 3 + more, audit + "R", i + 1, due[0], (*lines, f"{due}:{text}")))
                if role[:1] and role[0] in may_follow[last]:
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, role[0], (*lines, f"{role}:{text}")))
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_repairs_are_the_cheapest_ones(spark):
    rnd = random.Random(5)
    # Made-up turns, many of them broken on purpose.
    texts = ["Yes.", "No?", "cut off", "", " \n", "Fine! ", "One. Two", "Three."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    talks = {c: [(rnd.choice([*range(9), None]), rnd.choice(roles), f"{rnd.choice(texts)}") for _ in range(rnd.randint(1, 9))] for c in range(300)}
    talks |= {1000: [(i, rnd.choice(roles[:4]), f"{i % 50}.") for i in range(700)], None: [(1, "user", "Hi.")]}
    rows = [(c, *t, 1, "x") for c, turns in talks.items() for t in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, row int, audit string").repartition(5)
    got = {r.conv_id: tuple(r)[1:] for r in conversations.summarize_repairs(df).collect()}
    assert got == {c: cheapest_repair(turns) for c, turns in talks.items()}
    assert conversations.summarize_repairs(df.limit(0)).count() == 0


def test_null_roles_and_texts_count_as_blank_turns(spark):
    # Made-up turns.
    rows = [(1, 1, None, None), (1, 2, "user", None), (1, 3, None, "Hello."), (1, 4, "assistant", "Hello.")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = conversations.summarize_repairs(df).first()
    assert (found.blank, found.illegal, found.cost, found.audit) == (2, 3, 11, "DDRK")
    ordered = conversations.order_turns(df)
    turns = conversations.repair_turns(ordered, conversations.plan_repairs(ordered)).orderBy("place").collect()
    assert [tuple(t) for t in turns] == [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hello.")]
