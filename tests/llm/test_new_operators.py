"""Conversation trie, embedding duplicates and token alignment against brute force, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from depotflow.llm import conversation_trie, embedding_dedup, list_ranking, scans

TURNS = "conv_id long, turn long, role string, text string, extra int"


def _trie(spark, rows, block=list_ranking.BLOCK):
    turns = conversation_trie.ordered_turns(spark.createDataFrame(rows, TURNS))
    ids = spark.createDataFrame(sorted({(r[0],) for r in rows if r[0] is not None}), "conv_id long")
    return conversation_trie.prefix_trie(turns, ids, block)


def _brute_trie(rows):
    held = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            held[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple((role, text) for *_, role, text in sorted(turns)) for conv, turns in held.items()}
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[paths[conv][:depth]].append(conv)
    found = set()
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        parents = {other[:-1] for other in members if other}
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        found.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                   sum(len(other) == len(node) + 1 for other in below), sum(other not in parents for other in below),
                   sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other), hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.fixture(scope="module")
def talks():
    draw = random.Random(4)
    rows = [(conv, turn, "user" if turn % 2 else None, draw.choice(["hi", "hello there", "é漢", None]), 1)
            for conv in range(60) for turn in range(draw.randint(1, 6))]
    rows += [(100, turn, "user", f"turn {turn}", 1) for turn in range(300)]  # one conversation holds most turns
    return rows + [(7, None, "user", "first", 0), (7, None, "user", "first", 0), (None, 1, "user", "x", 0)]


@pytest.mark.parametrize("block", [40, list_ranking.BLOCK])
def test_trie_equals_brute_force(spark, talks, block):
    got = _trie(spark, talks, block).collect()
    assert {tuple(r)[:8] for r in got} == _brute_trie(talks)
    tour = sorted([r.enter for r in got] + [r.leave for r in got])
    assert tour == list(range(2 * len(got)))
    assert _trie(spark, []).count() == 0


def test_openings_come_from_the_donor(spark):
    rows = [(0, 1, "a", "x", 0), (0, 2, "a", "y", 0), *((3, t, "b", str(t), 0) for t in range(4)), (5, 1, "c", "own", 0)]
    from pyspark.sql import functions as F

    turns = conversation_trie.ordered_turns(spark.createDataFrame(rows, TURNS))
    shared = conversation_trie.share_openings(turns, F.when(F.col("conv_id") == 5, 99).otherwise(0), F.lit(3)).collect()
    # Conversation 3 takes the donor's two turns and goes on with its own fourth one; the donor of 5 is absent.
    assert Counter(r.conv_id for r in shared) == {0: 2, 3: 3} and sorted(r.place for r in shared if r.conv_id == 3) == [1, 2, 3]


def test_running_totals_split_a_hot_key(spark):
    rows = [(k % 7 if k % 3 else 5, k, k * 10**15) for k in range(3_000)]
    got = scans.running_totals(spark.createDataFrame(rows, "k long, n long, v long").repartition(5), "k", ["n"], ["v"]).collect()
    totals, want = Counter(), {}
    for key, n, value in rows:
        want[n] = (totals[key], totals[key] + value)
        totals[key] += value
    wrapped = lambda x: (x + 2**63) % 2**64 - 2**63
    assert {r.n: (r.v_before, r.v) for r in got} == {n: tuple(map(wrapped, pair)) for n, pair in want.items()}


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(300, 48))
    near = np.repeat(base[:20], 15, axis=0) + draw.normal(size=(300, 48)) * 0.25
    vectors = np.concatenate([base, near, near[:50], near[:10] * 3]).tolist()
    odd = [None, [], [0.0] * 48, [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf"), *vectors[0][1:]], vectors[0][:40]]
    rows = [(k, v, 0) for k, v in enumerate(vectors + odd)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, links int")).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = units @ units.T >= 0.9
    np.fill_diagonal(links, False)
    want, found = links.sum(axis=1), np.array([got[k].n_links for k in range(len(vectors))])
    assert (found <= want).all() and found.sum() >= 0.95 * want.sum() > 1_000
    assert all(got[k].n_links == 0 and got[k].kept for k in range(len(vectors), len(rows)))
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_filters_find_pairs_at_the_limit():
    draw = np.random.default_rng(1)
    first, side = draw.normal(size=(2, 500, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    side -= (side * first).sum(axis=1, keepdims=True) * first
    second = 0.9 * first + np.sqrt(1 - 0.81) * side / np.linalg.norm(side, axis=1, keepdims=True)
    filters = embedding_dedup.cap_filters(64, 20_000)
    both = set(zip(*map(np.ndarray.tolist, filters.members(first)))) & set(zip(*map(np.ndarray.tolist, filters.members(second))))
    assert len({row for row, _ in both}) >= 450


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabularies")
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


def test_alignment_equals_brute_force(spark, corpus, empty, vocabularies):
    import sentencepiece
    import tiktoken

    from depotflow.llm import token_alignment, token_counts

    ranks = token_counts.read_ranks(vocabularies[0])
    byte_level = tiktoken.Encoding("own", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    names = {rank: token for token, rank in ranks.items()}
    model = sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    docs = corpus.select("doc_id", "text").union(spark.createDataFrame(
        [(500, "a ▁b"), (501, "  two  blanks "), (502, "<s> <|endoftext|> </s>"), (503, "\n\nx\r\n"), (504, "🙂🙂 é")], "doc_id long, text string"))
    want, count = {}, Counter()
    for doc_id, text in docs.collect():
        sides = []
        for ids, spell in ((byte_level.encode_ordinary(" " + (text or "")), names.get), (model.encode(text or ""), piece)):
            ends = np.cumsum([len(spell(i)) for i in ids]).tolist()
            sides.append(list(zip(ids, [0, *ends], ends)))
        a, b = sides
        if not text or b"".join(piece(i) for i, *_ in b) != (" " + text).encode():
            a = b = []
        links, first = [], 0
        for i, start, end in a:
            while b[first][2] <= start:
                first += 1
            k = first
            while k < len(b) and b[k][1] < end:
                links.append((i, b[k][0]))
                k += 1
        want[doc_id] = (len(a), len(b), len({e for *_, e in a} & {e for *_, e in b}), links)
        count.update(set(links))
    most = Counter()
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    got = token_alignment.align_tokens(docs.repartition(3), *vocabularies).collect()
    want = {doc_id: (*numbers, len(links), sum(count[x] == most[x[0]] for x in links), sum(count[x] for x in links))
            for doc_id, (*numbers, links) in want.items()}
    assert [(r.doc_id, tuple(r)[1:7], want[r.doc_id]) for r in got if tuple(r)[1:7] != want[r.doc_id]] == []
    assert {r.doc_id for r in got if not r.groups_sha256} == {300, 301, 500}
    assert token_alignment.align_tokens(empty, *vocabularies).count() == 0


def test_groups_are_named_in_order():
    from depotflow.llm import token_alignment

    text, sizes = token_alignment.group_names(np.array([10, 200, 3]), np.array([7, 0, 12]), np.array([0, 0, 1]), np.array([0, 1, 1]),
                                              token_alignment._decimals(300))
    assert text.tobytes() == b"10,200|7;3|0,12;" and sizes.tolist() == [9, 7]


def test_long_white_space_is_encoded_like_short(vocabularies):
    from depotflow.llm import token_counts

    encoder = token_counts.ByteEncoder(token_counts.read_ranks(vocabularies[0]))
    for text in ("a" + " " * 20_000 + "b c", "\n" * 15_000 + "x", "y \t" + " " * 12_000):
        assert encoder.encode(text).tolist() == encoder.words.encode_ordinary(text)
    assert len(encoder.encode(" " * 1_000_000 + "x")) == 1_000_000
