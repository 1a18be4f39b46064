"""Prefix tries, packing and lexical search against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from transitreach.llm import lexical_search, packing
from transitreach.llm.bpe import WordBpe
from transitreach.llm.prefix_trie import prefix_trie
from transitreach.llm.token_rounds import SteppedBpe
from tests.llm.test_texts import ODD, WORDS, sentence


def expected_openings(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, below = defaultdict(list), defaultdict(set)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    for opening in members:
        if opening:
            below[opening[:-1]].add(opening)
    saved, leaves, rows = {}, {}, []
    for opening in sorted(members, key=len, reverse=True):
        own = members[opening]
        saved[opening] = sum(saved[b] for b in below[opening]) + ((len(own) - 1) * len(opening[-1][1].encode()) if opening else 0)
        leaves[opening] = sum(leaves[b] for b in below[opening]) or 1
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(opening))
        rows.append((own[0], len(opening), members[opening[:-1]][0] if opening else None, len(own), len(below[opening]),
                     leaves[opening], saved[opening], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_openings_equal_brute_force(spark, block):
    # The turns are made up.
    rng = random.Random(1)
    turns = [("user", "hi"), ("assistant", "héllo"), ("user", ""), ("", "hi"), ("user", "go on " * 9)]
    conversations = {c: [rng.choice(turns[: 1 + c % 5]) for _ in range(rng.randint(0, 6))] for c in range(60)}
    conversations |= {c: turns * 3 for c in range(60, 90)} | {90: turns * 40}
    rows = [(c, float(i) if i else None, role or None, text or None, "x") for c, own in conversations.items() for i, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([*rows, (None, 1.0, "user", "hi", "x")], "conv_id long, turn double, role string, text string, code string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    found = prefix_trie(frame.repartition(5), ids, block).collect()
    assert sorted(map(tuple, found), key=str) == expected_openings(conversations)


def test_no_conversations_have_no_openings(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


@pytest.mark.parametrize("sizes", [[], [0], [5], [64] * 7, [63] * 50, list(range(200)) * 3, [31, 33, 20, 24, 20] * 40])
def test_pieces_cover_all_tokens_without_padding(spark, sizes):
    ids = {i: np.arange(i, i + n, dtype="<u4") for i, n in enumerate(sizes)}
    rows = [(i, own.tobytes() if len(own) else None, 1) for i, own in ids.items()]
    found = packing.packed(spark.createDataFrame(rows, "doc_id long, ids binary, rest int").repartition(3), window=64).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for piece in found:
        assert np.array_equal(np.frombuffer(piece.ids, "<u4"), ids[piece.doc_id][piece.start: piece.start + piece.length])
        assert piece.tokens == len(ids[piece.doc_id]) and piece.length > 0
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        pieces[piece.doc_id].append((piece.start, piece.length))
    for parts in [*sequences.values(), *pieces.values()]:
        parts.sort()
        assert [start for start, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
    assert {i: sum(n for _, n in own) for i, own in pieces.items()} == {i: n for i, n in enumerate(sizes) if n}
    lengths = Counter(sum(n for _, n in own) for own in sequences.values())
    assert all(n == 64 or (n & (n - 1) == 0 and times == 1) for n, times in lengths.items())
    assert sorted(sequences) == list(range(len(sequences)))


def test_repeat_counts_find_a_mixture():
    rng = np.random.default_rng(2)
    a, b, times = packing.combinations(64)
    assert (a * times + b == 64).all()
    truth = np.where(rng.random(len(a)) < 0.1, rng.integers(1, 50, len(a)), 0)
    histogram = np.bincount(a, truth * times, 64) + np.bincount(b, truth, 64)
    found = packing.repeat_counts(a, b, times, histogram)
    assert found.min() >= 0
    assert np.abs(np.bincount(a, found * times, 64) + np.bincount(b, found, 64) - histogram).max() < 0.01 * histogram.max()


def test_few_documents_are_cut():
    rng = np.random.default_rng(3)
    histogram = np.bincount(rng.lognormal(6, 1, 20_000).astype(int) % 2047 + 1, minlength=2048)
    rest = np.repeat(np.arange(2048), histogram)
    rank = np.arange(len(rest)) - np.repeat(np.cumsum(histogram) - histogram, histogram)
    place = packing.plan_windows(histogram).places(rest, rank)
    cut = place // 2048 != (place + rest - 1) // 2048
    # Laid end to end in any order, about as many would be cut as there are windows.
    assert cut.sum() < rest.sum() / 2048 / 5


@pytest.mark.parametrize("pass_terms", [50_000, 40])
def test_ranked_documents_equal_brute_force(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)
    rng = random.Random(4)
    texts = ODD + [sentence(rng, rng.randint(1, 60)) for _ in range(80)] + [sentence(random.Random(5), 9)] * 15
    queries = [sentence(rng, n) for n in (3, 12, 12, 30)] + [None, "", "!", "unheard", "日本 CÖDÉ cödé", "vela " * 7, sentence(random.Random(5), 9)]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, query string").repartition(3)
    asked = spark.createDataFrame([(f"q{i}", t, 0) for i, t in enumerate(queries)], "item_id string, text string, doc_id int")
    found = lexical_search.ranked_documents(documents, asked).collect()

    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    held = list(map(terms, texts))
    total, length = sum(map(bool, held)), sum(sum(h.values()) for h in held)
    frequency, expected = Counter(t for h in held for t in h), []
    for name, query in enumerate(map(terms, queries)):
        scores = []
        for doc, own in enumerate(held):
            m = 25 + 75 * sum(own.values()) * total // length
            scores.append((-sum(n * math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[t] + 1)))
                                * (10 ** 9 * own[t] // (1000 * own[t] + 8 * m)) for t, n in query.items() if own[t]), doc))
        expected += [(f"q{name}", i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:10])]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert lexical_search.ranked_documents(documents.filter("false"), asked).isEmpty()
    assert lexical_search.ranked_documents(documents, asked.filter("false")).isEmpty()


def test_shared_terms_change_no_score():
    rng = random.Random(6)
    queries = [dict(Counter(rng.choices(range(30), k=rng.randint(1, 25)))) for _ in range(40)]
    graph = lexical_search.share_terms(queries)
    parts = np.random.default_rng(7).integers(0, 1000, (30, 8))
    assert np.array_equal(graph.scores(parts), [sum(parts[t] * n for t, n in query.items()) for query in queries])
    assert len(graph.query_nodes) + graph.size < sum(map(len, queries))


def test_stepped_ids_equal_those_of_the_queue():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        description = file.read()
    rng = random.Random(8)
    texts = [*ODD, "aaaaaaaaab " * 4, *("".join(rng.choices("abcdeénrst' ", k=400)) for _ in range(30)), " ".join(WORDS), "<|endoftext|>x <|ENDOFTEXT|>"]
    queue, stepped = WordBpe(description), SteppedBpe(description)
    expected = queue.encode([t or "" for t in texts])
    assert stepped.encode_column(pa.array(texts)).to_pylist() == expected == queue.encode_column(pa.array(texts)).to_pylist()
