"""Per-text operators against brute force, the tokenizers library and held-out accuracy, on made-up rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from transitreach.llm import bpe, decontamination, quality, token_counts, toxicity

WORDS = [a + b for a in ("lan", "mor", "tis", "vel", "dou", "kin") for b in ("a", "ed", "ing", "or", "ish")]
ODD = [None, "", " \n ", "Ünï cödé 日本 ½", "x" * 3000, "a\x1cb", "don't I'M <|endoftext|>!!", "ΟΔΟΣ Σ"]


def sentence(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(size))


def rows(spark, texts, **columns):
    data = [(i, t, *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
    kinds = {"label": "int", "score": "string"}
    return spark.createDataFrame(data, ", ".join(["doc_id long", "text string", *(f"{c} {kinds[c]}" for c in columns)]))


def test_bpe_equals_the_library_and_decodes(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(1)
    texts = ODD + [sentence(rng, 40) + ", " + sentence(rng, 5).upper() + "aaaa'S 12" for _ in range(20)]
    encode, decode = bpe.word_bpe(spark)
    found = rows(spark, texts).select("doc_id", encode("text").alias("ids")).select("*", decode("ids").alias("back")).collect()
    for row in found:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.back == library.decode(expected, skip_special_tokens=False)


def test_bpe_takes_any_number_of_special_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        own = bpe.WordBpe(file.read())
    text = "lan mor<|endoftext|>\n<|startoftext|>tis" * 3000
    assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_piece_counts_equal_greedy_word_pieces(spark):
    vocabulary = ["lan", "la", "mo", "##r", "##ing", "##i", "##ng", "##a", "l", "##n", "##ed", "tis", "!", "##ish", "##o"]
    library = models.WordPiece({v: i for i, v in enumerate([*vocabulary, "[UNK]"])}, unk_token="[UNK]",
                               max_input_chars_per_word=10_000)
    rng = random.Random(2)
    texts = [t for t in ODD if t != "a\x1cb"] + ["laning moring lanishish!"] + [sentence(rng, 30) for _ in range(20)]
    count = token_counts.token_lengths(spark, vocabulary)
    for row in rows(spark, texts).select("doc_id", count("text").alias("n")).collect():
        words = token_counts.WORDS.findall(texts[row.doc_id] or "")
        assert row.n == sum(len(library.tokenize(w)) for w in words)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 60])
def test_passages_equal_brute_force(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    rng = random.Random(3)
    items = [sentence(rng, n) for n in (20, 13, 5, 30)] + ["Zoë", "", None, sentence(rng, 15)]
    names = ["7", "10", "9", "7", "3", "4", "5", None]
    texts = ODD + [sentence(rng, 9) + " " + (rng.choice(items) or "") + "! " + sentence(rng, 9) for _ in range(40)]
    texts += [items[0].upper(), " ".join(items[0].split()[3:17]), "zoë, ZOë zoé"]
    benchmark = spark.createDataFrame(list(zip(names, items)), "item_id string, text string")
    documents = rows(spark, texts).withColumn("occurrences", F.lit(1)).withColumn("item_id", F.lit("x"))
    found = decontamination.with_occurrences(documents, benchmark).select("doc_id", "occurrences.*").collect()

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    assert len(found) == len(texts)
    for row in found:
        words, hit, named = split(texts[row.doc_id]), set(), set()
        for name, item in zip(names, map(split, items)):
            for start in range(max(1, len(item) - 12) if item else 0):
                passage = item[start: start + 13]
                for at in range(len(words) - len(passage) + 1):
                    if words[at: at + len(passage)] == passage:
                        hit |= set(range(at, at + len(passage)))
                        named |= {name} - {None}
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(named))
        assert {i for s in row.spans for i in range(s["first"], s["last"] + 1)} == hit


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    odds, moves = rng.uniform(0.1, 5, 9), rng.uniform(0.5, 2, (2, 2))
    first = np.array([1, 0, 0, 0, 1, 0, 0, 0, 0], bool)
    weight, one = 0.0, np.zeros(9)
    for code in range(1 << 9):
        states = [code >> i & 1 for i in range(9)]
        w = np.prod([o for o, s in zip(odds, states) if s]) * np.prod(
            [moves[a, b] for a, b, f in zip(states, states[1:], first[1:]) if not f])
        weight, one = weight + w, one + w * np.array(states)
    assert np.allclose(toxicity.marginals(odds, first, moves)[0], one / weight)


def test_toxic_words_are_learnt_with_their_stems(spark):
    # "grumpf" and its endings are a made-up insult.
    rng = random.Random(5)
    labels = [i % 4 == 0 for i in range(240)]
    texts = [sentence(rng, 30) + (f" grumpf{rng.choice(['', 'er', 'ing', 'ola'])} " if bad else " ") + sentence(rng, 30)
             for bad in labels]
    tagger = toxicity.learn_toxicity(rows(spark, texts, label=[int(x) for x in labels]), label_column="label")
    new = [*ODD, "Étant GRUMPFISH, " + sentence(rng, 50), sentence(rng, 5000)]
    found = toxicity.with_toxicity(rows(spark, new, score=["kept"] * len(new)), tagger).orderBy("doc_id").collect()
    assert [r.toxicity.score > 0.3 for r in found] == [False] * len(ODD) + [True, False]
    span = found[-2].toxicity.spans[0]
    assert new[-2][span["start"]: span["end"]] == "GRUMPFISH" and found[0].score == "kept"
    untaught = toxicity.learn_toxicity(rows(spark, texts[:5], label=[0] * 5), label_column="label")
    assert toxicity.with_toxicity(rows(spark, texts), untaught).filter("toxicity.score > 0.1").isEmpty()


def test_quality_rules_generalise(spark):
    rng = random.Random(6)
    good = [sentence(rng, rng.randint(20, 90)) + "." for _ in range(150)]
    poor = [" ".join([rng.choice(WORDS).upper() + "!!"] * rng.randint(5, 60)) for _ in range(75)] \
        + [" | ".join(rng.choice(WORDS) for _ in range(30)) for _ in range(75)]
    model = quality.learn_quality(rows(spark, good[:100] + poor[25:125], label=[1] * 100 + [0] * 100), label_column="label")
    assert 0 < len(model.rules) < 120
    tested = good[100:] + poor[:25] + poor[125:] + ODD
    scores = [r.quality_score for r in quality.with_quality(rows(spark, tested), model).orderBy("doc_id").collect()]
    assert np.mean(np.array(scores[:50]) >= 0.5) > 0.95 and np.mean(np.array(scores[50:100]) < 0.5) > 0.95
    assert all(0 <= s <= 1 for s in scores)


def test_clean_words_late_in_a_text_count(spark):
    # "grumpf" is a made-up insult; "grumpy" is clean and comes late in long clean texts.
    rng = random.Random(9)
    labels = [i % 2 for i in range(200)]
    texts = [sentence(rng, 60) + (" grumpf " if bad else " grumpy ") + sentence(rng, 10) for bad in labels]
    tagger = toxicity.learn_toxicity(rows(spark, texts, label=labels), label_column="label")
    new = [sentence(rng, 20) + word + sentence(rng, 20) for word in (" grumpy ", " grumpf ") for _ in range(20)]
    found = toxicity.with_toxicity(rows(spark, new), tagger).orderBy("doc_id").collect()
    assert [r.toxicity.score >= 0.3 for r in found] == [False] * 20 + [True] * 20
