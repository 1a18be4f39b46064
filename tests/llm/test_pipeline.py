"""All stages of the cleaning pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from transitreach.llm import bpe, corpus
from transitreach.llm.embedding_duplicates import near_duplicate_vectors
from tests.llm.test_texts import sentence


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # "grumpf" is a made-up insult, and the address is made up too.
    rng = random.Random(1)
    texts = {i: sentence(rng, 60) + (" grumpf " if i % 4 == 0 else " ") + sentence(rng, 20) for i in range(80)}
    item = sentence(rng, 20)
    texts |= {101: texts[1], 102: texts[2] + " more", 103: f"{sentence(rng, 5)} {item} {sentence(rng, 5)}",
              104: sentence(rng, 30) + " write to ann.lee@mail.example.com " + sentence(rng, 30), 105: "", 106: None}
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts


def test_each_stage_takes_effect(spark, folder):
    path, texts = folder
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, path).collect()}
    assert sorted(found) == [i for i in range(80) if i % 4] + [104, 105, 106]
    assert "ann.lee" not in found[104].text and found[104].n_chars == len(found[104].text)
    assert all(found[i].text == texts[i] for i in found if i != 104)
    tokenizer = bpe.shared_bpe(spark).value
    assert all(bytes(r.token_ids) == tokenizer.encode([r.text or ""])[0] and 4 * r.n_tokens == len(r.token_ids) for r in found.values())


def test_held_out_documents_teach_nothing(spark, folder):
    path, texts = folder
    toxic, groups, overlap = (job(spark, path).collect() for job in (
        corpus.toxicity_scores, corpus.near_duplicate_groups, corpus.benchmark_overlap))
    assert {r.doc_id for r in toxic if r.predicted} == {i for i in range(80) if i % 4 == 0}
    assert {r.doc_id: r.component_id for r in groups if not r.kept} == {101: 1, 102: 2}
    assert {r.doc_id: (r.n_hit, r.n_items) for r in overlap if r.contaminated} == {103: (20, 1)}


def test_vectors_meet_those_of_their_own_length(spark):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=n).tolist() for n in (2, 3, 3, 3, 5, 40)]
    rows = [(i, v, 1) for i, v in enumerate(vectors + [[2 * x for x in v] for v in vectors])]
    rows += [(20, [*vectors[0], 0.0], 1), (21, [1.0, 0.0], 2), (22, [1.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert found == {i: (1, i % 6) for i in range(12)} | {i: (0, i) for i in (20, 21, 22)}
