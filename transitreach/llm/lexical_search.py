"""Ranked lexical search of many texts at once: what queries have in common is computed once per document.

Sets of terms that several queries share are mined from the queries alone, pair by pair, until no
pair is shared any more. That gives a graph from terms over shared sets to queries. A document gets
one partial score for each term and set that it holds something of, and every query adds up the few
that it consists of. Executors keep the best documents of each query, so scores never leave them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitreach.llm.grouping import limit_batches, written
from transitreach.llm.word_codes import ALPHANUMERIC, split_words, text_slices, word_slices

#: Terms of all queries that are evaluated in one pass over the documents; more queries take more passes.
PASS_TERMS = 50_000
#: Documents whose partial scores are in memory together.
TOGETHER = 128


@dataclass(frozen=True)
class SharingGraph:
    """What each query adds up: node i < len(terms) is terms[i] times repeats[i], later nodes add two earlier ones.

    layers: for each step, the first node that it makes and the pairs of nodes that those add.
    query_nodes: the nodes of all queries one after another; query i's start at query_starts[i].
    """

    terms: np.ndarray
    repeats: np.ndarray
    layers: list[tuple[int, np.ndarray]]
    query_nodes: np.ndarray
    query_starts: np.ndarray
    size: int

    def scores(self, parts: np.ndarray) -> np.ndarray:
        """Score of each query and document, from each term's part in each document's score."""
        nodes = np.empty((self.size, parts.shape[1]), np.int64)
        nodes[: len(self.terms)] = parts[self.terms] * self.repeats[:, None]
        for first, pairs in self.layers:
            np.add(nodes[pairs[:, 0]], nodes[pairs[:, 1]], out=nodes[first: first + len(pairs)])
        return np.add.reduceat(nodes[self.query_nodes], self.query_starts)


def share_terms(queries: list[dict[int, int]]) -> SharingGraph:
    """Mine term sets that queries share. A query maps the numbers of its terms to their repeats, and isn't empty."""
    leaves = sorted({leaf for query in queries for leaf in query.items()})
    number = {leaf: i for i, leaf in enumerate(leaves)}
    own = [{number[leaf] for leaf in query.items()} for query in queries]
    layers, size = [], len(leaves)
    while True:
        holders = np.bincount(np.fromiter((n for nodes in own for n in nodes), np.int64), minlength=size)
        shared = np.flatnonzero(holders > 1)
        place = {n: i for i, n in enumerate(shared.tolist())}
        held = np.zeros((len(own), len(shared)), np.float32)
        for i, nodes in enumerate(own):
            held[i, [place[n] for n in nodes if n in place]] = 1
        pairs, taken = [], np.zeros(len(shared), bool)
        for low in range(0, len(shared), 512):
            together = held[:, low: low + 512].T @ held
            together[np.arange(len(together)), np.arange(low, low + len(together))] = 0
            best = together.argmax(1)
            pairs += [(-int(together[i, b]), low + i, int(b)) for i, b in enumerate(best.tolist()) if together[i, b] > 1]
        made = []
        for _, a, b in sorted(pairs):
            if not taken[a] and not taken[b]:
                taken[a] = taken[b] = True
                made.append((int(shared[a]), int(shared[b])))
                for i in np.flatnonzero(held[:, a] * held[:, b]).tolist():
                    own[i] -= set(made[-1])
                    own[i].add(size + len(made) - 1)
        if not made:
            break
        layers.append((size, np.array(made)))
        size += len(made)
    terms, repeats = np.array(leaves, np.int64).reshape(-1, 2).T
    counts = [len(nodes) for nodes in own]
    return SharingGraph(terms, repeats, layers, np.array([n for nodes in own for n in sorted(nodes)], np.int64),
                        np.cumsum([0, *counts[:-1]]), size)


def _lengths_and_hits(column: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, terms of each text, and for each text and known term in it: text, term, occurrences."""
    for low, _, words in word_slices(column, ALPHANUMERIC):
        codes = words.codes()
        at = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
        known = np.flatnonzero(vocabulary[at] == codes)
        text = np.searchsorted(words.bounds, known, "right") - 1
        pairs, tf = np.unique(text * len(vocabulary) + at[known], return_counts=True)
        yield low, np.diff(words.bounds), pairs // len(vocabulary), pairs % len(vocabulary), tf


def _counted(vocabulary):
    """Per task: documents that hold each term; at term -1 those with any term, and their terms."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        holding, documents, terms = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for _, sizes, _, term, _ in _lengths_and_hits(batch.column("text"), known):
                holding += np.bincount(term, minlength=len(known))
                documents, terms = documents + int(np.count_nonzero(sizes)), terms + int(sizes.sum())
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, found)), pa.array(np.append(documents, holding[found])),
                                          pa.array(np.append(terms, np.zeros(len(found), np.int64)))],
                                         ["term", "documents", "terms"])
    return run


def _best(scores: np.ndarray, ids: np.ndarray, items: np.ndarray, most: int) -> np.ndarray:
    """Rows that are among the first of their item, by falling score and then by id."""
    order = np.lexsort((ids, -scores, items))
    starts = np.flatnonzero(np.diff(items[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < most]


def _ranked(shared, most: int):
    """Best documents of each query within a task."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, graph, documents, terms = shared.value
        kept = [np.zeros(0, np.int64)] * 3
        least = np.zeros(len(graph.query_starts), np.int64)
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for low, sizes, text, term, tf in _lengths_and_hits(batch.column("text"), vocabulary):
                # Python's own integers can't overflow where sizes times documents would.
                m = np.array([25 + 75 * n * documents // max(1, terms) for n in sizes.tolist()], np.int64)
                part = weights[term] * (1_000_000_000 * tf // (1_000 * tf + 8 * m[text]))
                for first in range(0, len(sizes), TOGETHER):
                    a, b = np.searchsorted(text, [first, first + TOGETHER])
                    parts = np.zeros((len(vocabulary), min(TOGETHER, len(sizes) - first)), np.int64)
                    parts[term[a:b], text[a:b] - first] = part[a:b]
                    scores = graph.scores(parts)
                    query, place = np.nonzero((scores > 0) & (scores >= least[:, None]))
                    if not len(query):
                        continue
                    kept = [np.concatenate(x) for x in zip(kept, (query, ids[low + first + place], scores[query, place]))]
                    best = _best(kept[2], kept[1], kept[0], most)
                    kept = [x[best] for x in kept]
                    full = np.flatnonzero(np.bincount(kept[0], minlength=len(least)) == most)
                    ends = np.searchsorted(kept[0], full, "right") - 1
                    least[full] = kept[2][ends]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in kept], ["query", "id", "score"])
    return run


def _query_terms(texts: pa.Array) -> tuple[np.ndarray, list[dict[int, int]]]:
    """Sorted codes of all terms, and for each text its terms' places in them with their repeats."""
    found = []
    for _, _, data, bounds in text_slices(texts):
        words = split_words(data, bounds, ALPHANUMERIC)
        codes = words.codes()
        found += [np.unique(codes[a:b], return_counts=True) for a, b in zip(words.bounds, words.bounds[1:])]
    vocabulary = np.unique(np.concatenate([codes for codes, _ in found]))
    return vocabulary, [dict(zip(np.searchsorted(vocabulary, codes).tolist(), counts.tolist())) for codes, counts in found]


def ranked_documents(documents: DataFrame, queries: DataFrame, most: int = 10, id_column: str = "doc_id",
                     query_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``most`` best documents for each row of ``queries``: its id, rank (from 1), document id and score.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z as a-z. A document's score adds
    up, over a query's terms with repeats, a weight that falls with the share of documents holding the
    term, times a part that grows with its occurrences and falls with the document's length (BM25 in
    whole numbers). Only scores above 0 are ranked; equal ones go by id. Null and empty texts neither
    find nor are found; documents without an id count for the weights but aren't ranked. Queries are
    taken in passes of about PASS_TERMS terms, each of which reads the documents anew.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_column).alias("name"), F.col(text_column).alias("text")) \
        .withColumn("size", F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))).filter("size > 0")
    asked = written(asked.withColumn("query", F.monotonically_increasing_id()), "queries")
    passes = int(-(-(asked.agg(F.sum("size")).first()[0] or 0) // PASS_TERMS))
    kind = queries.schema[query_column].dataType.simpleString()
    result = spark.createDataFrame([], f"{query_column} {kind}, rank int, {id_column} long, score long")
    for number in range(passes):
        part = asked.filter(F.pmod(F.xxhash64("query"), F.lit(passes)) == number).select("query", "text").toArrow()
        if not part.num_rows:
            continue
        vocabulary, terms = _query_terms(part.column("text").combine_chunks())
        known = spark.sparkContext.broadcast(vocabulary)
        counts = texts.select("text").mapInArrow(_counted(known), "term long, documents long, terms long") \
            .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).toArrow()
        term, holding = counts.column("term").to_numpy(), counts.column("documents").to_numpy()
        total, length = int(holding[term < 0].sum()), int(counts.column("terms").to_numpy().sum())
        frequency = np.zeros(len(vocabulary), np.int64)
        frequency[term[term >= 0]] = holding[term >= 0]
        weights = np.floor(1000 * np.log((2 * total + 2) / (2 * frequency + 1))).astype(np.int64)
        shared = spark.sparkContext.broadcast((vocabulary, weights, share_terms(terms), total, length))
        best = texts.filter("id is not null").mapInArrow(_ranked(shared, most), "query long, id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        first = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
        names = spark.createDataFrame(pa.table({"query": pa.array(range(part.num_rows)), "row": part.column("query")}))
        result = result.union(written(first.join(F.broadcast(names), "query").join(
            asked.select(F.col("query").alias("row"), F.col("name").alias(query_column)), "row")
            .select(query_column, "rank", F.col("id").alias(id_column), "score"), "ranked"))
    return result
