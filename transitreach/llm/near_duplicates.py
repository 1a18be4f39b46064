"""Near-duplicate texts: MinHash bands, Bayesian pruning of candidates, exact check of the rest.

1. Each text becomes a set of word shingles, a code of the whole set and a MinHash signature.
   Texts with equal sets form one class, so copies cost nothing from here on.
2. Classes that agree on a band of the signature are candidates. Their signatures are compared
   batch by batch; a pair is dropped as soon as the posterior chance that it is similar enough
   falls under the chosen miss probability (Satuluri and Parthasarathy, "Bayesian Locality
   Sensitive Hashing for Fast Similarity Search", 2012).
3. What is left hangs together in small clusters, in which links are decided on full sets.

Pairs that are already connected are not compared again, and every step hands on a spanning
forest, never all pairs. Large buckets and clusters are worked on in pairs of bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitreach.llm.grouping import Forest, binary_rows, in_block_pairs, limit_batches, run_starts, whole_groups, written
from transitreach.llm.word_codes import SPACED, Words, mix, word_slices
from transitreach.operators.components import connected_components

#: 25 bands of 5 values: a pair of similarity 0.8 shares no band with a chance of 5e-5.
BANDS, BAND_VALUES = 25, 5
HASHES = BANDS * BAND_VALUES
#: Signature values compared before each decision.
BATCH = 25
#: Most classes, and most shingles, that one block holds.
BLOCK_CLASSES, BLOCK_SHINGLES = 1_000, 2_000_000

_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
_FLIPS, _FACTORS = _SEEDS[:HASHES].astype(np.uint32), _SEEDS[HASHES:].astype(np.uint32) | np.uint32(1)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words as sorted codes; a shorter text is one run."""
    count = np.diff(words.bounds)
    per_text = np.where(count > 0, np.maximum(1, count - size + 1), 0)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    if not bounds[-1]:
        return [np.zeros(0, np.uint64)] * len(count)
    first = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], per_text)
    length = np.repeat(np.minimum(count, size), per_text)
    codes = words.codes()
    shingles = codes[first]
    for step in range(1, size):
        longer = mix(shingles * np.uint64(3) + codes[np.minimum(first + step, len(codes) - 1)])
        shingles = np.where(length > step, longer, shingles)
    return [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures of sets that are not empty, one row each."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), HASHES), np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat((values ^ _FLIPS[k]) * _FACTORS[k], starts)
    return out


def least_matches(similarity: float, miss: float) -> list[tuple[int, int, int]]:
    """(from, to, fewest matches up to there) for each batch of signature values.

    With a uniform prior, m matches in n values leave a chance of P(Binomial(n + 1, s) <= m)
    that the true similarity is s or more.
    """
    out = []
    for end in range(BATCH, HASHES + 1, BATCH):
        chance, matches = 0.0, -1
        while chance < miss:
            matches += 1
            chance += comb(end + 1, matches) * similarity ** matches * (1 - similarity) ** (end + 1 - matches)
        out.append((end - BATCH, end, matches))
    return out


def _describe(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in word_slices(batch.column("text"), SPACED):
                sets = shingle_sets(words, size)
                full = [s for s in sets if len(s)]
                signed = iter(signatures(full) if full else ())
                sums = [set_code(s) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(low, high - low), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([a for a, _ in sums], pa.int64()), pa.array([b for _, b in sums], pa.int64()),
                    pa.array([next(signed).tobytes() if len(s) else None for s in sets], pa.binary()),
                ], ["id", "n_shingles", "code_a", "code_b", "signature"])
    return run


def set_code(codes: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set of codes, whatever the order."""
    twice = mix(codes ^ np.uint64(0x5851F42D4C957F2D))
    return int(codes.sum(dtype=np.uint64).view(np.int64)), int(twice.sum(dtype=np.uint64).view(np.int64))


def _candidates(batches_of_values: list[tuple[int, int, int]]):
    """Spanning forests of the pairs that the signature comparison leaves in each bucket."""
    keys = ["bucket", "low", "high"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            starts = np.append(run_starts(table, keys), table.num_rows)
            signed = binary_rows(table.column("signature"), np.uint32)[0].reshape(-1, HASHES)
            vertex, own = table.column("vertex").to_numpy(), table.column("own").to_numpy()
            crossing = table.column("low").to_numpy() != table.column("high").to_numpy()
            end = np.repeat(starts[1:], np.diff(starts))
            forest, found, apart = Forest(table.num_rows), [], 1
            left = np.flatnonzero(np.arange(table.num_rows) + 1 < end)
            while len(left):
                a = left[forest.labels[left] != forest.labels[left + apart]]
                a = a[~crossing[a] | (own[a] != own[a + apart])]
                matches = np.zeros(len(a), np.int64)
                for low, high, least in batches_of_values:
                    matches += (signed[a, low:high] == signed[a + apart, low:high]).sum(1)
                    a, matches = a[matches >= least], matches[matches >= least]
                found += [(i, i + apart) for i in a.tolist() if forest.join(i, i + apart)]
                forest.settle()
                apart += 1
                left = left[left + apart < end[left]]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(vertex[pairs[:, 0]]), pa.array(vertex[pairs[:, 1]])], ["a", "b"])
    return run


def _full_sets(size: int):
    """Shingle sets of the texts that stand for a class, as packed codes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("code_a").to_numpy(), batch.column("code_b").to_numpy()
            for low, high, words in word_slices(batch.column("text"), SPACED):
                sets = shingle_sets(words, size)
                rows = [low + i for i, s in enumerate(sets) if set_code(s) == (a[low + i], b[low + i])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("cluster", "vertex", "blocks")]
                    + [pa.array([sets[i - low].tobytes() for i in rows], pa.binary())],
                    ["cluster", "vertex", "blocks", "shingles"])
    return run


def _links(similarity: float):
    """Spanning forests of the pairs whose full sets are similar enough, cluster by cluster."""
    keys = ["cluster", "low", "high"]
    share = Fraction(str(similarity))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            codes, bounds = binary_rows(table.column("shingles"), np.uint64)
            vertex, own = table.column("vertex").to_numpy(), table.column("own").to_numpy()
            crossing = table.column("low").to_numpy() != table.column("high").to_numpy()
            starts, found = run_starts(table, keys), []
            for low, high in zip(starts, [*starts[1:], table.num_rows]):
                inverse = np.unique(codes[bounds[low]: bounds[high]], return_inverse=True)[1]
                at, sizes = bounds[low:high] - bounds[low], np.diff(bounds[low: high + 1])
                marked, forest = np.zeros(len(inverse), bool), Forest(high - low)
                for i in range(high - low - 1):
                    open_ = forest.labels[i + 1:] != forest.labels[i]
                    open_ &= ~crossing[low] | (own[low + i + 1: high] != own[low + i])
                    if not open_.any():
                        continue
                    mine = inverse[at[i]: at[i] + sizes[i]]
                    marked[mine] = True
                    common = np.add.reduceat(marked[inverse[at[i + 1]:]], at[i + 1:] - at[i + 1], dtype=np.int64)
                    marked[mine] = False
                    either = sizes[i + 1:] + sizes[i] - common
                    near = np.flatnonzero(open_ & (share.denominator * common >= share.numerator * either))
                    found += [(low + i, low + i + 1 + j) for j in near.tolist() if forest.join(i, i + 1 + j)]
                    forest.settle()
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(vertex[pairs[:, 0]]), pa.array(vertex[pairs[:, 1]])], ["a", "b"])
    return run


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, similarity: float = 0.8, miss: float = 1e-5) -> DataFrame:
    """Group texts whose sets of word shingles have a Jaccard similarity of ``similarity`` or more.

    Returns one row for each input row: the id, n_shingles, component_id (the smallest id that is
    reachable over links) and kept (the row's id is that smallest id). Other columns are ignored.
    Null, empty and blank texts have no shingles, link with nothing and are kept. A repeated id
    stands for each of its texts. A row without an id is compared with exact copies only; it is
    kept if none of them has an id.
    """
    limit_batches(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = written(texts.mapInArrow(
        _describe(shingle_words), "id long, n_shingles long, code_a long, code_b long, signature binary"), "signatures")
    codes = ["code_a", "code_b"]
    classes = written(
        described.filter("n_shingles > 0").groupBy(*codes)
        .agg(F.min("id").alias("first_id"), F.max("signature").alias("signature"), F.max("n_shingles").alias("size"))
        .withColumn("vertex", F.monotonically_increasing_id()), "shingle-classes")
    named = classes.filter("first_id is not null")

    bands = named.select("vertex", F.explode(F.array(*[
        F.xxhash64(F.lit(band), F.substring("signature", 4 * BAND_VALUES * band + 1, 4 * BAND_VALUES))
        for band in range(BANDS)])).alias("bucket"))
    shared = bands.groupBy("bucket").count().filter("count > 1")
    members = bands.join(shared, "bucket").join(named.select("vertex", "signature"), "vertex")
    keys = ["bucket", "low", "high"]
    candidates = (in_block_pairs(members, F.ceil(F.col("count") / BLOCK_CLASSES), "vertex")
                  .select(*keys, "own", "vertex", "signature").repartition(*keys).sortWithinPartitions(*keys)
                  .mapInArrow(_candidates(least_matches(similarity, miss)), "a long, b long"))

    clusters = connected_components(candidates).join(named.drop("signature"), "vertex")
    sizes = clusters.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    wanted = clusters.join(sizes, "root").select("vertex", F.col("root").alias("cluster"), "blocks", *codes,
                                                 F.col("first_id").alias("id"))
    full = texts.join(wanted, "id").mapInArrow(
        _full_sets(shingle_words), "cluster long, vertex long, blocks long, shingles binary")
    keys = ["cluster", "low", "high"]
    links = (in_block_pairs(full, F.col("blocks"), "vertex")
             .repartition(*keys).sortWithinPartitions(*keys)
             .select(*keys, "own", "vertex", "shingles").mapInArrow(_links(similarity), "a long, b long"))

    linked = connected_components(links).join(classes.select("vertex", "first_id"), "vertex")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component"))
    named_by = linked.join(smallest, "root").select("vertex", "component")
    labelled = (classes.select("vertex", "first_id", *codes).join(named_by, "vertex", "left")
                .select(*codes, F.coalesce("component", "first_id").alias("component")))
    return (described.select("id", "n_shingles", *codes).join(labelled, codes, "left")
            .withColumn("component", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")))
            .select(F.col("id").alias(id_column), "n_shingles", F.col("component").alias("component_id"),
                    F.col("id").eqNullSafe(F.col("component")).alias("kept")))
