"""Corpus jobs: each takes (spark, folder), reads whole tables there and returns one row per document or vector."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitreach.llm import (bpe, decontamination, embedding_duplicates, lexical_search, near_duplicates, packing, quality,
                             surrogates, token_counts, toxicity)
from transitreach.llm.grouping import written
from transitreach.llm.token_rounds import SteppedBpe
from transitreach.operators.joins import small_side

#: Lowest score at which a document is predicted to carry label 1.
PREDICTED_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """Which of ``parts`` equal shares a document is in, by its id alone; an id that is null is in none."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int, each: bool = False) -> DataFrame:
    """About ``most`` documents that are labelled 0 or 1, or as many of ``each`` label: doc_id, text and the label.

    Ids are chosen by a hash before any text is read. They are few, so no text is shuffled to find its
    label. An id with both labels counts as 1.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias(label))
    counts = {row[label]: row["count"] for row in known.groupBy(label).count().collect()}
    share = [most / max(1, counts.get(value, 0) if each else sum(counts.values())) for value in (0, 1)]
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * F.when(F.col(label) == 1, share[1]).otherwise(share[0]))
    return written(documents.select("doc_id", "text").join(small_side(chosen), "doc_id"), "labelled-texts")


def _scored(documents: DataFrame, score: Column, held_out: Column, *more: Column) -> DataFrame:
    return documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"), *more) \
        .withColumn("predicted", (F.col("score") >= PREDICTED_FROM).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, prediction and offending character spans of every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").filter(fold(4) != 2)
    tagger = toxicity.learn_toxicity(labelled_texts(documents, labels, "toxic", toxicity.MOST_TEXTS, each=True))
    tagged = toxicity.with_toxicity(documents, tagger)
    return _scored(tagged, F.col("toxicity.score"), fold(4) == 2, F.col("toxicity.spans").alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction of every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").filter(fold(5) != 0)
    model = quality.learn_quality(labelled_texts(documents, labels, "quality", quality.MOST_TEXTS))
    scored = quality.with_quality(documents, model)
    return _scored(scored, F.col("quality_score"), fold(5) == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicate documents that each document is in, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle_words=4)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items, and whether the document is contaminated."""
    found = decontamination.with_occurrences(table(spark, folder, "documents").select("doc_id", "text"),
                                             table(spark, folder, "benchmark"))
    hits = F.col("occurrences")
    return found.select("doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
                        F.size(hits["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(hits["items"], ",").cast("binary"), 256).alias("items_sha256"),
                        decontamination.is_contaminated(hits).alias("contaminated"))


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's token ids and of the text that they decode to."""
    encode, decode = bpe.word_bpe(spark)
    ids = F.col("ids")
    return (table(spark, folder, "documents").select("doc_id", encode("text").alias("ids"))
            .select("doc_id", bpe.token_count(ids).alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                    F.sha2(decode(ids).cast("binary"), 256).alias("decoded_sha256")))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents, each closed by token 1, in training sequences of 2048 tokens."""
    shared, closing = bpe.shared_bpe(spark, kind=SteppedBpe), (1).to_bytes(4, "little")

    def encode(texts: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(shared.value.encode_column(texts).cast(pa.binary()), closing, b"")

    pieces = packing.packed(table(spark, folder, "documents"), ids_column="text", encode=encode)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("tokens").alias("doc_tokens"),
                         "sequence_id", "offset")


def token_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Word-piece length of every document, with the length band that a batch planner would use."""
    count = token_counts.token_lengths(spark, token_counts.pieces_of_model())
    return (table(spark, folder, "documents").select("doc_id", count("text").alias("n_tokens"))
            .withColumn("band", token_counts.length_band(F.col("n_tokens"))))


def personal_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in the place of personal data and secrets."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(documents, spark.conf.get("spark.transitreach.surrogateKey", "corpus"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of near-duplicate vectors of every embedding."""
    return embedding_duplicates.near_duplicate_vectors(table(spark, folder, "embeddings"))
