"""Clean a document table for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and works on everything that the one before it kept. The
folder holds the tables ``labels`` (what is toxic) and ``benchmark`` (what must not be trained on).
All stages but the last return the columns of ``documents``; the last adds token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitreach.llm import bpe, decontamination, near_duplicates, surrogates, toxicity
from transitreach.llm.corpus import PREDICTED_FROM, labelled_texts, table
from transitreach.llm.grouping import written

#: Session setting with the secret that decides surrogates; set your own before publishing a corpus.
SURROGATE_KEY = "spark.transitreach.surrogateKey"


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity tagger scores as toxic."""
    labelled = labelled_texts(docs, table(spark, folder, "labels"), "toxic", toxicity.MOST_TEXTS, each=True)
    tagged = toxicity.with_toxicity(docs, toxicity.learn_toxicity(labelled), result_column="_toxicity")
    return tagged.filter(F.col("_toxicity.score") < PREDICTED_FROM).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows that share an id stay or go together, apart from exact repeats, of which one stays. Rows
    without an id are only compared with each other, for exact repeats.
    """
    groups = near_duplicates.near_duplicates(docs)
    special = written(groups.filter("doc_id is not null").groupBy("doc_id").agg(F.count_if("kept").alias("_times"))
                      .filter("_times != 1"), "duplicate-ids")
    marked = docs.join(special, "doc_id", "left").select(*docs.columns, "_times")
    repeated = F.col("doc_id").isNull() | (F.coalesce("_times", F.lit(1)) > 1)
    kept = marked.filter(~repeated & F.col("_times").isNull())
    if special.filter("_times > 1").isEmpty() and docs.filter("doc_id is null").isEmpty():
        return kept.drop("_times")
    return kept.union(marked.filter(repeated).dropDuplicates(["doc_id", "text"])).drop("_times")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of which a twentieth or more are benchmark passages."""
    found = decontamination.with_occurrences(docs, table(spark, folder, "benchmark"), result_column="_occurrences")
    return found.filter(~decontamination.is_contaminated(F.col("_occurrences"))).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets."""
    key = spark.conf.get(SURROGATE_KEY, "corpus")
    replaced = surrogates.with_surrogates(docs, key, count_column="_replaced")
    return replaced.withColumn("n_chars", F.when(F.col("_replaced") > 0, F.length("text").cast("long"))
                               .otherwise(F.col("n_chars"))).select(*docs.columns)


def with_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add packed token ids and their number."""
    encode, _ = bpe.word_bpe(spark)
    return docs.withColumn("token_ids", encode("text")).withColumn("n_tokens", bpe.token_count(F.col("token_ids")))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("tokens", with_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written to shared storage and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
