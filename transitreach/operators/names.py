"""Most similar names by edit distance, at any distance and without comparing every pair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def simplified(name: Column) -> Column:
    """Lower case, with each run of characters other than letters and digits as one space, none outside."""
    return F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))


def _letter_pairs(form: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(form) - 1), lambda i: F.substr(form, i, F.lit(2))))


def _comparable(names: DataFrame, candidates: DataFrame, edits: int) -> DataFrame:
    """(form, other): every pair that ``edits`` or fewer edits may part.

    One edit spoils at most two of a name's letter pairs, so that names longer than 2 * edits + 1 share one
    with all that are so near. Shorter ones meet those whose length differs by no more than the edits.
    """
    long = F.length("form") > 2 * edits + 1
    a = names.filter(long).select("form", F.explode(_letter_pairs(F.col("form"))).alias("key"))
    b = candidates.filter(F.length("other") > 1).select("other", F.explode(_letter_pairs(F.col("other"))).alias("key"))
    short = names.filter(~long).select("form", F.explode(F.sequence(F.length("form") - edits, F.length("form") + edits)).alias("key"))
    return a.join(b, "key").union(short.join(candidates.withColumn("key", F.length("other")), "key").select("key", "form", "other")) \
        .filter(F.abs(F.length("form") - F.length("other")) <= edits).select("form", "other").distinct()


def most_similar(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """(name, suggestion, edits): for every name the candidate whose simplified form is the fewest edits away.

    names: name. candidates: candidate, weight. Ties go to the greater weight, then to the first in byte
    order. Each round doubles the edits that it allows and takes on the names still without a candidate.
    Without candidates, suggestion and edits are null.
    """
    checkpoint_root(names.sparkSession)
    asked = names.select("name", simplified(F.col("name")).alias("form")).distinct()
    best_text = F.min(F.struct((-F.coalesce("weight", F.lit(0))).alias("weight"), "candidate"))
    known = candidates.filter("candidate is not null").groupBy(simplified(F.col("candidate")).alias("other")).agg(best_text.alias("text")).checkpoint()
    left = asked.filter("form is not null").select("form").distinct().checkpoint()
    found, edits = [], 1
    while not known.isEmpty() and not left.isEmpty():
        distance = F.levenshtein("form", "other", edits)
        near = _comparable(left, known, edits).withColumn("edits", distance).filter("edits >= 0").join(known, "other")
        found.append(near.groupBy("form").agg(F.min(F.struct("edits", "text")).alias("best"))
                     .select("form", "best.text.candidate", "best.edits").checkpoint())
        left = left.join(found[-1], "form", "left_anti").checkpoint()
        edits *= 2
    if not found:
        return asked.select("name", F.lit(None).cast("string").alias("suggestion"), F.lit(None).cast("int").alias("edits"))
    return asked.join(reduce(DataFrame.union, found), "form", "left").select("name", F.col("candidate").alias("suggestion"), "edits")
