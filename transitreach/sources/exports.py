"""Load raw CSV exports of a table whose columns are declared.

Headings are tidied to column names, blanks and ``NA`` become null, and types come from the
declared schema, never from a guess. Rows that don't fit are set aside, not dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import unique_names
from .sinks import CSV_OPTIONS, write_table

MALFORMED = "_malformed"
FILE = "_file"
#: A line that is a whole record: closed fields only, and no carriage return except at its end.
WHOLE_RECORD = (r'^(?![\x00-\x20]+$)(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'
                r'(?:,(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+))*+\r?$')


def _value(name: str) -> Column:
    """Text as it stands; blanks and NA are null."""
    return F.when((F.trim(F.col(name)) != "") & (F.col(name) != "NA"), F.col(name))


def _rows(spark: SparkSession, source: str, schema: T.StructType, options: dict) -> DataFrame:
    """The rows of all files as text, with their file. Files are read in splits, except those with records over several lines."""
    file = F.col("_metadata.file_path")

    def read(multi_line: str) -> DataFrame:
        reader = spark.read.options(**options, enforceSchema="true", columnNameOfCorruptRecord=MALFORMED)
        return reader.option("multiLine", multi_line).schema(schema).csv(source).select("*", file.alias(FILE))

    lines = spark.read.option("lineSep", "\n").text(source)
    broken = [r[0] for r in lines.filter(~F.col("value").rlike(WHOLE_RECORD)).select(file).distinct().collect()]
    if not broken:
        return read("false")
    return read("false").filter(~F.col(FILE).isin(broken)).unionByName(read("true").filter(F.col(FILE).isin(broken)))


def load_export(spark: SparkSession, source: str, schema: T.StructType, out: str) -> DataFrame:
    """Load the CSV files under ``source`` into ``out``/loaded and return that table.

    Every file starts with the same line of headings. They must tidy to the names of ``schema``, in any
    order; headings that tidy to one name get numbers, and headings outside the schema are left out.
    Lines with too few or too many fields, and rows with text in a column of numbers, go to
    ``out``/set_aside as text. Large files are split among tasks, unless they are packed or hold line breaks in fields.
    """
    options = {**CSV_OPTIONS, "nullValue": ""}
    headings = spark.read.options(**{**options, "header": "false", "multiLine": "true"}).csv(source).first()
    names = unique_names([h or "" for h in headings or ()])
    if missing := set(schema.names) - set(names):
        raise ValueError(f"no heading for {', '.join(sorted(missing))}")
    as_text = T.StructType([T.StructField(n, T.StringType()) for n in [*names, MALFORMED]])
    raw = _rows(spark, source, as_text, options)
    typed = {f.name: _value(f.name).try_cast(f.dataType) for f in schema}
    unfit = F.col(MALFORMED).isNotNull()
    # Text always fits. Checks of it would make the generated code too long for the JVM to compile.
    for name in (f.name for f in schema if f.dataType != T.StringType()):
        unfit |= _value(name).isNotNull() & typed[name].isNull()
    # The load itself notes which files hold unfit rows, so only these are read again.
    seen = Observation()
    rows = raw.select(*[value.alias(name) for name, value in typed.items()], F.when(unfit, F.col(FILE)).alias("_unfit_in"))
    fit = rows.observe(seen, F.collect_set("_unfit_in").alias("files")).filter("_unfit_in is null")
    write_table(fit.select(*schema.names), f"{out}/loaded")
    write_table(raw.filter(unfit & F.col(FILE).isin(seen.get["files"])).drop(FILE), f"{out}/set_aside")
    return spark.read.schema(schema).parquet(f"{out}/loaded")
