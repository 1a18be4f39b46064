"""Writers: Parquet tables, CSV files and geometry layers.

CSV follows the common spreadsheet conventions: a header row, ``NA`` for
nulls, fields holding a comma or a double quote enclosed in double quotes
with inner quotes doubled, and no trimming of leading or trailing spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write Parquet. Rows of one partition folder are brought together first, so it holds few files."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as header CSV files under ``path`` (one file per partition)."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` (or any header CSV) with a declared schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def write_layer(df: DataFrame, path: str, srid: int, geom_col: str = "geom_wkt", tile_ft: float | None = None,
                mode: str = "overwrite") -> str:
    """Write a geometry layer: attributes, WKT geometry and its coordinate system.

    With ``tile_ft`` rows carry planar ``x``/``y`` columns and are partitioned
    by a coarse west-east tile, so map readers of one area prune the rest.
    """
    out = df.withColumn("srid", F.lit(int(srid)))
    parts = []
    if tile_ft and "x" in df.columns:
        out = out.withColumn("tile_x", F.floor(F.col("x") / F.lit(float(tile_ft))).cast("long"))
        parts = ["tile_x"]
    cols = [c for c in out.columns if c not in (geom_col, "srid", *parts)]
    out = out.select(*cols, geom_col, "srid", *parts)
    return write_table(out, path, parts or None, mode)
