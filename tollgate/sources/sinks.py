"""Writing results.  Changes never overwrite a path they read from: each
next table goes to a new folder chosen by the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as JSON lines with explicit nulls (nested fields included)."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
