"""Paths as Spark sees them: local folders, HDFS or object stores alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.session import new_run_dir


def _path(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), p


def exists(spark: SparkSession, path: str) -> bool:
    system, p = _path(spark, path)
    return system.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    system, p = _path(spark, path)
    return system.exists(p) and system.getFileStatus(p).isDirectory()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: what was computed survives lost executors and is
    not computed twice.  Unlike a cached frame it is never taken for the
    result of a later, equal query over changed files.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
