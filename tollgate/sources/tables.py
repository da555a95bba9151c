"""Table access.  Each table is one Parquet dataset named after it below a
root folder; feeds (webhook_events, checkout_confirmations, access_requests)
may hold a row twice under one ``seq`` and are de-duplicated on read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tollgate.schemas import TABLES
from tollgate.sources.files import exists, is_folder

FEEDS = ("webhook_events", "checkout_confirmations", "access_requests")


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """``<root>/<name>.parquet`` (a file or dataset folder), else the folder
    ``<root>/<name>`` (how an appended feed is laid out)."""
    path = os.path.join(root, f"{name}.parquet")
    folder = os.path.join(root, name)
    if not exists(spark, path) and is_folder(spark, folder):
        return folder
    return path


def read_table(spark: SparkSession, root: str, name: str, dedupe: bool = True) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema.

    Feeds are reduced to one row per ``seq``: rows equal in ``seq`` are copies
    of one delivery, so keeping any one of them is exact.
    """
    df = spark.read.schema(TABLES[name]).parquet(table_path(spark, root, name))
    if dedupe and name in FEEDS:
        df = df.dropDuplicates(["seq"])
    return df


class Tables:
    """Lazy, cached-by-name access to the tables below one root folder.

    Explicit DataFrames can be supplied as overrides, which is how the next
    version of a table produced by one job is fed to another.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **overrides: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        t = Tables(self.spark, self.root)
        t._frames = dict(self._frames)
        t._frames[name] = df
        return t


def register_views(spark: SparkSession, root: str, names=None) -> None:
    """Register temp views of the domain tables, for SQL users."""
    for name in names or [n for n in TABLES if n != "payment_links_audit"]:
        if exists(spark, table_path(spark, root, name)):
            read_table(spark, root, name).createOrReplaceTempView(name)
