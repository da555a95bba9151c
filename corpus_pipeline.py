"""From raw documents to token files for training.

:data:`STAGES` lists the steps in order.  Each takes the documents that the step
before it kept and the folder with the other tables.  :func:`run` writes what
each step returns below the shared checkpoint folder and reads it for the next,
so a lost executor never sets the job back by more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.decontaminate import find_contamination
from tollgate.llm.jaccard import link_documents
from tollgate.llm.mixing import mix, plan_mix
from tollgate.llm.quality import fit_quality, score_quality
from tollgate.llm.queries import vocabulary
from tollgate.llm.tokenfiles import read_token_files, write_token_files
from tollgate.llm.work import small, stored
from tollgate.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_quality(docs, weights).where("score >= 0.5").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    groups = stored(link_documents(docs), "groups")
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    kept = docs.join(small(copies), "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(small(repeated), "doc_id", "left_anti")
    more = kept.join(small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.select(docs.columns).union(more.select(docs.columns))


def keep_clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = find_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    leaks = stored(found.where("contaminated").select("doc_id").distinct(), "leaks")
    return docs.join(small(leaks), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Read each source as often as its weight asks for, in the order of the mix."""
    return mix(docs, stored(plan_mix(docs), "mix"))


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token files; return where each document lies in them."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(docs, folder, vocabulary("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", keep_clean),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``<root>/documents.parquet``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), "stage-" + "".join(c if c.isalnum() else "-" for c in name))
    return docs
