"""The operators applied to the tables of one folder.

Every function takes ``(spark, root)``, reads ``<root>/<table>.parquet`` and
returns one row per row of the table it treats.  Vocabularies come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.decontaminate import find_contamination
from tollgate.llm.domainscore import score_domain
from tollgate.llm.jaccard import link_documents
from tollgate.llm.language import fit_languages, identify_languages
from tollgate.llm.maintext import extract_main_text
from tollgate.llm.mixing import plan_mix
from tollgate.llm.nearest import nearest
from tollgate.llm.quality import fit_quality, score_quality
from tollgate.llm.tokencounts import count_tokens
from tollgate.llm.tokenfiles import read_token_files, write_token_files
from tollgate.llm.toxicity import fit_toxicity, score_toxicity
from tollgate.llm.whitening import whiten
from tollgate.session import new_run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs, model, held_out = _table(spark, root, "documents"), vocabulary("piece_bpe_32k.model"), fold(4) == 2
    languages = fit_languages(docs.where(~held_out), model)
    return identify_languages(docs, languages, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return link_documents(_table(spark, root, "documents"), length=4, percent=85)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "items"), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated"
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document, for budgets and billing."""
    return count_tokens(_table(spark, root, "documents"), vocabulary("piece_bpe_32k.model"))


def domain_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much every document reads like those labelled as good."""
    return score_domain(_table(spark, root, "documents"), _table(spark, root, "labels").where("quality = 1"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files; return where each lies and a checksum of what was read back."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(_table(spark, root, "documents"), folder, vocabulary("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source weights takes from every document."""
    return plan_mix(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document; a third of them is held out from learning."""
    docs, held_out = _table(spark, root, "documents").select("doc_id", "text"), fold(3) == 1
    weights = fit_quality(docs, _table(spark, root, "labels").where(~held_out))
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0)
    return score_quality(docs, weights).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th vector among all vectors."""
    vectors = _table(spark, root, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, root, "pages"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is; a fifth of them is held out from learning."""
    docs, held_out = _table(spark, root, "documents").select("doc_id", "text"), fold(5) == 0
    model = fit_toxicity(docs, _table(spark, root, "labels").where(~held_out))
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every vector."""
    return whiten(_table(spark, root, "embeddings"), components=4)
