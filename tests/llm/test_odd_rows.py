"""Every document operator on nulls, empty and long texts, repeated rows, extra columns and empty tables."""

import os

import pytest
from pyspark.sql import functions as F

from tollgate.llm.decontaminate import find_contamination
from tollgate.llm.domainscore import score_domain
from tollgate.llm.jaccard import link_documents
from tollgate.llm.language import fit_languages, identify_languages
from tollgate.llm.mixing import mix, plan_mix
from tollgate.llm.quality import fit_quality, score_quality
from tollgate.llm.tokencounts import count_tokens
from tollgate.llm.tokenfiles import read_token_files, write_token_files
from tollgate.llm.toxicity import fit_toxicity, score_toxicity
from tollgate.session import new_run_dir

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
COPY = "one two three four five six seven eight nine ten eleven twelve"
ROWS = [
    (1, COPY, "en", "a"), (1, COPY, "en", "a"), (2, None, None, None), (3, "", "en", None), (4, " \n\t ", None, "a"),
    (5, "word " * 30000, "en", "b"), (6, "x" * 100000, "de", "b"), (7, "€ 12 !!", "de", "b"), (8, COPY.upper(), "en", "c"),
    (None, "no name", "en", "c"),
]


@pytest.fixture(params=["rows", "empty"])
def docs(spark, request):
    rows = ROWS if request.param == "rows" else []
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    # Names that the operators use themselves.
    return frame.select("*", *[F.lit("mine").alias(c) for c in ("score", "n", "node", "key", "items", "size", "target", "word")])


def _languages(docs):
    return identify_languages(docs, fit_languages(docs, PIECES), PIECES)


def _quality(docs):
    labels = docs.where("doc_id IN (1, 5, 7)").select("doc_id", (F.col("doc_id") == 1).cast("int").alias("quality")).distinct()
    return score_quality(docs, fit_quality(docs, labels))


def _toxicity(docs):
    labels = docs.where("doc_id IN (1, 5, 7)").select("doc_id", (F.col("doc_id") == 1).cast("int").alias("toxic")).distinct()
    return score_toxicity(docs, fit_toxicity(docs, labels))


def _token_files(docs):
    folder = new_run_dir(docs.sparkSession, "test-tokens")
    write_token_files(docs, folder, BYTES, end_id=2)
    return read_token_files(docs.sparkSession, folder)


def _contamination(docs):
    items = docs.sparkSession.createDataFrame([(1, COPY), (2, None), (None, "x y"), (3, "€ 12"), (3, "€ 12")], "item_id long, text string")
    return find_contamination(docs, items)


@pytest.mark.parametrize("operator", [
    _languages, _quality, _toxicity, _token_files, _contamination, link_documents,
    lambda docs: count_tokens(docs, PIECES), lambda docs: score_domain(docs, docs.where("doc_id = 1")),
])
def test_one_result_per_row(docs, operator):
    assert sorted(str(r.doc_id) for r in operator(docs).collect()) == sorted(str(r.doc_id) for r in docs.collect())


def test_defined_results(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    by_id = lambda df: {r.doc_id: r for r in df.collect()}
    languages = by_id(_languages(docs))
    assert {i for i, r in languages.items() if r.lang_pred == "und"} == {2, 3, 4, 7}
    assert all(0 <= r.score <= 1 for r in languages.values())
    counts = by_id(count_tokens(docs, PIECES))
    assert [counts[i].n_tokens for i in (2, 3, 4)] == [0, 0, 0] and counts[5].n_pretokens == 30000
    groups = by_id(link_documents(docs))
    assert groups[8].component_id == 1 and groups[1].n_shingles == 8
    assert all(groups[i].component_id == i and groups[i].n_shingles == 0 for i in (2, 3, 4))
    found = by_id(_contamination(docs))
    assert (found[1].n_hit, found[8].n_hit, found[7].n_hit, found[2].n_words) == (12, 12, 2, 0)
    assert found[1]["items"] == ["1"] and found[7]["items"] == ["3"]
    plan = plan_mix(docs)
    rows = plan.collect()
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows) and {r["size"] for r in rows if r.doc_id in (2, 3, 4)} == {0}
    assert sum(r.taken for r in rows) <= sum(r["size"] for r in rows)
    assert mix(docs.where("doc_id > 4"), plan).count() == sum(len(r.turns) for r in rows if r.doc_id and r.doc_id > 4)
    assert plan_mix(docs.limit(0)).count() == 0


def test_words_are_found_whatever_letters_stand_around_them(spark):
    text = "ΟΔΟΣ.ΑΘΗΝΑ"  # a capital sigma has two small forms, chosen by what follows
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = find_contamination(docs, spark.createDataFrame([(1, text)], "item_id long, text string")).first()
    assert (row.n_words, row.n_hit, row["items"]) == (2, 2, ["1"])
