"""Piece models against all segmentations; classifiers on held-out rows."""

import itertools
import os
import random
import tracemalloc
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tollgate.llm import queries as Q
from tollgate.llm.domainscore import count_chunk
from tollgate.llm.language import WordScores, fit_languages, identify_languages
from tollgate.llm.pieces import Pieces, forward, read_pieces
from tollgate.llm.tokencounts import TokenCounter, count_tokens
from tollgate.llm.toxicity import TERMS, FactorizationMachine, evidence, terms


@pytest.fixture(scope="session")
def sf1():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def _segmentations(word):
    for cuts in itertools.product((0, 1), repeat=len(word) - 1):
        edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        yield [word[a:b] for a, b in itertools.pairwise(edges)]


WORDS = sorted({b"banana", b"band", b"ban", b"a", b"nab", b"bandana", b"zz", "ñandú".encode()})
PIECES = ["an", "ban", "ana", "b", "a", "n", "band", "na"]


def test_forward_sums_all_segmentations():
    pieces = Pieces([p.encode() for p in PIECES])
    p = np.append(np.random.default_rng(1).random(len(pieces)), 0)
    got = forward(WORDS, pieces, np.ones(1), lambda v, rows: v * p[rows][:, None], np.add)[:, 0]
    of = dict(zip(pieces.texts, p, strict=False))
    want = [sum(np.prod([of.get(x, 0) for x in cut]) for cut in _segmentations(word)) for word in WORDS]
    np.testing.assert_allclose(got, want)


@pytest.mark.parametrize("times", [1, 3, 12, 4000])
def test_long_words_are_scored_whole(times):
    """Against a plain sum over all segmentations, at every length that is treated in its own way."""
    word = "東京都の情報".encode() * times  # 18 bytes
    vocabulary = ["東京", "東京都", "京都", "都", "の", "情報", "報東", "の情"]
    pieces = Pieces([p.encode() for p in vocabulary])
    p = np.vstack([np.random.default_rng(times).random((len(pieces), 2)) * [1e-2, 1e-4], np.zeros(2)])
    of = dict(zip(pieces.texts, [[Fraction(float(x)) for x in row] for row in p], strict=False))
    for language in range(2):
        ways, scale = [Fraction(1)], 0.0
        for stop in range(1, len(word) + 1):
            value = sum(ways[-size] * of[word[stop - size : stop]][language] for size in range(1, min(stop, 9) + 1) if word[stop - size : stop] in of)
            ways = [*ways[-8:], value]
            if stop % 18 == 0:  # Fractions never get too small, but slow
                unit = Fraction(float(max(ways)) if max(ways) > 1e-250 else max(ways))
                ways, scale = [Fraction(float(w / unit)) for w in ways], scale + float(np.log(float(unit)))
        want = scale + np.log(float(ways[-1]))
        np.testing.assert_allclose(WordScores(pieces, p).of([word])[0][language], want, rtol=1e-9)


def test_a_language_without_spaces_is_learnt(spark):
    # Made-up sentences; none has a space.
    pick = random.Random(7)
    make = lambda parts: "".join(pick.choice(parts) for _ in range(40))
    texts = [(i, make(["東京", "情報", "の", "都"]), "ja") if i % 2 else (i, make(["北京", "政府", "的", "市"]), "zh") for i in range(80)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = identify_languages(docs, fit_languages(docs.where("doc_id < 40"), model), model).collect()
    assert [r.lang_pred for r in sorted(found)] == [t[2] for t in texts]


def test_token_count_is_that_of_the_likeliest_segmentation():
    counter = TokenCounter(PIECES)
    loss = dict(zip(counter._pieces.texts, counter._loss, strict=False))
    want = [min((sum(loss.get(x, np.inf) for x in cut), len(cut)) for cut in _segmentations(word))[1] for word in WORDS]
    assert counter.count(WORDS).tolist() == want


def test_long_pieces_of_the_vocabulary_are_one_token():
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counter = TokenCounter(pieces)
    words = sorted(f"▁{w}".encode() for w in ("information", "government", "experience", "development"))
    assert counter.count(words).tolist() == [1] * 4
    assert counter._pieces.known == len(set(pieces)) and counter._loss[-2] > counter._loss[counter._pieces.known - 1] + 3


@pytest.mark.parametrize("times", [3, 30, 20_000])
def test_a_long_word_is_one_pretoken_and_never_cut(spark, times):
    # Made-up words without spaces.
    texts = ["internationalgovernment" * times, "東京都の情報" * times]
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = count_tokens(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), model).collect()
    counter = TokenCounter(read_pieces(model))
    loss = dict(zip(counter._pieces.texts, counter._loss.tolist(), strict=False))
    for row in got:
        word = f"▁{texts[row.doc_id]}".encode()
        best = [(0.0, 0)]
        for stop in range(1, len(word) + 1):
            ways = ((best[at], loss.get(word[at:stop])) for at in range(max(0, stop - 48), stop))
            best.append(min((before + more, n + 1) for (before, n), more in ways if more is not None))
        assert (row.n_pretokens, row.n_tokens) == (1, best[-1][1])


def test_languages_of_held_out_documents(spark, sf01):
    truth = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang")
    held = Q.document_languages(spark, sf01).where("held_out").join(truth, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_quality_of_held_out_documents(spark, sf01):
    truth = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    held = Q.quality_scores(spark, sf01).where("held_out").join(truth, "doc_id")
    right = held.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("right")).collect()
    assert len(right) == 2 and all(r.right > 0.9 for r in right)


def test_toxicity_of_held_out_documents(spark, sf1):
    truth = spark.read.parquet(os.path.join(sf1, "labels.parquet")).where("toxic IS NOT NULL")
    held = Q.toxicity_scores(spark, sf1).where("held_out").join(truth, "doc_id")
    right = dict(held.groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).collect())
    assert right[0] > 0.99 and right[1] > 0.8


def test_toxicity_of_words_that_only_count_together():
    """Two words are harmless alone; made-up texts have one, the other, both or neither."""
    pick, texts, labels = random.Random(3), [], []
    for _ in range(900):
        has = pick.random() < 0.5, pick.random() < 0.5
        words = [f"w{pick.randrange(300)}" for _ in range(20)] + [w for w, there in zip(("mob", "islanders"), has, strict=True) if there]
        texts.append(" ".join(pick.sample(words, len(words))))
        labels.append(int(all(has)))
    found, labels = list(terms(pa.array(texts))), np.array(labels)
    model = FactorizationMachine(evidence(found[:700], labels[:700]))
    for _ in range(5):
        for at, label in zip(found[:700], labels[:700], strict=True):
            model.learn(at, label)
    right = np.array([(model.score(at) >= 0.5) == label for at, label in zip(found[700:], labels[700:], strict=True)])
    assert right.mean() > 0.97


def test_pairs_are_summed_like_one_by_one():
    rng, at = np.random.default_rng(1), np.array([3, 5, 900])
    model = FactorizationMachine(rng.normal(size=TERMS), rng.normal(size=(TERMS + 1, 5)))
    value = model.evidence[at] / np.sqrt(1 + (model.evidence[at] ** 2).sum())
    w = model.weights[at]
    pairs = sum(w[i, 1:] @ w[j, 1:] * value[i] * value[j] for i, j in itertools.combinations(range(3), 2))
    np.testing.assert_allclose(model.score(at), 1 / (1 + np.exp(-(model.weights[-1, 0] + w[:, 0] @ value + pairs))))


def test_domain_scores_prefer_what_reads_like_the_target(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    mean = dict(Q.domain_scores(spark, sf01).join(labels, "doc_id").groupBy("quality").agg(F.avg("score")).collect())
    assert mean[1] < mean[0]


def test_counting_ngrams_takes_little_memory():
    docs = pa.table({"text": [" ".join(f"w{i * k % 9973}" for k in range(2000)) for i in range(300)], "target": [i % 2 == 0 for i in range(300)], "chunk": [0] * 300})
    count_chunk(docs, 4)
    tracemalloc.start()
    count_chunk(docs, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 72 * 300 * 2000  # bytes a word


def test_domain_scores_count_every_word_and_pair_by_itself(spark):
    from tollgate.llm.domainscore import SMOOTHING, score_domain

    # Made-up words: so many distinct pairs that tables of a fixed size would mix them up.
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 300_000, 20_000)) for _ in range(40)] + ["b a b a c", "A b", "", None]
    rows = [*enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    target = {*range(0, 44, 2)}
    got = {r.doc_id: r for r in score_domain(docs, docs.where("doc_id % 2 = 0")).collect()}
    assert len(got) == len(rows) and got[42].score is None and got[43].n_words == 0

    split = {i: (text or "").lower().split() for i, text in rows}
    vocabulary = len({w for words in split.values() for w in words})
    for column, chosen in (("target_loss", target), ("background_loss", {*split})):
        alone = Counter(w for i in chosen for w in split[i])
        contexts = Counter(w for i in chosen for w in ["", *split[i]][:-1] if split[i])
        pairs, total = Counter(p for i in chosen for p in itertools.pairwise(["", *split[i]])), alone.total()
        for i in (0, 1, 40, 41):
            own, loss = i in chosen, 0.0
            for v, w in itertools.pairwise(["", *split[i]]):
                p = (alone[w] - own + 0.5) / (total - own + 0.5 * vocabulary)
                loss -= np.log((pairs[v, w] - own + SMOOTHING * p) / (contexts[v] - own + SMOOTHING))
            np.testing.assert_allclose(got[i][column], loss / len(split[i]))


LONG = " ".join(["The bridge was closed for repairs until spring."] * 6)


@pytest.mark.parametrize("page, text", [
    ("<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>a &lt;b&gt;&nbsp; c<b>d</b><p>e</article><footer>(c) us</footer>", "Title a <b> cd e"),
    ("<article><p>Text.</p><div class='ad'>Buy this now, it is very good</div><section id='comments'><p>nice</p></section></article>", "Text."),
    ("<p title='a>b'>q</p><script>if (a < b) '</p>'</script>r", "q r"),
    (f"<div class='content with-sidebar'><p>{LONG}</p><div class=sidebar><p>{LONG}</p></div></div>", LONG),
    (f"<div><p>{LONG}</p><p>{LONG}</p></div><article><h3>More</h3><p>A short teaser.</p></article>", f"{LONG} {LONG}"),
    (f"<div><a href=/>Home</a></div><div>Since 1990</div><div><a href=/b>Shop</a></div><p>{LONG}</p><p>Yes.</p><p>{LONG}</p>", f"{LONG} Yes. {LONG}"),
    (f"<div><a href=/>Home</a></div><p>{LONG}</p><div><a href=/b>Shop</a></div>", LONG),
    (f"<article><h1>Storm</h1><p><a href=/j>Jane Roe</a></p><p>{LONG}</p></article>", f"Storm Jane Roe {LONG}"),
    (f"<article><p>{LONG}</p><p><a href=/x>Read the full report of the council on the old bridge</a></p><p>{LONG}</p></article>",
     f"{LONG} Read the full report of the council on the old bridge {LONG}"),
    (f"<form action=/><div class=nav><a href=/>Home</a></div><h1>Storm</h1><p>{LONG}</p><p>{LONG}</p></form>", f"Storm {LONG} {LONG}"),
    (f"<article><p>{LONG}</p><form><p>Send us your address to get news</p></form></article>", LONG),
    (f"<h1>Storm hits</h1><p><a href=/j>Jane Roe</a></p><p>{LONG}</p><p>{LONG}</p>", f"Storm hits {LONG} {LONG}"),
    ("plain", "plain"), ("", ""), (None, ""), ("<a \"" * 20000, None),
])
def test_main_text(spark, page, text):
    from tollgate.llm.maintext import extract_main_text

    row = extract_main_text(spark.createDataFrame([(1, None, page)], "page_id long, url string, html string")).first()
    assert row.n_chars == len(row.text) and (text is None or row.text == text)


def test_main_text_of_odd_tables(spark):
    from tollgate.llm.maintext import extract_main_text

    rows = [(1, None, "<p>a"), (1, None, "<p>a"), (None, "u", "<p>b")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS text", "7 AS n_chars")
    assert sorted(map(tuple, extract_main_text(frame).collect()), key=str) == [(1, None, "a", 1), (1, None, "a", 1), (None, "u", "b", 1)]
    assert extract_main_text(frame.limit(0)).count() == 0
