"""Joins, searches and files against brute force or an exact round trip."""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tollgate.llm import jaccard
from tollgate.llm import queries as Q
from tollgate.llm.decontaminate import find_contamination
from tollgate.llm.eliasfano import EliasFano
from tollgate.llm.exchange import HASH_BITS, _pack, _unpack, add_up, received, send
from tollgate.llm.nearest import nearest
from tollgate.llm.tokenfiles import Encoder, TokenFile, _KnownUnits, write_token_files
from tollgate.llm.wordhash import shingle_sets, slices
from tollgate.operators.components import connected


def _groups(rows, length, percent):
    """Component of each row, by comparing every pair."""
    sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append({tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


@pytest.mark.parametrize("comparisons", [16, 0])
def test_near_duplicates(spark, monkeypatch, comparisons):
    """Also with as many rounds of leaders as possible; no pair is verified twice."""
    monkeypatch.setattr(jaccard, "COMPARISONS", comparisons)
    monkeypatch.setattr(jaccard, "COMPARED", 5)
    verify, seen = jaccard._verify, []

    def record(pairs, *rest):
        seen.extend(frozenset(map(int, pair)) for pair in pairs.collect())
        return verify(pairs, *rest)

    monkeypatch.setattr(jaccard, "_verify", record)
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [pick.choice(words) for _ in range(90)]
    texts = [" ".join(pick.choice(words) for _ in range(pick.randint(1, 80))) for _ in range(40)] + [None, "", "a", "A"]
    for _ in range(60):  # near copies, many of them further from each other than from the original
        copy = list(base)
        for _ in range(pick.randint(0, 4)):
            copy[pick.randrange(len(copy))] = pick.choice(words)
        texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    got = jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert sorted(map(tuple, got.collect())) == _groups(rows, 4, 85)
    assert seen and len(seen) == len({*seen}) and all(len(pair) == 2 for pair in seen)


def test_near_copies_meet_once_a_passage(spark, monkeypatch):
    """Copies have whole passages in common, but need no meeting at each shingle of them."""
    keep, tables = jaccard.stored, {}

    def record(df, name):
        tables[name] = keep(df, name)
        return tables[name]

    monkeypatch.setattr(jaccard, "stored", record)
    rows = [(2 * i + j, " ".join([*(f"w{i}x{k}" for k in range(300)), f"end{j}"])) for i in range(20) for j in range(2)]
    got = jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert sorted(map(tuple, got.collect())) == _groups(rows, 4, 85)
    assert tables["meetings"].count() == len(rows)


@pytest.mark.parametrize("few", [0, 500])
def test_components_of_long_paths_and_stars(spark, few):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(30)] + [(7, 7)]
    got = connected(spark.createDataFrame(edges, "a long, b long"), few).collect()
    assert len(got) == 61 + 30 - 0 and len({r.root for r in got}) == 2
    assert len({r.root for r in got if r.node <= 60}) == 1


def test_benchmark_passages(spark, odd):
    docs, items = (spark.read.parquet(os.path.join(odd, f"{t}.parquet")) for t in ("documents", "benchmark"))
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (t or "").encode()))
    windows = {}
    for item in items.collect():
        words = split(item.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item.item_id))
    want = []
    for doc in docs.collect():
        words, hit, found = split(doc.text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= ids
        want.append((doc.doc_id, len(words), len(hit), sorted(found), bool(hit)))
    assert any(w[-1] for w in want)
    assert sorted(map(tuple, find_contamination(docs, items).collect())) == sorted(want)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    points = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(500, 6)) * rng.random((500, 1)))]
    points += [(500 + i, points[0][1]) for i in range(30)] + [(600, None), (601, [0.0] * 6), (602, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (603, [float("nan")] * 6), points[3]]
    frame = spark.createDataFrame(points, "vec_id long, embedding array<double>")
    good = dict(p for p in points if p[0] < 600)
    ids, matrix = np.array([*good]), np.array([*good.values()])
    want = set()
    for query in ids[ids % 20 == 0]:
        score = (matrix * good[query]).sum(1)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:20]
        want |= {(int(query), n + 1, int(ids[i])) for n, i in enumerate(order)}
    exact = {(r.query_id, r["rank"], r.vec_id) for r in nearest(frame.where("vec_id % 20 = 0"), frame).collect()}
    assert exact == want
    assert nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_nearest_vectors_that_tie(spark):
    """Few different inner products; also columns with clashing names."""
    rng = np.random.default_rng(8)
    matrix = rng.integers(0, 2, (700, 12)).astype(float)
    ids = rng.permutation(700)
    frame = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, matrix, strict=True)], "vec_id long, embedding array<double>")
    frame = frame.selectExpr("*", "1 AS size", "2 AS shard", "3 AS score", "4 AS copy")
    want = set()
    for query, vector in zip(ids, matrix, strict=True):
        if query % 20 == 0 and vector.any():
            score, used = matrix @ vector, matrix.any(1)
            order = [i for i in np.lexsort((ids, -score)) if ids[i] != query and used[i]][:20]
            want |= {(int(query), n + 1, int(ids[i]), score[i]) for n, i in enumerate(order)}
    assert {tuple(r) for r in nearest(frame.where("vec_id % 20 = 0"), frame).collect()} == want


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 2**40], sorted(random.Random(1).choices(range(10**7), k=3000))])
def test_elias_fano(values):
    coded = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.int64)).to_bytes())
    assert coded.decode().tolist() == values
    assert [coded.select(i) for i in range(0, len(values), 97)] == values[::97]


def test_token_files_hold_what_the_tokenizer_gives(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    path = Q.vocabulary("byte_bpe_50k.json")
    plain, docs = Tokenizer.from_file(path), spark.read.parquet(os.path.join(odd, "documents.parquet"))
    write_token_files(docs, str(tmp_path / "tokens"), path, end_id=2)
    want = {r.doc_id: plain.encode(r.text or "", add_special_tokens=False).ids + [2] for r in docs.collect()}
    seen = []
    for entry in spark.read.parquet(str(tmp_path / "tokens/manifest")).orderBy("start").collect():
        file = TokenFile(str(tmp_path / "tokens" / entry.file))
        for i, doc in enumerate(file.doc_ids()):
            assert file.document(i).tolist() == want[doc]
            seen.append(doc)
    assert seen == sorted(want)


def test_pipeline_stages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        assert 0 < kept.select("doc_id").distinct().count() <= docs.count()
        docs = kept
    result = corpus_pipeline.run(spark, sf001)
    assert result.count() == docs.count()
    assert result.agg(F.min("start")).first()[0] == 0


def test_units_encode_like_whole_texts():
    """Also when the known units are forgotten between and within batches."""
    with open(Q.vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = Encoder(file.read(), end_id=None)
    encoder._known = _KnownUnits(most=300)
    pick, parts = random.Random(1), ["a", "b", " ", "  ", "\n", "é", "中", "'s", "1", " the", "<|endoftext|>", "!", "😀", "\t", "\x85"]
    for _ in range(40):
        texts = ["".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(50)]
        for _, data, offsets in slices(pa.array(texts)):
            ids, lengths = encoder.encode(data, offsets)
        whole = [encoder._tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert lengths.tolist() == [len(x) for x in whole]
        assert ids.tolist() == [i for x in whole for i in x]


@pytest.mark.parametrize(("most", "width"), [(0, 1), (255, 1), (256, 2), (2**32 - 1, 4), (2**32, 5), (2**63, 8)])
def test_counts_are_sent_in_as_few_bytes_as_they_need(most, width):
    numbers = np.array([0, most, most // 3], np.uint64)
    sent = pa.scalar(_pack(numbers), pa.binary())
    assert len(sent.as_py()) == 1 + 3 * width
    assert _unpack(sent).tolist() == numbers.tolist()
    assert len(_unpack(pa.scalar(_pack(numbers[:0]), pa.binary()))) == 0


def test_counts_of_all_chunks_come_back():
    rng, ranges = np.random.default_rng(5), 3
    hashes = [np.unique(rng.integers(0, 1 << HASH_BITS, 500, np.uint64) >> np.uint64(49) << np.uint64(49)) for _ in range(4)]
    counts = [rng.integers(0, 1 << 33, (2, len(h)), np.uint64) for h in hashes]
    sent = pa.concat_tables(send(i, h, c, ranges) for i, (h, c) in enumerate(zip(hashes, counts, strict=True)))
    sums = pa.concat_tables(add_up(sent.filter(pc.equal(sent["range"], i))) for i in range(ranges))
    for i, h in enumerate(hashes):
        want = [[sum(int(c[k][g == x].sum()) for g, c in zip(hashes, counts, strict=True)) for x in h] for k in range(2)]
        assert received(sums.filter(pc.equal(sums["chunk"], i)), 2).tolist() == want


def test_hashing_long_columns_takes_little_memory():
    texts = pa.array([" ".join(f"w{i}x{k}" for k in range(2000)) for i in range(300)])
    list(slices(texts))
    tracemalloc.start()
    for _, data, offsets in slices(texts):
        shingle_sets(data, offsets, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20
