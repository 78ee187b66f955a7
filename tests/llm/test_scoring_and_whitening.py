"""Resampling, whitening and language-model scores against plain Python, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from freshtable.llm import  resampling, whitening
from freshtable.llm.radix_sort import sorted_positions
from freshtable.llm.spectral import components_of

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " \n\t", "!?", "É" * 300, "word " * 3000, "x" * 500 + " y", "a b C3-d"]


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def _texts(seed, count):
    rng = random.Random(seed)
    return [" ".join(rng.choice("river Stone LIGHT café b2 mill road,".split()) + rng.choice(["", "s", "er"])
                     for _ in range(rng.randint(0, 60))) for _ in range(count)]


def test_radix_sort_gives_every_position(spark):
    rng = random.Random(1)
    rows = [(rng.choice([-5, 0, 7, 900]), rng.randint(-1 << 63, (1 << 63) - 1), k) for k in range(500)]
    rows += rows[:3]
    frame = spark.createDataFrame(rows, "a long, b long, c int").repartition(5)
    out = sorted_positions(frame, [("a", True), ("b", False)]).collect()
    assert [row[:3] for row in sorted(out, key=lambda row: row.position)] == sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [row.position for row in sorted(out, key=lambda row: row.position)] == list(range(len(rows)))
    assert sorted_positions(frame.limit(0), [("a", True)]).count() == 0
    assert [r.position for r in sorted_positions(frame.limit(1), [("a", True)]).collect()] == [0]


def test_resampling_equals_plain_python(spark, run_dir):
    texts = [*_texts(2, 300), *ODD]
    docs = [(k * 3, text, 1.0, "own") for k, text in enumerate(texts)]
    target = [text for text in _texts(3, 20) if "mill" in text] + [None]
    _table(spark, run_dir, "documents", docs, "doc_id long, text string, score double, rank string")
    _table(spark, run_dir, "benchmark", [(k, text) for k, text in enumerate(target)], "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        return [zlib.crc32(one.encode()) % 10_000 for one in word.findall((text or "").translate(LOWER))]

    s, t = (Counter(b for text in part for b in buckets(text)) for part in (texts, target))
    a, b = (sum(part.values()) + 10_000 for part in (s, t))
    rows = []
    for doc_id, text, *_ in docs:
        own = buckets(text)
        weight = sum(math.floor(1000 * math.log((t[k] + 1) * a / ((s[k] + 1) * b))) for k in own)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(own), weight, weight + noise))
    able = sorted((row for row in rows if row[1] >= 20), key=lambda row: (-row[3], row[0]))
    rank = {row[0]: k + 1 for k, row in enumerate(able[:len(able) * 10 // 100])}
    out = resampling.document_resampling(spark, run_dir).collect()
    assert sorted(map(tuple, out)) == [(*row, rank.get(row[0])) for row in rows] and rank


def test_resampling_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "one two " * 20), (1, "one two " * 20), (1, "one two " * 20), (2, None)],
                                 "doc_id long, text string")
    out = resampling.resample(docs, docs.limit(0), percent=50).collect()
    assert [row.rank for row in out if row.doc_id == 1 and row.rank] == [1]
    assert [row.rank for row in out if row.doc_id != 1] == [None, None] and len(out) == 4
    assert resampling.resample(docs.limit(0), docs).count() == 0


@pytest.mark.parametrize("values", [[3, 2, 1], [5, 5, 1], [4, 4, 4], [0, 0], [7, 2, 2, 1, 1, 1], 2.0 ** -np.arange(25)])
def test_components_of_known_spectra(values):
    turn, _ = np.linalg.qr(np.random.default_rng(4).standard_normal((len(values),) * 2))
    for axes in (np.eye(len(values)), turn):
        matrix = axes * np.array(values, float) @ axes.T
        found, vectors = components_of((matrix + matrix.T) / 2)
        assert np.allclose(found, values, atol=1e-13)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13)


def test_whitening_equals_plain_numpy(spark, run_dir):
    rng = np.random.default_rng(5)
    good = (rng.standard_normal((200, 40)) @ rng.standard_normal((40, 40)) / 10 + 0.7).astype(np.float32)
    rows = [(k, vector.tolist()) for k, vector in enumerate(good)] + [(200, good[0].tolist())]
    bad = [None, [], [None, *good[1][1:].tolist()], [math.nan, *good[1][1:].tolist()],
           [math.inf, *good[1][1:].tolist()], good[1][:7].tolist(), [3e38, *good[1][1:].tolist()]]
    _table(spark, run_dir, "embeddings", [(k, vector, "own") for k, vector in [*rows, *enumerate(bad, 900)]],
           "vec_id long, embedding array<float>, component string")
    x = np.floor(64 * np.array([vector for _, vector in rows])) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = centred @ axes[:, :32] / np.sqrt(values[:32])
    out = whitening.vector_components(spark, run_dir).toPandas()
    assert len(out) == 32 * n and set(out["n"]) == {n} and out["identity_error"].max() < 1e-9
    found = out.pivot_table(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-8)
    first = out[out["component"] == 1].sort_values("vec_id")
    assert first["deviation"].tolist() == [sum(int(v) ** 2 for v in row) for row in n * x - sums]
    assert np.allclose(out.groupby("component")["explained"].first(), values[:32] / values.sum())


def test_whitening_without_variance(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for frame, count in ((rows, 2), (rows.limit(0), 0)):
        model = whitening.fit_whitening(frame)
        assert (model.count, model.scaled.shape[1]) == (count, 0)
        assert [r[0].components for r in frame.select(whitening.whitened(spark, model)).collect()] == [[]] * count
