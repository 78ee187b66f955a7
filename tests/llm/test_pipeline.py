"""The corpus pipeline and each of its stages on documents made up for the test."""

import random

import pytest

import corpus_pipeline

WORDS = "river stone light garden window paper silver morning travel bridge market winter copper letter".split()
SHARED = "This line stands in very many documents, word for word."


def _prose(rng, count=120):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing"]) for _ in range(count))


@pytest.fixture(scope="module")
def corpus(spark):
    from freshtable.session import new_run_dir
    rng = random.Random(8)
    folder = new_run_dir(spark, "pipeline-test")
    texts = {k: _prose(rng) for k in range(100)}
    texts |= {k: " ".join(word.upper() + "!!" for word in _prose(rng).split()) for k in range(100, 200)}
    item = _prose(rng, 40)
    texts[3] = f"{texts[3]} {item} {texts[4]}"                    # holds a benchmark item
    texts |= {k: f"{texts[k]}\n{SHARED}" for k in range(10, 16)}
    texts[20], texts[21] = texts[22], texts[22]                   # three copies
    rows = [(k, text, "en", None, len(text), 7) for k, text in texts.items()] + [(None, texts[50] + " x", None, None, len(texts[50]) + 2, 7)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_lines int"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 100)) for k in range(200) if k % 3], "doc_id long, quality int"
                          ).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_keeps_what_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    before = {row.doc_id: row for row in docs.collect()}
    changes = {"quality classifier": set(range(100, 200)), "line dedup": set(), "near-copy dedup": {21, 22},
               "benchmark decontamination": {3}}
    assert [name for name, _ in corpus_pipeline.STAGES] == [*changes, "sequence packing"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, corpus)
        assert out.dtypes == docs.dtypes
        found = {row.doc_id: row for row in out.collect()}
        if name == "near-copy dedup":                             # the junk texts may be near copies of each other
            found = {k: row for k, row in found.items() if k is None or k < 100}
            assert {k for k in before if k is None or k < 100} - set(found) == changes[name]
        else:
            assert set(before) - set(found) == changes[name]
        for k, row in found.items():
            if name == "line dedup" and k in range(10, 15):
                assert row.text == before[k].text.split("\n")[0] and row.n_lines == 7
            else:
                assert row == before[k]


def test_the_whole_pipeline(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    kept = {row.doc_id for row in rows}
    assert kept == {None, *range(100)} - {3, 21, 22}
    places = sorted((row.sequence_id, row.offset, row.length) for row in rows)
    for (sequence, offset, length), (following, begin, _) in zip(places, places[1:]):
        assert begin == (offset + length if following == sequence else 0)
