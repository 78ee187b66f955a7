"""Quality, toxicity, language and rules on small tables made up for the tests."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import functions as F

from freshtable.llm import language, quality, rules, toxicity
from freshtable.llm.words import join_words, split_words, text_bytes

WORDS = "river stone light garden window paper silver morning travel bridge".split()
ODD = [None, "", "   \n\t", "x", "é" * 3000, "word " * 5000]


def _prose(rng, count=60):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing"]) for _ in range(count))


def _docs(spark, texts):
    # Columns named like ones that the operators make.
    rows = [(k, text, k * 10, "kept", 0.5) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, _id long, label string, score double")


def test_words_match_a_plain_split():
    texts = ["a  b\tc", None, "", "é\x0bü ", "one"]
    words = split_words(*text_bytes(pa.array(texts, pa.string())))
    plain = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert words.counts.tolist() == [len(x) for x in plain]
    every = join_words(words, words.start >= 0)
    assert every.to_pylist() == [" ".join(x) for x in plain]


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    good = [_prose(rng) for _ in range(80)]
    junk = [" ".join(w.upper() + "!!" for w in _prose(rng).split()) for _ in range(80)]
    docs = _docs(spark, [*good, *junk, *ODD])
    labels = spark.createDataFrame([(k, int(k < 80)) for k in range(160) if k % 4] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    scored = docs.select("doc_id", quality.quality_score(spark, model).alias("p")).collect()
    score = {row.doc_id: row.p for row in scored}
    assert all((score[k] > 0.5) == (k < 80) for k in range(0, 160, 4))
    assert all(0 <= p <= 1 for p in score.values()) and len(score) == docs.count()
    assert docs.limit(0).select(quality.quality_score(spark, model)).count() == 0
    untaught = quality.train_quality(docs, labels.limit(0))
    assert docs.select(quality.quality_score(spark, untaught).alias("p")).distinct().collect()[0].p == 0.5


def test_toxicity_chain_on_held_out_texts(spark):
    rng = random.Random(2)
    texts = [_prose(rng) for _ in range(200)]
    for k in range(0, 200, 2):   # made-up abuse
        texts[k] += " you idiot" if k % 4 else " pathetic scum"
    docs = _docs(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(k, int(k % 2 == 0)) for k in range(200) if k % 5],
                                   "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    assert model.names == ["insult", "contempt", "toxic"]
    assert [len(w) for w in model.chain_weights] == [0, 1, 2]
    found = {row.doc_id: row.t for row in docs.select(
        "doc_id", toxicity.toxicity_of(spark, model).alias("t")).collect()}
    assert all((found[k].toxic >= 0.5) == (k % 2 == 0) for k in range(0, 200, 5))
    assert len(found) == 200 + len(ODD)
    untaught = toxicity.train_toxicity(docs, labels.limit(0))
    assert docs.select(toxicity.toxicity_of(spark, untaught).alias("t")).where("t.toxic > 0.01").count() == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    stems = {"aa": "lorem ipsum dolor amet", "bb": "quick brown jumps lazy", "cc": "zwölf boxkämpfer jagen viktor"}
    rows = [(lang, " ".join(rng.choice(words.split()) for _ in range(30)))
            for _ in range(30) for lang, words in stems.items()]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)] + [(None, None, None), (7, "aa", None)],
                                 "doc_id long, lang string, text string")
    model = language.train_languages(docs.where("doc_id % 4 != 0 OR doc_id IS NULL"))
    tests = [(rows[k][0], rows[k][1]) for k in range(0, 90, 4)] + [("und", None), ("und", "12 !? 7"), ("und", "")]
    tests += [("und", text) for text in ("\u2014", "\u2026 \u00ab\u00bb", "\U0001f600\U0001f680", "\u0661\u0662\u0663 12")]
    found = (spark.createDataFrame(tests, "want string, text string")
             .select("want", language.language_of(spark, model).alias("f")).collect())
    assert all(row.want == row.f.lang_pred and 0 <= row.f.score <= 1 for row in found)
    nothing = language.train_languages(docs.limit(0))
    assert docs.select(language.language_of(spark, nothing).alias("f")).where("f.lang_pred != 'und'").count() == 0


def _figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(grams)
    covered = {k + step for k, gram in enumerate(grams) if often[gram] > 1 for step in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_text_figures_match_plain_counts(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("ab#é|") + rng.choice(["", "\n"]) for _ in range(rng.randint(0, 40)))
             for _ in range(60)] + ODD
    rows = rules.text_figures(_docs(spark, texts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == {k: _figures(text) for k, text in enumerate(texts)}


def test_binomial_bound_is_exact(spark):
    cases = [(k, n) for n in (1, 7, 400) for k in range(min(n, 9) + 1)] + [(930, 20_000), (999, 20_000)]
    rows = spark.createDataFrame(cases, "k int, n int").select(
        "k", "n", rules.chance_of_at_most(F.col("k"), F.col("n"), 0.05).alias("p")).collect()
    for k, n, p in rows:
        exact = float(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / Fraction(20 ** n))
        assert math.isclose(p, exact if k < n * 0.05 else 1.0, rel_tol=1e-9)


def test_rules_keep_good_documents(spark):
    rng = random.Random(5)
    texts = [_prose(rng, 80) if k % 4 else " ".join(w + "###" for w in _prose(rng, 80).split())
             for k in range(4000)]
    docs = spark.createDataFrame([(k, "aa", text) for k, text in enumerate(texts)],
                                 "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(3600)], "doc_id long, quality int")
    rows = [row for row in rules.judge_documents(docs, labels).collect() if not row.base_failed]
    assert sum(row.kept for row in rows if row.doc_id % 4) >= 0.95 * sum(row.doc_id % 4 > 0 for row in rows)
    assert not any(row.kept for row in rows if row.doc_id % 4 == 0)
    assert rules.judge_documents(docs.limit(0), labels).count() == 0


def test_rules_count_every_label(spark):
    rng = random.Random(6)
    texts = [_prose(rng, 80) if k % 4 else " ".join(w + "###" for w in _prose(rng, 80).split())
             for k in range(1600)]
    docs = spark.createDataFrame([(k, "rare", text) for k, text in enumerate(texts)],
                                 "doc_id long, lang string, text string")
    # The documents' labels are few among those of a large table.
    labels = spark.range(2_000_000).select(F.col("id").alias("doc_id"), (F.col("id") % 4 > 0).cast("int").alias("quality"))
    rows = [row for row in rules.judge_documents(docs, labels).collect() if not row.base_failed]
    assert not any(row.kept for row in rows if row.doc_id % 4 == 0)
    assert sum(row.kept for row in rows) >= 0.95 * sum(row.doc_id % 4 > 0 for row in rows)
