"""Quality rules whose cutoffs keep the share of good documents rejected in check.

Each rule compares one figure of a text with a cutoff.  Cutoffs come from a
labelled holdout, per stratum of documents: the strictest one is taken for
which an exact binomial test shows that the rule rejects at most its share of
the good documents.  The tests' level is divided by their number, so with the
stated confidence no stratum loses more good documents than allowed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshtable.llm.storage import stored
from freshtable.session import table_path

MAX_FALSE_REJECTS = 0.05
CONFIDENCE = 0.95
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"

# Figures that are high in bad texts, and the cutoffs to choose from.
RULES = {
    "symbols_per_word": ("n_symbols / n_words", (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0)),
    "repeat_share": ("n_repeat_words / n_words", (0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4)),
    "dup_lines_per_word": ("n_dup_lines / n_words", (0.002, 0.005, 0.01, 0.02, 0.05, 0.1)),
    "word_length": ("word_chars / n_words", (7.0, 8.0, 9.0, 10.0, 12.0, 15.0)),
}


def _held(**columns: Column) -> Column:
    """Columns computed once per row: a generator keeps them from being inlined."""
    return F.inline(F.array(F.struct(*(value.alias(name) for name, value in columns.items()))))


def text_figures(docs: DataFrame) -> DataFrame:
    """Counts of every whole text, beside the other columns of ``docs`` but for ``text``.

    A null text has no words.  ``n_repeat_words`` counts the words in 3-word
    windows that the text holds more than once.
    """
    own = [F.col(f"`{name}`") for name in docs.columns if name not in ("text", *FIGURES)]
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    basic = docs.select(*own, _held(_words=words, _lines=lines,
                                    n_symbols=F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long")))
    counted = basic.select(
        *own, "n_symbols", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _held(_hash=F.transform("_words", lambda word: F.xxhash64(word))))
    kept = [*own, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    windows = F.transform(
        F.slice("_hash", F.lit(1), F.greatest(F.size("_hash") - 2, F.lit(0))),
        lambda first, at: F.xxhash64(first, F.get("_hash", at + 1), F.get("_hash", at + 2)))
    grams = counted.select(*kept, _held(_grams=windows))
    placed = F.when(F.size(F.array_distinct("_grams")) < F.size("_grams"), F.sort_array(
        F.transform("_grams", lambda gram, at: F.struct(gram.alias("gram"), at.alias("at")))))
    ordered = grams.select(*kept, _held(_sorted=placed))
    repeated = F.filter("_sorted", lambda one, at: (
        (one["gram"] == F.get("_sorted", at - 1)["gram"])
        | (one["gram"] == F.get("_sorted", at + 1)["gram"])))
    covered = F.flatten(F.transform(
        repeated, lambda one: F.array(one["at"], one["at"] + 1, one["at"] + 2)))
    return ordered.select(*kept, F.coalesce(F.size(F.array_distinct(covered)), F.lit(0))
                          .cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Too few words, or more than half of them repeated."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _log_factorial(n: Column) -> Column:
    """Logarithm of n!, by Stirling's series from 21 on."""
    series = ((n + 0.5) * F.log(n) - n + math.log(2 * math.pi) / 2
              + 1 / (12 * n) - 1 / (360 * F.pow(n, 3)) + 1 / (1260 * F.pow(n, 5)))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(series)


def chance_of_at_most(rejected: Column, total: Column, share: float) -> Column:
    """Chance of at most ``rejected`` of ``total`` when each is rejected with ``share``.

    Sums the binomial terms downwards from the largest; 1 where ``rejected`` is
    not below the mean.  Terms more than ten standard deviations down are too
    small to change the sum, so the work stays small for any ``total``.
    """
    top = (_log_factorial(total) - _log_factorial(rejected) - _log_factorial(total - rejected)
           + rejected * math.log(share) + (total - rejected) * math.log(1 - share))
    first = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] * (rejected - i) * (1 - share) / ((total - rejected + i + 1) * share)
        return F.struct(term.alias("term"), (acc["sum"] + term).alias("sum"))

    last = F.least(rejected.cast("long"), F.ceil(10 * F.sqrt(total * share)) + 1)
    terms = F.aggregate(F.sequence(F.lit(0).cast("long"), last), first, add, lambda acc: acc["sum"])
    return F.when(rejected >= total * share, 1.0).otherwise(F.exp(top) * terms)


def choose_cutoffs(good: DataFrame, *, max_false: float = MAX_FALSE_REJECTS,
                   confidence: float = CONFIDENCE) -> DataFrame:
    """One row per stratum with the strictest cutoff that each rule may use.

    ``good`` holds a ``stratum`` and the figures of good documents.  A rule that
    no cutoff makes safe in a stratum has none there.
    """
    share = max_false / len(RULES)
    options = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(float(cut)).alias("cutoff"),
                                 (F.expr(figure) > cut).cast("int").alias("rejected"))
                        for name, (figure, cuts) in RULES.items() for cut in cuts))
    tries = sum(len(cuts) for _, cuts in RULES.values())
    counts = stored(good.select("stratum", F.inline(options)).groupBy("stratum", "rule", "cutoff")
                    .agg(F.sum("rejected").alias("rejected"), F.count("*").alias("total")), "rule-counts")
    strata = counts.agg(F.count_distinct(F.struct("stratum")).alias("strata"))
    level = (1 - confidence) / (tries * F.greatest(F.col("strata"), F.lit(1)))
    safe = counts.crossJoin(F.broadcast(strata)).where(
        chance_of_at_most(F.col("rejected"), F.col("total"), share) <= level)
    return safe.groupBy("stratum").agg(*(
        F.min(F.when(F.col("rule") == name, F.col("cutoff"))).alias(f"max_{name}") for name in RULES))


def judge_documents(docs: DataFrame, labels: DataFrame, *, stratum: str = "lang") -> DataFrame:
    """Figures and verdict of every document.

    The cutoffs rest on all documents labelled as good.  A stratum needs hundreds
    of them for any cutoff; strata without cutoffs are judged by the base rules
    alone.  Repeated rows are judged alike; a null stratum is one of its own.
    """
    figures = stored(text_figures(docs.select("doc_id", F.col(stratum).alias("stratum"), "text")),
                     "text-figures")
    good = figures.where(~base_failed()).join(labels.where("quality = 1"), "doc_id", "left_semi")
    cutoffs = stored(choose_cutoffs(good), "rule-cutoffs").withColumnRenamed("stratum", "_stratum")
    passed = F.lit(True)
    for name, (figure, _) in RULES.items():
        passed = passed & F.coalesce(F.expr(figure) <= F.col(f"max_{name}"), F.lit(True))
    judged = figures.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"),
        F.when(base_failed(), False).otherwise(passed).alias("kept"))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Rule verdict of every document, with cutoffs chosen per language."""
    return judge_documents(spark.read.parquet(table_path(tables, "documents")),
                           spark.read.parquet(table_path(tables, "labels")))
