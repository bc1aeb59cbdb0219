"""Quality rules whose cutoffs are set on labelled documents under a stated risk.

Each rule rejects documents whose measure lies above a cutoff.  For every
stratum (language) the cutoff is the strictest one that labelled good
documents allow: an exact binomial test must show that the rule rejects at
most ``risk`` of all good documents of the stratum.  Cutoffs are tested from
the most lenient to the strictest and testing stops at the first failure, so
no correction over cutoffs is needed; the error level is divided by the
number of strata and rules, so all chosen cutoffs hold together with
probability ``1 - error``.  A stratum with too few labels gets no cutoff and
keeps its documents.

Everything runs as column expressions; a text is read once and never moved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.sources.tables import read_table, small_enough, stored

WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
CAPITALS = r"[A-Z]"
WINDOW = 8

# Rule -> (measure, candidate cutoffs from lenient to strict).
RULES = {
    "symbols": ("n_symbols / n_words", (2.0, 1.0, 0.5, 0.3, 0.2, 0.1)),
    "capitals": ("n_capitals / word_chars", (0.9, 0.7, 0.5, 0.3)),
    "repeats": ("n_repeat_words / n_words", (0.9, 0.6, 0.3, 0.2, 0.1)),
    "long_words": ("word_chars / n_words", (40.0, 25.0, 15.0, 12.0)),
}


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts the rules use, from whole texts.

    ``n_words`` (runs of non-space characters), ``word_chars`` (characters in
    words), ``n_symbols``, ``n_capitals`` (A-Z), ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words covered by
    8-word windows that occur at least twice in the text).  A NULL or empty
    text counts zero everywhere.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD))
    counted = docs.withColumns({"__words": F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), ""), "__lines": lines})
    counted = counted.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
            "n_capitals": F.regexp_count(whole, F.lit(CAPITALS)).cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "__run": F.transform("__words", lambda w: F.xxhash64(w)),
        }
    )
    # Hashes of runs of 2, 4 and 8 words, each from two neighbouring shorter runs.
    for shift in (1, 2, 4):
        later = F.slice("__run", F.lit(shift + 1), F.size("__run"))
        counted = counted.withColumn("__run", F.zip_with("__run", later, lambda x, y: F.xxhash64(x, y)))
    counted = counted.withColumn("__run", F.slice("__run", F.lit(1), F.greatest(F.size("__run") - (WINDOW - 1), F.lit(0))))
    # Only a text with a repeated window sorts its windows to find which they are.
    repeats = F.size("__run") > F.size(F.array_distinct("__run"))
    places = F.sort_array(F.transform("__run", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    counted = counted.withColumn("__sorted", F.when(repeats, places))

    def same(x: Column, other: Column) -> Column:
        return F.coalesce(F.get("__sorted", other)["h"] == x["h"], F.lit(False))

    twice = F.filter("__sorted", lambda x, k: same(x, k - 1) | same(x, k + 1))
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct(
            (i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n")
        ),
        lambda a: a["n"],
    )
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "__words", "__lines", "__run", "__sorted"
    )


def log_gamma(x: Column) -> Column:
    """ln of the gamma function for x >= 1, to about 12 digits (Stirling's series, shifted by 8)."""
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    shift = F.log(x)
    for k in range(1, 8):
        shift = shift + F.log(x + k)
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The exact probability of at most ``k`` successes in ``n`` trials of chance ``p``.

    It is 1 where ``k`` reaches the mean, since no such count speaks against
    ``p``.  Terms are summed downwards from ``k`` until they are below 1e-20
    of the first.
    """
    k, n = k.cast("double"), n.cast("double")
    first = F.exp(log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    reach = F.least(k, F.ceil(12 * F.sqrt(n * p * (1 - p))) + 60)
    total = F.aggregate(
        F.sequence(F.lit(0), reach.cast("int")),
        F.struct(first.alias("term"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct(
            (a["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p)).alias("term"), (a["sum"] + a["term"]).alias("sum")
        ),
        lambda a: a["sum"],
    )
    return F.when(k >= n * p, 1.0).otherwise(F.least(total, F.lit(1.0)))


def choose_cutoffs(good: DataFrame, stratum: str, risk: float, error: float) -> DataFrame:
    """``stratum`` and one column per rule: the strictest cutoff that passes, or NULL.

    ``good`` holds the measures of documents labelled good.  Each rule may take
    an equal part of ``risk``, so all rules together reject at most that share
    of a stratum's good documents, with certainty 1 - ``error`` for all strata.
    """
    tests = F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), F.lit(step).alias("step"), F.lit(cut).alias("cutoff"), (F.expr(measure) > cut).alias("hit"))
            for rule, (measure, cuts) in RULES.items()
            for step, cut in enumerate(cuts)
        )
    )
    counts = (
        good.where("n_words > 0").select(F.col(stratum).alias("stratum"), F.inline(tests))
        .groupBy("stratum", "rule", "step", "cutoff")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("hit").alias("k"))
    )
    strata = F.count_distinct(F.coalesce(F.col("stratum").cast("string"), F.lit("")))
    counts = counts.crossJoin(F.broadcast(counts.agg(strata.alias("strata"))))
    worst = F.max(binomial_tail(F.col("k"), F.col("n"), risk / len(RULES))).over(Window.partitionBy("stratum", "rule").orderBy("step"))
    passed = counts.withColumn("p", worst).where(F.col("p") <= error / len(RULES) / F.col("strata"))
    return passed.groupBy("stratum").agg(*(F.min(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"cut_{r}") for r in RULES))


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.02,
    error: float = 0.05,
    max_strata: int = 10_000,
) -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``kept`` and ``failed_rules``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  A document labelled
    more than once counts as good only if all its labels say so; rows without
    a label are left out of the test, and repeated rows of a document count
    once in it.

    ``base_failed`` marks texts of fewer than 20 words or with more than 30 %
    repeated words, whatever the labels say.  A NULL stratum is a stratum.
    """
    columns = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words")
    measured = stored(with_measures(docs.select("doc_id", F.col(stratum).alias("stratum"), "text")).select("doc_id", "stratum", *columns), "quality")
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    holdout = measured.dropDuplicates(["doc_id"]).join(good, "doc_id")
    cutoffs = choose_cutoffs(holdout, "stratum", risk, error).withColumnRenamed("stratum", "__stratum")
    judged = measured.join(small_enough(cutoffs, max_strata), F.col("stratum").eqNullSafe(F.col("__stratum")), "left")
    failed = F.array_compact(F.array(*(F.when(F.expr(m) > F.col(f"cut_{r}"), F.lit(r)) for r, (m, _) in RULES.items())))
    judged = judged.withColumns(
        {
            "base_failed": F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"),
            "failed_rules": F.when(F.col("n_words") > 0, failed).otherwise(F.array().cast("array<string>")),
        }
    )
    return judged.select("doc_id", *columns, "base_failed", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return apply_quality_rules(docs, labels)
