"""Benchmark passages in training documents, found by a prefix-filtered set join.

Every benchmark item is cut into windows of 13 words.  A window can only be
contained in a document that has its rarest word, so each window is looked up
by that word alone: the prefix of its words in order of rarity.  The position
of the word fixes where the window must start, which bounds it against both
ends of the text, and the words there are then compared one by one.

The benchmark side is broadcast after a check of its row count, so documents
are not moved.  Beyond the bound only places and words are shuffled, and the
texts follow for the few places where a window can start.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.joins import lookup_join
from cadenza.sources.tables import read_table, small_enough, stored

WINDOW = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_WINDOWS = 2_000_000


def word_list(text: str) -> Column:
    """Words of a text: runs of digits, lower-cased Latin letters and non-ASCII characters; none for NULL."""
    whole = F.coalesce(F.col(text), F.lit(""))
    # lower() is the faster way, but it also changes letters outside A-Z where there are any.
    only_ascii = F.length(whole) == F.octet_length(whole)
    lowered = F.when(only_ascii, F.lower(whole)).otherwise(F.translate(whole, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``window_words, items``: distinct windows with the ids of the items that have them.

    An item of fewer words, but not none, is one window.
    """
    items = benchmark.select("item_id", word_list("text").alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window - 1), F.lit(1)))
    windows = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("window_words"))
    return windows.groupBy("window_words").agg(F.collect_set("item_id").alias("items"))


def rarest_words(windows: DataFrame, docs: DataFrame, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Windows with ``token``, the word that fewest documents have, and ``token_at``, its first place in them.

    A window with a word that no document has cannot occur and is dropped.
    The result has a row for each window at most, and is written once.
    """
    vocabulary = windows.select(F.explode("window_words").alias("token")).distinct().withColumn("key", F.xxhash64("token"))
    words = docs.select(F.explode(F.array_distinct(word_list("text"))).alias("word"))
    seen = words.join(small_enough(vocabulary, max_windows), (F.xxhash64("word") == F.col("key")) & (F.col("word") == F.col("token")))
    counts = seen.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    spread = windows.select("window_words", "items", F.explode(F.array_distinct("window_words")).alias("token"))
    rarest = spread.join(counts, "token", "left").groupBy("window_words").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")).alias("least"), F.first("items").alias("items")
    )
    place = (F.array_position("window_words", F.col("least.token")) - 1).cast("int")
    rarest = rarest.where("least.n > 0").select("window_words", "items", "least.token", place.alias("token_at"))
    return stored(rarest.withColumn("key", F.xxhash64("token")), "windows")


def _possible() -> Column:
    """Whether a window with its rarest word at this place lies within the text."""
    return (F.col("start") >= 0) & (F.col("start") + F.size("window_words") <= F.col("n"))


def _starts_in_place(words: DataFrame, tokens: DataFrame) -> DataFrame:
    """Places where a window can start, with the text's words ``w``; place 0 stands for the document itself."""
    placed = words.select("doc_id", "text_hash", "w", F.size("w").alias("n"), F.posexplode(F.concat(F.array(F.lit("")), "w")).alias("at", "word"))
    near = placed.join(tokens, (F.xxhash64("word") == F.col("key")) & (F.col("word") == F.col("token")), "left")
    return near.withColumn("start", F.col("at") - 1 - F.col("token_at")).where((F.col("at") == 0) | _possible())


def _starts_by_word(words: DataFrame, tokens: DataFrame, max_windows: int) -> DataFrame:
    """The same for more windows than can be broadcast: no row for a word holds more of its text than that word."""
    counted = words.select("doc_id", "text_hash", F.size("w").alias("n"), "w")
    placed = counted.select("doc_id", "text_hash", "n", F.posexplode("w").alias("at", "word")).withColumn("key", F.xxhash64("word"))
    near = lookup_join(placed, tokens, "key", "inner", broadcast_max_rows=max_windows).where("word = token")
    near = near.withColumns({"at": F.col("at") + 1, "start": F.col("at") - F.col("token_at")}).where(_possible())
    texts = words.dropDuplicates(["doc_id", "text_hash"]).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), "w")
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_hash") == F.col("__hash"))
    near = near.select("doc_id", "text_hash", "n", "at", "start", "window_words", "items").join(texts, same)
    return near.drop("__id", "__hash").unionByName(counted.withColumn("at", F.lit(0)), allowMissingColumns=True)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """``doc_id, text_hash, n_rows, n_words, n_hit, item_ids`` for each distinct document.

    ``n_hit`` counts the words inside any occurrence of a window; ``item_ids``
    are the items whose windows occur; ``n_rows`` is how often the row with
    this id and text is there.
    """
    tokens = rarest_words(benchmark_windows(benchmark, window), docs, max_windows)
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_list("text").alias("w"))
    if tokens.limit(max_windows + 1).count() <= max_windows:
        near = _starts_in_place(words, F.broadcast(tokens))
    else:
        near = _starts_by_word(words, tokens, max_windows)
    found = near.where((F.col("at") == 0) | (F.slice("w", F.greatest("start", F.lit(0)) + 1, F.size("window_words")) == F.col("window_words")))
    run = F.when(F.col("at") > 0, F.struct("start", F.size("window_words").alias("length")))
    found = found.select("doc_id", "text_hash", "n", "at", run.alias("run"), "items")
    grouped = found.groupBy("doc_id", "text_hash").agg(
        F.count_if(F.col("at") == 0).alias("n_rows"),
        F.max("n").cast("long").alias("n_words"),
        F.sort_array(F.collect_set("run")).alias("runs"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("item_ids"),
    )
    covered = F.aggregate(
        "runs",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, r: F.struct(
            F.greatest(a["end"], r["start"] + r["length"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), r["start"] + r["length"] - F.greatest(a["end"], r["start"]))).alias("n"),
        ),
        lambda a: a["n"],
    )
    return grouped.select("doc_id", "text_hash", "n_rows", "n_words", covered.cast("long").alias("n_hit"), "item_ids")


def contaminated(one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` lies in a benchmark window."""
    return (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_in: int = 20) -> DataFrame:
    """``docs`` without the rows that the benchmark contaminates.

    NULL and empty texts have no words and stay; repeated rows are treated
    alike; with an empty benchmark all rows stay.
    """
    bad = stored(benchmark_hits(docs, benchmark, window).where(contaminated(one_in)).select("doc_id", "text_hash"), "contaminated")
    bad = bad.withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"})
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__hash"))
    return docs.join(small_enough(bad, MAX_WINDOWS), same, "left_anti")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, words inside benchmark windows, and the items found."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    hits = benchmark_hits(docs, benchmark).withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows").cast("int"))))
    ids = F.array_join(F.sort_array(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
