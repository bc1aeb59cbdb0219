"""Secrets in texts, with copied examples told from live-looking ones by who has them.

Three patterns are always reported.  Looser ones, which also match harmless
identifiers and documentation samples, are reported only where the value is
specific to an owner: all candidate values are hashed and counted over
distinct repositories and owners in the whole corpus, and a value that several
owners share is taken for a widely copied example.

Only hashes and positions leave a text; the texts are read once and not moved.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.tables import read_table, stored


class Kind(NamedTuple):
    """A pattern, the group holding the secret value, and the least length of that value."""

    name: str
    pattern: str
    group: int
    least: int


# The least length of unbroken runs stands in the pattern itself, so shorter runs cost no match.
BASE = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Reported only where the value belongs to one owner.
LOOSE = (
    Kind("login", r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,256}:([^\s/@]+)@", 1, 4),
    Kind("signed", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    Kind("bearer", r"(?i:bearer)\x20+([A-Za-z0-9._~+/-]+)", 1, 16),
    Kind("mixed", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,64}[0-9])(?=[a-z0-9_-]{0,64}[A-Z])(?=[A-Z0-9_-]{0,64}[a-z])[A-Za-z0-9_-]{24,}", 0, 24),
)
# A cheap test that finds every text in which the pattern can match with a long enough value.
HINTS = {
    "assign": BASE[0].pattern,
    "access": r"AKIA[A-Z0-9]{16}",
    "hex": r"[0-9a-f]{24}",
    "login": r"://[^\s:/@]{1,256}:",
    "signed": r"eyJ",
    "bearer": r"(?i:bearer)\x20",
    "mixed": r"[A-Za-z0-9_-]{24}",
}
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:bigint>>"


def spans(text: str, kind: Kind, rank: int) -> Column:
    """Matches of a pattern as ``start, rank, kind, end, value`` structs, in text order.

    Positions count code points, the end is exclusive, ``value`` is a hash of
    the secret.  The lengths of the pieces between the matches give the
    positions.  Matches with a too short value are left out.
    """
    gaps = F.split(F.col(text), kind.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else found
    empty = F.array().cast(SPAN)

    def add(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["gaps"])
        end = start + F.length(x["found"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), end.alias("end"), F.xxhash64(x["values"]).alias("value")
        )
        long_enough = F.length(x["values"]) >= kind.least
        return F.struct(F.coalesce(end, a["at"]).alias("at"), F.when(long_enough, F.concat(a["spans"], F.array(span))).otherwise(a["spans"]).alias("spans"))

    steps = F.arrays_zip(gaps.alias("gaps"), found.alias("found"), values.alias("values"))
    all_spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda a: a["spans"])
    return F.when(F.col(text).rlike(HINTS[kind.name]), all_spans).otherwise(empty)


def listed(column: str) -> Column:
    """Spans as ``kind:start:end``, by start and then by the order of the kinds, joined with commas."""
    return F.array_join(F.transform(F.array_sort(column), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def owner_specific(found: DataFrame, max_owners: int, max_repositories: int) -> DataFrame:
    """``value, n_owners, n_repositories`` of values that few owners have, in few repositories.

    ``found`` has ``value, owner, repository``.  A repository that several
    owners hold is counted for the first of them only, so a mere copy of one
    makes nothing common; an example that one owner repeats all over is.
    Rows are combined per repository and per owner before they are counted by
    value, so a much copied example reaches the last step as a few rows.
    """
    by_repository = found.groupBy("value", "repository").agg(F.min("owner").alias("owner"))
    by_owner = by_repository.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("n"))
    counts = by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("n").alias("n_repositories"))
    return counts.where((F.col("n_owners") <= max_owners) & (F.col("n_repositories") <= max_repositories))


def scan_secrets(
    docs: DataFrame,
    text: str = "text",
    owner: str = "source",
    repository: str | None = None,
    max_owners: int = 1,
    max_repositories: int = 10,
) -> DataFrame:
    """``doc_id, base, added, live`` for every row: arrays of spans.

    ``base`` holds all matches of the fixed patterns, ``added`` those of the
    looser ones whose value belongs to at most ``max_owners`` owners and
    ``max_repositories`` repositories and which overlap no base span, and
    ``live`` all spans with such a value.  Without a column for the repository,
    each distinct text is one.

    NULL and empty texts have no spans; a NULL owner counts as one owner;
    repeated rows are reported alike and count once.
    """
    kinds = [(k, r) for r, k in enumerate((*BASE, *LOOSE))]
    texts = docs.select(
        "doc_id",
        F.xxhash64(F.col(text)).alias("text_hash"),
        F.col(owner).cast("string").alias("owner"),
        (F.col(repository) if repository else F.xxhash64(F.col(text))).cast("string").alias("repository"),
        F.coalesce(F.col(text), F.lit("")).alias("__text"),
    )
    found = texts.select("doc_id", "text_hash", "owner", "repository", *(spans("__text", k, r).alias(k.name) for k, r in kinds))
    found = found.select(
        "doc_id",
        "text_hash",
        "owner",
        "repository",
        F.concat(*(F.col(k.name) for k in BASE)).alias("base"),
        F.concat(*(F.col(k.name) for k in LOOSE)).alias("loose"),
    )
    found = stored(found, "secrets")
    every = F.concat("base", "loose")
    each = found.where(F.size(every) > 0).select(
        "doc_id", "text_hash", F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository"), F.explode(every).alias("span")
    )
    values = owner_specific(each.select("span.value", "owner", "repository"), max_owners, max_repositories)
    own = each.select("doc_id", "text_hash", F.col("span.value").alias("value")).distinct().join(values, "value")
    own = own.groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).agg(F.collect_set("value").alias("own"))
    joined = found.join(own, found["doc_id"].eqNullSafe(F.col("__id")) & found["text_hash"].eqNullSafe(F.col("__hash")), "left")
    joined = joined.withColumn("own", F.coalesce("own", F.array().cast("array<bigint>")))

    def is_own(s: Column) -> Column:
        return F.array_contains("own", s["value"])

    apart = F.filter("loose", lambda s: is_own(s) & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return joined.withColumn("added", apart).select("doc_id", "base", "added", F.filter(F.concat("base", "added"), is_own).alias("live"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the fixed kinds, and all spans."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    counts = (F.expr(f"size(filter(base, s -> s.kind = '{k.name}'))").cast("long").alias(f"n_{k.name}") for k in BASE)
    return found.withColumn("__all", F.concat("base", "added")).select(
        "doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("__all").alias("spans"), F.size("live").cast("long").alias("n_live")
    )
