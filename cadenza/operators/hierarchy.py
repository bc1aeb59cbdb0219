"""Rolling values up a hierarchy in which a name can have several parents, and links can run in circles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.lists import parse_list
from cadenza.functions.means import exact_mean_parts, rounded_mean
from cadenza.operators.marts import GENRE_MEANS
from cadenza.sources.tables import stored


def plain_name(c: Column | str) -> Column:
    """A genre name as compared between tables: without quote characters and outer spaces, in lower case; '' is NULL."""
    return F.nullif(F.lower(F.trim(F.translate(c, "'\"", ""))), F.lit(""))


def ancestors(names: DataFrame, links: DataFrame) -> DataFrame:
    """``name, family``: every name of ``names`` with itself and all that ``links`` (``name, parent``) lead up to.

    Each step goes one link up from the pairs that the last one found and keeps
    only new pairs, so circles end, no link is followed twice for a name, and
    there are as many steps as the longest lineage has links.  Branches of the
    hierarchy that hold none of ``names`` are never visited.
    """
    links = stored(links.where("name IS NOT NULL AND parent IS NOT NULL AND name != parent").distinct(), "parent-links")
    found = fresh = stored(names.select("name", F.col("name").alias("family")).distinct(), "families")
    while not fresh.isEmpty():
        up = fresh.join(links.withColumnRenamed("name", "family"), "family").select("name", F.col("parent").alias("family")).distinct()
        fresh = stored(up.join(found, ["name", "family"], "left_anti"), "families")
        found = found.unionByName(fresh)
    return found


def family_popularity(silver: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per genre family, its genres, its silver rows, and their rounded mean popularity and features.

    Silver rows are summed per genre text first; an artist's rows share one,
    so families meet a table of genre texts, not of credits.  A text counts
    once in a family, however many of its genres belong there.
    """
    parts = [p for alias, (column, _, _) in GENRE_MEANS.items() for p in exact_mean_parts(column, alias)]
    texts = silver.groupBy("artist_genres").agg(*parts, F.count(F.lit(1)).alias("nb_rows"))
    texts = stored(texts.where("artist_genres IS NOT NULL AND artist_genres != '[]'"), "genre-texts")
    tokens = texts.select("artist_genres", F.explode(parse_list("artist_genres", drop_empty=True)).alias("name"))
    tokens = tokens.withColumn("name", plain_name("name")).where("name IS NOT NULL").distinct()
    links = taxonomy.select(plain_name("genre").alias("name"), plain_name("parent").alias("parent"))
    families = ancestors(tokens.select("name"), links)

    sums = {f"{alias}__{part}": F.sum(f"{alias}__{part}").alias(f"{alias}__{part}") for alias in GENRE_MEANS for part in ("sum", "n")}
    members = tokens.join(families, "name").select("artist_genres", "family").distinct()
    totals = members.join(texts, "artist_genres").groupBy("family").agg(*sums.values(), F.sum("nb_rows").alias("nb_rows"))
    genres = families.groupBy("family").agg(F.count(F.lit(1)).alias("nb_genres"))
    means = [rounded_mean(alias, digits, divisor) for alias, (_, digits, divisor) in GENRE_MEANS.items()]
    return totals.join(genres, "family").select("family", "nb_genres", "nb_rows", *means)
