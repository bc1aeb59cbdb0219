"""Artist credits of tracks and genre tokens of artists.

Both lists arrive as text (``"['id1', 'id2']"``) and are split by character
stripping (:func:`cadenza.functions.lists.parse_list`).  Splitting is a
``posexplode`` generator, so it runs inside the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.lists import parse_list
from cadenza.functions.text import normalised
from cadenza.operators.joins import lookup_join
from cadenza.sources.tables import stored

ARTIST_FIELDS = ("artist_name", "artist_followers", "artist_popularity", "artist_genres")


def split_credits(df: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per credited artist id, all columns kept; a NULL list gives no rows.

    ``'[]'`` gives one row with the empty credit ''.  Repeated ids in a list
    stay repeated.
    """
    items = parse_list("id_artists")
    if with_position:
        return df.select("*", F.posexplode(items).alias("position", "artist_id")).withColumn(
            "position", F.col("position") + 1
        )
    return df.withColumn("artist_id", F.explode(items))


def track_credits(valid: DataFrame) -> DataFrame:
    """``id, position, artist_id`` for every credit of every valid row."""
    return split_credits(valid.select("id", "id_artists"), with_position=True).select(
        "id", F.col("position").cast("int"), "artist_id"
    )


def artist_lookup(artists: DataFrame) -> DataFrame:
    """The artist table keyed by ``artist_id`` with ``artist_``-prefixed attributes."""
    return artists.select(
        F.col("id").alias("artist_id"),
        F.col("name").alias("artist_name"),
        F.col("followers").cast("double").alias("artist_followers"),
        F.col("popularity").cast("int").alias("artist_popularity"),
        F.col("genres").alias("artist_genres"),
    )


def attach_artists(credits: DataFrame, artists: DataFrame, **join_options) -> DataFrame:
    """Left join of credits to artists on exact id text.

    Duplicate artist ids multiply rows; a credit with no artist (the empty
    credit included) keeps one row with NULL artist fields.
    """
    return lookup_join(credits, artist_lookup(artists), "artist_id", "left", **join_options)


def unmatched_credits(credits: DataFrame, artists: DataFrame, **join_options) -> DataFrame:
    """Credited ids absent from the artist table, with credit rows and distinct tracks."""
    ids = artists.select(F.col("id").alias("artist_id")).distinct()
    missing = lookup_join(credits.select("artist_id", "id"), ids, "artist_id", "left_anti", **join_options)
    return missing.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("nb_credits"), F.countDistinct("id").alias("nb_tracks")
    )


# One element of a quoted list: in single quotes without any inside, or the same with double quotes.
QUOTED_ITEM = r"""'[^']*'|"[^"]*\""""


def quoted_items(c: str) -> Column:
    """The elements of list text such as ``['a', "b's"]`` without their quotes; NULL if the text is no such list.

    The text is a list when putting the same mark for each element leaves
    nothing but the brackets and separators of a list of that length.
    """
    items = F.regexp_extract_all(c, F.lit(QUOTED_ITEM), F.lit(0))
    frame = F.concat(F.lit("["), F.array_join(F.array_repeat(F.lit("x"), F.size(items)), ", "), F.lit("]"))
    whole = F.regexp_replace(c, QUOTED_ITEM, "x") == frame
    return F.when(whole, F.transform(items, lambda i: F.substring(i, F.lit(2), F.length(i) - 2)))


def candidates_by_name(valid: DataFrame, artists: DataFrame) -> DataFrame:
    """``artist_id, candidate_id, nb_tracks``: known artists with the name that an unknown artist id is credited under.

    Name i of a row belongs to its id i; rows whose two lists are not readable
    or differ in length are left out.  Names are compared in their normalised
    form.  ``nb_tracks`` counts the track ids that credit the unknown id under
    a name of the candidate, or under any name where no candidate is found.
    """
    lists = valid.select("id", quoted_items("artists").alias("names"), quoted_items("id_artists").alias("ids"))
    pairs = lists.where(F.size("names") == F.size("ids")).select("id", F.explode(F.arrays_zip("ids", "names")).alias("p"))
    pairs = pairs.select("id", F.col("p.ids").alias("artist_id"), F.col("p.names").alias("name")).where("artist_id != ''")
    known = artists.select(F.col("id").alias("artist_id")).distinct()
    unknown = lookup_join(pairs, known, "artist_id", "left_anti").distinct()
    unknown = stored(unknown.withColumn("name", F.nullif(normalised("name"), F.lit(""))), "unknown-credits")

    # Only names that unknown ids are credited under are worth comparing.
    named = artists.where("name IS NOT NULL").select(F.col("id").alias("candidate_id"), normalised("name").alias("name")).distinct()
    # Tracks are counted before names meet, as many artists may share one; only for several names of one pair are the tracks needed again.
    counts = unknown.groupBy("artist_id", "name").agg(F.count("id").alias("n"))
    matches = stored(counts.join(named, "name"), "name-matches")
    found = matches.groupBy("artist_id", "candidate_id").agg(F.sum("n").alias("nb_tracks"), F.count(F.lit(1)).alias("names"))
    several = matches.join(found.where("names > 1").select("artist_id", "candidate_id"), ["artist_id", "candidate_id"], "left_semi")
    several = several.join(unknown, ["artist_id", "name"]).groupBy("artist_id", "candidate_id").agg(F.countDistinct("id").alias("nb_tracks"))
    found = found.where("names = 1").drop("names").unionByName(several)
    alone = unknown.join(matches.select("artist_id").distinct(), "artist_id", "left_anti").groupBy("artist_id")
    alone = alone.agg(F.countDistinct("id").alias("nb_tracks")).withColumn("candidate_id", F.lit(None).cast("string"))
    return found.unionByName(alone)


def genre_tokens(artists: DataFrame, id_column: str = "id", genres_column: str = "genres") -> DataFrame:
    """``id, position, genre``: non-empty genre tokens of each artist row (NULL and '[]' give none)."""
    tokens = parse_list(genres_column, drop_empty=True)
    return artists.where(F.col(genres_column).isNotNull() & (F.col(genres_column) != "[]")).select(
        F.col(id_column).alias("id"),
        F.posexplode(tokens).alias("position", "genre"),
    ).select("id", (F.col("position") + 1).cast("int").alias("position"), "genre")


def explode_genres(silver: DataFrame) -> DataFrame:
    """Silver rows with a listed genre, once per genre token, as column ``genre``."""
    return silver.where(F.col("artist_genres").isNotNull() & (F.col("artist_genres") != "[]")).withColumn(
        "genre", F.explode(parse_list("artist_genres", drop_empty=True))
    )
