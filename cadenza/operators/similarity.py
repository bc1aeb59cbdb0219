"""Artists with similar genre sets, by banded MinHash locality-sensitive hashing.

Many artists share exactly the same genres, so pairs are found between
distinct genre *sets*: each set is one row carrying the number of artists
holding it, and a pair of sets stands for every pair of their artists.  This
keeps the output linear in the number of similar set pairs instead of
quadratic in the size of a popular set.

Each set gets ``bands * rows`` MinHash values (the least seeded 64-bit hash
of its genres, computed with array functions inside the row).  Two sets
become candidates when all ``rows`` values of some band agree, which happens
with probability 1 - (1 - J^rows)^bands for Jaccard similarity J; requiring
several values per band keeps buckets far smaller than single-hash buckets,
so a common genre does not gather most sets into one bucket.  Candidates are
then checked with their exact Jaccard similarity, so every reported pair is
truly similar; hashing only costs recall.

:func:`similar_artists` lists the nearest artists without pairing all similar
sets, whose number grows with the square of the artists while genres are few.
What a set A shares with another set B is a subset of A, and among the sets
that contain this subset the shortest are the most similar.  So every subset
keeps the few first artists by length of their set, and A looks up its own
subsets.  That is exact.  Sets of more than ``SUBSETS_UP_TO`` genres have too
many subsets, and are paired by MinHash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.ranking import top_n_per_group
from cadenza.sources.tables import stored

# Genres of a set whose subsets are listed: at most 2 ** 8 of them.
SUBSETS_UP_TO = 8


def genre_sets(tokens: DataFrame) -> DataFrame:
    """``genre_set`` (sorted distinct genres joined by '|'), ``genres`` and ``nb_artists`` per distinct set."""
    per_artist = tokens.groupBy("id").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    return per_artist.groupBy("genres").agg(F.count(F.lit(1)).alias("nb_artists")).select(
        F.array_join("genres", "|").alias("genre_set"), "genres", "nb_artists"
    )


def _seeded_hash(seed: int):
    def hash_one(g):
        return F.xxhash64(g, F.lit(seed))

    return hash_one


def minhash_bands(sets: DataFrame, bands: int = 24, rows: int = 2) -> DataFrame:
    """``genres, band, bucket``: one row per set and band."""
    signature = F.array(*[F.array_min(F.transform("genres", _seeded_hash(seed))) for seed in range(bands * rows)])
    keyed = sets.select("genres", signature.alias("sig"))
    per_band = F.array(
        *[
            F.struct(F.lit(b).alias("band"), F.xxhash64(F.slice("sig", b * rows + 1, rows)).alias("bucket"))
            for b in range(bands)
        ]
    )
    return keyed.select("genres", F.explode(per_band).alias("b")).select("genres", "b.band", "b.bucket")


def _similarity(shared, a, b):
    return shared / (a + b - shared)


def _banded_pairs(left: DataFrame, right: DataFrame, apart, min_similarity: float, bands: int, rows: int) -> DataFrame:
    """``a, b, similarity`` of sets ``left`` and ``right`` that share a band, meet the condition ``apart`` and are similar."""
    a_keys = minhash_bands(left, bands, rows).withColumnRenamed("genres", "a")
    b_keys = minhash_bands(right, bands, rows).withColumnRenamed("genres", "b")
    candidates = a_keys.join(b_keys, ["band", "bucket"]).where(apart).select("a", "b").distinct()
    similarity = _similarity(F.size(F.array_intersect("a", "b")), F.size("a"), F.size("b"))
    return candidates.withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity)


def set_pairs(sets: DataFrame, min_similarity: float, bands: int = 24, rows: int = 2) -> DataFrame:
    """``a, b, similarity``: pairs of different genre arrays with Jaccard similarity of at least ``min_similarity``."""
    sets = sets.where(F.size("genres") > 0)
    return _banded_pairs(sets, sets, F.col("a") < F.col("b"), min_similarity, bands, rows)


def _shareable(sets: DataFrame, min_similarity: float) -> DataFrame:
    """``sets`` once for each ``subset`` that is large enough to be what two similar sets share."""
    none = F.array(F.array().cast("array<string>"))
    subsets = F.aggregate("genres", none, lambda found, g: F.concat(found, F.transform(found, lambda s: F.concat(s, F.array(g)))))
    enough = F.greatest(F.lit(1), F.ceil(F.size("genres") * min_similarity - 1e-9))
    return sets.withColumn("subset", F.explode(F.filter(subsets, lambda s: F.size(s) >= enough)))


def similar_artists(tokens: DataFrame, min_similarity: float = 0.5, n: int = 10) -> DataFrame:
    """``artist_id, position, similar_id, similarity``: for each artist, up to ``n`` others with the most similar genres.

    ``tokens`` has distinct ``id, genre``.  Ties go to the least id.  Artists
    with the same genres have similarity 1.
    """
    artists = stored(tokens.groupBy("id").agg(F.array_sort(F.collect_set("genre")).alias("genres")), "artist-genres")
    first = artists.withColumn("k", F.row_number().over(Window.partitionBy("genres").orderBy("id"))).where(F.col("k") <= n + 1)
    first = stored(first.groupBy("genres").agg(F.array_sort(F.collect_list("id")).alias("ids")), "genre-sets")

    size = F.size("genres")
    subsets = _shareable(first.where(size <= SUBSETS_UP_TO), min_similarity)
    # The least id decides between sets that are equally similar, as it does between artists.
    holders = top_n_per_group(subsets.select("subset", size.alias("size"), "ids"), "subset", [F.col("size").asc(), F.col("ids").asc()], n + 1)
    holders = holders.select("subset", "size", F.explode("ids").alias("id")).groupBy("subset")
    holders = holders.agg(F.slice(F.array_sort(F.collect_list(F.struct("size", "id"))), 1, n + 1).alias("holders"))
    # Through a subset of what two sets share they look less similar than they are; the greatest value counts.
    seen = subsets.select("genres", "subset").join(holders, "subset").select("genres", F.size("subset").alias("shared"), F.explode("holders").alias("h"))
    seen = seen.select("genres", "h.id", _similarity(F.col("shared"), size, F.col("h.size")).alias("similarity"))

    long = first.where(size > SUBSETS_UP_TO)
    others = first.where(size >= min_similarity * (SUBSETS_UP_TO + 1))
    pairs = stored(_banded_pairs(long, others, F.col("a") != F.col("b"), min_similarity, 24, 2), "similar-sets")
    back = pairs.where(F.size("b") <= SUBSETS_UP_TO).select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity")
    own = long.select(F.col("genres").alias("a"), F.col("genres").alias("b"), F.lit(1.0).alias("similarity"))
    paired = pairs.unionByName(back).unionByName(own).join(first.select(F.col("genres").alias("b"), "ids"), "b")
    paired = top_n_per_group(paired, "a", [F.col("similarity").desc(), F.col("ids").asc()], n + 1)
    seen = seen.unionByName(paired.select(F.col("a").alias("genres"), F.explode("ids").alias("id"), "similarity"))

    near = seen.where(F.col("similarity") >= min_similarity).groupBy("genres", "id").agg(F.max("similarity").alias("similarity"))
    near = near.select("genres", F.struct((-F.col("similarity")).alias("apart"), F.col("id").alias("similar_id")).alias("x"))
    lists = near.groupBy("genres").agg(F.slice(F.array_sort(F.collect_list("x")), 1, n + 1).alias("near"))
    joined = artists.join(lists, "genres")
    chosen = F.slice(F.filter("near", lambda x: x["similar_id"] != F.col("id")), 1, n)
    exploded = joined.select(F.col("id").alias("artist_id"), F.posexplode(chosen).alias("position", "x"))
    return exploded.select("artist_id", (F.col("position") + 1).alias("position"), "x.similar_id", (-F.col("x.apart")).alias("similarity"))


def similar_sets(sets: DataFrame, min_similarity: float = 0.5, bands: int = 24, rows: int = 2) -> DataFrame:
    """Pairs of distinct genre sets with Jaccard similarity of at least ``min_similarity``.

    Also reports each set held by two or more artists as a pair with itself
    (similarity 1).  ``artist_pairs`` counts the artist pairs a row stands for.
    """
    left = sets.select(F.col("genres").alias("a"), F.col("genre_set").alias("genre_set_a"), F.col("nb_artists").alias("artists_a"))
    right = sets.select(F.col("genres").alias("b"), F.col("genre_set").alias("genre_set_b"), F.col("nb_artists").alias("artists_b"))
    pairs = set_pairs(sets, min_similarity, bands, rows).join(left, "a").join(right, "b")
    pairs = pairs.select("genre_set_a", "genre_set_b", "similarity", "artists_a", "artists_b")
    pairs = pairs.withColumn("artist_pairs", F.col("artists_a") * F.col("artists_b"))
    same = sets.where(F.col("nb_artists") >= 2).select(
        F.col("genre_set").alias("genre_set_a"),
        F.col("genre_set").alias("genre_set_b"),
        F.lit(1.0).alias("similarity"),
        F.col("nb_artists").alias("artists_a"),
        F.col("nb_artists").alias("artists_b"),
        (F.col("nb_artists") * (F.col("nb_artists") - 1) / 2).cast("bigint").alias("artist_pairs"),
    )
    return pairs.unionByName(same)
