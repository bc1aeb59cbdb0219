"""An index of words over tracks: titles and artist names, most popular tracks first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.text import normalised
from cadenza.operators.graph import artist_set
from cadenza.operators.joins import lookup_join
from cadenza.sources.tables import stored

WORD = r"[\p{L}\p{M}\p{N}]+"
# Folders that the index is dealt to by word.
BUCKETS = 64


def text_words(texts: DataFrame) -> DataFrame:
    """Distinct words of ``text`` with all other columns: runs of letters, marks and numbers in folded case."""
    folded = texts.withColumn("text", normalised("text"))
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    return folded.withColumn("word", F.explode(words)).drop("text")


def search_index(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """``word, position, id, in_title, in_artist``: for each word the tracks that have it, most popular first.

    ``tracks`` has one row per id.  Artist names are split into words once per
    artist.  A common word is not numbered in one piece: popularity has few
    values, so each (word, popularity) is numbered by itself, after the tracks
    of the word that are more popular.
    """
    titles = text_words(tracks.select("id", "popularity", F.col("name").alias("text"))).withColumns({"in_title": F.lit(True), "in_artist": F.lit(False)})
    names = text_words(artists.where("name IS NOT NULL").select(F.col("id").alias("artist_id"), F.col("name").alias("text"))).distinct()
    credits = tracks.select("id", "popularity", F.explode(artist_set()).alias("artist_id"))
    credited = lookup_join(credits, names, "artist_id", "inner").drop("artist_id").withColumns({"in_title": F.lit(False), "in_artist": F.lit(True)})
    # Dealt by word and popularity at once, tracks are found and numbered in one pass.
    found = titles.unionByName(credited).repartition("word", "popularity").groupBy("word", "popularity", "id")
    found = found.agg(F.max("in_title").alias("in_title"), F.max("in_artist").alias("in_artist"))
    place = F.row_number().over(Window.partitionBy("word", "popularity").orderBy("id"))
    numbered = stored(found.withColumn("place", place), "numbered-words")

    sizes = numbered.groupBy("word", "popularity").agg(F.max("place").alias("n"))
    higher = Window.partitionBy("word").orderBy(F.col("popularity").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("word", "popularity", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"))
    return numbered.join(sizes, ["word", "popularity"]).select("word", (F.col("before") + F.col("place")).alias("position"), "id", "in_title", "in_artist")


def write_index(index: DataFrame, root: str) -> None:
    """Store an index in the new folder ``root`` so that one word is read without the rest: dealt to folders by word, and sorted in each."""
    bucket = F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).cast("int")
    dealt = index.withColumn("bucket", bucket).repartitionByRange("bucket", "word", "position").sortWithinPartitions("bucket", "word", "position")
    dealt.write.partitionBy("bucket").parquet(root)


def find_word(spark: SparkSession, root: str, word: str) -> DataFrame:
    """The tracks of one word of a stored index, as it is folded there."""
    bucket = F.pmod(F.xxhash64(F.lit(word)), F.lit(BUCKETS)).cast("int")
    return spark.read.parquet(root).where((F.col("bucket") == bucket) & (F.col("word") == word)).drop("bucket")
