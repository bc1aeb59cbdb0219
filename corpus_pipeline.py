"""A training corpus from raw documents, in five stages.

Each stage takes what the one before kept, and is written as Parquet to the
shared folder before the next one reads it, so a stopped run loses one stage
at most.  All stages return the columns of the documents table; mixing adds the
place in the mixed stream, and sharding turns it into a place in a shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm.decontamination import drop_contaminated
from cadenza.llm.mixing import mix_sources
from cadenza.llm.near_duplicates import keep_one_of_each
from cadenza.llm.sharding import shard_by_bytes
from cadenza.llm.toxicity import drop_toxic_rows, held_out, train
from cadenza.sources.tables import read_table, stored

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below ``TOXIC_FROM``."""
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return drop_toxic_rows(docs, model, TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that benchmark passages do not contaminate."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their place in the mixed stream, ``mix_slot`` and ``mix_order``."""
    return mix_sources(docs).drop("mix_block")


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their shard and their place in it; every shard is read in mixed order."""
    return shard_by_bytes(docs, 16, order=["mix_slot", "mix_order"]).drop("mix_slot", "mix_order")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
