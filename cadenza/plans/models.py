"""Model plans: feature clusters, hit classifier quality and stored popularity scores."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import models as model_ops
from cadenza.plans.versions import current_valid
from cadenza.sources.tables import read_table, scratch_path


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ("id", "popularity", "duration_ms", "danceability", "energy", "tempo", "decade")
    return current_valid(read_table(spark, tables_dir, "tracks"), columns)


def audio_feature_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Per decade and cluster: tracks, mean popularity and the members' mean features."""
    return model_ops.feature_clusters(_current(spark, tables_dir), k=k)


def hit_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of a model predicting popularity above 70."""
    return model_ops.hit_report(_current(spark, tables_dir))


def score_tracks_with_model(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Train, save, reload and apply a popularity model; store predictions beside actual values."""
    root = out_root or scratch_path(spark, "popularity-model")
    current = _current(spark, tables_dir)
    model_ops.popularity_model(current).write().overwrite().save(f"{root}/model")
    model = PipelineModel.load(f"{root}/model")
    model_ops.score(model, current).write.mode("overwrite").parquet(f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")
