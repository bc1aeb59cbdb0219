"""Models over current tracks with Spark ML: clustering, hit classification, popularity scoring.

Training and scoring are distributed (k-means||, L-BFGS logistic and linear
regression over partitions); held-out rows are chosen by a hash of the
track id, so the split is reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIO = ("danceability", "energy", "tempo", "duration_min")
HIT_THRESHOLD = 70


def model_rows(current: DataFrame, min_decade: int = 1920) -> DataFrame:
    """Current tracks with every model input present, duration in minutes and a held-out flag."""
    rows = current.where(
        (F.col("decade") >= min_decade)
        & F.col("danceability").isNotNull()
        & F.col("energy").isNotNull()
        & F.col("tempo").isNotNull()
        & F.col("duration_ms").isNotNull()
    )
    return rows.withColumns(
        {
            "duration_min": F.col("duration_ms") / 60000.0,
            "held_out": F.pmod(F.xxhash64("id", F.lit(11)), F.lit(5)) == 0,
            "decade_label": F.col("decade").cast("string"),
        }
    )


def _features(with_decade: bool) -> list:
    stages = []
    inputs = list(AUDIO)
    if with_decade:
        stages += [
            StringIndexer(inputCol="decade_label", outputCol="decade_index", handleInvalid="keep"),
            OneHotEncoder(inputCol="decade_index", outputCol="decade_vec", handleInvalid="keep"),
        ]
        inputs.append("decade_vec")
    stages += [
        VectorAssembler(inputCols=inputs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
    ]
    return stages


def feature_clusters(current: DataFrame, k: int = 6, seed: int = 42) -> DataFrame:
    """Cluster tracks on scaled audio features and duration; per decade and cluster report size and means."""
    rows = model_rows(current).cache()
    model = Pipeline(stages=_features(False) + [KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")]).fit(rows)
    assigned = model.transform(rows)
    out = assigned.groupBy("decade", "cluster").agg(
        F.count(F.lit(1)).alias("nb_tracks"),
        F.avg("popularity").alias("avg_popularity"),
        *[F.avg(c).alias(f"centre_{c}") for c in AUDIO],
    )
    rows.unpersist()
    return out


def hit_model(current: DataFrame, seed: int = 42) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit a class-weighted logistic model for popularity above 70; returns (model, train, test)."""
    rows = model_rows(current).withColumn("label", (F.col("popularity") > HIT_THRESHOLD).cast("double"))
    train = rows.where(~F.col("held_out"))
    share = train.agg(F.avg("label")).first()[0] or 0.0
    weighted = train.withColumn(
        "weight", F.when(F.col("label") == 1.0, F.lit(0.5 / max(share, 1e-9))).otherwise(F.lit(0.5 / max(1 - share, 1e-9)))
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=0.001)
    model = Pipeline(stages=_features(True) + [lr]).fit(weighted)
    return model, train, rows.where(F.col("held_out"))


def hit_report(current: DataFrame) -> DataFrame:
    """Held-out quality of the hit model: one row per metric."""
    model, train, test = hit_model(current)
    scored = model.transform(test).cache()
    spark = current.sparkSession
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    pr = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderPR").evaluate(scored)
    c = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("prediction") == 1.0) & (F.col("label") == 1.0)).alias("tp"),
        F.count_if((F.col("prediction") == 1.0) & (F.col("label") == 0.0)).alias("fp"),
        F.count_if((F.col("prediction") == 0.0) & (F.col("label") == 1.0)).alias("fn"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
        F.avg("label").alias("positive_rate"),
    ).first()
    scored.unpersist()
    n_train = train.count()
    precision = c["tp"] / (c["tp"] + c["fp"]) if c["tp"] + c["fp"] else None
    recall = c["tp"] / (c["tp"] + c["fn"]) if c["tp"] + c["fn"] else None
    metrics = [
        ("area_under_roc", auc),
        ("area_under_pr", pr),
        ("accuracy", c["correct"] / c["n"] if c["n"] else None),
        ("precision", precision),
        ("recall", recall),
        ("positive_rate", c["positive_rate"]),
        ("n_train", float(n_train)),
        ("n_test", float(c["n"])),
    ]
    return spark.createDataFrame(metrics, "metric string, value double")


def popularity_model(current: DataFrame) -> PipelineModel:
    """Fit a linear model of popularity on audio features, duration and decade (training rows only)."""
    train = model_rows(current).where(~F.col("held_out"))
    lr = LinearRegression(featuresCol="features", labelCol="popularity", predictionCol="predicted_popularity", regParam=0.01)
    return Pipeline(stages=_features(True) + [lr]).fit(train.withColumn("popularity", F.col("popularity").cast("double")))


def score(model: PipelineModel, current: DataFrame) -> DataFrame:
    """Predicted popularity beside the actual value for every scorable current track."""
    rows = model_rows(current)
    return model.transform(rows).select(
        "id", "decade", "popularity", F.col("predicted_popularity").alias("predicted_popularity"), "held_out"
    )


def held_out_rmse(scored: DataFrame) -> tuple[float, float]:
    """(model RMSE, RMSE of predicting the training mean) over held-out rows."""
    test = scored.where("held_out").withColumn("popularity", F.col("popularity").cast("double"))
    mean = scored.where(~F.col("held_out")).agg(F.avg("popularity")).first()[0]
    model = RegressionEvaluator(labelCol="popularity", predictionCol="predicted_popularity", metricName="rmse").evaluate(test)
    base = test.agg(F.sqrt(F.avg((F.col("popularity") - F.lit(mean)) ** 2))).first()[0]
    return model, base
