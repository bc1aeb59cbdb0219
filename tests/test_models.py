"""Models: clusters cover every track, the classifier and regression beat chance on held-out rows."""

from cadenza.operators import models as model_ops
from cadenza.plans import models
from cadenza.plans.versions import current_valid_tracks


def test_clusters_cover_every_model_row(spark, sf_dir):
    out = models.audio_feature_clusters(spark, sf_dir).collect()
    rows = model_ops.model_rows(current_valid_tracks(spark, sf_dir)).count()
    assert sum(r["nb_tracks"] for r in out) == rows
    assert {r["cluster"] for r in out} <= set(range(6))


def test_hit_classifier_beats_chance(spark, sf_dir):
    metrics = {r["metric"]: r["value"] for r in models.hit_classifier(spark, sf_dir).collect()}
    assert metrics["area_under_roc"] > 0.6
    assert metrics["n_test"] > 0 and metrics["n_train"] > metrics["n_test"]


def test_scores_cover_tracks_and_beat_the_mean(spark, sf_dir, tmp_path):
    scored = models.score_tracks_with_model(spark, sf_dir, out_root=str(tmp_path / "m"))
    rows = model_ops.model_rows(current_valid_tracks(spark, sf_dir)).count()
    assert scored.count() == rows
    assert scored.where("predicted_popularity IS NULL").count() == 0
    model_rmse, base_rmse = model_ops.held_out_rmse(scored)
    assert model_rmse < base_rmse
