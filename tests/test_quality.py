"""Validation, typing and splitting against DuckDB SQL over the same tables."""

import pytest

from cadenza.plans import quality
from tests.conftest import assert_same_rows

CASES = [
    (quality.validation_audit, quality.VALIDATION_AUDIT_SQL),
    (quality.track_quarantine, quality.TRACK_QUARANTINE_SQL),
    (quality.cast_tracks_typed, quality.CAST_TRACKS_TYPED_SQL),
    (quality.track_credits, quality.TRACK_CREDITS_SQL),
    (quality.attach_artists, quality.ATTACH_ARTISTS_SQL),
    (quality.unmatched_credits, quality.UNMATCHED_CREDITS_SQL),
    (quality.artist_genre_tokens, quality.ARTIST_GENRE_TOKENS_SQL),
    (quality.row_counts, quality.ROW_COUNTS_SQL),
    (quality.raw_partition_counts, quality.RAW_PARTITION_COUNTS_SQL),
    (quality.release_date_formats, quality.RELEASE_DATE_FORMATS_SQL),
    (quality.duplicate_artist_ids, quality.DUPLICATE_ARTIST_IDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, sf_dir, duck, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


def test_audit_law(spark, sf_dir):
    row = quality.validation_audit(spark, sf_dir).first()
    assert row["rows_kept"] + row["rows_removed"] == row["rows_in"]
    assert quality.track_quarantine(spark, sf_dir).count() == row["rows_removed"]
