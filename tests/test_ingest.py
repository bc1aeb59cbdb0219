"""CSV line parsing, quarantine, raw landing and catalog curation."""

import csv
import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest

from cadenza.plans import ingest, lake, silver
from cadenza.sources.csv_lines import TRACK_CSV_COLUMNS
from tests.conftest import assert_same_rows

BOM = "﻿"


def python_parse(rows):
    """Line-by-line reading with Python's csv module, following the delivery rules."""
    by_file = defaultdict(list)
    for f, n, line in rows:
        by_file[f].append((n, line))
    parsed, bad, skipped = {}, {}, 0
    for f, lines in by_file.items():
        lines.sort()
        header = lines[0][1].lstrip(BOM)
        names = next(csv.reader([header]))
        for n, line in lines:
            if line == "" or line.lstrip(BOM) == header:
                skipped += 1
                continue
            if line.count('"') % 2:
                bad[(f, n)] = ("unbalanced_quote", len(names), None)
                continue
            fields = next(csv.reader([line]))
            if len(fields) != len(names):
                bad[(f, n)] = ("field_count", len(names), len(fields))
                continue
            values = dict(zip(names, fields))
            parsed[(f, n)] = tuple(values.get(c) or None for c in TRACK_CSV_COLUMNS)
    return parsed, bad, skipped


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_parse_and_quarantine_match_python_csv(spark, which):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/track_files.parquet").select("file", "line_no", "line").collect()]
    parsed, bad, skipped = python_parse(rows)
    got = {(r["file"], r["line_no"]): tuple(r)[2:] for r in ingest.parse_track_csv(spark, tables).collect()}
    assert got == parsed
    got_bad = {
        (r["file"], r["line_no"]): (r["reason"], r["expected_fields"], r["found_fields"])
        for r in ingest.csv_line_quarantine(spark, tables).collect()
    }
    assert got_bad == bad
    assert len(got) + len(got_bad) + skipped == len(rows)


def test_quoted_fields_and_both_column_orders(spark):
    # Made-up delivery lines for the test.
    header_a = ",".join(TRACK_CSV_COLUMNS)
    moved = ["artists", "id_artists", "release_date"]
    order_b = moved + [c for c in TRACK_CSV_COLUMNS if c not in moved]
    values = {c: c + "_v" for c in TRACK_CSV_COLUMNS}
    values["name"] = 'Say "Hi", now'
    values["release_date"] = "1999-01-02"

    def quote(v):
        return '"' + v.replace('"', '""') + '"' if ("," in v or '"' in v) else v

    line_a = ",".join(quote(values[c]) for c in TRACK_CSV_COLUMNS)
    line_b = ",".join(quote(values[c]) for c in order_b)
    lines = spark.createDataFrame(
        [
            ("a.csv", 1, BOM + header_a), ("a.csv", 2, line_a), ("a.csv", 3, ""), ("a.csv", 4, header_a),
            ("b.csv", 1, ",".join(order_b)), ("b.csv", 2, line_b), ("b.csv", 3, line_b + ',extra'),
            ("b.csv", 4, 'x,"open'),
        ],
        "file string, line_no long, line string",
    )
    from cadenza.sources import csv_lines

    classified = csv_lines.classify_lines(lines)
    parsed = {r["file"]: tuple(r)[2:] for r in csv_lines.parse_lines(classified).collect()}
    assert parsed["a.csv"] == parsed["b.csv"]
    assert dict(zip(TRACK_CSV_COLUMNS, parsed["a.csv"]))["name"] == 'Say "Hi", now'
    reasons = {(r["file"], r["line_no"]): r["reason"] for r in csv_lines.malformed_lines(classified).collect()}
    assert reasons == {("b.csv", 3): "field_count", ("b.csv", 4): "unbalanced_quote"}


@pytest.mark.parametrize(
    ("written", "value"),
    [
        ('"' + "long, title " * 1200 + '"', "long, title " * 1200),
        ('"' + '""' * 1000 + '"', '"' * 1000),
        ('12" mix 7" cut', '12" mix 7" cut'),
        ('"x"tail', '"x"tail'),
        ('""', None),
        (" spaced ", " spaced "),
    ],
)
def test_fields_come_back_as_written(spark, written, value):
    # Made-up delivery lines for the test.
    from cadenza.sources import csv_lines

    lines = spark.createDataFrame(
        [("a.csv", 1, "id,name,popularity"), ("a.csv", 2, f"t1,{written},5")], "file string, line_no long, line string"
    )
    rows = csv_lines.parse_lines(csv_lines.classify_lines(lines)).select("id", "name", "popularity").collect()
    assert [tuple(r) for r in rows] == [("t1", value, "5")]


def test_rerun_without_rows_leaves_none_of_the_earlier(spark, small_dir, tmp_path):
    lines, artists = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("track_files", "artists"))
    root, day = str(tmp_path), dt.date(2024, 1, 15)
    ingest.ingest(lines, artists, f"{root}/raw", day)
    assert lake.refine_landed(spark, root, day).count() > 0
    ingest.ingest(lines.where("line_no = 1"), artists, f"{root}/raw", day)
    counts = {r["dataset"]: r["rows_written"] for r in ingest.ingest(lines.where("line_no = 1"), artists, f"{root}/raw", day).collect()}
    assert counts == {"tracks": 0, "artists": artists.count()}
    assert spark.read.parquet(f"{root}/raw/quarantine/track_lines").count() == 0
    assert lake.refine_landed(spark, root, day).count() == 0


def test_refine_on_another_date_replaces_silver(spark, small_dir, tmp_path):
    tracks, artists = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("tracks", "artists"))
    first = silver.refine(tracks, artists, str(tmp_path / "silver"), dt.date(2024, 1, 15)).count()
    silver.refine(tracks, artists, str(tmp_path / "silver"), dt.date(2024, 1, 16))
    assert spark.read.parquet(str(tmp_path / "silver")).groupBy("day").count().collect() == [(16, first)]


def test_marts_from_files_match_their_stored_layers(spark, small_dir, tmp_path):
    for _ in range(2):
        rows = lake.refresh_marts_from_files(spark, small_dir, str(tmp_path), database="test_refreshed").collect()
    counts = {(r["layer"], r["dataset"]): r["nb_rows"] for r in rows}
    assert len(rows) == len(counts) == 7
    assert counts["raw", "tracks"] == ingest.parse_track_csv(spark, small_dir).count()
    assert counts["silver", "tracks_enriched"] == spark.read.parquet(str(tmp_path / "silver/tracks_enriched")).count()
    assert counts["mart", "dm_audio_by_decade"] == spark.read.parquet(str(tmp_path / "marts/dm_audio_by_decade")).count()


def test_table_unknown_to_the_catalog_is_replaced(spark, small_dir, tmp_path):
    breweries = spark.read.parquet(f"{small_dir}/breweries.parquet")
    ingest.curate(breweries, "test_restart", str(tmp_path))
    # A new session starts with an empty catalog, while the files stay.
    spark.sql("DROP TABLE test_restart.breweries_curated")
    assert ingest.curate(breweries.limit(3), "test_restart", str(tmp_path)).count() == 3


def test_ingest_counts_and_rerun(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="raw-")
    out = {r["dataset"]: r for r in ingest.ingest_raw_layer(spark, sf_dir, raw_root=root).collect()}
    parsed = ingest.parse_track_csv(spark, sf_dir).count()
    bad = ingest.csv_line_quarantine(spark, sf_dir).count()
    assert out["tracks"]["rows_written"] == parsed
    assert out["tracks"]["rows_read"] - out["tracks"]["rows_written"] == bad
    assert out["artists"]["rows_read"] == out["artists"]["rows_written"]
    assert (out["tracks"]["year"], out["tracks"]["month"], out["tracks"]["day"]) == (2024, 1, 15)
    # A second run for another date keeps the first date; rerunning the first date does not double it.
    tracks_lines = spark.read.parquet(f"{sf_dir}/track_files.parquet")
    artists = spark.read.parquet(f"{sf_dir}/artists.parquet")
    ingest.ingest(tracks_lines, artists, root, dt.date(2024, 1, 16))
    ingest.ingest(tracks_lines, artists, root, dt.date(2024, 1, 15))
    counts = {(r["dataset"], r["day"]): r["nb_rows"] for r in ingest.partition_counts(spark, root).collect()}
    assert counts == {
        ("tracks", 15): parsed, ("tracks", 16): parsed,
        ("artists", 15): artists.count(), ("artists", 16): artists.count(),
    }


def test_curate_breweries(spark, sf_dir, duck):
    assert_same_rows(ingest.curate_breweries(spark, sf_dir, database="test_catalog"), duck, ingest.CURATE_BREWERIES_SQL)
    again = ingest.curate_breweries(spark, sf_dir, database="test_catalog").count()
    assert again == duck.execute("SELECT count(*) FROM breweries").fetchall()[0][0]


def test_brewery_counts(spark, sf_dir, duck):
    got = ingest.brewery_counts_by_city(spark, sf_dir, database="test_catalog")
    assert_same_rows(got, duck, ingest.BREWERY_COUNTS_BY_CITY_SQL)


def test_land_csv_files_round_trip(spark, tmp_path):
    from cadenza.sources.files import read_csv
    from cadenza.sources.layers import read_layer

    # Made-up delivery rows for the test.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "tracks.csv").write_text('id,name,popularity,release_date\n1,"A, b",5,1999-01\n2,C,6,2001\n')
    artists = spark.createDataFrame([("a1", "Alpha")], "id string, name string")
    root = str(tmp_path / "raw")
    ingest.land_sources(read_csv(spark, str(tmp_path / "in")), artists, root, dt.date(2024, 2, 3))
    ingest.land_sources(read_csv(spark, str(tmp_path / "in")), artists, root, dt.date(2024, 2, 3))
    back = read_layer(spark, f"{root}/tracks", dt.date(2024, 2, 3)).orderBy("id").collect()
    assert [(r["id"], r["name"], r["release_date"], r["day"]) for r in back] == [(1, "A, b", "1999-01", 3), (2, "C", "2001", 3)]
