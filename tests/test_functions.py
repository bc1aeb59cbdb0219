"""Column functions on hand-made edge values."""

import pytest

from cadenza.functions.casts import lenient_double, lenient_integer
from cadenza.functions.dates import decade, release_year
from cadenza.functions.lists import parse_list

INTEGERS = [
    ("57", 57), ("57.7", 57), (" 57 ", 57), ("abc", None), ("3:45", None), (".5", 0), ("-.5", 0), ("+", None),
    ("", None), ("101", 101), ("\t5", None), ("5.-3", None), ("1e2", None), ("1_0", None), ("0x1", None),
    ("215000.0", 215000), ("0000", 0), ("-1", -1), ("5.", 5), ("+7", 7), ("5-", None), ("1.2.3", None),
    ("99999999999", None), (None, None),
]


@pytest.mark.parametrize("text,want", INTEGERS)
def test_lenient_integer(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(lenient_integer("t")).first()[0]
    assert got == want


def test_lenient_bigint_range(spark):
    row = spark.createDataFrame([("99999999999",), ("99999999999999999999",)], "t string")
    assert [r[0] for r in row.select(lenient_integer("t", "bigint")).collect()] == [99999999999, None]


@pytest.mark.parametrize(
    "text,want",
    [("0.241", 0.241), ("n/a", None), ("", None), (None, None), (" 1e-3 ", 0.001), ("NaN", None), ("1.5d", None), ("5.", 5.0)],
)
def test_lenient_double(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(lenient_double("t")).first()[0]
    assert got == want


@pytest.mark.parametrize(
    "date,year,dec",
    [("1999-12-31", 1999, 1990), ("unknown", None, None), ("0000", 0, 0), ("19", 19, 10), ("2021", 2021, 2020), (None, None, None)],
)
def test_release_year_and_decade(spark, date, year, dec):
    row = spark.createDataFrame([(date,)], "d string").select(release_year("d").alias("y")).select("y", decade("y")).first()
    assert (row[0], row[1]) == (year, dec)


@pytest.mark.parametrize(
    "text,want",
    [
        ("['a', 'b']", ["a", "b"]),
        ("[]", [""]),
        ('["kid\'s pop"]', ['"kids pop"']),
        ("['a','b']", ["a,b"]),
        ("['x, y']", ["x", "y"]),
        ("['a', 'a']", ["a", "a"]),
        (None, None),
    ],
)
def test_parse_list(spark, text, want):
    assert spark.createDataFrame([(text,)], "t string").select(parse_list("t")).first()[0] == want


def test_strict_list_parsing(spark):
    df = spark.createDataFrame([('["kid\'s pop"]',), ("['a','b']",), ("['x, y']",)], "t string")
    assert [r[0] for r in df.select(parse_list("t", strict=True)).collect()] == [["kid's pop"], ["a", "b"], ["x, y"]]


def test_read_csv_keeps_quotes_and_dates(spark, tmp_path):
    from cadenza.sources.files import read_csv

    path = tmp_path / "tracks.csv"
    # Made-up delivery rows for the test.
    path.write_text('id,name,popularity,release_date\n1,"Say ""Hi"", now",50,1999-01-02\n2,Plain,7,1987\n')
    rows = {r["id"]: r for r in read_csv(spark, str(path)).collect()}
    assert rows[1]["name"] == 'Say "Hi", now'
    assert rows[1]["release_date"] == "1999-01-02" and rows[2]["release_date"] == "1987"
    assert rows[2]["popularity"] == 7
