"""Per-batch changelogs: idempotent batches, newest row per key, compaction."""

from cadenza.streaming.sinks import changelog_writer, compact_changelog, read_latest


def _batch(spark, rows):
    return spark.createDataFrame(rows, "k string, v long")


def test_latest_rows_survive_compaction_and_rewrites(spark, tmp_path):
    root = str(tmp_path / "log")
    write = changelog_writer(root)
    write(_batch(spark, [("a", 1), ("b", 1)]), 0)
    write(_batch(spark, [("a", 2)]), 1)
    write(_batch(spark, [("a", 2)]), 1)  # a retried batch replaces its own output
    assert sorted(map(tuple, read_latest(spark, root, ["k"]).collect())) == [("a", 2), ("b", 1)]
    assert compact_changelog(spark, root, ["k"]) == 1
    write(_batch(spark, [("b", 5), ("c", 1)]), 2)
    assert sorted(map(tuple, read_latest(spark, root, ["k"]).collect())) == [("a", 2), ("b", 5), ("c", 1)]
    assert compact_changelog(spark, root, ["k"]) == 2
    write(_batch(spark, [("a", 9)]), 3)
    assert sorted(map(tuple, read_latest(spark, root, ["k"]).collect())) == [("a", 9), ("b", 5), ("c", 1)]
