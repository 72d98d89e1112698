"""The keyed upsert table: newest batch wins, retried batches never duplicate."""

from pyspark.sql import functions as F

from jobsight.sources.keyed_table import KeyedTable


def test_current_rows_retries_and_reads_before_a_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    assert not table.exists()
    table.write(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 0)
    table.write(spark.createDataFrame([(2, "c")], "k int, v string"), 1)
    table.write(spark.createDataFrame([(2, "c")], "k int, v string"), 1)  # a retried batch
    assert sorted(tuple(r) for r in table.current().collect()) == [(1, "a"), (2, "c")]
    assert sorted(tuple(r) for r in table.current(before=1).collect()) == [(1, "a"), (2, "b")]
    assert table.batches().count() == 3
    assert table.next_batch_id() == 2
    ordered = table.current([F.col("v")])
    assert sorted(tuple(r) for r in ordered.collect()) == [(1, "a"), (2, "c")]
