"""Streams over folder tables, strict document checks and connected components."""


import pytest
from pyspark.sql import functions as F

from orderlens.functions.times import iso_to_utc_ms
from orderlens.operators.components import connected_components
from orderlens.operators.documents import is_json_object
from orderlens.streaming.feeds import stream_table
from tests.conftest import data_dir


def streamed_rows(spark, folder, tmp_path, label):
    out, log = str(tmp_path / label), str(tmp_path / f"{label}-log")
    query = (stream_table(spark, folder, "order_queue").writeStream.format("parquet")
             .option("checkpointLocation", log).trigger(availableNow=True).start(out))
    query.awaitTermination()
    return sorted(map(str, spark.read.parquet(out).collect()))


def test_a_folder_table_streams_like_a_file(spark, tmp_path):
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/order_queue.parquet").repartition(3).write.parquet(f"{tmp_path}/tables/order_queue.parquet")
    from_folder = streamed_rows(spark, f"{tmp_path}/tables", tmp_path, "folder")
    assert from_folder and from_folder == streamed_rows(spark, source, tmp_path, "file")


def test_a_missing_table_does_not_stream_as_empty(spark, tmp_path):
    with pytest.raises(Exception, match="FileNotFound"):
        stream_table(spark, str(tmp_path), "order_queue")


def test_only_whole_objects_are_documents(spark):
    """Deliberately broken bodies, made up for the test."""
    good = ['{"a":1}', ' {"a":1,"a":2}\n', "{}", '{"a":{"b":[1]}}']
    bad = ['{"a":1} x', '{"a":1}]', '{"a":1}}', '{"a":1},{"a":1}', '{"a":1} {"a":1}', '{"a":', "[1]", "", None, '{"a":1}] [{"b":2}', '{"a":1}} {"b":2}']
    rows = spark.createDataFrame([(x, True) for x in good] + [(x, False) for x in bad], "body string, ok boolean")
    assert rows.where(is_json_object(F.col("body")) != F.col("ok")).collect() == []


def test_hour_offsets(spark):
    row = spark.range(1).select(iso_to_utc_ms(F.lit("2026-01-01T00:00:00-03")).cast("string")).first()
    assert row[0] == "2026-01-01 03:00:00"


def test_long_chains_settle_in_few_rounds(spark):
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    pair = spark.createDataFrame([(5000, 6000), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(chain.union(pair)).collect()}
    assert found == {**dict.fromkeys(range(1001), 0), 5000: 5000, 6000: 5000}
