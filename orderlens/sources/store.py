"""Writing the stored tables as one published version, and reading them back.

A version is a new folder: every table is written there, then a manifest
listing the tables and their row counts is written last. A folder without a
manifest is an unfinished write and is never read as a version. Nothing is
ever written over a folder that a running job may be reading.

Orders and their child tables are partitioned by ``created_month``, the UTC
month of the order's creation (NULL creation times go to Spark's default
partition and are kept), so report scans prune whole months.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField
from pyspark.util import inheritable_thread_target

from orderlens.sources.schemas import ORDER_CHILDREN, schema_of
from orderlens.sources.tables import table_path

MONTH_PARTITIONED = ("shop_orders", *ORDER_CHILDREN)
MANIFEST = "_manifest"


def run_together(spark: SparkSession, jobs: Iterable[Callable[[], None]]) -> None:
    """Run independent writes at the same time, so that small tables fill the cores large ones leave idle."""
    jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        for done in [pool.submit(job) for job in jobs]:
            done.result()


def created_month(ts: str = "creation_ts"):
    return F.date_format(F.col(ts), "yyyy-MM")


def _with_month(name: str, df: DataFrame, orders: DataFrame) -> DataFrame:
    """Adds ``created_month`` unless the rows already carry it.

    Rows read from a published version carry their partition column, so only
    tables without it (a first write) pay a join of children to their orders.
    """
    if "created_month" in df.columns:
        return df
    if name == "shop_orders":
        return df.withColumn("created_month", created_month())
    months = orders.select("order_id", created_month().alias("created_month")).dropDuplicates(["order_id"])
    return df.join(months, "order_id", "left")


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                 count_by_reading: bool = False) -> DataFrame:
    """Write each table under ``root`` and publish the version; returns the manifest.

    Child tables take their order's month from ``tables['shop_orders']`` when
    it is among the tables written. Row counts are observed while writing
    (no extra pass); ``count_by_reading`` counts the written files instead.
    """
    orders = tables.get("shop_orders")
    counts = {}

    def write(name: str, df: DataFrame) -> None:
        columns = [f.name for f in schema_of(name).fields]
        if name in MONTH_PARTITIONED and name != "shop_orders" and "created_month" in df.columns:
            columns.append("created_month")
        out = df.select(*columns)
        writer_df = _with_month(name, out, orders) if (name in MONTH_PARTITIONED and orders is not None) else out
        observed = Observation(f"rows_{name}")
        writer = writer_df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if "created_month" in writer_df.columns:
            writer = writer.partitionBy("created_month")
        writer.parquet(table_path(root, name))
        counts[name] = observed.get["rows"]

    run_together(spark, [partial(write, name, df) for name, df in tables.items()])
    if count_by_reading:
        counts = {n: read_stored(spark, root, n).count() for n in tables}
    manifest = spark.createDataFrame(list(counts.items()), "table_name STRING, rows BIGINT")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/{MANIFEST}")
    return read_manifest(spark, root)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("table_name STRING, rows BIGINT").json(f"{root.rstrip('/')}/{MANIFEST}")


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of a published version with its declared schema (plus ``created_month``)."""
    schema = schema_of(name)
    if name in MONTH_PARTITIONED:
        schema = schema.add(StructField("created_month", StringType()))
    return spark.read.schema(schema).parquet(table_path(root, name))
