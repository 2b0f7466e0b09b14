"""Landed inputs as streams, processed in micro-batches.

The stream's checkpoint records which input a committed micro-batch consumed
and, where a job has keyed state, that state; a restart resumes after the last
committed batch. A batch replayed after a crash recomputes from the same state
and writes the same rows to the same place, or finds its version of the tables
already published: nothing is applied twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from orderlens.functions.times import local_date
from orderlens.operators import documents as docs
from orderlens.operators import maintain as mt
from orderlens.operators import normalize as nz
from orderlens.operators.scope import DEFAULT_ZONE
from orderlens.plans import loads, runs
from orderlens.session import new_run_dir
from orderlens.sources import headers as hd
from orderlens.sources.files import exists
from orderlens.sources.schemas import schema_of
from orderlens.sources.tables import table_path
from orderlens.sources.versions import DOCUMENTS, TableStore

_STORE = "spark.sql.streaming.stateStore"
_DISK_STATE = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.allowFAllocate": "false",  # reserves megabytes for each partition
}


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """A stored table read as a stream of its files, with the declared or the given schema.

    The table is a folder of Parquet files or one file; a missing table raises.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    reader = spark.readStream.schema(schema or schema_of(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if status.isDirectory():
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state in RocksDB, so it may outgrow the memory of the executors."""
    before = {name: spark.conf.get(name, None) for name in _DISK_STATE}
    try:
        for name, value in _DISK_STATE.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- The load as a stream -------------------------------------------------------------

def order_feed_loader(store: TableStore, profiles: DataFrame | None, loaded_at: datetime) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler loading each micro-batch of landings into the store.

    A batch writes only the months of its orders. The batches form one series of loads: whatever
    their sizes and order, the last version equals one load of the whole feed into the tables the
    store held before the stream. No other load may use the store while the stream lives.
    """
    spark = store.spark

    def handle(batch: DataFrame, batch_id: int) -> None:
        notes = store.version().notes
        if batch_id <= int(notes.get("batch", -1)):
            return
        start = notes.get("start", str(store.version().number))
        folder = new_run_dir(spark, f"stream-batch-{batch_id}")
        with runs.recorded(spark, folder, "stream") as settle:
            landings = loads.prepare_landings(spark, batch, folder, DOCUMENTS in store.version().folders)
            series = loads.Series.read(spark, store.tables(store.version(int(start))), notes.get("series"))
            _, chosen = loads.load_into_store(store, landings, profiles, folder, loaded_at, series=series,
                                              notes={"batch": str(batch_id), "start": start, "series": folder})
            settle(loads.load_outcomes(landings, chosen))

    return handle


# --- The backlog fed by listing pages -------------------------------------------------

NOT_STREAMED = -1


def _backlog_schema() -> StructType:
    """Backlog rows plus the batch that added them."""
    return StructType(schema_of("order_queue").fields + StructType.fromDDL("batch_id BIGINT").fields)


def start_backlog(backlog: DataFrame, folder: str) -> None:
    """A backlog table in ``folder`` that streams can append to, with the entries queued so far."""
    (backlog.withColumn("batch_id", F.lit(NOT_STREAMED)).write.partitionBy("batch_id")
     .parquet(table_path(folder, "order_queue")))


def header_enqueuer(spark: SparkSession, folder: str, queued_at: datetime) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler appending unseen listed ids to the backlog table in ``folder``.

    Batch ``n`` writes its additions to partition ``batch_id=n`` with a
    dynamic overwrite and compares only with the partitions before ``n``, so
    a replay rewrites the same rows in the same place.
    """
    path = table_path(folder, "order_queue")

    def handle(pages: DataFrame, batch_id: int) -> None:
        headers = hd.read_order_headers(pages, as_given=True)
        seen = spark.read.schema(_backlog_schema()).parquet(path).filter(F.col("batch_id") < batch_id)
        rows = mt.new_backlog_rows(headers, seen, queued_at).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    return handle


def added_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = spark.read.schema(_backlog_schema()).parquet(table_path(folder, "order_queue"))
    return rows.filter(F.col("batch_id") > NOT_STREAMED)


# --- Daily sales kept current ---------------------------------------------------------

_ORDER = {"order_id": "STRING", "version": "LONG", "fetched": "LONG", "landing": "LONG", "day": "INT", "total": "LONG",
          "has_total": "BOOLEAN", "kept": "BOOLEAN"}
_ROW = list(_ORDER)
_STATE = ", ".join(f"{name} ARRAY<{kind}>" for name, kind in _ORDER.items())
# Orders share a state by the hash of their id: calling Python costs far more than the few orders of one call.
STATES = 4096
_CHANGE = "day INT, orders LONG, revenue LONG, totals LONG"
_OLDEST = -(1 << 62)


def order_days(landings: DataFrame, channel: str, tz: str) -> DataFrame:
    """Per valid landing: its version, and the day and total it counts with. No value is null."""
    valid = docs.valid_landings(docs.parse_landings(landings))
    created = nz.order_rows(valid, "landing_id", "fetched_at")
    kept = F.coalesce((F.col("sales_channel") == F.lit(channel)) & F.col("creation_ts").isNotNull(), F.lit(False))

    def micros(ts: str) -> Column:
        return F.coalesce(F.unix_micros(F.col(ts).cast("timestamp")), F.lit(_OLDEST))

    return created.select(
        "order_id", micros("last_change_ts").alias("version"), micros("fetched_at").alias("fetched"),
        F.coalesce("landing_id", F.lit(_OLDEST)).alias("landing"),
        F.coalesce(F.unix_date(local_date("creation_ts", tz)), F.lit(0)).alias("day"),
        F.coalesce("total_value", F.lit(0)).cast("long").alias("total"), F.col("total_value").isNotNull().alias("has_total"), kept.alias("kept"))


def newest(frame: pd.DataFrame) -> pd.DataFrame:
    """Each order's newest row; of equal versions the last."""
    return frame.sort_values(["version", "fetched", "landing"], kind="stable").drop_duplicates("order_id", keep="last")


def newest_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each order's newest row of a frame, so an order landed over and over sends few to its state."""
    yield from map(newest, frames)


def replace_orders(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the newest version of each order; what it counted before leaves its day, what it counts now enters."""
    before = pd.DataFrame(dict(zip(_ROW, state.get))) if state.exists else None
    now = before
    for frame in frames:
        now = newest(frame[_ROW] if now is None else pd.concat([frame[_ROW], now]))
    changes = now.assign(sign=1)
    if before is not None:
        changes = pd.concat([before.assign(sign=-1), changes]).drop_duplicates(_ROW, keep=False)
    if changes.empty:
        return
    state.update(tuple(now[name].tolist() for name in _ROW))
    counted = changes[changes["kept"]]
    sign = counted["sign"]
    yield pd.DataFrame({"day": counted["day"], "orders": sign, "revenue": sign * counted["total"], "totals": sign * counted["has_total"]})


def update_daily_sales(spark: SparkSession, feed: DataFrame, folder: str, channel: str = "1", tz: str = DEFAULT_ZONE) -> None:
    """Fold the landings that have arrived into the daily sales in ``folder``.

    Spark's state holds one row per order. A batch reads and changes only the states that hold its
    orders, and writes what it changes per day; a late older version changes nothing.
    """
    landed = order_days(feed, channel, tz).mapInPandas(newest_rows, ", ".join(f"{name} {kind}" for name, kind in _ORDER.items()))
    changes = (landed.withColumn("state", F.pmod(F.xxhash64("order_id"), F.lit(STATES))).groupBy("state")
               .applyInPandasWithState(replace_orders, _CHANGE, _STATE, "update", GroupStateTimeout.NoTimeout))

    def save(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("day").agg(*[F.sum(name).alias(name) for name in ("orders", "revenue", "totals")])
        sums.write.mode("overwrite").parquet(f"{folder}/changes/batch={batch_id}")

    with state_on_disk(spark):
        run_available(changes, save, f"{folder}/checkpoint", "update")


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per day so far; the revenue of a day whose orders all lack a total is null."""
    if not exists(spark, f"{folder}/changes"):
        return spark.createDataFrame([], "day DATE, orders BIGINT, revenue BIGINT")
    sums = spark.read.schema(_CHANGE).parquet(f"{folder}/changes").groupBy("day").agg(
        *[F.sum(name).alias(name) for name in ("orders", "revenue", "totals")])
    return sums.filter("orders > 0").select(
        F.date_from_unix_date("day").alias("day"), "orders", F.when(F.col("totals") > 0, F.col("revenue")).alias("revenue"))
