"""Dealing documents to shards of near equal size through fixed virtual slots.

Every document hashes to one of a fixed number of slots. A small versioned map says which
shard holds a slot. Rebalancing edits that map: it moves only the slots that a shard holds
beyond its fair share, so most documents stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.texts import read_documents
from orderlens.session import new_run_dir

SLOTS = 4096
SHARDS = 16


def place_in_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (bytes of the text plus 1), text_crc32 and virtual slot of each document.

    A null text has no bytes. Documents without an id are spread by their text.
    """
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        crc.alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), crc)), F.lit(slots)).cast("int").alias("virtual_slot"))


def first_map(spark: SparkSession, slots: int = SLOTS, shards: int = SHARDS) -> DataFrame:
    """Version 0 of a slot map: slots dealt to the shards in turn."""
    return spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"), (F.col("id") % shards).cast("int").alias("shard"))


def rebalance(slot_map: DataFrame, sizes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Edit a slot map so that the shards' bytes come out near equal.

    ``sizes``: virtual_slot, bytes. Each shard keeps its largest slots up to the mean size;
    the others go, largest first, to the shard that has least. Both inputs have one row for
    each slot, so the single-row fold below is as long as the fixed number of slots.
    """
    known = slot_map.join(sizes, "virtual_slot", "left").select("virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    row = known.agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "shard")), asc=False).alias("all"))
    mean = F.aggregate("all", F.lit(0).cast("long"), lambda total, x: total + x["bytes"]) / shards
    zeros = F.array_repeat(F.lit(0).cast("long"), shards)

    def put(loads, shard, size):
        return F.transform(loads, lambda load, i: F.when(i == shard, load + size).otherwise(load))

    def keep(state, x):
        fits = F.get(state["loads"], x["shard"]) + x["bytes"] <= F.col("mean")
        return F.struct(F.when(fits, put(state["loads"], x["shard"], x["bytes"])).otherwise(state["loads"]).alias("loads"),
                        F.when(fits, state["moved"]).otherwise(F.array_append(state["moved"], x)).alias("moved"))

    def move(state, x):
        to = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        return F.struct(put(state["loads"], to, x["bytes"]).alias("loads"),
                        F.array_append(state["moves"], F.struct(x["virtual_slot"].alias("virtual_slot"), to.alias("to"))).alias("moves"))

    kept = row.withColumn("mean", mean).select(F.aggregate("all", F.struct(
        zeros.alias("loads"), F.filter("all", lambda x: F.lit(False)).alias("moved")), keep).alias("kept"))
    moves = kept.select(F.explode(F.aggregate("kept.moved", F.struct(
        F.col("kept.loads").alias("loads"), F.lit([]).cast("array<struct<virtual_slot:int,to:int>>").alias("moves")), move)["moves"]).alias("m"))
    return slot_map.join(moves.select("m.*"), "virtual_slot", "left").select("virtual_slot", F.coalesce("to", "shard").alias("shard"))


def write_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Store one version of a slot map and read it back."""
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")
    return slot_map.sparkSession.read.parquet(f"{folder}/version={version}").withColumn("map_version", F.lit(version))


def assign_shards(docs: DataFrame, slots: int = SLOTS, shards: int = SHARDS) -> DataFrame:
    """Shard and place in the shard (from 0, without gaps) of each document.

    Places come from the row counts of the slots before plus a row number inside one slot, so
    no task holds a whole shard. Repeated rows get places of their own.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "shards")
    place_in_slots(docs, slots).write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    sizes = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    current = write_map(first_map(spark, slots, shards), f"{run}/slot_map", 0)
    current = write_map(rebalance(current.drop("map_version"), sizes, shards), f"{run}/slot_map", 1)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = current.join(sizes, "virtual_slot").withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    numbered = rows.withColumn("place", F.row_number().over(inside) - 1)
    # One row for each slot: never more than the fixed number of slots.
    return numbered.join(F.broadcast(starts.select("virtual_slot", "shard", "start", "map_version")), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("place"), "virtual_slot", "map_version")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes; ``slot`` is the place in the shard."""
    return assign_shards(read_documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")
