"""Exact deduplication of documents as a stream with keyed state.

Texts are equal when they are the same without ASCII whitespace. The stream's state, kept in
RocksDB on disk and in the checkpoint, never expires. Per digest it holds the group's size and the
row that stays: its id and where its text lies (file and row). Rows are reduced per task before
they reach the state, so a text with very many copies is no hot key.

Equal digests are a hit, not yet a copy: groups are checked on their full texts, and the texts of a
digest that stands for several are told apart by their bytes.

A null text counts as empty. Rows that share an id are different documents; a null id stays only
where its whole group has none. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.texts import read_documents
from orderlens.session import new_run_dir
from orderlens.streaming.feeds import run_available, state_on_disk, stream_table

SPACES = " \t\n\v\f\r"
HOT_GROUPS = 10000

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def bare_text() -> Column:
    return F.translate(F.coalesce("text", F.lit("")), SPACES, "")


def keyed(docs: DataFrame, digest: Digest, *more: Column) -> DataFrame:
    return docs.select(digest(bare_text()).alias("digest"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"), *more)


def group_of(rows: DataFrame, *keys: str) -> DataFrame:
    """Size of each group and the row that stays: most characters, then smallest id."""
    place = [name for name in ("file", "row") if name in rows.columns]
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"), *place)).alias("kept"))


def stream_groups(spark: SparkSession, stream: DataFrame, folder: str, digest: Digest = sha256) -> DataFrame:
    """digest, group_size, keep_id, file and row of all documents the stream has brought so far.

    ``folder`` holds the state and the results of the batches. Called again with more input, it
    continues where it stopped.
    """
    rows = keyed(stream, digest, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/groups/batch={batch}")

    with state_on_disk(spark):
        run_available(group_of(rows, "digest"), save, f"{folder}/checkpoint", "update")
    changes = spark.read.schema(
        "digest BINARY, group_size LONG, kept STRUCT<n_chars: INT, minus_id: LONG, file: STRING, row: LONG>, batch INT",
    ).parquet(f"{folder}/groups")
    last = changes.groupBy("digest").agg(F.max_by(F.struct("group_size", "kept"), "batch").alias("last"))
    return last.select("digest", "last.group_size", (-F.col("last.kept.minus_id")).alias("keep_id"), "last.kept.file", "last.kept.row")


def join_groups(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """``rows`` with the columns of their group, by ``digest``.

    Groups of more than one in HOT_GROUPS of all rows, so fewer than HOT_GROUPS groups, are
    broadcast and their rows stay where they are.
    """
    large = F.col("group_size") > total / HOT_GROUPS
    hot = F.broadcast(groups.where(large).select("digest", F.struct("group_size", "keep_id").alias("hot")))
    marked = rows.join(hot, "digest", "left")
    others = marked.where("hot is null").drop("hot").join(groups.where(~large).select("digest", "group_size", "keep_id"), "digest")
    return marked.where("hot is not null").select(*rows.columns, "hot.*").unionByName(others)


def shared_digests(docs: DataFrame, digest: Digest) -> DataFrame:
    """Digests that stand for several different texts, found on the full texts."""
    texts = docs.select(digest(bare_text()).alias("digest"), bare_text().alias("bare")).groupBy("digest", "bare").agg(F.lit(1))
    return texts.groupBy("digest").count().where("count > 1").select("digest")


def mark_copies(docs: DataFrame, stream: DataFrame, folder: str, digest: Digest = sha256) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256.

    ``stream`` brings the rows of ``docs``; ``folder`` keeps the state between runs.
    """
    spark = docs.sparkSession
    groups = stream_groups(spark, stream, folder, digest)
    checked = new_run_dir(spark, "shared-digests")
    shared_digests(docs, digest).write.parquet(checked)
    shared = spark.read.parquet(checked)
    rows = keyed(docs, digest, F.sha2(bare_text(), 256).alias("text_sha256"))
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    if shared.isEmpty():
        found = join_groups(rows, groups, total)
    else:
        texts = keyed(docs, digest, F.sha2(bare_text(), 256).alias("text_sha256"), bare_text().alias("bare"))
        apart = texts.join(shared, "digest", "left_semi")
        split = group_of(apart, "bare").select("bare", "group_size", (-F.col("kept.minus_id")).alias("keep_id"))
        found = join_groups(rows.join(shared, "digest", "left_anti"), groups, total).unionByName(
            apart.join(split, "bare").drop("bare"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def documents_without_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays for it."""
    docs = read_documents(spark, root)
    return mark_copies(docs, stream_table(spark, root, "documents", schema=docs.schema), new_run_dir(spark, "copies"))
