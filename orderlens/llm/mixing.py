"""Mixing text sources to target weights.

Each source is a stream of words: its documents in a hashed order, begun anew when the target
asks for more words than it has. The stream is cut into blocks of equal length. A splitting
tree divides the exact numbers of blocks per source among the output shards: at each node, a
multivariate hypergeometric draw says how many blocks of each source go to the left half.
Each shard then takes its share of a permutation of the source's blocks, so that no block is
taken twice, and a hashed key shuffles them inside the shard.
"""

from __future__ import annotations

from math import gcd

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.texts import WORD, read_documents
from orderlens.session import new_run_dir

BLOCK_WORDS = 2048
SHARDS = 16
CELLS = 4096
MAX_REPEATS = 3
SEED = 20


def share_targets(sizes: list[int], weights: list[float], limit: float = MAX_REPEATS) -> list[float]:
    """Share the total size by weight; none gets over ``limit`` times its size, others get the excess."""
    targets, open_, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > limit * sizes[i]}
        for i in full or open_:
            targets[i] = float(limit * sizes[i]) if full else unit * weights[i]
            rest -= targets[i]
        open_ -= full or open_
    return targets


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) for each shard (row); columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    draw = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate((split_quotas(draw, left, random), split_quotas(quotas - draw, shards - left, random)))


def plan_sources(totals: list[tuple[str | None, int]], shards: int, block_words: int) -> list[tuple]:
    """One row for each source: what the mix takes of it and how its blocks are dealt."""
    totals = sorted(totals, key=lambda x: (x[0] is None, x[0] or ""))
    targets = share_targets([size for _, size in totals], [1 + i % 3 for i in range(len(totals))])
    quotas = np.array([-(-round(t) // block_words) for t in targets], np.int64)
    ends = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(SEED)), axis=0)
    out = []
    for i, (source, size) in enumerate(totals):
        blocks = max(1, int(quotas[i]))
        step = next(s for s in range(int(blocks * 0.618) + 1, 3 * blocks + 3) if gcd(s, blocks) == 1)
        out.append((source, size, targets[i], round(targets[i]), blocks, step, [int(x) for x in ends[:, i]]))
    return out


def mix_sources(docs: DataFrame, shards: int = SHARDS, block_words: int = BLOCK_WORDS, cells: int = CELLS) -> DataFrame:
    """doc_id, size in words, source_size, target, and ``pieces`` of each document in the mix.

    A piece is a run of the document's words in one block: shard, block, shuffle_key, first_word
    and n_words. Documents outside the mix have none. One document of each source ``leads`` it. Null texts have no words; a null source
    is a source of its own, the last. The driver holds one row for each source, nothing else.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "mix")
    order = F.xxhash64("doc_id", F.lit(SEED))
    docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                order.alias("_order"), F.pmod(order, F.lit(cells)).alias("_cell")).write.parquet(f"{run}/sizes")
    sizes = spark.read.parquet(f"{run}/sizes")
    in_cells = sizes.groupBy("source", "_cell").agg(F.sum("size").alias("_cell_size"))
    totals = [(r["source"], r["size"]) for r in in_cells.groupBy("source").agg(F.sum("_cell_size").alias("size")).collect()]
    block_words = max(block_words, sum(size for _, size in totals) >> 28)  # the draw takes fewer than 10**9 blocks
    plan = spark.createDataFrame(
        plan_sources(totals, shards, block_words) if totals else [],
        "source string, source_size long, target double, _take long, _blocks long, _step long, _ends array<long>")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    starts = in_cells.withColumn("_start", F.coalesce(F.sum("_cell_size").over(
        before.partitionBy("source").orderBy("_cell")), F.lit(0)))
    starts = starts.join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).select(
        F.struct("source", "_cell").alias("_at"), "_start", "source_size", "target", "_take", "_blocks", "_step", "_ends")
    placed = sizes.withColumn("_inside", F.coalesce(F.sum("size").over(
        before.partitionBy("source", "_cell").orderBy("_order", "doc_id", "size")), F.lit(0)))
    placed = placed.withColumn("_at", F.struct("source", "_cell")).join(starts, "_at").withColumn("_from", F.col("_start") + F.col("_inside"))

    width = F.lit(block_words).cast("long")
    passes = F.filter(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), lambda p: (F.col("size") > 0) & (F.col("_from") + p * F.col("source_size") < F.col("_take")))

    def cut(p):
        low = F.col("_from") + p * F.col("source_size")
        high = F.least(low + F.col("size"), F.col("_take"))

        def piece(block):
            first, last = F.greatest(low, block * width), F.least(high, (block + 1) * width)
            dealt = F.pmod(block * F.col("_step"), F.col("_blocks"))
            return F.struct(F.size(F.filter("_ends", lambda end: end <= dealt)).alias("shard"), block.alias("block"),
                            F.xxhash64("source", block, F.lit(SEED)).alias("shuffle_key"),
                            (first - low).alias("first_word"), (last - first).alias("n_words"))

        return F.transform(F.sequence(F.floor(low / width), F.floor((high - 1) / width)), piece)

    return placed.select("doc_id", "size", "source_size", "target", F.flatten(F.transform(passes, cut)).alias("pieces"),
                         ((F.col("_from") == 0) & (F.col("size") > 0)).alias("leads"))


def words_taken() -> F.Column:
    return F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece["n_words"])


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: each one repeated as often as the mix takes it, to the nearest whole.

    They come in the order of the shards and, within a shard, of its shuffled blocks: written, each
    file holds a run of one or more shards, and the repeats of a document lie apart. A source's
    leading document stays in any case, so no source with words vanishes because its documents are
    longer than its target. Columns of any name pass through.
    """
    whole = F.greatest(F.round(F.try_divide("taken", "size")).cast("int"), F.col("leads").cast("int"))
    places = F.transform("pieces", lambda piece: F.struct(piece["shard"].alias("shard"), piece["shuffle_key"].alias("key")))
    copies = (mix_sources(docs).groupBy(F.col("doc_id").alias("id"))
              .agg(F.sum(words_taken()).alias("taken"), F.sum("size").alias("size"), F.max("leads").alias("leads"), F.max(places).alias("places"))
              .select("id", whole.alias("copies"), "places").where("copies > 0"))
    # A copy lies where its share of the document's pieces begins.
    dealt = F.transform(F.sequence(F.lit(0), F.col("copies") - 1),
                        lambda copy: F.get("places", F.floor(copy * F.size("places") / F.greatest("copies", F.lit(1))).cast("int")))
    mixed = docs.select(F.struct("*").alias("row")).join(
        copies.select("id", dealt.alias("dealt")), F.col("row.doc_id").eqNullSafe(F.col("id"))).select("row", F.explode("dealt").alias("place"))
    order = [F.col("place.shard"), F.col("place.key"), F.col("row.doc_id")]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes and into which shards, with its source's size and target."""
    shards = F.array_sort(F.array_distinct(F.col("pieces.shard")))
    return mix_sources(read_documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", words_taken().alias("taken"), F.size("pieces").alias("n_pieces"), shards.alias("shards"))
