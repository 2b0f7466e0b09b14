"""Removing boilerplate lines: lines that turn up on many different sites.

Each line's sites are counted with a HyperLogLog sketch per line hash, merged by aggregation.
Lines whose estimate lies near the threshold are counted exactly. A boilerplate line stays in
the document with the smallest id that has it and goes from all others, whatever its share of
the text. Only a document in which nothing else would be left stays as it is: it is a copy, for
near-duplicate removal to judge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.texts import read_documents
from orderlens.session import new_run_dir

MIN_SITES = 5
MIN_WORDS = 3
SKETCH_BITS = 10


def line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """line_hash and first_doc of the lines found on at least ``min_sites`` sites.

    ``lines``: doc_id, site, line_hash. A null site counts as no site.
    """
    found = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"), F.min("doc_id").alias("first_doc"))
    error = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)  # four standard errors
    low, high = int(min_sites * (1 - error)), min_sites * (1 + error) + 1
    sure = found.where(F.col("sites") > high).select("line_hash", "first_doc")
    near = found.where(F.col("sites").between(low, high)).select("line_hash", "first_doc")
    # Sites come before the join, so a line that few sites repeat very often stays small.
    exact = (lines.where("site is not null").select("line_hash", "site").distinct().join(near, "line_hash")
             .groupBy("line_hash", "first_doc").count().where(F.col("count") >= min_sites))
    return sure.unionByName(exact.select("line_hash", "first_doc"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without boilerplate lines, plus ``lines_removed``.

    The site is the column ``source``. Lines of fewer than ``min_words`` words are never
    boilerplate. Documents with null text or null id stay unchanged; rows that share an id are
    judged as one document. Columns of any other name pass through.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "lines")
    several = r"^\s*(\S+\s+){%d}\S" % (min_words - 1)
    (docs.select("doc_id", F.col("source").cast("string").alias("site"), F.explode(F.split("text", "\n")).alias("line"))
     .where(F.col("line").rlike(several)).select("doc_id", "site", line_key(F.col("line")).alias("line_hash"))
     .write.parquet(f"{run}/lines"))
    lines = spark.read.parquet(f"{run}/lines")
    boilerplate_lines(lines, min_sites).write.parquet(f"{run}/boilerplate")
    drop = (lines.join(spark.read.parquet(f"{run}/boilerplate"), "line_hash").where(F.col("doc_id") != F.col("first_doc"))
            .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line_hash").alias("drop")))
    docs = docs.drop("lines_removed")
    listed = docs.select(F.struct("*").alias("row")).join(drop, F.col("row.doc_id") == F.col("id"), "left")
    parts = F.split("row.text", "\n")
    kept = F.filter(parts, lambda x: ~(F.array_contains("drop", line_key(x)) & x.rlike(several)))
    cleaned = listed.withColumn("kept", F.when(F.col("drop").isNotNull(), kept)).withColumn("text", F.array_join("kept", "\n"))
    apply = F.col("text").rlike(r"\S")
    text = F.when(apply, F.col("text")).otherwise(F.col("row.text")).alias("text")
    return cleaned.select(*[text if name == "text" else F.col("row")[name].alias(name) for name in docs.columns],
                          F.when(apply, F.size(parts) - F.size("kept")).otherwise(0).alias("lines_removed"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text free of cross-site boilerplate."""
    return remove_boilerplate(read_documents(spark, root)).select("doc_id", "source", "lines_removed", "text")
