"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import new_run_dir


def _toward_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and it.

    ``larger_only`` links its larger neighbours, else the smaller ones and the node itself.
    The minimum is a plain aggregate and the join back can be split where one node has very
    many neighbours, so a hub never has to fit into one task.
    """
    both = edges.union(edges.select("dst", "src")) if larger_only else edges
    least = both.groupBy("src").agg(F.min("dst").alias("least")).select("src", F.least("src", "least").alias("least"))
    linked = both.join(least, "src")
    if larger_only:
        moved = linked.where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    else:
        moved = linked.where("dst != least").select(F.col("dst").alias("src"), F.col("least").alias("dst")).union(
            least.select("src", "least"))
    return moved.where("src != dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node that has an edge.

    ``edges`` has two columns of one type. Each round links nodes to the smallest node near them,
    in turn from above and from below, so the number of rounds grows with the logarithm of the
    longest chain. Every round is written to the shared folder, which cuts the lineage.
    """
    a, b = edges.columns
    spark = edges.sparkSession
    run = new_run_dir(spark, "components")
    current = edges.select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).where("src != dst").distinct()
    before, step = None, 0
    while True:
        if step:
            current = _toward_minimum(_toward_minimum(current, larger_only=True), larger_only=False)
        current.write.parquet(f"{run}/{step}")
        current = spark.read.parquet(f"{run}/{step}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, step = state, step + 1
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(roots)
