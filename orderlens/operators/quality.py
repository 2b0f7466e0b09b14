"""Data-quality checks that stand in for database constraints.

Each check is one aggregation per key (unique keys) or one anti-join per
reference (foreign keys), unioned into a single report. NULL keys never
collide and NULL references are never orphans, as in SQL constraints.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Unique keys of the stored tables: table, key columns.
UNIQUE_KEYS = {
    "shop_orders": [("order_id",)],
    "order_lines": [("order_id", "unique_item_id")],
    "shoppers": [("customer_id",), ("profile_id",), ("email",)],
    "catalog_products": [("product_id",)],
    "catalog_skus": [("sku_id",)],
    "order_queue": [("order_id",)],
}

# Foreign keys: referring table, column, referenced table, column.
FOREIGN_KEYS = (
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_shipments", "order_id", "shop_orders", "order_id"),
    ("order_benefits", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "shoppers", "customer_id"),
    ("order_lines", "sku_id", "catalog_skus", "sku_id"),
    ("order_lines", "product_id", "catalog_products", "product_id"),
    ("catalog_skus", "product_id", "catalog_products", "product_id"),
)


def unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, per table and key."""
    reports = []
    for name, keys in UNIQUE_KEYS.items():
        df = tables[name]
        for cols in keys:
            present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            dupes = (df.filter(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
                     .filter(F.col("occurrences") > 1))
            reports.append(dupes.select(
                F.lit(name).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
                "occurrences"))
    return reduce(DataFrame.unionByName, reports)


def orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """References that match no parent key, counted per referring value.

    The referring side is aggregated per value before the anti-join, so a
    value used by millions of rows is one row in the join.
    """
    reports = []
    for child, col, parent, key in FOREIGN_KEYS:
        refs = (tables[child].filter(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("orphan_value")).agg(F.count(F.lit(1)).alias("rows")))
        parents = tables[parent].select(F.col(key).alias("orphan_value")).filter(F.col("orphan_value").isNotNull())
        missing = refs.join(parents.distinct(), "orphan_value", "left_anti")
        reports.append(missing.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                                      F.col("orphan_value").cast("string").alias("orphan_value"), "rows"))
    return reduce(DataFrame.unionByName, reports)
