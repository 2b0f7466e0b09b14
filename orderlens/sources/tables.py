"""Reading stored tables and landed inputs with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from orderlens.sources.schemas import schema_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, missing_ok: bool = False) -> DataFrame:
    """One table of a folder, read with its declared schema.

    Columns declared later and absent from older files read as NULL. With
    ``missing_ok`` an absent table reads as empty.
    """
    schema = schema_of(name)
    try:
        return spark.read.schema(schema).parquet(table_path(root, name))
    except AnalysisException:
        if not missing_ok:
            raise
        return spark.createDataFrame([], schema)


@dataclass
class OrderTables:
    """The stored order tables as DataFrames."""

    shop_orders: DataFrame
    order_lines: DataFrame
    order_payments: DataFrame
    order_shipments: DataFrame
    order_benefits: DataFrame
    shoppers: DataFrame
    addresses: DataFrame
    catalog_products: DataFrame
    catalog_skus: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "OrderTables":
        return cls(**{
            f.name: read_table(spark, root, f.name, missing_ok=(f.name == "addresses"))
            for f in fields(cls)
        })

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def replace(self, **changes: DataFrame) -> "OrderTables":
        return OrderTables(**{**self.as_dict(), **changes})
