"""What is personal in the stored tables and order documents, and how it is removed.

Removal keeps what sales figures are made of. In a document only declared fields are kept, so a
field nobody has looked at can't carry personal data along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType, VariantType

from orderlens.operators.documents import is_json_object
from orderlens.sources.schemas import order_document_schema

# Objects of a document that hold personal data, and the fields of theirs that are kept.
KEPT_FIELDS = {
    "clientProfileData": ("isCorporate",),
    "shippingData.address": ("state", "country"),
    "paymentData.transactions.payments": (
        "id", "paymentSystem", "group", "paymentSystemName", "installments", "value", "status", "acquirer"),
}

PERSONAL_COLUMNS = {
    "shoppers": ("profile_id", "email", "first_name", "last_name", "phone", "document", "document_type", "corporate_name",
                 "trade_name", "state_inscription", "birth_ts", "gender"),
    "order_payments": ("authorization_id", "tid", "nsu", "card_bin", "card_last4", "card_holder"),
}


def kept_type(declared: DataType, path: str = "") -> DataType:
    """The declared type without personal fields; values are variants, so none changes its form."""
    if isinstance(declared, StructType):
        names = KEPT_FIELDS.get(path, declared.names)
        return StructType([StructField(n, kept_type(declared[n].dataType, f"{path}.{n}".lstrip("."))) for n in names])
    if isinstance(declared, ArrayType):
        return ArrayType(kept_type(declared.elementType, path))
    return MapType(declared.keyType, VariantType()) if isinstance(declared, MapType) else VariantType()


def clean_document(body: Column) -> Column:
    """An order document (JSON text) without personal data, and without fields that are null."""
    return F.to_json(F.from_json(body, kept_type(order_document_schema())))


def clean_bodies(documents: DataFrame, marked: DataFrame, key: str, unreadable: Column) -> DataFrame:
    """Clean the bodies whose ``key`` is in ``marked``; a body that is no JSON object becomes ``unreadable``.

    Nobody can tell whose data an unreadable body holds, so none is kept.
    """
    body = F.col("body")
    joined = documents.join(marked.select(key).distinct().withColumn("marked", F.lit(True)), key, "left")
    cleaned = (F.when(body.isNull(), body).when(~is_json_object(body), unreadable)
               .when(F.col("marked"), clean_document(body)).otherwise(body))
    return joined.withColumn("body", cleaned).select(*documents.columns)


def clear_columns(rows: DataFrame, table: str, where: Column) -> DataFrame:
    """Null the personal columns of ``table`` in the rows ``where`` holds."""
    return rows.withColumns({name: F.when(~where, F.col(name)) for name in PERSONAL_COLUMNS[table]})
