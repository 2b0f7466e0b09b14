"""Every schema is declared, never inferred.

Stored tables keep zoneless UTC times (``TIMESTAMP_NTZ``), money as ``BIGINT``
cents and snake_case names. Landed documents keep the order API's camelCase
names and are parsed against ``ORDER_DOCUMENT``.
"""

from pyspark.sql.types import StructType

_ADDRESS = (
    "STRUCT<addressType: STRING, street: STRING, number: STRING, complement: STRING, "
    "neighborhood: STRING, city: STRING, state: STRING, postalCode: STRING, country: STRING, "
    "geoCoordinates: ARRAY<DOUBLE>>"
)

# The order API's document. Subtrees kept as JSON text are declared STRING.
ORDER_DOCUMENT_DDL = f"""
orderId STRING, sequence STRING, status STRING, statusDescription STRING,
creationDate STRING, lastChange STRING,
totalValue BIGINT, itemsValue BIGINT, shippingValue BIGINT, discountsValue BIGINT, taxValue BIGINT,
roundingValue BIGINT, value BIGINT,
salesChannel STRING, seller STRING, affiliateId STRING, affiliateName STRING, origin STRING,
source STRING, device STRING, userAgent STRING, currencyCode STRING, marketplaceOrderId STRING,
marketingData STRUCT<utmSource: STRING, utmMedium: STRING, utmCampaign: STRING, utmTerm: STRING,
  utmContent: STRING, utmiCp: STRING, utmiPart: STRING, coupon: STRING>,
clientProfileData STRUCT<userProfileId: STRING, email: STRING, firstName: STRING, lastName: STRING,
  phone: STRING, document: STRING, documentType: STRING, isCorporate: BOOLEAN, corporateName: STRING,
  tradeName: STRING, stateInscription: STRING, gender: STRING, birthDate: STRING>,
items ARRAY<STRUCT<uniqueId: STRING, id: STRING, productId: STRING, name: STRING, refId: STRING,
  quantity: INT, price: BIGINT, listPrice: BIGINT, sellingPrice: BIGINT, manualPrice: BIGINT,
  tax: BIGINT, priceTags: ARRAY<STRUCT<name: STRING, value: BIGINT>>, seller: STRING,
  measurementUnit: STRING, unitMultiplier: DOUBLE, isGift: BOOLEAN, skuName: STRING, skuId: STRING,
  ean: STRING, brandName: STRING>>,
shippingData STRUCT<address: {_ADDRESS}, logisticsInfo: ARRAY<STRUCT<deliveryChannel: STRING,
  shippingEstimate: STRING, shippingEstimateDate: STRING, carrier: STRING, shippingPrice: BIGINT,
  deliveryWindow: STRING, pickupPointId: STRING, pickupFriendlyName: STRING,
  slas: ARRAY<STRUCT<name: STRING>>>>>,
paymentData STRUCT<transactions: ARRAY<STRUCT<transactionId: STRING, payments: ARRAY<STRUCT<
  id: STRING, paymentSystem: STRING, `group`: STRING, paymentSystemName: STRING, installments: INT,
  value: BIGINT, status: STRING, authorizationId: STRING, tid: STRING, nsu: STRING, acquirer: STRING,
  firstDigits: STRING, lastDigits: STRING, cardHolder: STRING, billingAddress: {_ADDRESS}>>>>>,
ratesAndBenefitsData STRUCT<benefits: ARRAY<STRUCT<id: STRING, name: STRING, description: STRING,
  discount: BIGINT, couponCode: STRING, isCumulative: BOOLEAN, type: STRING>>,
  rateAndBenefitsIdentifiers: ARRAY<STRUCT<id: STRING, name: STRING,
  matchedParameters: MAP<STRING, STRING>>>>,
totals ARRAY<STRUCT<id: STRING, name: STRING, value: BIGINT>>
"""

ORDER_FEED_DDL = "landing_id BIGINT, order_id STRING, fetched_at TIMESTAMP_NTZ, body STRING"

HEADER_PAGES_DDL = """
page_id BIGINT, slice_day DATE, fetched_at TIMESTAMP_NTZ,
list ARRAY<STRUCT<orderId: STRING, sequence: STRING, status: STRING, creationDate: STRING,
  lastChange: STRING, salesChannel: STRING>>,
paging STRUCT<total: INT, pages: INT, currentPage: INT, perPage: INT>
"""

PROFILE_DIRECTORY_DDL = "id STRING, user_id STRING, email STRING"

SHOP_ORDERS_DDL = """
order_id STRING, sequence STRING, marketplace_order_id STRING, status STRING,
status_description STRING, is_completed BOOLEAN, creation_ts TIMESTAMP_NTZ,
last_change_ts TIMESTAMP_NTZ, total_value BIGINT, items_value BIGINT, shipping_value BIGINT,
discounts_value BIGINT, tax_value BIGINT, rounding_value BIGINT, sales_channel STRING, seller STRING,
affiliate_id STRING, affiliate_name STRING, origin STRING, source STRING, device STRING,
user_agent STRING, utm_source STRING, utm_medium STRING, utm_campaign STRING, utm_term STRING,
utm_content STRING, utmi_cp STRING, utmi_part STRING, coupon STRING, currency STRING,
delivery_city STRING, delivery_state STRING, customer_id STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ
"""

ORDER_LINES_DDL = """
order_id STRING, pos INT, unique_item_id STRING, product_id STRING, sku_id STRING, seller STRING,
quantity INT, price BIGINT, list_price BIGINT, selling_price BIGINT, manual_price BIGINT,
total_price BIGINT, total_discount BIGINT, tax BIGINT, measurement_unit STRING,
unit_multiplier DOUBLE, is_gift BOOLEAN, is_customized BOOLEAN, ref_id STRING, sku_ref_id STRING
"""

ORDER_PAYMENTS_DDL = """
order_id STRING, transaction_pos INT, pos INT, transaction_id STRING, payment_id STRING,
payment_system STRING, payment_group STRING, payment_name STRING, installments INT, value BIGINT,
status STRING, authorization_id STRING, tid STRING, nsu STRING, gateway STRING, card_bin STRING,
card_last4 STRING, card_holder STRING
"""

ORDER_SHIPMENTS_DDL = """
order_id STRING, pos INT, delivery_channel STRING, shipping_sla STRING, carrier STRING,
shipping_estimate STRING, shipping_estimate_ts TIMESTAMP_NTZ, shipping_value BIGINT,
delivery_window STRING, pickup_point_id STRING, pickup_friendly_name STRING, is_delivered BOOLEAN
"""

ORDER_BENEFITS_DDL = """
order_id STRING, pos INT, promotion_id STRING, name STRING, description STRING, value BIGINT,
is_cumulative BOOLEAN, type STRING, coupon_code STRING
"""

SHOPPERS_DDL = """
customer_id STRING, profile_id STRING, email STRING, first_name STRING, last_name STRING,
phone STRING, document STRING, document_type STRING, is_corporate BOOLEAN, corporate_name STRING,
trade_name STRING, state_inscription STRING, birth_ts TIMESTAMP_NTZ, gender STRING,
source_change_ts TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ
"""

ADDRESSES_DDL = """
order_id STRING, role STRING, address_type STRING, street STRING, number STRING,
complement STRING, neighborhood STRING, city STRING, state STRING, postal_code STRING,
country STRING, geo_lat DOUBLE, geo_lng DOUBLE, created_at TIMESTAMP_NTZ
"""

CATALOG_PRODUCTS_DDL = """
product_id STRING, name STRING, brand STRING,
source_change_ts TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ
"""

CATALOG_SKUS_DDL = """
sku_id STRING, product_id STRING, name STRING, ref_id STRING, ean STRING,
source_change_ts TIMESTAMP_NTZ, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ
"""

ORDER_QUEUE_DDL = """
order_id STRING, sequence STRING, status STRING, creation_ts TIMESTAMP_NTZ,
last_change_ts TIMESTAMP_NTZ, processing_status STRING, attempts INT, last_error STRING,
created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ
"""

ORDER_ORIGINALS_DDL = "order_id STRING, body STRING"

ORDER_DOCUMENTS_DDL = "order_id STRING, document VARIANT"

DAILY_FIGURES_DDL = "day DATE, orders BIGINT, revenue BIGINT, customers BIGINT, new_customers BIGINT"

QUARANTINE_DDL = "landing_id BIGINT, order_id STRING, fetched_at TIMESTAMP_NTZ, reason STRING, body STRING"

LOAD_RUNS_DDL = """
run_id BIGINT, job_type STRING, status STRING, started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, last_error STRING
"""

LOAD_ATTEMPTS_DDL = """
attempt_id BIGINT, run_id BIGINT, order_id STRING, settled_at TIMESTAMP_NTZ, outcome STRING, error STRING
"""

EVENTS_DDL = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING"

TABLE_DDL = {
    "shop_orders": SHOP_ORDERS_DDL,
    "order_lines": ORDER_LINES_DDL,
    "order_payments": ORDER_PAYMENTS_DDL,
    "order_shipments": ORDER_SHIPMENTS_DDL,
    "order_benefits": ORDER_BENEFITS_DDL,
    "shoppers": SHOPPERS_DDL,
    "addresses": ADDRESSES_DDL,
    "catalog_products": CATALOG_PRODUCTS_DDL,
    "catalog_skus": CATALOG_SKUS_DDL,
    "order_queue": ORDER_QUEUE_DDL,
    "order_feed": ORDER_FEED_DDL,
    "header_pages": HEADER_PAGES_DDL,
    "profile_directory": PROFILE_DIRECTORY_DDL,
    "order_originals": ORDER_ORIGINALS_DDL,
    "order_documents": ORDER_DOCUMENTS_DDL,
    "daily_figures": DAILY_FIGURES_DDL,
    "quarantine": QUARANTINE_DDL,
    "load_runs": LOAD_RUNS_DDL,
    "load_attempts": LOAD_ATTEMPTS_DDL,
    "events": EVENTS_DDL,
}

# The child tables of an order; they live and die with it.
ORDER_CHILDREN = ("order_lines", "order_payments", "order_shipments", "order_benefits")

# The nine tables one load publishes together.
STORED_TABLES = (
    "shop_orders", *ORDER_CHILDREN, "shoppers", "addresses", "catalog_products", "catalog_skus",
)


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[table])


def order_document_schema() -> StructType:
    return StructType.fromDDL(ORDER_DOCUMENT_DDL)
