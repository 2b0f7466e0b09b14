"""The store that loads continue from: versions, untouched months, conflicts and live ranges."""

import tempfile
from datetime import date, datetime
from pathlib import Path

import pytest

from orderlens.plans import loads, store_loads
from tests.conftest import data_dir
from tests.oracle import sort_key

NOW = datetime(2027, 1, 1)


def rows_of(df):
    return sorted((tuple(r) for r in df.drop("created_month").collect()), key=sort_key)


def files_of(store, version, name):
    return {p: p.read_bytes() for folder in version.folders[name].values()
            for p in Path(store.root.removeprefix("file:"), folder).rglob("*.parquet")}


@pytest.fixture(scope="module")
def store(spark):
    return loads.store_from_tables(spark, data_dir("odd"), tempfile.mkdtemp(prefix="store-"))


def test_purge_leaves_months_of_the_channel_alone(spark):
    store = loads.store_from_tables(spark, data_dir("odd"), tempfile.mkdtemp(prefix="store-"))
    after = store_loads.purge_store(store)
    assert after.rewritten(store.version(1), "shop_orders")
    assert store.read("shop_orders", after).filter("sales_channel is distinct from '1'").count() == 0
    orders = store.read("shop_orders", after)
    assert all(store.read(n, after).join(orders, "order_id", "left_anti").count() == 0 for n in ("order_lines", "order_payments"))
    assert store_loads.purge_store(store) == after
