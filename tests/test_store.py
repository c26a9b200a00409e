"""Tests for keyed tables: idempotency, atomic commits and compaction."""

import random
import shutil

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import create_source_df, count_scanned_rows
from tillroll.incremental.customer_totals import CUSTOMER_TOTALS, add_sales
from tillroll.sources import store as store_module
from tillroll.sources.store import KeyedTable, Store

STOCK = KeyedTable("stock", keys=("item",), columns="item bigint, amount bigint")
SOLD = KeyedTable("sold", keys=("item",), columns="item bigint, amount bigint")


def create_amounts_df(spark, amounts_by_item):
    arrow_table = pa.table(
        {"item": list(amounts_by_item), "amount": list(amounts_by_item.values())}
    )
    return spark.createDataFrame(arrow_table, STOCK.schema).coalesce(1)


def upsert_amounts(store, batch_id, amounts_by_item):
    """Upsert amounts; a null amount deletes the item."""
    df = create_amounts_df(store.spark, amounts_by_item)
    return store.apply(batch_id, lambda txn: txn.upsert(STOCK, df, F.isnull("amount")))


def stored(spark, store_path, table=STOCK):
    rows = Store(spark, store_path).read(table).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_new_store_is_empty(spark, tmp_path):
    df = Store(spark, tmp_path).read(STOCK)
    assert df.schema == STOCK.schema and df.isEmpty()


def test_duplicate_batch_id_is_skipped(spark, tmp_path):
    assert upsert_amounts(Store(spark, tmp_path), "2021/01/01 10:00", {1: 5})
    assert not upsert_amounts(Store(spark, tmp_path), "2021/01/01 10:00", {1: 7})
    assert stored(spark, tmp_path) == {1: 5}
    assert Store(spark, tmp_path).batches == ["2021/01/01 10:00"]


def test_failed_batch_leaves_all_tables_unchanged(spark, tmp_path):
    store = Store(spark, tmp_path)
    upsert_amounts(store, "first", {1: 5})

    def upsert_both_tables(txn, sold_amount):
        txn.upsert(STOCK, create_amounts_df(spark, {1: 4}))
        txn.upsert(
            SOLD, create_amounts_df(spark, {1: 1}).withColumn("amount", sold_amount)
        )

    with pytest.raises(PySparkException, match="disk full"):
        store.apply(
            "second", lambda txn: upsert_both_tables(txn, F.raise_error("disk full"))
        )
    assert (stored(spark, tmp_path), stored(spark, tmp_path, SOLD)) == ({1: 5}, {})
    assert Store(spark, tmp_path).retired_folders() == []
    assert store.apply("second", lambda txn: upsert_both_tables(txn, F.lit(1)))
    assert (stored(spark, tmp_path), stored(spark, tmp_path, SOLD)) == ({1: 4}, {1: 1})
    assert Store(spark, tmp_path).retired_folders()


def test_stale_writer_commit_is_rejected(spark, tmp_path):
    writer = Store(spark, tmp_path)
    stale_writer = Store(spark, tmp_path)
    upsert_amounts(writer, "first", {1: 5})
    with pytest.raises(FileExistsError):
        upsert_amounts(stale_writer, "second", {2: 6})
    assert stored(spark, tmp_path) == {1: 5}


def test_compaction_limits_part_count_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    rng, store, expected = random.Random(4), Store(spark, tmp_path), {}
    for batch_index in range(12):
        items = range(2_000) if batch_index == 4 else rng.sample([None, *range(8)], 4)
        batch = {item: rng.choice([None, rng.randrange(10**9)]) for item in items}
        upsert_amounts(store, f"batch-{batch_index}", batch)
        expected = {
            item: amount for item, amount in (expected | batch).items() if amount
        }
        assert stored(spark, tmp_path) == expected
    for folder in store.retired_folders():
        shutil.rmtree(folder)
    assert len(list((tmp_path / STOCK.name).iterdir())) <= 3
    assert stored(spark, tmp_path) == expected


def test_small_batches_do_not_rewrite_large_part(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    store = Store(spark, tmp_path)
    upsert_amounts(store, "history", {item: item for item in range(5_000)})
    history_files = set(store.read(STOCK).inputFiles())
    for batch_index in range(4):
        upsert_amounts(store, f"batch-{batch_index}", {batch_index: 1})
    assert history_files <= set(store.read(STOCK).inputFiles())


def test_increments_are_added_to_stored_totals_including_null_keys(spark, tmp_path):
    store = Store(spark, tmp_path)
    upsert_amounts(store, "first", {None: 1, 1: 2, 2: 3})
    increments_df = create_amounts_df(spark, {None: 10, 2: 20, 3: 30})
    store.apply(
        "second",
        lambda txn: txn.upsert(STOCK, txn.added_to_stored(STOCK, increments_df)),
    )
    assert stored(spark, tmp_path) == {None: 11, 1: 2, 2: 23, 3: 30}


def test_small_batch_with_late_arriving_row_avoids_full_scan(spark, tmp_path):
    store = Store(spark, tmp_path)
    menu_df = create_source_df(spark, "menu", [(1, "sushi", "2")])
    history_df = spark.range(300_000, numPartitions=1).selectExpr(
        "cast(id % 50000 AS string) AS customer_id",
        "date_add(DATE '2020-07-01', cast(id % 365 AS int)) AS order_date",
        "1L AS product_id",
    )
    store.apply("year", lambda txn: add_sales(txn, history_df, menu_df))
    sales_df = create_source_df(
        spark, "restaurant_sales", [("0", "2020-07-01", 1), ("9999", "2021-07-01", 1)]
    )
    scanned_rows = count_scanned_rows(
        spark, lambda: store.apply("new", lambda txn: add_sales(txn, sales_df, menu_df))
    )
    assert 0 < scanned_rows < 0.05 * 300_000
    totals_df = store.read(CUSTOMER_TOTALS).filter("items_bought = 7")
    assert dict(totals_df.select("customer_id", "visit_count").collect()) == {
        "0": 6,
        "9999": 7,
    }
