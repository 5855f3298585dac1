"""Bronze load, full refresh, scheduled appends and two-session appends."""

from __future__ import annotations

import datetime as dt

import duckdb
from conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

from ledgerline.plans import incremental, pipeline_jobs, refresh
from ledgerline.plans.lakehouse import BRONZE, GOLD, QUALITY, SILVER, fresh_store
from ledgerline.plans.sales_sql import GOLD_SALES_SQL
from ledgerline.plans.quality_sql import ORPHAN_ORDERS_SQL


def _count(folder, table):
    return duckdb.sql(f"SELECT count(*) FROM read_parquet('{folder}/{table}.parquet')").fetchall()[0][0]


def test_bronze_load_counts_and_audit(spark, small_dir):
    store = fresh_store(spark)
    counts = {r.table_name: r.row_count for r in refresh.load_bronze(spark, small_dir, store).collect()}
    assert counts == {
        "customers_raw": _count(small_dir, "customer_sheet"),
        "products_raw": _count(small_dir, "product_catalog"),
        "orders_raw": _count(small_dir, "order_lines"),
    }
    stored = store.read(BRONZE, "orders_raw", with_audit=True)
    assert stored.columns[-2:] == ["inserted_at", "updated_at"]
    assert stored.select("inserted_at").distinct().count() == 1
    again = {r.table_name: r.row_count for r in refresh.load_bronze(spark, small_dir, store).collect()}
    assert again == counts


def test_full_refresh_matches_gold_and_reruns(spark, odd_dir):
    store = fresh_store(spark)
    expected = rows_of_duck(duck(odd_dir), GOLD_SALES_SQL)
    assert_same_rows(rows_of_spark(refresh.full_refresh(spark, odd_dir, store)), expected)
    assert_same_rows(rows_of_spark(refresh.full_refresh(spark, odd_dir, store)), expected)
    assert_same_rows(rows_of_spark(store.read(QUALITY, "missing_products")), rows_of_duck(duck(odd_dir), ORPHAN_ORDERS_SQL))
    orders = store.read(SILVER, "orders_enriched")
    gold_total = store.read(GOLD, "agg_sales").agg({"total_quantity": "sum"}).collect()[0][0]
    assert orders.agg({"quantity": "sum"}).collect()[0][0] == gold_total


def test_incremental_runs_match_full_refresh(spark, odd_dir):
    store = fresh_store(spark)
    cutoffs = incremental.yearly_cutoffs(spark, odd_dir)
    assert len(cutoffs) >= 2
    incremental.backfill(spark, odd_dir, store, cutoffs[:2])
    first = store.read(BRONZE, "orders_raw").count()
    incremental.append_run(spark, odd_dir, store, cutoffs[1])
    assert store.read(BRONZE, "orders_raw").count() == first
    gold = incremental.backfill(spark, odd_dir, store, cutoffs[2:] + cutoffs[-1:])
    assert store.read(BRONZE, "orders_raw").count() == _count(odd_dir, "order_lines")
    assert_same_rows(rows_of_spark(gold), rows_of_duck(duck(odd_dir), GOLD_SALES_SQL))


def test_runs_extend_the_layers_until_the_catalog_changes(spark, odd_dir, tmp_path):
    store = fresh_store(spark)
    cutoffs = incremental.yearly_cutoffs(spark, odd_dir)

    def writes():
        return store.read(SILVER, "orders_enriched", with_audit=True).select("inserted_at").distinct().count()

    incremental.backfill(spark, odd_dir, store, cutoffs[:-1])
    assert writes() > 1
    orphans = rows_of_spark(store.read(QUALITY, "missing_products"))
    stored = store.read(BRONZE, "orders_raw")
    assert_same_rows(orphans, rows_of_spark(refresh.orphan_orders(stored, store.read(BRONZE, "products_raw"))))

    for name in ("customer_sheet", "order_lines"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")
    products = refresh.read_raw(spark, odd_dir, "product_catalog")
    products.where("category = 'Technology' OR product_id IS NULL").write.parquet(f"{tmp_path}/product_catalog.parquet")
    gold = incremental.append_run(spark, str(tmp_path), store, cutoffs[-1])
    assert writes() == 1
    clean = refresh.full_refresh(spark, str(tmp_path), fresh_store(spark))
    assert_same_rows(rows_of_spark(gold), rows_of_spark(clean))


def test_append_survives_a_forgotten_catalog(spark, small_dir):
    store = fresh_store(spark)
    out = pipeline_jobs.append_in_two_sessions(spark, small_dir, store)
    assert out.count() == _count(small_dir, "order_lines")
    stamps = out.groupBy("inserted_at").count().orderBy("inserted_at").collect()
    assert len(stamps) == 2
    early_rows = out.where(out.ingested_at < dt.datetime(2022, 1, 1)).select("inserted_at").distinct().collect()
    assert [r.inserted_at for r in early_rows] == [stamps[0].inserted_at]
    # A new application has an empty catalog: drop the entry, keep the files, append again.
    spark.sql(f"DROP TABLE {store.full_name(BRONZE, 'orders_appended')}")
    extra = refresh.read_raw(spark, small_dir, "order_lines").limit(3)
    store.write(extra, BRONZE, "orders_appended", mode="append")
    assert store.read(BRONZE, "orders_appended").count() == _count(small_dir, "order_lines") + 3


def test_write_argument_errors_and_audit_time(spark):
    import pytest

    from ledgerline.plans.sinks import TableName, TableStore, TableWriteError, with_audit_columns, write_mode

    df = spark.createDataFrame([(1, "a")], "id long, name string")
    for parts in (("", "s", "t"), ("c", "   ", "t"), ("c", "s", None)):
        with pytest.raises(ValueError):
            TableName(*parts)
    with pytest.raises(ValueError):
        write_mode("upsert")
    assert write_mode("APPEND") == "append"
    assert str(TableName("c", "a b", "t`x")) == "`c`.`a b`.`t``x`"
    stamp = dt.datetime(2024, 5, 6, 7, 8, 9)
    stamped = with_audit_columns(df.withColumn("inserted_at", df.id), stamp).collect()[0]
    assert (stamped.inserted_at, stamped.updated_at) == (stamp, stamp)
    store = fresh_store(spark)
    with pytest.raises(ValueError):
        store.write(df, "", "t")
    with pytest.raises(TableWriteError, match="overwrite of `no_such_catalog`"):
        TableStore(spark, store.root, catalog_name="no_such_catalog").write(df, BRONZE, "t")


def test_append_run_completes_a_half_written_append(spark, small_dir):
    from collections import Counter

    from ledgerline.plans import incremental

    store = fresh_store(spark)
    source = refresh.read_raw(spark, small_dir, "order_lines")
    store.write(source.where("row_id % 2 = 0"), BRONZE, "orders_raw", mode="append")
    cutoff = incremental.yearly_cutoffs(spark, small_dir)[-1]
    for _ in range(2):
        incremental.append_run(spark, small_dir, store, cutoff)
        stored = store.read(BRONZE, "orders_raw").select(source.columns)
        assert Counter(map(str, stored.collect())) == Counter(map(str, source.collect()))
