"""Test importing, auditing and cleaning. All malformed records are synthetic."""

import itertools

import pytest

from tests.datasets import WORKED_EXAMPLE
from tests.support import (
    append_file,
    create_source_df,
    collect_sorted_rows,
    write_tables,
)
from tillroll import SourceError
from tillroll.ingest.audit import audit_source_tables
from tillroll.ingest.cleaning import clean_dispatches, clean_order_lines, order_facts
from tillroll.ingest.exports import import_order_exports, import_tables
from tillroll.ingest.warehouse import load_warehouse
from tillroll.orders.volume import pizza_count
from tillroll.pricing.pay import courier_weekly_pay
from tillroll.sources.csv import write_csv

LINE_HEADER = "order_id,customer_id,pizza_id,exclusions,extras,order_time\n"
DISPATCH_HEADER = "order_id,runner_id,pickup_time,distance,duration,cancellation\n"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = ['"', ",", "\\", "\n", "\r", " ", "\t", "\0", "é", "﻿"]
    texts = [None, "", "null", "\\N", "#", "😀" * 50_000]
    for length in (1, 2, 3):
        texts += map("".join, itertools.product(characters, repeat=length))
    rows = [
        (order_id, None, text, "", None, text) for order_id, text in enumerate(texts)
    ]
    write_csv(
        create_source_df(spark, "runner_orders", rows),
        tmp_path / "runner_orders",
        rows_per_file=100,
    )
    imported = import_tables(spark, tmp_path, tmp_path / "typed", ["runner_orders"])
    assert collect_sorted_rows(imported["runner_orders"]) == rows


def test_csv_round_trip_preserves_microseconds(spark, tmp_path):
    timestamps = [
        "2021-03-14 02:30:00.000001",
        "1500-01-01 00:00:00",
        "2021-01-01 10:00:00.5",
        None,
    ]
    lines_df = create_source_df(
        spark, "customer_orders", [(1, None, 2, "", None, ts) for ts in timestamps]
    )
    write_csv(lines_df, tmp_path / "customer_orders")
    imported = import_tables(spark, tmp_path, tmp_path / "typed", ["customer_orders"])
    assert collect_sorted_rows(imported["customer_orders"]) == collect_sorted_rows(
        lines_df
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_import_quarantines_invalid_records_and_is_idempotent(
    spark, tmp_path, line_end
):
    records = [
        '1,5,1,"",null,2021-01-01 10:00:00',
        "two,5,1,,,2021-01-01 10:00:00",
        "3,5,1,,,yesterday",
        "4,5",
        "5,5,1,,,,surplus",
        ",5,1,,,",
    ]
    csv_text = LINE_HEADER + "".join(f"{record}\n" for record in records)
    (tmp_path / "customer_orders.csv").write_text(csv_text, newline=line_end)
    (tmp_path / "runner_orders.csv").write_text(
        DISPATCH_HEADER + "9,2,,,,rain\n", newline=line_end
    )
    for _ in range(2):
        result_df = import_order_exports(spark, tmp_path, tmp_path / "typed")
    assert collect_sorted_rows(
        result_df.select("order_id", "exclusions", "extras", "cancellation")
    ) == [
        (1, "", "null", None),
        (9, None, None, "rain"),
    ]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "typed" / "customer_orders_quarantine")
    )
    malformed_records = {row.malformed_record for row in quarantine_df.collect()} - {
        None
    }
    assert quarantine_df.count() == 5
    assert {text.strip() for text in malformed_records} == set(records[1:5])
    assert collect_sorted_rows(pizza_count(spark, tmp_path / "typed")) == [(1,)]


def test_missing_export_fails_before_writing_output(spark, tmp_path):
    (tmp_path / "customer_orders.csv").write_text(LINE_HEADER)
    with pytest.raises(SourceError, match="runner_orders"):
        import_order_exports(spark, tmp_path, tmp_path / "typed")
    assert not (tmp_path / "typed").exists()


def test_jobs_do_not_overwrite_their_input(spark, tmp_path):
    source = write_tables(tmp_path, WORKED_EXAMPLE)
    with pytest.raises(ValueError, match="holds the input"):
        import_order_exports(spark, source, f"file:{source}/")
    with pytest.raises(FileExistsError):
        load_warehouse(spark, source, source)
    assert collect_sorted_rows(pizza_count(spark, source)) == [(8,)]


def test_rejects_export_with_swapped_columns(spark, tmp_path):
    (tmp_path / "pizza_names.csv").write_text("pizza_name,pizza_id\n7,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        import_tables(spark, tmp_path, tmp_path / "typed", ["pizza_names"])


def test_audit_registers_tables_as_sql_views(spark, worked_example):
    assert audit_source_tables(spark, worked_example).count() == 28
    assert (
        spark.sql("SELECT * FROM restaurant_sales JOIN menu USING (product_id)").count()
        == 13
    )


def test_audit_reports_all_key_violations(spark, tmp_path):
    source = write_tables(tmp_path, WORKED_EXAMPLE)
    append_file(source, "members", [("A", None)])
    append_file(source, "customer_orders", [(None, 1, 1, None, None, None)])
    with pytest.raises(SourceError) as exc_info:
        audit_source_tables(spark, source)
    assert exc_info.match("members.customer_id is repeated")
    assert exc_info.match("customer_orders.order_id is null")


def test_unparseable_rows_are_copied_unchanged_to_review_tables(spark, tmp_path):
    lines = [(1, 1, 1, "2, none", "3,", None), (2, 1, 1, "null", " 4", None)]
    dispatches = [
        (1, 1, "pending", "6,4 km", "9 min", None),
        (2, 1, "null", "", None, None),
    ]
    source = write_tables(
        tmp_path, {"customer_orders": lines, "runner_orders": dispatches}
    )
    output = tmp_path / "clean"
    assert clean_order_lines(spark, source, output).count() == 2
    assert clean_dispatches(spark, source, output).count() == 2
    assert collect_sorted_rows(spark.read.parquet(f"{output}/order_lines_review")) == [
        (*lines[0], 2)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/dispatches_review")) == [
        (*dispatches[0], 2)
    ]


@pytest.mark.parametrize(
    "job", [clean_order_lines, clean_dispatches, order_facts, courier_weekly_pay]
)
def test_rerun_overwrites_output_table(spark, awkward, worked_example, tmp_path, job):
    job(spark, awkward, tmp_path)
    job(spark, worked_example, tmp_path)
    stored_df = spark.read.parquet(str(tmp_path / job.__name__))
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        job(spark, worked_example)
    )
