"""Tests for the month-partitioned warehouse."""

from pathlib import Path

import pytest

from tests.support import (
    append_file,
    assert_matches_definition,
    collect_sorted_rows,
    write_tables,
)
from tillroll import SourceError, open_tables
from tillroll.ingest import periods
from tillroll.ingest.periods import build_warehouse, read_warehouse_table
from tillroll.plans.reports import REPORTS
from tillroll.sources.schemas import BASE_TABLES

SALES = [("A", "2021-01-31", 1), ("A", "2021-02-01", 1), ("A", None, 1)]


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_tables_and_reports_match_source_after_rerun(spark, request, tmp_path, data):
    source = request.getfixturevalue(data)
    stale_partition = tmp_path / "restaurant_sales" / "period=1999-01"
    stale_partition.mkdir(parents=True)
    (stale_partition / "part-0.parquet").write_text(
        "left half-written by an earlier run"
    )
    build_warehouse(spark, source, tmp_path)
    for name in BASE_TABLES:
        warehouse_df = open_tables(spark, tmp_path)[name]
        source_df = open_tables(spark, source)[name]
        assert collect_sorted_rows(warehouse_df) == collect_sorted_rows(source_df)
    for report in REPORTS:
        assert_matches_definition(
            report.summary(spark, tmp_path), report.summary, source
        )


def test_single_period_rebuild_and_read_skip_other_partitions(spark, tmp_path):
    source = write_tables(tmp_path / "in", {"restaurant_sales": SALES})
    output = tmp_path / "out"
    build_warehouse(spark, source, output)
    other_files = {
        path
        for path in output.rglob("*.parquet")
        if path.parent.name != "period=2021-02"
    }
    append_file(source, "restaurant_sales", SALES)
    counts_df = build_warehouse(spark, source, output, period="2021-02").select(
        "period", "row_count"
    )
    assert collect_sorted_rows(counts_df) == [
        ("2021-01", 1),
        ("2021-02", 2),
        ("unknown", 1),
    ]
    assert all(map(Path.exists, other_files))
    for path in other_files:
        path.write_text("spoiled on purpose, so that reading it would fail")
    assert (
        read_warehouse_table(spark, output, "restaurant_sales")
        .filter("period = '2021-02'")
        .count()
        == 2
    )


def test_row_count_mismatch_fails_the_run(spark, worked_example, tmp_path, monkeypatch):
    original_write = periods._write_table

    def write_one_row(df, *args, **kwargs):
        original_write(df.limit(1), *args, **kwargs)

    monkeypatch.setattr(periods, "_write_table", write_one_row)
    with pytest.raises(RuntimeError, match="13 rows, but 1 were stored"):
        build_warehouse(spark, worked_example, tmp_path)


def test_inputs_are_validated_before_writing(spark, worked_example, tmp_path):
    with pytest.raises(SourceError, match="missing"):
        build_warehouse(spark, tmp_path, tmp_path / "out")
    with pytest.raises(ValueError, match="a period is"):
        build_warehouse(spark, worked_example, tmp_path / "out", period="../2021-13")
    with pytest.raises(ValueError, match="holds the input"):
        build_warehouse(spark, worked_example, worked_example)
    assert not (tmp_path / "out").exists()
