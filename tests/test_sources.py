"""Tests for source table resolution, schema validation and scratch directories."""

import os
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkFiles

from tests.datasets import WORKED_EXAMPLE
from tests.support import append_file, create_source_df, collect_sorted_rows
from tillroll import SourceError, open_tables
from tillroll.loyalty.spending import total_spend
from tillroll.sources.files import SharedFile
from tillroll.sources.outputs import scratch_folder
from tillroll.sources.schemas import TABLES
from tillroll.streaming.kitchen import stream_hourly_volume

EXPECTED_SPEND = [("A", 59), ("B", 38), ("C", 14)]


def test_dataframe_source_supports_batch_only(spark):
    frames = {
        name: create_source_df(spark, name, rows)
        for name, rows in WORKED_EXAMPLE.items()
    }
    assert collect_sorted_rows(total_spend(spark, frames)) == EXPECTED_SPEND
    with pytest.raises(SourceError, match="not a stream"):
        stream_hourly_volume(spark, frames)


def test_catalog_source_supports_batch_and_streaming(spark, worked_example):
    spark.sql("CREATE DATABASE shop")
    for name in ("restaurant_sales", "menu", "customer_orders"):
        spark.catalog.createTable(f"shop.{name}", f"{worked_example}/{name}")
    assert collect_sorted_rows(total_spend(spark, "catalog:shop")) == EXPECTED_SPEND
    assert stream_hourly_volume(spark, "catalog:shop").count() == 6
    with pytest.raises(SourceError, match="table members is missing"):
        open_tables(spark, "catalog:shop").require(["members"])


def test_reads_partitioned_table(spark, tmp_path):
    sales = create_source_df(
        spark, "restaurant_sales", WORKED_EXAMPLE["restaurant_sales"]
    )
    sales.write.partitionBy("order_date").parquet(str(tmp_path / "restaurant_sales"))
    tables = open_tables(spark, tmp_path)
    assert collect_sorted_rows(tables["restaurant_sales"]) == collect_sorted_rows(sales)
    assert tables.stream("restaurant_sales", 1).columns == sales.columns


def test_accepts_narrower_types_and_extra_columns(spark, tmp_path):
    menu = {
        "note": ["new"],
        "PRICE": pa.array(["8.5"]).cast(pa.decimal128(3, 1)),
        "product_id": pa.array([1], pa.int32()),
        "product_name": ["sushi"],
    }
    pq.write_table(pa.table(menu), tmp_path / "menu.parquet")
    menu_df = open_tables(spark, tmp_path)["menu"]
    assert menu_df.schema == TABLES["menu"].schema
    assert collect_sorted_rows(menu_df) == [(1, "sushi", 8.5)]


def test_reports_all_validation_errors_together(spark, tmp_path):
    pq.write_table(
        pa.table({"product_id": [1], "price": [8.5]}), tmp_path / "menu.parquet"
    )
    (tmp_path / "runners").mkdir()
    with pytest.raises(SourceError) as exc_info:
        open_tables(spark, tmp_path).require(["menu", "members", "runners"])
    assert exc_info.match("column menu.product_name is missing")
    assert exc_info.match(r"column menu.price is double, not decimal\(12,2\)")
    assert exc_info.match("table members is missing")
    assert exc_info.match("runners holds no Parquet table")


def test_version_changes_only_when_table_changes(spark, tmp_path):
    append_file(tmp_path, "runners", [(1, None)])
    initial_version = open_tables(spark, tmp_path).version(["runners"])
    assert open_tables(spark, tmp_path).version(["runners"]) == initial_version
    append_file(tmp_path, "runners", [(2, None)])
    assert open_tables(spark, tmp_path).version(["runners"]) != initial_version


def test_shared_file_create_does_not_overwrite(spark, tmp_path):
    file = SharedFile(spark, tmp_path / "new" / "note.txt")
    file.create("crème")
    with pytest.raises(FileExistsError):
        file.create("other")
    assert file.read_text() == "crème"
    assert SharedFile(spark, tmp_path / "new").names() == ["note.txt"]


def make_stub_session(master, checkpoint_dir=None):
    """Return a minimal SparkSession stub for resolving a scratch directory."""
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs://shared/checkpoints/")
    first = scratch_folder(session, "job")
    second = scratch_folder(session, "job")
    assert first != second and first.startswith(
        "hdfs://shared/checkpoints/tillroll/app/job-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session(master), "job")


def test_local_session_falls_back_to_spark_files_root(spark):
    scratch_dir = scratch_folder(make_stub_session("local[2]"), "job")
    assert scratch_dir.startswith(f"file:{SparkFiles.getRootDirectory()}/")


def test_overwritten_table_is_revalidated_when_directory_mtime_is_unchanged(
    spark, tmp_path
):
    append_file(tmp_path, "runners", [(1, None)])
    open_tables(spark, tmp_path).require(["runners"])
    (file,), dir_stat = (tmp_path / "runners").iterdir(), (tmp_path / "runners").stat()
    pq.write_table(pa.table({"runner_id": [1]}), file)
    os.utime(file.parent, ns=(dir_stat.st_atime_ns, dir_stat.st_mtime_ns))
    with pytest.raises(SourceError, match="registration_date is missing"):
        open_tables(spark, tmp_path).require(["runners"])
