"""Test streaming and incremental jobs with late, split and duplicate input, and across restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.datasets import generate_edge_case_tables
from tests.support import (
    append_file,
    assert_matches_definition,
    job_name,
    collect_sorted_rows,
)
from tillroll.incremental.customer_totals import refresh_customer_totals
from tillroll.incremental.dispatches import merge_dispatch_updates
from tillroll.incremental.history import dispatch_history
from tillroll.plans.jobs import STREAMING_JOBS
from tillroll.sources import store as store_module
from tillroll.sources.feeds import Pace
from tillroll.sources.files import SharedFile
from tillroll.sources.store import Store
from tillroll.streaming.corrections import stream_courier_success
from tillroll.streaming.kitchen import HOURLY_VOLUME, stream_hourly_volume
from tillroll.streaming.revenue import WAITING_LINES, stream_delivered_revenue
from tillroll.streaming.shifts import stream_courier_shifts

GROWING = {
    "restaurant_sales",
    "customer_orders",
    "runner_orders",
    "runner_order_updates",
}
STARTING_FROM_DISPATCHES = {
    merge_dispatch_updates,
    dispatch_history,
    stream_courier_success,
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def inject_commit_failure(monkeypatch, *, after_writing: bool) -> None:
    """Make the next commit raise an error, just before or just after it takes effect."""
    original_create = SharedFile.create

    def failing_create(file, text):
        monkeypatch.setattr(SharedFile, "create", original_create)
        if after_writing:
            original_create(file, text)
        raise RuntimeError("power cut")

    monkeypatch.setattr(SharedFile, "create", failing_create)


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=job_name)
def test_matches_batch_result_with_out_of_order_input_and_restarts(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    source = str(tmp_path / "source")
    output = tmp_path / "output"
    streamed_tables = (
        GROWING - {"runner_orders"} if job in STARTING_FROM_DISPATCHES else GROWING
    )
    tables = generate_edge_case_tables(seed=11)
    for name, rows in tables.items():
        if name in streamed_tables:
            random.Random(5).shuffle(rows)
        append_file(source, name, rows[::3] if name in streamed_tables else rows)
    inject_commit_failure(monkeypatch, after_writing=True)
    with pytest.raises((RuntimeError, StreamingQueryException), match="power cut"):
        job(spark, source, output)
    assert_matches_definition(job(spark, source, output), job, source)

    for name in streamed_tables:
        append_file(source, name, tables[name][1::3])
        append_file(source, name, tables[name][2::3])
    for after_writing in (False, True):
        inject_commit_failure(monkeypatch, after_writing=after_writing)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(spark, source, output, ONE_FILE_PER_BATCH)
    assert_matches_definition(
        job(spark, source, output, ONE_FILE_PER_BATCH), job, source
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends source rows, runs a job on a shared output and collects it."""

    def run(job, **new_rows):
        for name, rows in new_rows.items():
            append_file(tmp_path / "source", name, rows)
        return collect_sorted_rows(job(spark, tmp_path / "source", tmp_path / "output"))

    return run


def make_dispatch_row(
    order_id, runner_id, pickup_time="2021-01-01 12:00:00", cancellation=None
):
    return (order_id, runner_id, pickup_time, "1km", "5", cancellation)


def update(update_id, hour, new_dispatch, deleted=False):
    order_id, *values = new_dispatch
    return (update_id, order_id, datetime(2021, 1, 2, hour), deleted, *values)


def test_stale_update_does_not_restore_deleted_order(feed):
    tombstone = update(1, 12, make_dispatch_row(7, None), deleted=True)
    job = merge_dispatch_updates
    assert (
        feed(
            job,
            runner_orders=[make_dispatch_row(7, 1)],
            runner_order_updates=[tombstone],
        )
        == []
    )
    assert (
        feed(job, runner_order_updates=[update(2, 11, make_dispatch_row(7, 2))]) == []
    )
    assert feed(job, runner_order_updates=[update(3, 12, make_dispatch_row(7, 3))]) == [
        make_dispatch_row(7, 3)
    ]


def test_run_without_new_files_commits_nothing(spark, tmp_path, feed):
    sales = [("A", "2021-01-01", 1), ("A", "2021-02-01", 1), ("A", "2021-03-01", 1)]
    totals = feed(
        refresh_customer_totals, restaurant_sales=sales, menu=[(1, "sushi", "2")]
    )
    batches = Store(spark, tmp_path / "output").batches
    assert len(batches) == 3
    assert feed(refresh_customer_totals) == totals
    assert Store(spark, tmp_path / "output").batches == batches


def test_courier_is_removed_when_only_order_is_reassigned(feed):
    job = stream_courier_success
    assert feed(
        job, runner_orders=[make_dispatch_row(7, 1)], runner_order_updates=[]
    ) == [(1, 1, 1, 100)]
    reassignment = update(1, 9, make_dispatch_row(7, None, cancellation="no courier"))
    assert feed(job, runner_order_updates=[reassignment, reassignment]) == [
        (None, 1, 0, 0)
    ]


def test_late_arriving_pickup_merges_two_shifts(feed):
    times = ["2021-01-01 22:30:00", "2021-01-02 01:30:00", "2021-01-02 03:00:01"]
    dispatches = [
        make_dispatch_row(order_id, 1, pickup_time)
        for order_id, pickup_time in enumerate(times)
    ]
    assert len(feed(stream_courier_shifts, runner_orders=dispatches)) == 3
    shifts = feed(
        stream_courier_shifts,
        runner_orders=[make_dispatch_row(9, 1, "2021-01-02 00:00:00")],
    )
    assert [(str(first), str(last), pickups) for _, first, last, pickups in shifts] == [
        (times[0], times[1], 3),
        (times[2], times[2], 1),
    ]


def test_order_lines_are_buffered_only_until_delivery(spark, tmp_path, feed):
    line = (7, 1, 1, None, None, None)
    job = stream_delivered_revenue
    names = [(1, "Meatlovers")]
    assert (
        feed(job, customer_orders=[line, line], runner_orders=[], pizza_names=names)
        == []
    )
    assert collect_sorted_rows(
        Store(spark, tmp_path / "output").read(WAITING_LINES)
    ) == [(7, None, 2, 24)]
    assert feed(job, runner_orders=[make_dispatch_row(7, 1)]) == [(None, 2, 24)]
    assert feed(job, customer_orders=[line]) == [(None, 3, 36)]
    assert Store(spark, tmp_path / "output").read(WAITING_LINES).isEmpty()


def test_interval_trigger_keeps_processing_new_files(spark, tmp_path):
    source = tmp_path / "source"
    output = tmp_path / "output"
    line = (7, 1, 1, None, None, "2021-01-01 12:30:00")

    def wait_for_pizza_count(expected_count):
        deadline = time.monotonic() + 60
        predicate = f"pizzas = {expected_count} AND order_count = 1"
        while Store(spark, output).read(HOURLY_VOLUME).filter(predicate).isEmpty():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    append_file(source, "customer_orders", [line])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_hourly_volume, spark, source, output, Pace("1 second")
        )
        try:
            wait_for_pizza_count(1)
            append_file(source, "customer_orders", [line])
            wait_for_pizza_count(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 1
