"""Test time series functions against hand-calculated values."""

from datetime import timedelta

import pytest

from tertulia.clock import SNAPSHOT_TIME
from tertulia.model.service import CONTAINER_LOGS, METRIC_SAMPLES
from tertulia.monitoring.ingest import ingest_metrics, read_samples
from tertulia.monitoring.logs import select_logs
from tertulia.monitoring.series import (
    Grid,
    histogram_quantiles,
    instant_rates,
    latest_values,
    rates,
    threshold_status,
)
from tertulia.sources.snapshot import Snapshot
from tests.helpers import frame, collect_rows


def at_second(offset):
    return SNAPSHOT_TIME + timedelta(seconds=offset)


def make_metric_samples(spark, readings, **labels):
    rows = [
        ("hits_total", "api", "a", labels, at_second(s), value) for s, value in readings
    ]
    return frame(spark, METRIC_SAMPLES, rows)


def test_rates_handle_counter_reset(spark):
    samples_df = make_metric_samples(
        spark, [(0, 1.0), (15, 10.0), (30, 20.0), (45, 5.0), (60, 15.0)]
    )
    grid = Grid(window=timedelta(minutes=1))
    assert collect_rows(rates(samples_df, grid), "t", "value") == [
        (at_second(60), pytest.approx(25 / 45))
    ]
    assert collect_rows(instant_rates(samples_df, grid), "value") == [
        (pytest.approx(10 / 15),)
    ]


def test_new_counter_is_not_extrapolated_below_zero(spark):
    samples_df = make_metric_samples(spark, [(240, 1.0), (300, 61.0)])
    assert dict(collect_rows(rates(samples_df), "t", "value"))[
        at_second(300)
    ] == pytest.approx(61 / 300)


def test_gauge_goes_stale_after_five_minutes_and_ties_use_max_value(spark):
    samples_df = make_metric_samples(spark, [(0, 1.0), (0, 2.0), (1, float("nan"))])
    expected = [(at_second(60 * minute), 2.0) for minute in range(5)]
    assert collect_rows(latest_values(samples_df), "t", "value") == expected


@pytest.mark.parametrize("read", [rates, latest_values])
def test_bounded_or_coarser_grid_returns_subset_of_full_grid(
    spark, awkward_folder, read
):
    samples_df = Snapshot(spark, awkward_folder).read(METRIC_SAMPLES)
    columns = ("t", "metric", "instance", "value")
    all_rows = collect_rows(
        read(samples_df, Grid(step=timedelta(seconds=15))), *columns
    )

    bounded_grid = Grid(start=at_second(-150), end=at_second(60))
    expected_times = {at_second(n) for n in (-120, -60, 0, 60)}
    assert collect_rows(read(samples_df, bounded_grid), *columns) == [
        row for row in all_rows if row[0] in expected_times
    ]

    coarse_rows = collect_rows(
        read(samples_df, Grid(step=timedelta(minutes=10))), *columns
    )
    assert coarse_rows == [row for row in all_rows if row[0].timestamp() % 600 == 0]


def test_quantiles_interpolate_within_a_bucket(spark):
    rows = [
        ("waits", "api", "a", {"le": bound}, SNAPSHOT_TIME, count)
        for bound, count in (("0.1", 50.0), ("0.5", 90.0), ("+Inf", 100.0))
    ]
    buckets_df = frame(spark, METRIC_SAMPLES, rows).withColumnRenamed("ts", "t")
    quantiles_df = histogram_quantiles(
        buckets_df, [], {"p50": 0.5, "p70": 0.7, "p95": 0.95}
    )
    assert collect_rows(quantiles_df.drop("t")) == [pytest.approx((0.1, 0.3, 0.5))]


def test_thresholds_are_inclusive(spark):
    expected = {None: None, 49.9: "green", 50.0: "yellow", 100.0: "red"}
    values_df = frame(spark, "value double", [(value,) for value in expected])
    status = threshold_status("value", "green", {50: "yellow", 100: "red"})
    assert dict(collect_rows(values_df.withColumn("status", status))) == expected


def test_ingest_merges_with_stored_samples_and_drops_expired_samples(spark, warehouse):
    first_batch_df = make_metric_samples(
        spark, [(-86_400, 1.0), (-2, 2.0), (-1, 3.0), (0, 5.0)], a="1", b="2"
    )
    ingest_metrics(first_batch_df, warehouse, SNAPSHOT_TIME)
    second_batch_df = make_metric_samples(
        spark, [(-2, 9.0), (-1, 4.0), (0, 4.0), (1, 6.0)], b="2", a="1", c=None
    )
    for _ in range(2):
        ingest_metrics(second_batch_df, warehouse, at_second(-1) + timedelta(hours=200))
        assert collect_rows(read_samples(warehouse), "ts", "value", "target_type") == [
            (at_second(-1), 4.0, "application"),
            (at_second(0), 5.0, "application"),
            (at_second(1), 6.0, "application"),
        ]


@pytest.mark.parametrize("limit", [1, 7, 40])
def test_smaller_log_limit_returns_prefix_of_default_result(
    spark, awkward_folder, limit
):
    logs_df = Snapshot(spark, awkward_folder).read(CONTAINER_LOGS)
    expected_df = select_logs(logs_df).where(f"line_no <= {limit}")
    assert collect_rows(select_logs(logs_df, limit=limit)) == collect_rows(expected_df)
