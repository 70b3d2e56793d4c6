from datetime import datetime, timedelta
from pathlib import Path

import pytest

from fraudlens.operators import alerts
from fraudlens.operators.alerts import (
    AlertRule,
    Service,
    alert_episodes,
    pod_utilisation,
)
from fraudlens.operators.series import SeriesSelector, counter_rates
from fraudlens.schemas import TABLES
from fraudlens.sources.incremental import IncrementalTable
from fraudlens.streaming.alerts import monitor_alerts
from fraudlens.streaming.replay import stream_parquet
from fraudlens.streaming.running import Schedule
from tests.support import (
    NAN,
    assert_same_rows,
    create_df,
    get_physical_plan,
    write_table,
)


def tick(index: float) -> datetime:
    """Return the timestamp of a 30-second tick. Tick 6 is midnight, both a day and a time chunk boundary."""
    return datetime(2024, 3, 30, 23, 57) + timedelta(seconds=30 * index)


def make_cpu_sample(
    tick_index: float, cpu_seconds: float, pod: str = "fraud-api-1"
) -> tuple:
    return (
        alerts.CPU_USAGE_METRIC,
        "east",
        "fraud",
        None,
        pod,
        "fraud-api",
        None,
        tick(tick_index),
        cpu_seconds,
    )


def request(tick_index: float, cores: float, pod: str = "fraud-api-1") -> tuple:
    return (
        alerts.RESOURCE_REQUEST_METRIC,
        "east",
        "fraud",
        None,
        pod,
        "fraud-api",
        "cpu",
        tick(tick_index),
        cores,
    )


def replicas(tick_index: float, count: float) -> tuple:
    return (
        alerts.REPLICAS_METRIC,
        "east",
        "fraud",
        "fraud-api",
        None,
        None,
        None,
        tick(tick_index),
        count,
    )


def make_full_utilisation_samples(
    first_tick: int, last_tick: int, pod: str = "fraud-api-1"
) -> list[tuple]:
    """Build samples that put a pod at full utilisation only from ``first_tick`` to ``last_tick``, inclusive."""
    cpu_samples = [
        make_cpu_sample(n, 100.0 + 30 * n, pod)
        for n in range(first_tick - 1, last_tick + 1)
    ]
    return (
        cpu_samples
        + [request(n, 1.0, pod) for n in range(first_tick, last_tick + 1)]
        + [request(last_tick + 1, 0.0, pod)]
    )


def test_counter_rate_handles_resets_and_excludes_window_start(spark):
    samples_df = create_df(
        spark,
        [
            make_cpu_sample(3, 100.0),
            make_cpu_sample(4, 130.0),
            make_cpu_sample(4, 130.0),
            make_cpu_sample(7, 9.0),
        ],
        "metric_samples",
    )
    rates_df = counter_rates(
        samples_df, SeriesSelector(alerts.CPU_USAGE_METRIC), ["pod"]
    ).drop("pod")
    assert_same_rows(
        rates_df,
        [*((tick(n), 2, 30.0, 1.0) for n in (4, 5, 6)), (tick(7), 2, 9.0, 0.1)],
    )


def test_pod_selector_requires_full_name_match(spark):
    samples_df = create_df(
        spark,
        make_full_utilisation_samples(0, 1)
        + make_full_utilisation_samples(0, 1, "my-fraud-api-1")
        + make_full_utilisation_samples(0, 1, "Fraud-api-1"),
        "metric_samples",
    )
    assert_same_rows(
        pod_utilisation(samples_df),
        [("east", "fraud-api-1", tick(n), 1.0, 1.0, 1.0) for n in (0, 1)],
    )


def test_alert_fires_on_eleventh_consecutive_tick(spark):
    episodes_df = alert_episodes(
        create_df(
            spark,
            make_full_utilisation_samples(0, 10)
            + make_full_utilisation_samples(12, 21),
            "metric_samples",
        )
    )
    timestamps_df = episodes_df.select("started_at", "fired_at", "ended_at")
    assert_same_rows(
        timestamps_df, [(tick(0), tick(10), tick(10)), (tick(12), None, tick(21))]
    )


def test_saturation_alert_persists_when_busiest_pod_changes(spark):
    samples = (
        make_full_utilisation_samples(0, 5)
        + make_full_utilisation_samples(6, 12, "fraud-api-2")
        + [replicas(1, 6.0), replicas(9, 6.0), replicas(11.5, 7.0)]
    )
    fired_df = (
        alert_episodes(create_df(spark, samples, "metric_samples"))
        .filter("fired_at IS NOT NULL")
        .drop("cluster_name")
    )
    assert_same_rows(
        fired_df,
        [
            ("at_max_replicas", "", "info", tick(1), tick(5), tick(11), None),
            (
                "saturated_at_max_replicas",
                "",
                "critical",
                tick(1),
                tick(11),
                tick(11),
                1.0,
            ),
        ],
    )


def test_rules_and_selectors_are_configurable(spark):
    samples_df = create_df(spark, [replicas(0, 4.0)], "metric_samples")
    rules = [AlertRule("at_minimum", "notice", timedelta(0), replicas_equal=4)]
    episodes_df = alert_episodes(samples_df, rules).select(
        "alert_name", "severity", "fired_at", "ended_at"
    )
    assert_same_rows(episodes_df, [("at_minimum", "notice", tick(0), tick(9))])
    assert alert_episodes(
        samples_df, rules, Service.deployed_as("fraud", "other")
    ).isEmpty()
    with pytest.raises(ValueError, match="no condition"):
        AlertRule("always", "info", timedelta(0))


def test_all_rules_share_one_scan_without_joins(spark, tmp_path):
    plan = get_physical_plan(
        alert_episodes(
            spark.read.parquet(
                write_table(
                    tmp_path, "metric_samples", make_full_utilisation_samples(0, 1)
                )
            )
        )
    )
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_samples_are_shuffled_and_sorted_once(spark, tmp_path):
    plan = get_physical_plan(
        pod_utilisation(
            spark.read.parquet(
                write_table(
                    tmp_path, "metric_samples", make_full_utilisation_samples(0, 1)
                )
            )
        )
    )
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1


def test_deduplicates_samples_by_timestamp_keeping_max_value(spark):
    counters = [
        make_cpu_sample(0, 100.0),
        make_cpu_sample(0, 70.0),
        make_cpu_sample(1, 5.0),
        make_cpu_sample(1, 130.0),
        make_cpu_sample(1, 110.0),
    ]
    gauges = [request(0, 1.0), request(0, 2.0), request(3, 4.0), request(3, 0.5)]
    samples_df = create_df(spark, 3 * (counters + gauges), "metric_samples")
    rates_df = counter_rates(
        samples_df, SeriesSelector(alerts.CPU_USAGE_METRIC), ["pod"]
    ).drop("pod")
    assert_same_rows(rates_df, [(tick(n), 2, 30.0, 1.0) for n in (1, 2, 3)])
    utilisation_df = pod_utilisation(samples_df).select("tick", "utilisation")
    assert_same_rows(utilisation_df, [(tick(1), 0.5), (tick(2), 0.5), (tick(3), 0.25)])


def test_digest_skips_incomplete_samples_and_counts_null_cluster(spark):
    def build_digest(rows: list[tuple]):
        return alerts.digest(alert_episodes(create_df(spark, rows, "metric_samples")))

    null_cluster_samples = [
        (metric, None, *rest)
        for metric, _, *rest in make_full_utilisation_samples(0, 10)
    ]
    incomplete_samples = [
        make_cpu_sample(4, None),
        request(4, NAN),
        (*request(4, 9.0)[:-2], None, 9.0),
        *make_full_utilisation_samples(0, 10, None),
        (None,) * 9,
    ]
    expected = [(tick(6), "pod_high_cpu", "warning", 2, tick(10), ["east"])]
    assert_same_rows(
        build_digest(
            2
            * (
                make_full_utilisation_samples(0, 10)
                + null_cluster_samples
                + incomplete_samples
            )
        ),
        expected,
    )
    assert build_digest([]).isEmpty()


@pytest.mark.parametrize("forget_after", [None, timedelta(hours=1)])
def test_pending_state_survives_restart_and_late_sample_retracts_alert(
    spark, tmp_path, forget_after
):
    schedule = Schedule(forget_after=forget_after)
    samples = make_full_utilisation_samples(0, 10)
    batches = [
        ([row for row in samples if row[-2] <= tick(7)], []),
        ([row for row in samples if row[-2] > tick(5)], [(tick(0), tick(10))]),
        ([request(3, 2.0)], []),
    ]
    for batch_id, (rows, expected) in enumerate(batches):
        write_table(tmp_path / "inbox" / str(batch_id), "metric_samples", rows)
        stream_df = stream_parquet(
            spark, str(tmp_path / "inbox"), TABLES["metric_samples"]
        )
        alerts_df = monitor_alerts(
            stream_df, str(tmp_path / "alerts"), str(tmp_path / "checkpoint"), schedule
        )
        assert_same_rows(alerts_df.select("started_at", "ended_at"), expected)


def test_late_sample_merges_episode_across_midnight_and_reads_only_its_partition(
    spark, tmp_path, monkeypatch
):
    def process_batch(name: str, rows: list[tuple]):
        write_table(tmp_path / "inbox" / name, "metric_samples", rows)
        stream_df = stream_parquet(
            spark, str(tmp_path / "inbox"), TABLES["metric_samples"]
        )
        alerts_df = monitor_alerts(
            stream_df, str(tmp_path / "table"), str(tmp_path / "checkpoint")
        )
        return alerts_df.select("started_at", "ended_at")

    def spy_on_read(table, *buckets):
        df = original_read(table, *buckets)
        partitions_read.update(
            Path(file).parent.name for file in df.inputFiles() if "/signals/" in file
        )
        return df

    last_week_samples = make_full_utilisation_samples(-20_000, -19_990)
    samples_with_gap = [
        row for row in make_full_utilisation_samples(0, 14) if row != request(8, 1.0)
    ] + [request(7.5, 2.0)]
    assert_same_rows(
        process_batch("first", last_week_samples + samples_with_gap),
        [(tick(-20_000), tick(-19_990))],
    )

    partitions_read = set()
    original_read = IncrementalTable.read
    monkeypatch.setattr(IncrementalTable, "read", spy_on_read)
    assert_same_rows(
        process_batch("late", [request(8, 1.0)]),
        [(tick(-20_000), tick(-19_990)), (tick(0), tick(14))],
    )
    assert partitions_read == {"_bucket=2024-03-31"}
