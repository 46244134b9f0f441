"""Test the learned baselines against reference computations and held-out data."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from cupel.learning import check_runs, durations, queries
from cupel.learning.amounts import AmountModel
from cupel.learning.segments import SegmentModel
from cupel.learning.volumes import VolumeModel, hourly_counts
from cupel.sources.datasets import read_table
from tests.support import query_duckdb, at, frame, rows

PRICED_RECORD_SCHEMA = "record_id long, amount double, list_price double, quantity long"
HISTORY_SCHEMA = "table string, layer string, check_name string, passed boolean, metric_value double, run_ts string"
BEHAVIOUR_SCHEMA = "recency_days int, order_count long, spend decimal(28,2)"


def test_amount_anomalies_match_ordinary_least_squares(spark, data_dir):
    priced_records_sql = """
        SELECT DISTINCT record_id, amount, list_price, quantity FROM raw_transactions JOIN products USING (product_id)
        WHERE amount > 0 AND amount <= 1e12 AND quantity > 0 AND list_price > 0
    """
    ids, amounts, prices, quantities = np.array(
        rows(query_duckdb(data_dir, priced_records_sql)), dtype=float
    ).T
    features = np.column_stack([np.ones(len(ids)), np.log(prices), np.log(quantities)])
    fitted = features @ np.linalg.lstsq(features, np.log(amounts))[0]
    scores = (np.log(amounts) - fitted) / np.sqrt(
        np.mean((np.log(amounts) - fitted) ** 2)
    )
    expected = np.column_stack([ids, amounts, np.exp(fitted), scores])[
        np.abs(scores) > 3
    ]
    actual = np.array(rows(queries.learned_amount_anomalies(spark, data_dir))).reshape(
        -1, 4
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-8)


def test_perfect_fit_or_empty_input_has_no_anomalies(spark):
    for count in (0, 200):
        df = frame(
            spark,
            PRICED_RECORD_SCHEMA,
            [(n, (n + 0.37) * (1 + n % 3), n + 0.37, 1 + n % 3) for n in range(count)],
        )
        assert rows(AmountModel.fit(df).anomalies(df)) == []


def test_saved_amount_model_trained_on_constant_quantity_scores_new_batch(spark, lake):
    train_df = frame(
        spark,
        PRICED_RECORD_SCHEMA,
        [(n, n * (1.01 if n % 2 else 0.99), float(n), 1) for n in range(1, 100)],
    )
    AmountModel.fit(train_df).save(lake.model_folder("amounts"))
    batch_df = frame(
        spark,
        PRICED_RECORD_SCHEMA,
        [(200, 10.0, 10.0, 1), (201, 100.0, 10.0, 1), (201, 100.0, 10.0, 1)],
    )
    assert rows(
        AmountModel.load(lake.model_folder("amounts")).anomalies(batch_df), "record_id"
    ) == [(201,)]


def test_volume_model_beats_mean_baseline_on_held_out_hours(spark, sample_dir):
    exports_df = read_table(spark, sample_dir, "raw_transactions")
    train_counts = np.array(
        rows(
            hourly_counts(exports_df, "landed_at", *queries.TRAINING_DAYS),
            "actual_rows",
        )
    )
    hourly_bounds = rows(queries.learned_volume_bounds(spark, sample_dir))
    _, actual, expected, lower, upper, anomalous = map(np.array, zip(*hourly_bounds))
    assert (len(train_counts), len(actual), train_counts.sum() + actual.sum()) == (
        1104,
        336,
        exports_df.count(),
    )
    assert ((0 <= lower) & (lower <= expected) & (expected <= upper)).all()
    assert (anomalous == ((actual < lower) | (actual > upper))).all()
    assert (
        np.abs(actual - expected).mean()
        <= 0.8 * np.abs(actual - train_counts.mean()).mean()
    )
    assert anomalous.mean() <= 0.2
    assert (upper - lower).mean() <= 3 * train_counts.std()


def test_volume_bounds_ignore_training_outlier_and_flag_outage(spark):
    start = at("2024-01-01")
    counts = {hour: 100 if hour % 24 >= 12 else 10 for hour in range(22 * 24)} | {
        30: 20_000,
        21 * 24 + 15: 0,
    }
    timestamps = [
        start + timedelta(hours=hour) for hour, n in counts.items() for _ in range(n)
    ]
    arrivals_df = frame(spark, "time timestamp", zip(timestamps))
    model = VolumeModel.fit(arrivals_df, "time", date(2024, 1, 1), date(2024, 1, 21))
    checked_df = model.check(
        hourly_counts(arrivals_df, "time", date(2024, 1, 22), date(2024, 1, 22))
    )
    assert rows(checked_df.filter("anomalous"), "hour_start", "expected_rows") == [
        (at("2024-01-22T15:00"), 100.0)
    ]


def test_duration_model_beats_mean_baseline_on_held_out_runs(spark, sample_dir):
    runs_df = durations.timed_runs(read_table(spark, sample_dir, "job_runs"))
    train_durations = np.array(
        rows(runs_df.filter(col("due_ts") < at("2024-02-16")), "actual_seconds")
    )
    predictions_df = queries.learned_run_duration(spark, sample_dir)
    actual, predicted = np.array(
        rows(predictions_df, "actual_seconds", "predicted_seconds")
    ).T
    assert len(train_durations) + len(actual) == runs_df.count()
    assert np.median(np.abs(actual - predicted)) <= 0.6 * np.median(
        np.abs(actual - train_durations.mean())
    )


@pytest.mark.parametrize(
    "history", [[], [("known", 10, 5.0)], [("known", 10, 1e-6), ("known", 11, 1e8)]]
)
def test_predicted_durations_are_always_positive_and_finite(spark, history):
    model = durations.fit_durations(
        frame(spark, "job string, input_bytes long, actual_seconds double", history)
    )
    job_inputs = [(job, size) for job in ("known", "new") for size in (-1, 0, 2**62)]
    new_runs_df = frame(spark, "job string, input_bytes long", job_inputs)
    assert (
        durations.predict_durations(new_runs_df, model)
        .filter("predicted_seconds BETWEEN 1e-9 AND 1e12")
        .count()
        == 6
    )


def test_sla_early_warning_has_high_precision_and_recall(spark, sample_dir):
    at_risk, breached = np.array(
        rows(queries.sla_early_warning(spark, sample_dir), "at_risk", "breached")
    ).T
    assert (at_risk & breached).sum() >= 0.8 * max(at_risk.sum(), breached.sum()) > 0


def test_run_started_on_time_is_at_risk_if_predicted_duration_exceeds_sla(spark):
    history = [("slow", 10, 3_600.0), ("quick", 10, 60.0), ("quick", 1_000, 6_000.0)]
    model = durations.fit_durations(
        frame(spark, "job string, input_bytes long, actual_seconds double", history)
    )
    due_ts = at("2024-02-20")
    job_inputs = [("slow", None), ("quick", 10), ("quick", 1_000)]
    runs = [(*job_input, due_ts, due_ts) for job_input in job_inputs] + [
        ("waiting", 10, due_ts, None)
    ]
    new_runs_df = frame(
        spark,
        "job string, input_bytes long, due_ts timestamp, started_ts timestamp",
        runs,
    )
    predictions = rows(
        durations.predict_sla_breaches(new_runs_df, model),
        "job",
        "input_bytes",
        "at_risk",
    )
    assert predictions == [
        ("quick", 10, False),
        ("quick", 1_000, True),
        ("slow", None, True),
    ]


def test_customer_segments_have_low_inertia_and_match_nearest_centroid(spark, data_dir):
    segments_df = queries.learned_customer_segments(spark, data_dir)
    rfm_sql = """
        SELECT customer_id, DATE '2024-03-01' - CAST(make_timestamp(epoch_us(max(order_ts))) AS DATE), count(*),
               coalesce(sum(total_amount) FILTER (total_amount > 0), 0)
        FROM retail_orders WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY customer_id
    """
    assert rows(segments_df.drop("cluster_id")) == rows(query_duckdb(data_dir, rfm_sql))

    _, recency, order_counts, spend, cluster_ids = np.array(
        rows(segments_df), dtype=float
    ).T
    features = np.column_stack([recency, np.log1p(order_counts), np.log1p(spend)])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels, cluster_indices = np.unique(cluster_ids, return_inverse=True)
    centroids = [features[cluster_ids == label].mean(axis=0) for label in labels]
    sq_distances = np.column_stack(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assigned_sq_distances = sq_distances[np.arange(len(features)), cluster_indices]
    assert set(labels) <= set(range(5))
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("distinct", [0, 1, 2])
def test_segment_model_handles_fewer_distinct_customers_than_clusters(
    spark, lake, distinct
):
    behaviour_df = frame(
        spark, BEHAVIOUR_SCHEMA, [(3, 1, Decimal(100 * n)) for n in range(distinct)] * 3
    )
    SegmentModel.fit(behaviour_df).save(lake.model_folder("segments"))
    assigned_df = SegmentModel.load(lake.model_folder("segments")).assign(behaviour_df)
    assert rows(assigned_df.groupBy("spend", "cluster_id").count()) == [
        (100 * n, n, 3) for n in range(distinct)
    ]


def test_flags_run_that_breaks_metric_correlation(spark):
    # Staleness is highly correlated with volume. The last run has high volume and low staleness, each normal alone.
    rng = np.random.default_rng(0)
    samples = [
        (level, level + rng.normal(0, 0.1)) for level in rng.uniform(-2, 2, 300)
    ] + [(1.5, -1.5)]
    records = []
    for run_index, (volume, staleness) in enumerate(samples):
        run_start = at("2024-01-01T00:59:30") + timedelta(hours=run_index)
        metrics = {
            "volume_check": 1e5 * np.exp(volume / 4),
            "freshness:time": 10 + staleness,
            "schema_compliance": 1.0,
        }
        records += [
            (
                "orders",
                "silver",
                name,
                True,
                metric,
                f"{run_start + timedelta(seconds=50 * step):%Y-%m-%dT%H:%M:%S}",
            )
            for step, (name, metric) in enumerate(metrics.items())
        ]
    records.append(
        ("new", "gold", "freshness:time", False, float("inf"), "2024-01-01T00:00:00.5")
    )
    history_df = frame(spark, HISTORY_SCHEMA, records * 2)

    runs_df = check_runs.run_metrics(history_df)
    model = check_runs.fit_covariances(runs_df)
    scored_runs = rows(
        check_runs.score_runs(runs_df, model),
        "anomalous",
        "run_ts",
        "checks",
        "within_limits",
    )
    assert len(scored_runs) == len(samples) + 1
    assert [run for run in scored_runs if run[0]] == [
        (True, "2024-01-13T12:59:30", 3, True)
    ]


def test_flags_diverging_null_rates_and_change_in_constant_metric(spark):
    rng = np.random.default_rng(0)
    samples = [
        (level, level + rng.normal(0, 0.1), 0) for level in rng.uniform(-2, 2, 300)
    ]
    records = []
    for run_index, (level_a, level_b, duplicate_rate) in enumerate(
        [*samples, (1.5, -1.5, 0), (0, 0, 1e-4)]
    ):
        run_ts = f"{at('2024-01-01') + timedelta(hours=run_index):%Y-%m-%dT%H:%M:%S}"
        metrics = {
            "null_rate:a": (5 + level_a) ** 2 / 1e6,
            "null_rate:b": (5 + level_b) ** 2 / 1e6,
            "unique:id": duplicate_rate,
        }
        records += [
            ("orders", "silver", name, True, float(metric), run_ts)
            for name, metric in metrics.items()
        ]

    runs_df = check_runs.run_metrics(frame(spark, HISTORY_SCHEMA, records))
    anomalies_df = check_runs.score_runs(
        runs_df, check_runs.fit_covariances(runs_df)
    ).filter("anomalous")
    assert rows(anomalies_df, "run_ts", "most_unusual") == [
        ("2024-01-13T12:00:00", "null_rate:b"),
        ("2024-01-13T13:00:00", "unique:id"),
    ]


def test_each_check_result_belongs_to_one_scored_run(spark, data_dir):
    check_counts, scores = zip(
        *rows(queries.learned_check_anomalies(spark, data_dir), "checks", "score")
    )
    assert (
        sum(check_counts)
        == read_table(spark, data_dir, "check_history").distinct().count()
    )
    assert np.isfinite(scores).all()
