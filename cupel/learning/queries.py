"""Entry points for model-based checks and segmentation on a directory of source tables. Each saves its fitted model."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.functions.dates import midnight
from cupel.learning import amounts, check_runs, durations, segments, volumes
from cupel.monitoring.sla import is_breach
from cupel.sources.datasets import SNAPSHOT_TIME, read_table, read_tables
from cupel.sources.lake import Lake
from cupel.sources.scratch import materialize

log = logging.getLogger(__name__)

# Date ranges for training and evaluating the forecasting models.
TRAINING_DAYS = (date(2024, 1, 1), date(2024, 2, 15))
EVALUATION_DAYS = (date(2024, 2, 16), SNAPSHOT_TIME.date() - timedelta(days=1))


def learned_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported records whose amount is an outlier given their list price and quantity."""
    records = amounts.priced_records(
        *read_tables(spark, data_dir, "raw_transactions", "products")
    )
    model = amounts.AmountModel.fit(records)
    model.save(Lake.scratch(spark).model_folder("amounts"))
    return model.anomalies(records)


def learned_volume_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the last two weeks of hourly export volumes against bounds fitted on the preceding weeks."""
    exports = read_table(spark, data_dir, "raw_transactions")
    model = volumes.VolumeModel.fit(exports, "landed_at", *TRAINING_DAYS)
    model.save(Lake.scratch(spark).model_folder("volumes"))
    return model.check(volumes.hourly_counts(exports, "landed_at", *EVALUATION_DAYS))


def _prepare_test_runs_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    runs = read_table(spark, data_dir, "job_runs")
    is_test_run = col("due_ts") >= midnight(EVALUATION_DAYS[0])
    model = durations.fit_durations(durations.timed_runs(runs.filter(~is_test_run)))
    return runs.filter(is_test_run), Lake.scratch(spark).publish(
        "models.run_durations", model
    )


def learned_run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict run durations for the last two weeks with a model trained on earlier runs, and log the error."""
    runs, model = _prepare_test_runs_and_model(spark, data_dir)
    predictions = durations.predict_durations(durations.timed_runs(runs), model)
    log.info(
        "Absolute error of predicted durations in seconds: %s",
        durations.prediction_error(predictions),
    )
    return predictions.select("run_id", "job", "actual_seconds", "predicted_seconds")


def sla_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare SLA breaches predicted at start time with actual breaches for the last two weeks of runs."""
    predictions = durations.predict_sla_breaches(
        *_prepare_test_runs_and_model(spark, data_dir)
    )
    breached = is_breach(SNAPSHOT_TIME).alias("breached")
    return predictions.select(
        "run_id", "job", "started_ts", "predicted_delay_minutes", "at_risk", breached
    )


def learned_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer with orders to one of five behavioural segments."""
    orders = read_table(spark, data_dir, "retail_orders")
    behaviour = materialize(segments.customer_behaviour(orders, SNAPSHOT_TIME.date()))
    model = segments.SegmentModel.fit(behaviour)
    model.save(Lake.scratch(spark).model_folder("segments"))
    return model.assign(behaviour)


def learned_check_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each saved data quality run against its table's baseline."""
    runs = materialize(
        check_runs.run_metrics(read_table(spark, data_dir, "check_history"))
    )
    model = Lake.scratch(spark).publish(
        "models.check_covariances", check_runs.fit_covariances(runs)
    )
    return check_runs.score_runs(runs, model)
