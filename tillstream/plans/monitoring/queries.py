"""Queries for broker metrics, availability and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.times import MINUTE, utc_date
from tillstream.monitoring import alerts, availability, series
from tillstream.monitoring.samples import export_beans
from tillstream.plans.workspace import Workspace
from tillstream.sources.storage import write_table
from tillstream.sources.tables import read_table
from tillstream.streaming.alerts import AlertEvents
from tillstream.streaming.runner import await_queries


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def broker_metric_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export broker MBean readings to a table of named metrics and return it."""
    workspace = Workspace(spark, data_dir)
    return write_table(
        export_beans(workspace.table("bean_readings")), workspace.folder / "metrics"
    )


def broker_down_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each continuous broker outage of at least one minute."""
    return alerts.raise_alerts(_read_metric_samples(spark, data_dir))


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write grouped, repeated and resolved notifications to the outbox. Nothing is sent."""
    workspace = Workspace(spark, data_dir)
    outbox = write_table(
        alerts.build_notifications(workspace.table("metric_samples")),
        workspace.folder / "outbox",
    )
    return outbox.drop(*alerts.ANNOTATIONS)


def alert_rules_to_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outbox for all shop alert rules, with severity, summary and description."""
    workspace = Workspace(spark, data_dir)
    notifications = alerts.build_notifications(
        workspace.table("metric_samples"), alerts.SHOP_RULES
    )
    return write_table(notifications, workspace.folder / "outbox")


def alert_hold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hold durations from zero to five minutes, reporting fired and missed alerts."""
    hold_durations = [minutes * MINUTE for minutes in (0, 0.5, 1, 2, 5)]
    return alerts.backtest_hold_durations(
        _read_metric_samples(spark, data_dir), hold_durations
    )


def broker_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return firing, reminder and resolved events per broker from the metric sample stream."""
    workspace = Workspace(spark, data_dir)
    events = AlertEvents(workspace.folder / "alerts")
    await_queries(events.start(workspace.stream("metric_samples"), workspace.settings))
    return events.read()


def all_brokers_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in which all brokers at a site were down at once for at least one minute."""
    return availability.find_total_outages(_read_metric_samples(spark, data_dir))


def target_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly availability and flapping for each monitored target."""
    return availability.compute_hourly_availability(
        _read_metric_samples(spark, data_dir)
    )


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a target was not scraped, so no alert could fire."""
    return availability.find_scrape_gaps(_read_metric_samples(spark, data_dir))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute rates for all counters, accounting for counter resets."""
    return series.counter_rates(_read_metric_samples(spark, data_dir))


def metric_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to hourly summaries and write them partitioned by day."""
    workspace = Workspace(spark, data_dir)
    summaries = series.compute_hourly_summaries(workspace.table("metric_samples"))
    rebalanced_df = summaries.withColumn("day", utc_date("hour_start")).hint(
        "rebalance", "day"
    )
    return write_table(
        rebalanced_df, workspace.folder / "summaries", partition_by=["day"]
    ).drop("day")


def metric_dashboard_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each site's series to a one-minute grid and aggregate them per metric."""
    return series.build_dashboard_grid(_read_metric_samples(spark, data_dir))


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gauge readings that are outliers within their own series."""
    return series.detect_gauge_anomalies(_read_metric_samples(spark, data_dir))


def broker_wait_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of request wait time on message rate for each broker."""
    return series.fit_request_wait_model(_read_metric_samples(spark, data_dir))
