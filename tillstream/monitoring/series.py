"""Rates, summaries and outliers of metric series."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tillstream.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    period_start,
    ceil_timestamp,
    seconds_between,
)
from tillstream.monitoring.samples import (
    BROKER_JOB,
    SERIES_KEY,
    UP_METRIC,
    filter_finite_readings,
    samples,
    with_previous_sample,
)
from tillstream.operators.joins import LookupTable
from tillstream.operators.quantiles import lower_median
from tillstream.sources.storage import materialize

COUNTER_SUFFIX = "_total"
MESSAGES_IN = "messages_in_total"
REQUEST_WAIT = "request_wait_ms"


def counter_rates(readings: DataFrame, window: timedelta = 5 * MINUTE) -> DataFrame:
    """Compute each counter's increase and rate per window, treating a decrease as a reset to 0."""
    counters = samples(readings.filter(col("metric").endswith(COUNTER_SUFFIX)))
    with_previous = with_previous_sample(counters).filter(
        col("previous_at").isNotNull()
    )
    current = col("reading")
    previous = col("previous_reading")
    increase = F.sum(when(current < previous, current).otherwise(current - previous))
    return with_previous.groupBy(
        *SERIES_KEY, period_start("scraped_at", window).alias("window_start")
    ).agg(
        increase.alias("increase"),
        count_if(current < previous).alias("resets"),
        (increase / seconds_between(F.min("previous_at"), F.max("scraped_at"))).alias(
            "per_second"
        ),
    )


def compute_hourly_summaries(readings: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean, last reading and exact p95 per series and hour."""
    with_hour = samples(readings).withColumn(
        "hour_start", period_start("scraped_at", HOUR)
    )
    cume_dist = F.cume_dist().over(
        Window.partitionBy(*SERIES_KEY, "hour_start").orderBy("reading")
    )
    return (
        with_hour.withColumn("share", cume_dist)
        .groupBy(*SERIES_KEY, "hour_start")
        .agg(
            count("*").alias("samples"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            avg("reading").alias("mean_reading"),
            max_by("reading", "scraped_at").alias("last_reading"),
            F.min(when(col("share") >= 0.95, col("reading"))).alias("p95_reading"),
        )
    )


def build_dashboard_grid(
    readings: DataFrame, step: timedelta = MINUTE, lookback_steps: int = 5
) -> DataFrame:
    """Resample each series to ``step`` intervals and aggregate by site, job and metric.

    Each grid point uses the series' latest sample within ``lookback_steps`` steps.
    """
    latest_per_step = (
        filter_finite_readings(readings)
        .groupBy(*SERIES_KEY, ceil_timestamp("scraped_at", step).alias("first_at"))
        .agg(max_by("reading", "scraped_at").alias("reading"))
    )
    grid_at = timestamp_micros(unix_micros("first_at") + col("age") * to_micros(step))
    resampled = (
        latest_per_step.withColumn(
            "age", explode(lit(list(range(lookback_steps))).cast("array<bigint>"))
        )
        .groupBy(*SERIES_KEY, grid_at.alias("grid_at"))
        .agg(min_by("reading", "age").alias("reading"))
    )
    return resampled.groupBy("site", "job", "metric", "grid_at").agg(
        count("*").alias("series_count"),
        F.sum("reading").alias("total"),
        F.max("reading").alias("highest"),
    )


def detect_gauge_anomalies(readings: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Find gauge samples over ``threshold`` median absolute deviations from their series' median."""
    is_gauge = (col("metric") != UP_METRIC) & ~col("metric").endswith(COUNTER_SUFFIX)
    gauges = materialize(samples(readings.filter(is_gauge)), "gauges")
    medians = lower_median(gauges, SERIES_KEY, col("reading"), "usual")
    with_median = LookupTable.store(medians, "medians").join_to(gauges, SERIES_KEY)
    difference = col("reading") - col("usual")
    mad_by_series = lower_median(with_median, SERIES_KEY, F.abs(difference), "spread")
    deviation = try_divide(difference, "spread")
    return (
        LookupTable.store(mad_by_series, "spreads")
        .join_to(with_median, SERIES_KEY)
        .filter(
            (F.abs(deviation) > threshold) & (F.round(F.abs(deviation), 6) > threshold)
        )
        .select(
            *SERIES_KEY, "scraped_at", "reading", "usual", deviation.alias("deviation")
        )
    )


def fit_request_wait_model(
    readings: DataFrame, min_points: int = 10, min_rate_span: float = 0.001
) -> DataFrame:
    """Fit a least-squares regression of request wait time on total message rate per broker."""
    broker_readings = readings.filter(col("job") == BROKER_JOB)
    counters, wait_times = (
        samples(broker_readings.filter(col("metric") == name))
        for name in (MESSAGES_IN, REQUEST_WAIT)
    )
    delta = col("reading") - col("previous_reading")
    scrape_key = ["site", "instance", "scraped_at"]
    rates = (
        with_previous_sample(counters)
        .filter(delta >= 0)
        .groupBy(*scrape_key)
        .agg(F.sum(delta / seconds_between("previous_at", "scraped_at")).alias("rate"))
    )

    wait, rate = col("reading"), col("rate")
    residual_sum_squares = regr_syy(wait, rate) - regr_slope(wait, rate) * regr_sxy(
        wait, rate
    )
    fits = (
        wait_times.join(rates, scrape_key)
        .groupBy("site", "instance")
        .agg(
            count("*").alias("points"),
            regr_slope(wait, rate).alias("slope"),
            regr_intercept(wait, rate).alias("intercept"),
            sqrt(greatest(residual_sum_squares, lit(0.0)) / count("*")).alias("rmse"),
            (F.max(rate) - F.min(rate)).alias("rate_span"),
        )
    )
    is_reliable = (col("points") >= min_points) & (col("rate_span") > min_rate_span)
    return fits.filter(is_reliable).drop("rate_span")
