"""Target availability, scrape gaps and site-wide outages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, floor

from tillstream.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_start,
)
from tillstream.monitoring.samples import (
    BROKER_JOB,
    UP_METRIC,
    samples,
    with_previous_sample,
)
from tillstream.operators.joins import LookupTable
from tillstream.operators.timeline import Timeline
from tillstream.sources.storage import materialize

SCRAPE_INTERVAL = timedelta(seconds=15)
_TARGET_KEY = ("site", "job", "instance", "labels")


def _get_up_samples(readings: DataFrame) -> DataFrame:
    return samples(readings.filter(col("metric") == UP_METRIC))


def compute_hourly_availability(readings: DataFrame) -> DataFrame:
    """Compute the fraction of up samples and the number of state changes per target and hour."""
    is_down = col("reading") == 0
    hourly_groups = with_previous_sample(_get_up_samples(readings)).groupBy(
        *_TARGET_KEY, period_start("scraped_at", HOUR).alias("hour_start")
    )
    return hourly_groups.agg(
        count("*").alias("samples"),
        count_if(is_down).alias("down_samples"),
        (count_if(~is_down) / count("*")).alias("availability"),
        count_if(is_down != (col("previous_reading") == 0)).alias("flips"),
    )


def find_scrape_gaps(
    readings: DataFrame, interval: timedelta = SCRAPE_INTERVAL
) -> DataFrame:
    """Find gaps between a target's consecutive samples, with the number of ``missed`` scrapes."""
    missed_scrapes = (
        floor(micros_between("previous_at", "scraped_at") / to_micros(interval) + 0.5)
        - 1
    )
    gaps = with_previous_sample(_get_up_samples(readings)).select(
        *_TARGET_KEY,
        col("previous_at").alias("gap_start"),
        col("scraped_at").alias("gap_end"),
        missed_scrapes.alias("missed"),
    )
    return gaps.filter(col("missed") >= 1)


def find_total_outages(
    readings: DataFrame, job: str = BROKER_JOB, min_duration: timedelta = MINUTE
) -> DataFrame:
    """Find periods when every broker at a site was down according to its latest sample."""
    up_samples = _get_up_samples(readings.filter(col("job") == job))
    site_stats = (
        up_samples.groupBy(*_TARGET_KEY)
        .agg(F.max("scraped_at").alias("last_at"))
        .groupBy("site")
        .agg(count("*").alias("brokers"), F.max("last_at").alias("last_at"))
    )

    # Only state changes matter: +1 when a broker goes down, -1 when it recovers.
    is_down = col("reading").eqNullSafe(0).cast("int")
    was_down = col("previous_reading").eqNullSafe(0).cast("int")
    state_changes = (
        with_previous_sample(up_samples)
        .filter(is_down != was_down)
        .groupBy("site", "scraped_at")
        .agg(F.sum(is_down - was_down).alias("change"))
    )
    state_changes = materialize(state_changes, "state-changes")

    # Once all brokers are down, the next state change must be a recovery.
    timeline = Timeline.by_time(["site"], ["scraped_at"])
    down_counts = timeline.running_sum(state_changes, brokers_down=col("change"))
    intervals = timeline.reversed().previous(down_counts, ended_at=col("scraped_at"))
    duration_micros = micros_between("scraped_at", coalesce("ended_at", "last_at"))
    return (
        LookupTable.store(site_stats, "sites")
        .join_to(intervals, ["site"])
        .filter(
            (col("brokers_down") == col("brokers"))
            & (duration_micros >= to_micros(min_duration))
        )
        .select(
            "site",
            col("scraped_at").alias("started_at"),
            "ended_at",
            (duration_micros / 1e6).alias("duration_seconds"),
            "brokers",
        )
    )
