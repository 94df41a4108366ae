"""Metric sample helpers and the export of broker JMX MBean values as metrics."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_extract

from tillstream.operators.timeline import Timeline

SERIES_KEY = ("site", "job", "instance", "metric", "labels")
# The brokers' scrape job, and the metric that is 0 when a target's scrape fails.
BROKER_JOB = "kafka_brokers"
UP_METRIC = "up"


def filter_finite_readings(readings: DataFrame) -> DataFrame:
    """Drop null, NaN and infinite readings, relying on Spark ordering NaN above infinity."""
    return readings.filter(
        (col("reading") > float("-inf")) & (col("reading") < float("inf"))
    )


def samples(readings: DataFrame) -> DataFrame:
    """Return the deduplicated finite readings."""
    return filter_finite_readings(readings).distinct()


def with_previous_sample(series_samples: DataFrame) -> DataFrame:
    """Add ``previous_at`` and ``previous_reading``, with no lookback limit.

    Both are null for the first sample of a series.
    """
    return Timeline.by_time(SERIES_KEY, ["scraped_at"]).previous(
        series_samples, previous_at=col("scraped_at"), previous_reading=col("reading")
    )


@dataclass(frozen=True)
class ExportRule:
    """Maps MBeans matching ``pattern`` to metrics; ``$n`` in a template is capture group n."""

    pattern: str
    name: str
    labels: Mapping[str, str] = field(default_factory=dict)


# The export rule for the brokers' kafka.server MBeans.
BROKER_EXPORT_RULE = ExportRule(
    pattern=r"kafka.server<type=(.+), name=(.+)>(\[(.+)\])?Value",
    name="kafka_server_$1_$2",
    labels={"clientId": "$4"},
)


def export_beans(beans: DataFrame, rule: ExportRule = BROKER_EXPORT_RULE) -> DataFrame:
    """Convert matching MBean readings to metrics, with one column per label in the rule."""

    def render_template(template: str) -> Column:
        parts = re.split(r"\$(\d+)", template)
        return concat(
            *(
                regexp_extract("bean", rule.pattern, int(part)) if i % 2 else lit(part)
                for i, part in enumerate(parts)
            )
        )

    return beans.filter(col("bean").rlike(rule.pattern)).select(
        "scraped_at",
        "site",
        "instance",
        render_template(rule.name).alias("metric"),
        *(
            render_template(template).alias(label)
            for label, template in rule.labels.items()
        ),
        "reading",
    )
