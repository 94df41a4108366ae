"""Offset audits and throughput metrics computed from topic records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    shiftright,
    struct,
)

from tillstream.functions.times import HOUR, period_start
from tillstream.operators.timeline import Timeline

PARTITION_KEY = ("topic", "partition_no")
_OFFSET_SLICE_BITS = 14


def offset_slice() -> Column:
    """Return the slice expression for a ``Timeline`` that orders a partition by offset."""
    return shiftright("offset_no", _OFFSET_SLICE_BITS)


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report record counts, replays, offset gaps and out-of-order timestamps per partition."""
    delivery_counts = records.groupBy(*PARTITION_KEY, "offset_no", "logged_at").count()
    offset_timeline = Timeline(PARTITION_KEY, ["offset_no"], offset_slice())
    with_previous = offset_timeline.max_before(
        delivery_counts, offset_before=col("offset_no"), latest_before=col("logged_at")
    )
    gap_size = coalesce(col("offset_no") - col("offset_before") - 1, lit(0))
    return with_previous.groupBy(*PARTITION_KEY).agg(
        count("*").alias("records"),
        F.sum(col("count") - 1).alias("replays"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        count_if(gap_size > 0).alias("gaps"),
        F.max(gap_size).alias("longest_gap"),
        count_if(col("logged_at") < col("latest_before")).alias("out_of_order"),
    )


def compute_hourly_throughput(records: DataFrame) -> DataFrame:
    """Compute record counts, payload sizes and the busiest partition per topic and hour."""
    hour = period_start("logged_at", HOUR).alias("hour_start")
    sizes = records.select(
        *PARTITION_KEY, "offset_no", hour, octet_length("payload").alias("bytes")
    )
    payload_size = coalesce("bytes", lit(0)).cast("bigint")
    deduplicated = sizes.distinct()
    partition_stats = deduplicated.groupBy(*PARTITION_KEY, "hour_start").agg(
        count("*").alias("records"),
        count_if(col("bytes").isNull()).alias("null_payloads"),
        F.sum(payload_size).alias("payload_bytes"),
        F.max(payload_size).alias("largest_payload"),
    )
    busiest = F.min(struct(-col("records"), "partition_no"))
    return partition_stats.groupBy("topic", "hour_start").agg(
        *(
            F.sum(name).alias(name)
            for name in ("records", "null_payloads", "payload_bytes")
        ),
        F.max("largest_payload").alias("largest_payload"),
        busiest["partition_no"].alias("busiest_partition"),
        (F.max("records") / F.sum("records")).alias("busiest_share"),
    )
