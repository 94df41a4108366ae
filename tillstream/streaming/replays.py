"""Deduplicate redelivered stream records so that each is counted exactly once."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from tillstream.functions.times import interval
from tillstream.sources.tables import RECORD_ID


def without_replays(records: DataFrame, horizon: timedelta | None = None) -> DataFrame:
    """Deduplicate by record ID, keeping the first delivery.

    IDs are retained in the on-disk state store indefinitely, or for ``horizon`` after arrival. Set
    ``horizon`` only if no replay can arrive later than that. Records are never dropped as late.
    """
    records = deduplicate_within_arrow_batches(records)
    if horizon is None:
        return records.dropDuplicates(list(RECORD_ID))
    return (
        records.withColumn("_arrived_at", current_timestamp())
        .withWatermark("_arrived_at", interval(horizon))
        .dropDuplicatesWithinWatermark(list(RECORD_ID))
        .drop("_arrived_at")
    )


def deduplicate_within_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` does no map-side aggregation, so a heavily duplicated record would
    skew the shuffle by sending every copy to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
