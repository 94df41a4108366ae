"""Typed order history, partitioned by order date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from tillstream.functions.times import from_micros, utc_date
from tillstream.orders.records import ORDER_SCHEMA, complete_orders
from tillstream.sources.storage import Location
from tillstream.sources.tables import RECORD_ID, create_empty_df

_SCHEMA = f"{ORDER_SCHEMA}, order_date date"


class OrderArchive:
    """Append-only archive; late orders go to their date partition without affecting the others."""

    def __init__(self, location: Location):
        self._location = location

    def read(self) -> DataFrame:
        spark = self._location.spark
        if self._location.exists():
            archived_orders = spark.read.schema(_SCHEMA).parquet(self._location.path)
        else:
            archived_orders = create_empty_df(spark, _SCHEMA)
        return archived_orders.select("order_date", *archived_orders.columns[:-1])

    def load(self, records: DataFrame) -> None:
        """Append complete orders not yet in the archive; overlapping or repeated loads are safe."""
        orders = complete_orders(records)
        if self._location.exists():
            orders = orders.join(
                self._logged_during(records), list(RECORD_ID), "left_anti"
            )
        dated_orders = orders.withColumn("order_date", utc_date("ordered_at"))
        # Rebalance so small date partitions get one file and large ones are split across tasks.
        writer = dated_orders.hint("rebalance", "order_date").write.partitionBy(
            "order_date"
        )
        writer.mode("append").parquet(self._location.path)

    def _logged_during(self, records: DataFrame) -> DataFrame:
        """Return archived orders in the batch's ``logged_at`` range; replays keep that timestamp."""
        logged_at_micros = unix_micros("logged_at")
        start_time, end_time = map(
            from_micros,
            records.agg(F.min(logged_at_micros), F.max(logged_at_micros)).first(),
        )
        return self.read().filter(col("logged_at").between(start_time, end_time))
