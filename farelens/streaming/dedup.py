"""Deduplicate redelivered records in a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from farelens.names import quote_all


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row in the first micro-batch it appears in. Requires update output mode.

    Duplicates can arrive arbitrarily late, so state is never evicted. `dropDuplicates` would
    shuffle all copies of a row to one task. An aggregation combines them map-side instead, so a
    heavily redelivered record does not cause skew. The batch timestamp is stable on replay.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped.groupBy(quote_all(stream.columns))
        .agg(is_new)
        .where("_is_new")
        .drop("_is_new")
    )
