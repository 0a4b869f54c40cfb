"""Filter rows using conditions given as Columns or Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, when

from farelens.functions.conditions import Condition, as_condition
from farelens.names import Names, as_column
from farelens.operators.columns import select_columns
from farelens.operators.missing import nan_to_null


def filter_rows(
    df: DataFrame, condition: Condition, columns: Names | None = None
) -> DataFrame:
    """Return the rows that match the condition, optionally selecting only `columns`.

    NaN is first converted to null, because Spark treats NaN as greater than any other number.
    """
    filtered_df = nan_to_null(df).where(as_condition(condition))
    return filtered_df if columns is None else select_columns(filtered_df, columns)


def label_segments(
    df: DataFrame, segments: Mapping[str, Condition], label: str = "segment"
) -> DataFrame:
    """Return one labelled copy of each row per segment it matches, in a single scan."""
    segment_labels = [
        when(as_condition(condition), name) for name, condition in segments.items()
    ]
    labelled_df = nan_to_null(df).select(
        explode(array(*segment_labels)).alias(label), "*"
    )
    return labelled_df.where(as_column(label).isNotNull())
