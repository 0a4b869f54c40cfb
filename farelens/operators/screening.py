"""Row-level validation that classifies every input row as valid, rejected or duplicate."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    when,
)

from farelens.functions.numeric import finite
from farelens.names import Names, as_column, as_list, quote, quote_all, require_columns
from farelens.operators.keys import get_shuffle_partitions
from farelens.operators.missing import float_columns, nan_to_null
from farelens.workspace import measure, run_concurrently, stage

KEPT, REJECTED, COPY = "kept", "rejected", "copy"

# A row's duplicates are re-expanded in batches of this size to spread the work across tasks.
_DUPLICATES_PER_BATCH = 10_000


@dataclass(frozen=True)
class ValidationResult:
    """Staged `distinct` rows with their failed columns (`faults`) and duplicate count (`_copies`)."""

    distinct: DataFrame
    checked: list[str]

    def kept(self) -> DataFrame:
        """Return the deduplicated valid rows with only the original columns."""
        return self.distinct.where("size(faults) = 0").drop("faults", "_copies")

    def quarantine(self) -> DataFrame:
        """Return invalid and duplicate rows with their `status` (rejected or copy) and `faults`."""
        rejected = self.distinct.where("size(faults) > 0").withColumn(
            "status", lit(REJECTED)
        )
        batch_starts_sql = (
            f"explode(sequence(1L, _copies, {_DUPLICATES_PER_BATCH}L)) AS _start"
        )
        batches = self.distinct.where("_copies > 0").selectExpr("*", batch_starts_sql)
        batches = batches.repartition(
            get_shuffle_partitions(batches), *quote_all(batches.columns)
        )
        explode_sql = f"explode(sequence(_start, least(_start + {_DUPLICATES_PER_BATCH - 1}, _copies)))"
        duplicates = batches.selectExpr("*", f"{explode_sql} AS _copy").withColumn(
            "status", lit(COPY)
        )
        columns = [*quote_all(self.kept().columns), "status", "faults"]
        return rejected.select(columns).union(duplicates.select(columns))

    def status_counts(self) -> DataFrame:
        """Return `n_rows` for each of the three `status` values, summing to the input row count."""
        counts = {
            KEPT: expr("count_if(size(faults) = 0)"),
            REJECTED: expr("count_if(size(faults) > 0)"),
            COPY: expr("coalesce(sum(_copies), 0L)"),
        }
        return self._tally(counts, "status", "n_rows")

    def fault_counts(self) -> DataFrame:
        """Return the failure count (`n_rejected`) per validated `column`, excluding duplicates."""
        counts = {
            name: count_if(array_contains("faults", name)) for name in self.checked
        }
        return self._tally(counts, "column", "n_rejected")

    def _tally(
        self, counts: Mapping, label_column: str, count_column: str
    ) -> DataFrame:
        labels = array(*map(lit, counts)).cast("ARRAY<STRING>")
        values = array(*counts.values()).cast("ARRAY<BIGINT>")
        totals = self.distinct.agg(arrays_zip(labels, values).alias("entries"))
        return totals.select(inline("entries")).toDF(label_column, count_column)


def validate_rows(
    df: DataFrame,
    required: Names = (),
    references: Mapping[str, DataFrame] | None = None,
) -> ValidationResult:
    """Validate and deduplicate all rows in a single scan.

    Rows are duplicates if they match on every column, treating NaN as null. `faults` lists a row's
    failed columns in code point order. Duplicates are combined map-side before any shuffle, so
    heavily duplicated rows do not cause skew.

    Args:
        required: Columns that must not be null, NaN or infinite.
        references: Referential integrity checks, mapping a column to the lookup table whose column
            of the same name must contain its value. Nulls fail the check, and duplicate lookup
            values do not multiply rows.
    """
    required, references = as_list(required), dict(references or {})
    require_columns(df, [*required, *references])
    if conflicts := {"status", "faults"} & {name.lower() for name in df.columns}:
        raise ValueError(
            f"rename the column {conflicts.pop()}, which screening adds itself"
        )

    floats = float_columns(df, required)
    failures = {
        name: (finite if name in floats else as_column)(name).isNull()
        for name in required
    }
    duplicate_count = (count("*") - 1).alias("_copies")
    rows = nan_to_null(df).groupBy(quote_all(df.columns)).agg(duplicate_count)
    lookups = {
        name: table.select(quote(name)).distinct() for name, table in references.items()
    }
    measured = run_concurrently(
        df.sparkSession, {n: partial(measure, lookups[n]) for n in lookups}
    )
    for index, (name, lookup) in enumerate(measured.items()):
        alias = f"_listed{index}"
        rows = rows.join(
            lookup.for_join().toDF(alias), as_column(name) == col(alias), "left"
        )
        failures[name] = failures.get(name, lit(False)) | isnull(alias)

    checked = sorted(failures)
    failed_names = array(*(when(failures[name], name) for name in checked)).cast(
        "ARRAY<STRING>"
    )
    faults = array_compact(failed_names).alias("faults")
    return ValidationResult(
        stage(rows.select(*quote_all(df.columns), faults, "_copies")), checked
    )
