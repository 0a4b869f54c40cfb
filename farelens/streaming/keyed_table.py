"""A Parquet table that supports idempotent, crash-safe streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by

from farelens.filesystem import exists, hadoop_path, join_path, list_names
from farelens.names import quote, quote_all
from farelens.operators.keys import join_on_keys
from farelens.sources.results import create_dataframe_from_dicts, write_table
from farelens.workspace import measure, transient

_FULL, _CHANGES = "full", "changes"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as one folder per micro-batch.

    Each batch writes a delta of changed rows or, periodically, a full snapshot. The current table
    is the latest snapshot with later deltas applied. A batch only writes its own folder and only
    depends on earlier ones, so replays are idempotent. Partially written folders are ignored.

    Folders older than the latest snapshot are obsolete. Those created by this instance are deleted
    `compact_every` batches later, which gives active readers time to finish. Pre-existing folders
    are never deleted.
    """

    def __init__(
        self,
        folder: str,
        schema: str,
        keys: Sequence[str] = (),
        compact_every: int = 16,
    ) -> None:
        self._folder = folder
        self._schema = schema
        self._keys = list(keys)
        self._compact_every = compact_every
        self._created: list[int] = []

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        batch_names = [
            name
            for name in list_names(spark, self._folder)
            if name.startswith("batch-")
        ]
        last_batch_id = max(
            (int(name.removeprefix("batch-")) for name in batch_names), default=-1
        )
        return self._read(spark, self._live_folders(spark, last_batch_id))

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with a full snapshot of `rows`."""
        self._write(rows, batch_id, _FULL)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Update or insert `rows`, which must have unique keys."""
        spark = rows.sparkSession
        self._write(rows, batch_id, _CHANGES)
        live_folders = [
            self._path(batch_id, _CHANGES),
            *self._live_folders(spark, batch_id - 1),
        ]
        if len(live_folders) > self._compact_every:
            self._write(self._read(spark, live_folders), batch_id, _FULL)

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Increment the stored values for each key by the values in `increments_df`.

        Stored rows are filtered to the batch's keys with a semi join before aggregation.
        """
        spark = increments_df.sparkSession
        versions_df = self._versions(spark, self._live_folders(spark, batch_id - 1))
        sum_exprs = [
            expr(
                f"coalesce(max_by({name}, _batch), 0) + sum({name}) FILTER (WHERE _batch IS NULL)"
                f" AS {name}"
            )
            for name in quote_all(increments_df.drop(*self._keys).columns)
        ]
        with transient(spark):
            checkpointed = measure(increments_df)
            matched_df = join_on_keys(
                versions_df, checkpointed.for_join(), self._keys, "left_semi"
            )
            combined_df = matched_df.unionByName(
                checkpointed.table, allowMissingColumns=True
            )
            self.upsert(
                combined_df.groupBy(quote_all(self._keys)).agg(*sum_exprs), batch_id
            )

    def _path(self, batch_id: int, *parts: str) -> str:
        return join_path(self._folder, f"batch-{batch_id:08d}", *parts)

    def _write(self, rows: DataFrame, batch_id: int, write_type: str) -> None:
        spark = rows.sparkSession
        if not exists(spark, self._path(batch_id)):
            self._expire(spark, as_of=batch_id - 1 - self._compact_every)
            self._created.append(batch_id)
        versioned_df = rows.withColumn("_batch", lit(batch_id).cast("bigint"))
        write_table(versioned_df, self._path(batch_id, write_type))

    def _expire(self, spark: SparkSession, as_of: int) -> None:
        """Delete folders created by this instance that a snapshot at batch `as_of` supersedes."""
        if exists(spark, join_path(self._path(as_of, _FULL), "_SUCCESS")):
            while self._created and self._created[0] < as_of:
                filesystem, path = hadoop_path(spark, self._path(self._created.pop(0)))
                filesystem.delete(path, True)

    def _live_folders(self, spark: SparkSession, last_batch_id: int) -> list[str]:
        """Return the committed folders from `last_batch_id` back to the latest snapshot."""
        delta_folders = []
        for batch_id in range(last_batch_id, -1, -1):
            if exists(spark, join_path(self._path(batch_id, _FULL), "_SUCCESS")):
                return [*delta_folders, self._path(batch_id, _FULL)]
            if exists(spark, join_path(self._path(batch_id, _CHANGES), "_SUCCESS")):
                delta_folders.append(self._path(batch_id, _CHANGES))
        return delta_folders

    def _versions(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        """Read all row versions in `folders`, each with the `_batch` ID that wrote it."""
        schema = f"{self._schema}, _batch BIGINT"
        if not folders:
            return create_dataframe_from_dicts(spark, [], schema)
        return spark.read.schema(schema).parquet(*folders)

    def _read(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        versions_df = self._versions(spark, folders)
        columns = versions_df.columns[:-1]
        if len(folders) > 1:
            latest_exprs = [
                max_by(quote(c), "_batch").alias(c)
                for c in columns
                if c not in self._keys
            ]
            versions_df = versions_df.groupBy(quote_all(self._keys)).agg(*latest_exprs)
        return versions_df.select(quote_all(columns))
