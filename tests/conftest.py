from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelens.session import build_session, session_settings
from tests.support.awkward import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "2g",
        "spark.default.parallelism": "8",
        "spark.sql.shuffle.partitions": "8",
        # A time zone with daylight saving exposes unintended conversions of wall-clock times.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("farelens-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return dataset folders by name: two sizes of sample data, edge cases and empty tables."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(sample_dir / "sf0.001"),
        "medium": str(sample_dir / "sf0.01"),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[Iterable[tuple], str], DataFrame]:
    """Return a factory for DataFrames from tuples and a DDL schema. NaN stays distinct from null."""

    def create_df(rows: Iterable[tuple], schema: str) -> DataFrame:
        struct = StructType.fromDDL(schema)
        records = [dict(zip(struct.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )

    return create_df


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and broadcast joins so small inputs execute like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr("farelens.workspace.BROADCAST_BYTES", -1)
        yield
