"""Helpers for comparing actual and expected job results."""

import re
from collections import Counter
from collections.abc import Iterable
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlink.schemas import SOURCE_SCHEMAS
from firmlink.sources.tables import table_path
from firmlink.statements import build_query


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that Spark has size statistics, as it does for a stored table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def get_query_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` output. Avoids capturing stdout, which is not thread-safe."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    ]


def assert_scalable(plan: str) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or unpartitioned window."""
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not re.search(
        r"windowspecdefinition\((?:[^,]* (?:ASC|DESC) NULLS|specifiedwindowframe)", plan
    )


def to_multiset(rows: Iterable[Iterable] | DataFrame | pa.Table) -> Counter:
    """Convert rows to a multiset, rounding floats to nine decimal places."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(
        tuple(f"{x + 1e-13:.9f}" if isinstance(x, float) else x for x in row)
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        not extra + missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


@cache
def stated(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL query ``name`` in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
        )
    return pa.table(connection.sql(build_query(name)))
