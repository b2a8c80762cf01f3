"""Export raw tables to a relational database and read them back as model sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmlink.schemas import SOURCE_SCHEMAS
from firmlink.sinks.database import Database
from firmlink.sinks.ledgers import iter_pending_loads
from firmlink.sinks.scratch import materialize
from firmlink.sinks.tables import Warehouse
from firmlink.sources.parts import filter_by_parts, part_id
from firmlink.sources.tables import read_table


def export_new_rows(warehouse: Warehouse, table_name: str, database: Database) -> None:
    """Append a raw table's unexported rows to the database table of the same name.

    Delivery is at-least-once: an interrupted load is exported again, and staging removes the duplicates.
    """
    raw_df = read_table(warehouse.spark, warehouse.root, table_name)
    receipts = warehouse[f"{table_name}_receipts"]
    for label, pending_parts in iter_pending_loads(
        raw_df.select(part_id()).distinct(),
        warehouse[f"{table_name}_sent_parts"],
        receipts,
    ):
        database.write(filter_by_parts(raw_df, pending_parts), table_name)
        receipts.replace(pending_parts, label)


def fetch_source(
    spark: SparkSession, database: Database, table_name: str, bounds: Sequence[str] = ()
) -> DataFrame:
    """Materialize a source table for ``build_models``, partitioning the read by ``bounds`` on its first column."""
    schema = StructType.fromDDL(SOURCE_SCHEMAS[table_name])
    return materialize(
        database.read(spark, table_name, database.ranges(schema.names[0], bounds)).to(
            schema
        )
    )
