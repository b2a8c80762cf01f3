"""Unpack a binary column of file contents into rows, for container formats Spark cannot read natively."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Unpacker = Callable[[bytes], Iterable[tuple]]


def unpack_files(
    files_df: DataFrame, unpacker: Unpacker, schema: str, batch_rows: int = 2_000
) -> DataFrame:
    """Replace ``file_bytes`` with the rows that ``unpacker`` extracts from it, typed by ``schema``.

    A file's other columns are repeated on each output row. Rows are emitted in batches as the file
    is read, so a task never holds a whole unpacked file in memory. Null is treated as an empty file.
    """
    # Pickle by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[unpacker.__module__])
    unpacked_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(unpacked_schema)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("file_bytes")
            rows = (
                (file_index, *row)
                for file_index, content in enumerate(batch["file_bytes"])
                for row in unpacker(content.as_py() or b"")
            )
            while chunk := list(islice(rows, batch_rows)):
                file_indices, *columns = zip(*chunk)
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(columns, arrow_schema)
                ]
                yield pa.record_batch(
                    passthrough.take(list(file_indices)).columns + arrays,
                    passthrough.schema.names + arrow_schema.names,
                )

    return files_df.mapInArrow(
        unpack_batches,
        StructType(files_df.drop("file_bytes").schema.fields + unpacked_schema.fields),
    )
