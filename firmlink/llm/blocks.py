"""Vectorized text processing in small Arrow blocks to keep task memory bounded.

A text that exceeds the block size gets its own block and is processed in parts. Every part has the
same row count as its block, so partial results can be summed or concatenated row by row.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2**19
BLOCK_ROWS = 512

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# A task flushes its partial counts when the buffer exceeds this many rows.
_MAX_BUFFERED_COUNTS = 1_500_000

_WHITESPACE_PATTERN = re.compile(r"[ \t-\r]")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few blocks, unless the session already configures a byte limit.

    Several copies of each batch are held in memory, mostly off-heap. At Spark's default of 64 MB,
    that costs an executor hundreds of megabytes per core.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(8 * BLOCK_BYTES))


def iter_block_ranges(sizes: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices whose ``sizes`` total at most ``limit``; oversized rows get their own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + BLOCK_ROWS)
        yield slice(start, stop)
        start = stop


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks based on the byte size of the ``text`` column."""
    for batch in batches:
        for row_slice in iter_block_ranges(pc.binary_length(batch["text"]).to_numpy()):
            yield batch[row_slice]


def iter_text_parts(
    texts: pa.Array, boundary: re.Pattern = _WHITESPACE_PATTERN
) -> Iterator[pa.Array]:
    """Split a single oversized text after ``boundary`` matches; yield any other block unchanged."""
    if len(texts) != 1 or len(get_bytes_and_offsets(texts)[0]) <= BLOCK_BYTES:
        yield texts
        return
    text, start = texts[0].as_py(), 0
    while start < len(text):
        boundary_match = boundary.search(text, start + BLOCK_BYTES)
        stop = boundary_match.end() if boundary_match else len(text)
        yield pa.array([text[start:stop]])
        start = stop


def iter_block_offsets(
    offsets: np.ndarray, element_bytes: int = 1
) -> Iterator[np.ndarray]:
    """Yield ``offsets`` clipped to each block-sized range of elements. Always yields at least once."""
    elements_per_block = max(BLOCK_BYTES // element_bytes, 1)
    for start in range(0, max(offsets[-1], 1), elements_per_block):
        yield np.clip(offsets, start, start + elements_per_block)


def map_texts(
    df: DataFrame, transform: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Replace the non-null ``text`` column with the columns in ``schema``; other columns pass through.

    ``transform`` takes a block of texts and returns an array of the same length for each new column.
    """
    limit_arrow_batches(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            passthrough = block.drop_columns("text")
            columns = [
                (
                    values
                    if isinstance(values, pa.Array)
                    else pa.array(values, field.type)
                ).cast(field.type)
                for values, field in zip(
                    transform(block["text"]), arrow_schema, strict=True
                )
            ]
            yield pa.record_batch(
                passthrough.columns + columns,
                passthrough.schema.names + arrow_schema.names,
            )

    return df.mapInArrow(
        map_partition, StructType(df.drop("text").schema.fields + added_schema.fields)
    )


def count_items(
    df: DataFrame,
    extract_items: Callable[[pa.Array], Iterable[pa.ListArray]],
    item_type: str,
) -> DataFrame:
    """Count occurrences of each ``item`` in all texts (``total``) and in flagged texts (``marked``).

    ``df`` has ``text`` and a boolean ``marked`` column. ``extract_items`` yields a block's items in any
    number of parts. Counts are pre-aggregated within each task before the shuffle.
    """

    def aggregate_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(counts).group_by("item", use_threads=False)
        sums = groups.aggregate([("total", "sum"), ("marked", "sum")])
        return sums.select(["item", "total_sum", "marked_sum"]).to_batches(2**16)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for block in iter_text_blocks(batches):
            for flag in (False, True):
                for part in extract_items(
                    block["text"].filter(pc.equal(block["marked"], flag))
                ):
                    items, counts = pc.value_counts(part.flatten()).flatten()
                    buffer.append(
                        pa.table(
                            {
                                "item": items,
                                "total": counts,
                                "marked": pc.multiply(counts, int(flag)),
                            }
                        )
                    )
                    if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                        yield from aggregate_counts(buffer)
                        buffer = []
        if buffer:
            yield from aggregate_counts(buffer)

    limit_arrow_batches(df.sparkSession)
    partial_counts = df.select("text", "marked").mapInArrow(
        count_partition, f"item {item_type}, total_sum long, marked_sum long"
    )
    return partial_counts.groupBy("item").agg(
        F.sum("total_sum").alias("total"), F.sum("marked_sum").alias("marked")
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_list_parts(parts: Sequence[pa.ListArray]) -> pa.ListArray:
    """Concatenate the lists from a block's consecutive parts into one list per row."""
    sizes = sum(part.value_lengths().to_numpy() for part in parts)
    return to_list_array(
        pa.concat_arrays([part.flatten() for part in parts]), sizes_to_offsets(sizes)
    )


def group_by_parent_index(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists. ``parent_indices`` must be sorted in ascending order."""
    return to_list_array(
        values, np.searchsorted(parent_indices, np.arange(num_lists + 1))
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into binary values at the byte ``offsets``, without copying it."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a string or binary array."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary_values = values.cast(pa.large_binary())
    _, offsets, data = binary_values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_values) + 1, binary_values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
