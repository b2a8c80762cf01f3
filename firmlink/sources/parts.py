"""Source file tracking, so that a job can read only the files it has not processed yet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def part_id() -> Column:
    """Return a ``part`` ID for each row's source file. The ID changes if the file is rewritten."""
    metadata_cols = (
        f"_metadata.{field}"
        for field in ("file_path", "file_size", "file_modification_time")
    )
    return xxhash64(*metadata_cols).alias("part")


def filter_by_parts(source_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Filter ``source_df`` to the given parts. Spark prunes the other files without opening them."""
    part_ids = ", ".join(
        f"{part}L" for (part,) in parts_df.select("part").distinct().collect()
    )
    return (
        source_df.withColumn("part", part_id())
        .filter(f"part IN ({part_ids or 'NULL'})")
        .select(*source_df.columns)
    )
