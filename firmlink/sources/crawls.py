"""Crawl index parsing: the crawl IDs for a year and the archive files in each crawl."""

import gzip
import io
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, regexp_extract_all, split

from firmlink.operators.sizing import repartition_if_small
from firmlink.operators.skew import skew_join
from firmlink.sources.unpack import unpack_files

# Crawl IDs have the format <prefix><year>-<number>.
CRAWL_ID_PREFIX = "CC-MAIN-"

_BLOCK_CHARACTERS = 2**16


def extract_crawl_ids(listings: DataFrame, year: int) -> DataFrame:
    """Extract the distinct ``crawl_id`` values for ``year`` from the listings, even if not valid JSON."""
    ids = regexp_extract_all(
        "listing_text", lit(f"{CRAWL_ID_PREFIX}{year:d}-[0-9]+"), 0
    )
    return listings.select(explode(ids).alias("crawl_id")).distinct()


def read_path_lists(path_lists: DataFrame, crawls: DataFrame) -> DataFrame:
    """Decompress the path lists of ``crawls`` into ``crawl_id, is_readable, lines``.

    Each list produces one status row saying whether it is readable, i.e. a complete gzip of UTF-8
    text. A readable list also produces its text in blocks of whole lines, with a null ``is_readable``.
    """
    selected_lists = skew_join(
        repartition_if_small(path_lists.select("crawl_id", "file_bytes")),
        crawls,
        "crawl_id",
        "left_semi",
    )
    return unpack_files(
        selected_lists,
        _iter_line_blocks,
        "is_readable boolean, lines string",
        batch_rows=200,
    )


def listed_files(path_lists: DataFrame) -> DataFrame:
    """Return ``crawl_id, wat_path, times_listed`` for each distinct non-empty line of the path lists."""
    paths = path_lists.select(
        "crawl_id", explode(split("lines", r"\r?\n")).alias("wat_path")
    )
    return (
        paths.filter(col("wat_path") != "")
        .groupBy("crawl_id", "wat_path")
        .agg(count("*").alias("times_listed"))
    )


def _iter_line_blocks(content: bytes) -> Iterator[tuple[bool | None, str | None]]:
    def read_blocks() -> Iterator[str]:
        with gzip.open(
            io.BytesIO(content), "rt", encoding="utf-8", newline="\n"
        ) as stream:
            while block := stream.read(_BLOCK_CHARACTERS):
                yield block + stream.readline()

    try:
        for _ in read_blocks():
            pass
        is_readable = bool(content)
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        is_readable = False
    yield is_readable, None
    if is_readable:
        yield from ((None, block) for block in read_blocks())
