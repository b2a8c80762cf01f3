"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Two fingerprints
within Hamming distance r agree on at least one of any r + 1 disjoint sets of bits. This allows
bucketing without missing a pair, and splitting oversized buckets on their remaining bits. Buckets
are packed into shards of bounded size, and executors build each shard's trees. Probe blocks are then
joined to their shard's trees, by broadcast if the trees fit Spark's threshold and by shuffle otherwise.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from firmlink.llm.bk_trees import Forest, reduce_to_star_edges
from firmlink.llm.blocks import (
    get_bytes_and_offsets,
    map_texts,
    sizes_to_offsets,
    offsets_to_parent_indices,
    iter_block_offsets,
)
from firmlink.llm.characters import split_lowercase_words
from firmlink.llm.documents import document_key, deduplicate_documents, sanitized_text
from firmlink.operators.components import connected_components
from firmlink.operators.sizing import broadcast_if_small
from firmlink.operators.skew import skew_join
from firmlink.session import TuningSetting
from firmlink.sinks.scratch import materialize

# Maximum number of fingerprints per tree, and the average number per shard.
MAX_TREE_SIZE = TuningSetting("spark.firmlink.treeSize", 4_096)

_SEED = 42
_PROBE_BLOCKS = 2


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance ``radius``.

    Returns one row per document with ``doc_id``, ``fingerprint``, ``component_id`` (the cluster's
    smallest id), ``kept``, the ``document`` key and ``row_count``.

    Null texts and texts without words get fingerprint 0 and are matched normally. Texts may have
    any length. Duplicate rows count as one document and produce one row. A row with a null id is
    kept only if all ids in its cluster are null. Empty input produces empty output.
    """
    fingerprinted = fingerprint_documents(docs, shingle_words).groupBy(
        "document", "fingerprint"
    )
    fingerprinted = materialize(fingerprinted.agg(count("*").alias("row_count")))
    aggregates = F.min("document").alias("first"), count("*").alias("size")
    groups = materialize(fingerprinted.groupBy("fingerprint").agg(*aggregates))

    components = connected_components(
        find_near_duplicate_edges(groups.select("fingerprint"), radius)
    )
    groups = groups.join(
        components.selectExpr("node AS fingerprint", "component"), "fingerprint", "left"
    )
    duplicates = groups.filter("size > 1 OR component IS NOT NULL")
    duplicates = materialize(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_docs = skew_join(
        duplicates,
        duplicates.groupBy("component").agg(F.min("first").alias("keeper")),
        "component",
    )

    canonical_key = coalesce("keeper", "document")
    return skew_join(
        fingerprinted,
        canonical_docs.select("fingerprint", "keeper"),
        "fingerprint",
        "left",
    ).select(
        "document.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("document")).alias("kept"),
        "document",
        "row_count",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return one unchanged row of ``docs`` for each cluster from :func:`find_near_duplicates`."""
    return deduplicate_documents(
        docs, find_near_duplicates(docs, shingle_words, radius)
    )


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``document`` key and SimHash ``fingerprint`` of each row.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles
    are space-joined words, including duplicates. A text shorter than ``shingle_words`` is one shingle.
    """
    texts = docs.select(document_key(), sanitized_text())
    return map_texts(
        texts,
        lambda block: [_compute_fingerprints(block, shingle_words)],
        "fingerprint long",
    )


def find_near_duplicate_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges between distinct fingerprints that form the same components as all pairs within ``radius``."""
    spark = fingerprints.sparkSession
    max_tree_size = MAX_TREE_SIZE.of(spark)
    entries = _assign_buckets(fingerprints, radius, max_tree_size)
    num_shards = max(ceil(entries.count() / max_tree_size), 1)
    entries = entries.withColumn("shard", pmod("bucket", lit(num_shards)))

    def build_forest(shard: pa.Table) -> pa.Table:
        forest = Forest.build(
            shard["bucket"].to_numpy(), shard["fingerprint"].to_numpy()
        )
        return pa.table(
            {
                "shard": shard["shard"][:1],
                **{name: [values] for name, values in forest._asdict().items()},
            }
        )

    def search_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                buckets, probes, *forest = (cell.values.to_numpy() for cell in row)
                edges = np.concatenate(
                    list(Forest(*forest).search(buckets, probes, radius)), axis=1
                )
                yield pa.record_batch(
                    [pa.array(endpoints) for endpoints in reduce_to_star_edges(edges)],
                    ["a", "b"],
                )

    schema = ", ".join(
        ["shard long", *(f"{name} array<long>" for name in Forest._fields)]
    )
    forests = materialize(entries.groupBy("shard").applyInArrow(build_forest, schema))
    probe_blocks = entries.groupBy(
        "shard", pmod(xxhash64("fingerprint"), lit(_PROBE_BLOCKS))
    )
    probe_blocks = probe_blocks.agg(
        collect_list(struct("bucket", "fingerprint")).alias("probes")
    )
    joined = probe_blocks.join(broadcast_if_small(forests), "shard")
    return joined.select(
        "probes.bucket", "probes.fingerprint", *Forest._fields
    ).mapInArrow(search_forests, "a long, b long")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_lowercase_words(texts)
    word_offsets = words.offsets.to_numpy()
    widths = np.minimum(np.diff(word_offsets), shingle_words)
    shingle_counts = np.where(widths > 0, np.diff(word_offsets) - widths + 1, 0)
    shingle_offsets = sizes_to_offsets(shingle_counts)

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for block_offsets in iter_block_offsets(shingle_offsets, element_bytes=4):
        if len(text_indices := offsets_to_parent_indices(block_offsets)):
            starts = (
                np.arange(block_offsets[0], block_offsets[-1])
                + (word_offsets - shingle_offsets)[text_indices]
            )
            bit_counts += _count_set_bits(
                _hash_shingles(words.values, starts, starts + widths[text_indices]),
                text_indices,
                len(texts),
            )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _hash_shingles(words: pa.Array, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each range of ``words``, joined by spaces. The ranges must be in ascending order."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(words[starts[0] : ends[-1]], "", " ")
    )
    joined = data.tobytes()
    spans = zip(
        offsets[starts - starts[0]].tolist(), (offsets[ends - starts[0]] - 1).tolist()
    )
    return np.array(
        [xxh64_intdigest(joined[start:end], _SEED) for start, end in spans], "<u8"
    )


def _count_set_bits(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """For each text and bit position, count the hashes that have that bit set."""
    # Counting byte values and then expanding them to bits takes 8 passes instead of 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=num_texts * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.hstack(bit_counts)


def _assign_buckets(
    fingerprints: DataFrame, radius: int, max_tree_size: int
) -> DataFrame:
    """Return ``bucket`` and ``fingerprint`` rows so that every pair within ``radius`` shares a small bucket.

    A bucket is identified by a bit mask and the masked value. Splitting a bucket distributes its
    free bits round-robin over ``radius + 1`` extended masks. Singleton buckets are dropped.
    """
    spark = fingerprints.sparkSession
    # A bucket above this size has more than ``radius`` free bits, so every extended mask gains a bit.
    max_tree_size = max(max_tree_size, 2**radius)
    pending = fingerprints.withColumn(
        "wider", lit(_extend_mask(0, radius + 1)).cast("array<long>")
    )
    assigned = []
    while True:
        entries = pending.select("fingerprint", explode("wider").alias("mask"))
        entries = entries.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        bucket_sizes = entries.groupBy("mask", "bits").count().filter("count > 1")
        entries = materialize(skew_join(entries, bucket_sizes, ["mask", "bits"]))
        assigned.append(entries.filter(col("count") <= max_tree_size))
        oversized = entries.filter(col("count") > max_tree_size).select(
            "fingerprint", "mask"
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.union, assigned).select(
                xxhash64("mask", "bits").alias("bucket"), "fingerprint"
            )
        extended_masks = pa.table(
            {"mask": masks, "wider": [_extend_mask(mask, radius + 1) for mask in masks]}
        )
        pending = oversized.join(
            broadcast_if_small(spark.createDataFrame(extended_masks), 2**24), "mask"
        )


def _extend_mask(mask: int, num_parts: int) -> list[int]:
    free_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not mask & bit
    ]
    return [mask | sum(free_bits[part::num_parts]) for part in range(num_parts)]
