"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Both inputs are split into sliding windows of template tokens and joined on the window hash. During the
scan, a fixed-size Bloom filter drops almost all document windows that occur in no item. Windows that
match at the same relative offset form an alignment; a slot occupies one position regardless of its word
count. An alignment counts only if its substitutions are consistent: each item value always maps to the
same replacement, and no two names map to the same name. Windows copied verbatim always count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from firmlink.llm.blocks import (
    to_list_array,
    to_struct_array,
    group_by_parent_index,
    map_texts,
    ranges,
)
from firmlink.llm.documents import document_key, sanitized_text, exclude_documents
from firmlink.llm.templates import (
    CASELESS,
    NAME,
    TYPED,
    VERBATIM,
    WORD,
    Template,
    Tokens,
    Windows,
)
from firmlink.operators.skew import skew_join
from firmlink.sinks.scratch import materialize

# 8 MiB. The false positive rate is only 8% even with ten million benchmark windows.
_BLOOM_FILTER_WORDS = 2**20

# A window of placeholders with fewer literal words than this would match every table of numbers.
_MIN_WINDOW_WORDS = 2

# ``position`` is an offset into the template; ``firsts`` and ``sizes`` give each position's token span.
_WINDOW_FIELDS = "hash: long, position: int, kinds: array<byte>, values: array<long>"
_DOCUMENT_WINDOWS_SCHEMA = f"windows array<struct<{_WINDOW_FIELDS}>>"
_ITEM_WINDOWS_SCHEMA = f"item_tokens int, windows array<struct<{_WINDOW_FIELDS}, firsts: array<int>, sizes: array<byte>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_overlap: int = 13,
    min_share: float = 0.8,
    min_literals: int = 5,
    min_consistency: float = 0.9,
) -> DataFrame:
    """Check every document against every benchmark item, given as ``item_id`` and ``text``.

    A document matches an item if windows of ``window`` tokens cover at least ``min_overlap`` of the
    item's tokens or a ``min_share`` fraction of them, with at least ``min_literals`` unchanged. A shorter
    item is a single window. At least ``min_consistency`` of an alignment's slots must be consistent.

    Returns, per input row, ``doc_id``, ``contaminated``, the matched ``item_ids`` and their
    ``matches``: the number of tokens covered, the fraction of the item covered and the number replaced.

    Null or empty texts never match, and items with fewer than ``min_literals`` tokens are skipped as
    too generic. Texts may have any length. Duplicate rows get the same result, duplicate items count
    once, and either may have a null id. An empty benchmark flags no documents.
    """
    items = benchmark.select(col("item_id").alias("doc_id"), "text").select(
        document_key().alias("item"), sanitized_text()
    )
    items = map_texts(
        items.distinct(),
        lambda texts: _extract_item_windows(texts, window),
        _ITEM_WINDOWS_SCHEMA,
    )
    items = items.filter(col("item_tokens") >= min_literals).select(
        "item", "item_tokens", inline("windows")
    )
    items = materialize(items.distinct())
    widths = [
        width for (width,) in items.select(size("values")).distinct().collect()
    ] or [window]
    bloom_filter = _build_bloom_filter(items)

    texts = docs.select(document_key(), sanitized_text())
    doc_windows = materialize(
        map_texts(
            texts,
            lambda block: [_extract_candidate_windows(block, widths, bloom_filter)],
            _DOCUMENT_WINDOWS_SCHEMA,
        )
    )
    candidates = doc_windows.select("document", inline("windows"))
    candidates = candidates.selectExpr(
        "document",
        "hash",
        "position AS found_at",
        "kinds AS found_kinds",
        "values AS found",
    )

    overlaps = _count_overlapping_tokens(
        skew_join(candidates, items, "hash"), min_consistency
    )
    meets_threshold = (col("tokens") >= min_overlap) | (col("share") >= min_share)
    matched_pairs = overlaps.filter(
        meets_threshold & (col("tokens") - col("changed_tokens") >= min_literals)
    )
    match = struct(
        col("item.doc_id").alias("item_id"), "tokens", "share", "changed_tokens"
    )
    matches_by_doc = matched_pairs.groupBy("document").agg(
        sort_array(collect_list(match)).alias("matches")
    )

    matches = coalesce("matches", array())
    return skew_join(
        doc_windows.select("document"), matches_by_doc, "document", "left"
    ).select(
        "document.doc_id",
        col("matches").isNotNull().alias("contaminated"),
        matches["item_id"].alias("item_ids"),
        matches.alias("matches"),
        "document",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`, leaving the rest unchanged."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, **thresholds).filter("contaminated")
    )


def _count_overlapping_tokens(
    candidate_pairs: DataFrame, min_consistency: float
) -> DataFrame:
    """Count the item ``tokens`` covered by consistent alignments for each document-item pair."""
    bindings_sql = """transform(values, (value, at) -> named_struct('at', firsts[at], 'size', sizes[at],
        'kind', kinds[at], 'value', value, 'found', get(found, at), 'found_kind', get(found_kinds, at)))"""
    is_same_template = f"forall(bindings, b -> b.value = b.found OR b.kind <> {WORD} AND b.kind = b.found_kind)"
    verified_pairs = candidate_pairs.withColumn("bindings", expr(bindings_sql)).filter(
        is_same_template
    )

    pair_keys = ["document", "item", "item_tokens"]
    bindings = verified_pairs.selectExpr(
        *pair_keys,
        "found_at - position AS shift",
        "values = found AS copied",
        "inline(bindings)",
    )
    bindings = bindings.groupBy(
        *pair_keys, "shift", "at", "size", "kind", "value", "found"
    ).agg(F.max("copied").alias("copied"))

    def count_distinct_if(condition: Column, *columns: str) -> Column:
        return size(collect_set(when(condition, xxhash64(*columns))))

    # Count a conflict for each extra replacement of a value and each extra name mapped to the same name.
    is_slot = col("kind") != WORD
    is_name = col("kind") == NAME
    conflicts = count_distinct_if(is_slot, "value", "found") - count_distinct_if(
        is_slot, "value"
    )
    conflicts += count_distinct_if(is_name, "value", "found") - count_distinct_if(
        is_name, "found"
    )
    alignments = bindings.groupBy(*pair_keys, "shift").agg(
        (count_if(is_slot) - conflicts >= count_if(is_slot) * min_consistency).alias(
            "is_consistent"
        ),
        collect_list(expr("struct(at, size, copied, value = found AS is_same)")).alias(
            "members"
        ),
    )

    covered_tokens = alignments.select(
        *pair_keys, "is_consistent", inline("members")
    ).filter("is_consistent OR copied")
    covered_tokens = covered_tokens.withColumn(
        "at", expr("explode(sequence(at, at + size - 1))")
    )
    overlaps = covered_tokens.groupBy(*pair_keys).agg(
        count_distinct_if(lit(True), "at").alias("tokens"),
        count_distinct_if(col("is_same"), "at").alias("unchanged"),
    )
    return overlaps.selectExpr(
        "*", "tokens / item_tokens AS share", "tokens - unchanged AS changed_tokens"
    )


def _extract_item_windows(texts: pa.Array, window: int) -> tuple:
    tokens, windows_per_mode = Tokens(texts), []
    for mode in (VERBATIM, CASELESS, TYPED):
        template = Template(tokens, mode)
        windows = _select_informative_windows(template, window)
        text_indices, fields = _build_window_fields(template, windows)
        template_indices, offsets = windows.places()
        token_starts = template.first_tokens(template_indices)
        fields["firsts"] = to_list_array(
            token_starts - np.repeat(tokens.offsets[text_indices], np.diff(offsets)),
            offsets,
        )
        fields["sizes"] = to_list_array(
            template.first_tokens(template_indices + 1) - token_starts, offsets
        )
        windows_per_mode.append((text_indices, fields))
    return np.diff(tokens.offsets), _build_window_lists(windows_per_mode, len(texts))


def _select_informative_windows(template: Template, window: int) -> Windows:
    """Select item windows with enough literal words, skipping those identical in another template mode."""
    lengths = np.diff(template.offsets)
    widths = np.clip(lengths, 1, window)
    starts = ranges(template.offsets[:-1], lengths - widths + 1)
    ends = starts + np.repeat(widths, lengths - widths + 1)
    windows = Windows(template.hashes().of(starts, ends), starts, ends)
    slot_counts = template.count(windows)
    is_informative = ends - starts - slot_counts >= _MIN_WINDOW_WORDS
    if template.reading != VERBATIM:
        is_informative &= slot_counts > 0
    if template.reading == CASELESS:
        is_informative &= template.count(windows, [NAME]) > 0
    return windows.take(is_informative)


def _extract_candidate_windows(
    texts: pa.Array, widths: list[int], bloom_filter: np.ndarray
) -> pa.ListArray:
    tokens = Tokens(texts)

    def find_candidates(mode: int) -> tuple[np.ndarray, dict]:
        template = Template(tokens, mode)
        filtered = (
            windows.take(_probe_bloom_filter(windows.hashes, bloom_filter))
            for windows in template.windows(widths)
        )
        candidates = Windows(*map(np.concatenate, zip(*filtered)))
        return _build_window_fields(
            template,
            (
                candidates
                if mode == VERBATIM
                else candidates.take(template.count(candidates) > 0)
            ),
        )

    return _build_window_lists(
        [find_candidates(VERBATIM), find_candidates(TYPED)], len(texts)
    )


def _build_window_fields(
    template: Template, windows: Windows
) -> tuple[np.ndarray, dict]:
    """Return each window's text index and fields. Verbatim windows match anywhere, so their position is null."""
    text_indices = np.searchsorted(template.offsets, windows.starts, "right") - 1
    template_indices, offsets = windows.places()
    positions = windows.starts - template.offsets[text_indices]
    return text_indices, {
        "hash": windows.hashes.view(np.int64),
        "position": (
            pa.nulls(len(text_indices), pa.int64())
            if template.reading == VERBATIM
            else positions
        ),
        "kinds": to_list_array(template.kinds[template_indices], offsets),
        "values": to_list_array(
            template.values[template_indices].view(np.int64), offsets
        ),
    }


def _build_window_lists(
    windows_per_mode: list[tuple[np.ndarray, dict]], num_texts: int
) -> pa.ListArray:
    """Group the windows from all template modes into one list per text."""
    text_indices = np.concatenate([indices for indices, _ in windows_per_mode])
    windows = pa.concat_arrays(
        [to_struct_array(**fields) for _, fields in windows_per_mode]
    )
    order = np.argsort(text_indices, kind="stable")
    return group_by_parent_index(windows.take(order), text_indices[order], num_texts)


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the Bloom filter might contain."""
    words = bloom_filter.take((hashes >> 12).view(np.int64) & (_BLOOM_FILTER_WORDS - 1))
    return np.flatnonzero((words >> (hashes & 63)) & (words >> (hashes >> 6 & 63)) & 1)


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each window hash sets two bits of one 64-bit word."""
    words = windows.groupBy(
        expr(f"(hash >>> 12) & {_BLOOM_FILTER_WORDS - 1}").alias("word")
    )
    words = words.agg(
        expr("bit_or((1L << int(hash & 63)) | (1L << int((hash >>> 6) & 63)))").alias(
            "bits"
        )
    ).toArrow()
    bloom_filter = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)
