"""Scores texts with a byte-level context-tree model and a word-level unigram baseline.

Both models are built from counts over all training text and stored as DataFrames, so they scale
with the corpus. Each score is a sum of table lookups. A bounded number of the most frequent entries
is sent to every task; the rest are looked up with a join, which therefore has no hot keys. Long
words are keyed by their hash to bound entry size, even for text without whitespace.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from firmlink.llm.blocks import (
    to_list_array,
    count_items,
    concat_list_parts,
    group_by_parent_index,
    map_texts,
    iter_block_offsets,
)
from firmlink.llm.characters import as_lines, split_lowercase_words
from firmlink.llm.context_tree import iter_byte_ngrams, compute_ngram_probabilities
from firmlink.llm.documents import sanitized_text
from firmlink.session import TuningSetting
from firmlink.sinks.scratch import materialize

# Maximum number of entries each task holds in memory, applied separately to words and byte n-grams.
MAX_FREQUENT_ITEMS = TuningSetting("spark.firmlink.frequentItems", 500_000)

# Longer words are keyed by a 128-bit hex digest, prefixed with a space so it cannot match a real word.
_MAX_WORD_BYTES = 33


def score_texts(docs: DataFrame, is_training: Column, depth: int = 4) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    Each text is tokenized into words with A-Z lowercased, followed by an end-of-sequence (EOS)
    token. Returns one row per input row with ``doc_id``, ``is_training`` and:

    - ``n_tokens``: the number of tokens, including EOS;
    - ``n_known``: the number of those tokens seen in training;
    - ``train_tokens``: the total number of training tokens;
    - ``base_score``: the log10 probability under a unigram model with add-one smoothing;
    - ``score``: the log10 probability of the space-joined, newline-terminated words under
      context-tree weighting with ``depth`` bytes of context;
    - ``bits_per_byte``: the code length per byte corresponding to ``score``.

    Null or empty text consists of EOS only, and text length is unlimited. Duplicate rows are
    counted and returned once per occurrence, and IDs may be null. A null ``is_training`` is treated
    as false. Without training rows, every byte costs 8 bits. Empty input produces empty output.
    """
    texts = docs.select(
        "doc_id", coalesce(is_training, lit(False)).alias("marked"), sanitized_text()
    )

    def iter_ngrams(words: pa.ListArray) -> Iterator[pa.ListArray]:
        return iter_byte_ngrams(as_lines(pc.binary_join(words, " ")), depth)

    ngram_counts = count_items(
        texts, lambda block: iter_ngrams(split_lowercase_words(block)), "long"
    )
    ngram_table = _LogProbabilityTable(compute_ngram_probabilities(ngram_counts, depth))
    word_counts = count_items(
        texts, lambda block: _iter_word_keys(split_lowercase_words(block)), "string"
    )
    word_table = _LogProbabilityTable(
        word_counts.selectExpr("*", "log10(marked + 1) AS log10")
    )

    eos_count = texts.where("marked").count()
    num_words, num_distinct_words = word_table.rows.agg(
        F.sum("marked"), count_if(col("marked") > 0)
    ).first()
    train_tokens = (num_words or 0) + eos_count
    vocab_size = num_distinct_words + (eos_count > 0)

    frequent_words = word_table.frequent
    frequent_ngrams = ngram_table.frequent

    def score_frequent_items(block: pa.Array) -> tuple:
        block_words = split_lowercase_words(block)
        return *frequent_words.sums(
            _iter_word_keys(block_words)
        ), *frequent_ngrams.sums(iter_ngrams(block_words))

    schema = ", ".join(
        f"{prefix}_count long, {prefix}_log10 double, {prefix}_positive long, {prefix}_rare array<{item_type}>"
        for prefix, item_type in (("word", "string"), ("gram", "long"))
    )
    partial_scores = materialize(
        map_texts(texts, score_frequent_items, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    scored = partial_scores.drop("word_rare", "gram_rare")
    for prefix, table in (("word", word_table), ("gram", ngram_table)):
        rare_scores = table.rare_sums(
            partial_scores.select("row", explode(f"{prefix}_rare").alias("item"))
        )
        scored = scored.join(rare_scores, "row", "left")
        for metric in ("log10", "positive"):
            total = col(f"{prefix}_{metric}") + coalesce(metric, lit(0))
            scored = scored.withColumn(f"{prefix}_{metric}", total).drop(metric)

    num_tokens = col("word_count") + 1
    log_numerator = col("word_log10") + log10(lit(eos_count + 1))
    return scored.select(
        "doc_id",
        col("marked").alias("is_training"),
        num_tokens.alias("n_tokens"),
        (col("word_positive") + int(eos_count > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_numerator - num_tokens * log10(lit(train_tokens + vocab_size + 1))).alias(
            "base_score"
        ),
        col("gram_log10").alias("score"),
        (-col("gram_log10") / log10(lit(2)) / col("gram_count")).alias("bits_per_byte"),
    )


def _iter_word_keys(words: pa.ListArray) -> Iterator[pa.ListArray]:
    """Yield word lookup keys in chunks, replacing long words with their digests."""
    for offsets in iter_block_offsets(words.offsets.to_numpy()):
        keys = words.values[offsets[0] : offsets[-1]]
        is_long = pc.greater(pc.binary_length(keys), _MAX_WORD_BYTES)
        if digests := [
            f" {blake2b(word.as_buffer(), digest_size=16).hexdigest()}"
            for word in keys.filter(is_long)
        ]:
            keys = pc.replace_with_mask(keys, is_long, pa.array(digests))
        yield to_list_array(keys, offsets - offsets[0])


class _FrequentItems:
    def __init__(self, table: pa.Table):
        self._items = table["item"].combine_chunks()
        self._values = np.append(table["log10"].to_numpy(), 0)

    @cached_property
    def _index(self) -> pd.Index:
        items = self._items.to_numpy(zero_copy_only=False)
        return pd.Index(items, dtype=items.dtype)

    def sums(self, chunks: Iterable[pa.ListArray]) -> tuple:
        """Return each list's length, sum of matched values, count of positive values and unmatched items."""
        *metrics, rare_items = zip(*map(self._part_sums, chunks))
        return *map(sum, metrics), concat_list_parts(rare_items)

    def _part_sums(self, lists: pa.ListArray) -> tuple:
        items = pc.dictionary_encode(lists.flatten())
        offsets = lists.offsets.to_numpy()
        distinct_items = items.dictionary.to_numpy(zero_copy_only=False)
        lookup_indices = self._index.get_indexer(
            pd.Index(distinct_items, dtype=distinct_items.dtype)
        )
        codes = items.indices.to_numpy().astype(np.intp)
        values = np.append(self._values[lookup_indices].take(codes), 0)
        lengths = np.diff(offsets)
        sums, positive_counts = (
            np.add.reduceat(arr, offsets[:-1]) * (lengths > 0)
            for arr in (values, values > 0)
        )
        rare_indices = np.flatnonzero((lookup_indices < 0).take(codes))
        parent_indices = np.searchsorted(offsets, rare_indices, "right") - 1
        return (
            lengths,
            sums,
            positive_counts,
            group_by_parent_index(
                items.dictionary.take(codes[rare_indices]), parent_indices, len(lists)
            ),
        )


class _LogProbabilityTable:
    """A lookup table of ``item``, ``total`` and ``log10``, split into frequent and rare items by ``total``."""

    def __init__(self, df: DataFrame):
        self.rows = materialize(df)
        frequency_bin = floor(8 * log2("total"))
        remaining_capacity = MAX_FREQUENT_ITEMS.of(df.sparkSession)
        max_rare_bin = -1
        for bin_id, bin_size in sorted(
            self.rows.groupBy(frequency_bin).count().collect(), reverse=True
        ):
            remaining_capacity -= bin_size
            if remaining_capacity < 0:
                max_rare_bin = bin_id
                break
        self.frequent = _FrequentItems(
            self.rows.where(frequency_bin > max_rare_bin)
            .select("item", "log10")
            .toArrow()
        )
        self._rare = self.rows.where(frequency_bin <= max_rare_bin).select(
            "item", "log10"
        )

    def rare_sums(self, occurrences: DataFrame) -> DataFrame:
        grouped = occurrences.join(self._rare, "item").groupBy("row")
        return grouped.agg(
            F.sum("log10").alias("log10"), count_if(col("log10") > 0).alias("positive")
        )
