"""Set similarity joins on tokenized names, implemented as equi-joins.

With tokens sorted by ascending frequency, two similar sets must share a token within a prefix
whose length depends on the threshold (prefix filtering: Bayardo, Ma and Srikant, "Scaling Up All
Pairs Similarity Search", WWW 2007). Names are therefore blocked on their first shared token, and
oversized blocks are split on the next shared token. Both joins are exact.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from firmlink.functions.text import digest
from firmlink.operators.blocking import Blocking, BlockingRule, JoinSide
from firmlink.operators.sizing import with_pushdown_barrier, repartition_if_small
from firmlink.operators.skew import skew_join
from firmlink.session import BLOCK_ROWS
from firmlink.sinks.scratch import materialize

Tokenizer = Callable[[Column], Column]

# Names that share their three rarest tokens are already similar, so splitting further would
# mostly replicate rows instead of shrinking blocks.
_MAX_DEPTH = 3

# Tolerance so that floating-point error cannot filter out a pair exactly at the threshold.
_EPSILON = 1e-9

# Approximate cost of comparing two weight vectors, relative to comparing parity bits.
_COSINE_COST = 10

_FREQUENCY_SLOTS = 2**20

# 256 parity bits are enough to distinguish sets of a few hundred tokens.
_PARITY_COLUMNS = tuple(f"parity_{i}" for i in range(4))


def jaccard_join(
    left: DataFrame, right: DataFrame, tokenize: Tokenizer, threshold: float
) -> DataFrame:
    """Join two single-column DataFrames on a Jaccard ``similarity`` of at least ``threshold``.

    Similarity is the size of the token sets' intersection divided by the size of their union.
    ``tokenize`` must return distinct tokens.
    """
    names = repartition_if_small(_union_distinct_names(left, right), is_shuffled=True)
    hashed = names.withColumn("tokens", transform(tokenize(col("name")), _hash))
    token_sets = materialize(hashed.withColumn("mass", size("tokens")))
    sorted_structs = _filter_matchable_sets(token_sets, threshold).withColumn(
        "set", _build_token_sorter(token_sets)("tokens")
    )
    sorted_sets = sorted_structs.drop("tokens").select("*", "set.*").drop("set")
    # Blocking never reads past this prefix, so drop the remaining tokens before the shuffle.
    prefix_length = (col("mass") * (1 - threshold + _EPSILON)).cast("int") + _MAX_DEPTH
    sorted_sets = sorted_sets.withColumn("tokens", F.slice("tokens", 1, prefix_length))
    split_block = partial(
        _block_by_next_token,
        last="least(mass, state.next + int(state.slack))",
        skipped="place - state.next",
    )
    max_distance = expr("a.mass + b.mass") * (
        (1 - threshold) / (1 + threshold) + _EPSILON
    )
    parity_distance = expr(
        " + ".join(f"bit_count(a.{column} ^ b.{column})" for column in _PARITY_COLUMNS)
    )
    candidates = (
        _find_candidate_pairs(
            sorted_sets,
            threshold,
            split_block,
            BLOCK_ROWS.of(left.sparkSession),
            _PARITY_COLUMNS,
        )
        .filter(parity_distance <= max_distance)
        .selectExpr("a.name AS a", "b.name AS b", "a.mass + b.mass AS total")
        .distinct()
    )
    intersection_size = size(array_intersect(tokenize(col("a")), tokenize(col("b"))))
    return (
        with_pushdown_barrier(candidates, "shared", intersection_size)
        .select("a", "b", expr("shared / (total - shared)").alias("similarity"))
        .filter(col("similarity") >= threshold)
        .toDF(*left.columns, *right.columns, "similarity")
    )


def cosine_join(
    left: DataFrame, right: DataFrame, tokenize: Tokenizer, threshold: float
) -> DataFrame:
    """Join two single-column DataFrames on a cosine similarity ``score`` of at least ``threshold``.

    Tokens are weighted by inverse document frequency: log(total names / names containing the token).
    """
    vectors = materialize(
        _add_idf_weights(materialize(_union_distinct_names(left, right)), tokenize)
    )
    running_total = expr(
        "aggregate(masses, array(0D), (sums, mass) -> sums || array(element_at(sums, -1) + mass))"
    )
    min_overlap = threshold**2
    sorted_sets = _filter_matchable_sets(vectors, min_overlap).withColumn(
        "mass_before", running_total
    )
    split_block = partial(
        _block_by_next_token,
        last="size(tokens)",
        skipped="mass_before[place] - mass_before[state.next]",
    )
    max_block_rows = max(BLOCK_ROWS.of(left.sparkSession) // _COSINE_COST, 1)
    dot_product = (
        "aggregate(zip_with(a.tokens, a.masses, (token, mass) ->"
        " if(array_contains(b.tokens, token), mass, 0D)), 0D, (total, mass) -> total + mass)"
    )
    score = expr(f"least({dot_product} / sqrt(a.mass * b.mass), 1D)")
    return (
        with_pushdown_barrier(
            _find_candidate_pairs(
                sorted_sets,
                min_overlap,
                split_block,
                max_block_rows,
                ["tokens", "masses"],
            ),
            "score",
            score,
        )
        .filter(col("score") >= threshold)
        .select("a.name", "b.name", "score")
        .toDF(*left.columns, *right.columns, "score")
        .distinct()
    )


def _hash(token: Column) -> Column:
    """Hash a token. Collisions only add candidates, which are verified against the original tokens."""
    return F.hash(token)


def _union_distinct_names(left: DataFrame, right: DataFrame) -> DataFrame:
    tagged = left.toDF("name").distinct().withColumn("side", lit(0))
    tagged = tagged.union(
        right.toDF("name").distinct().withColumn("side", lit(1))
    ).dropna()
    return tagged.groupBy("name").agg(
        (F.min("side") == 0).alias("is_left"), (F.max("side") == 1).alias("is_right")
    )


def _add_idf_weights(names: DataFrame, tokenize: Tokenizer) -> DataFrame:
    """Add ``tokens`` (rarest first), their squared IDF weights (``masses``) and the total (``mass``)."""
    postings = names.withColumn("id", digest("name")).select(
        "*", posexplode(array_distinct(tokenize(col("name")))).alias("place", "token")
    )
    name_record = when(col("place") == 0, struct(*names.columns))
    postings = materialize(postings.select("id", "token", name_record.alias("owner")))
    # Most tokens occur in only one name, so they are left out of the lookup table.
    token_counts = (
        postings.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    token_lists = (
        skew_join(postings, token_counts, "token", "left")
        .fillna({"holders": 1})
        .groupBy("id")
        .agg(
            F.max("owner").alias("owner"),
            sort_array(collect_list(struct("holders", "token"))).alias("entries"),
        )
    )
    name_count = names.count()
    squared_weights = transform(
        "entries.holders", lambda count: log(name_count / count) ** 2
    )
    return token_lists.select(
        "owner.*", col("entries.token").alias("tokens"), squared_weights.alias("masses")
    ).withColumn("mass", aggregate("masses", lit(0.0), lambda acc, x: acc + x))


def _build_token_sorter(token_sets: DataFrame) -> Callable[[str], Column]:
    """Build a UDF that sorts hashed ``tokens`` by ascending frequency and computes their parity bits.

    Any consistent order yields the same pairs, so collisions in the fixed-size frequency table are safe.
    Each token flips one parity bit, so the Hamming distance is a lower bound on the number of differing tokens.
    """
    slot = pmod("token", lit(_FREQUENCY_SLOTS)).alias("slot")
    counts = (
        token_sets.select(explode("tokens").alias("token"))
        .groupBy(slot)
        .count()
        .toArrow()
    )
    frequencies = np.zeros(_FREQUENCY_SLOTS, np.float32)
    frequencies[counts["slot"].to_numpy()] = counts["count"].to_numpy()
    # Quantize counts to about 1% precision, because NumPy sorts 16-bit integers in linear time.
    log_frequencies = token_sets.sparkSession.sparkContext.broadcast(
        (np.log1p(frequencies) * 100).astype(np.int16)
    )

    @arrow_udf(
        ", ".join(
            ["tokens array<int>", *(f"{column} bigint" for column in _PARITY_COLUMNS)]
        )
    )
    def sort_tokens(token_lists: pa.Array) -> pa.Array:
        sizes = token_lists.value_lengths().to_numpy()
        tokens = token_lists.flatten().to_numpy()
        row_ids = np.repeat(
            np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
        )
        order = np.argsort(tokens)
        order = order[
            np.lexsort(
                (
                    log_frequencies.value[tokens[order] % _FREQUENCY_SLOTS],
                    row_ids[order],
                )
            )
        ]
        parity = np.zeros((len(_PARITY_COLUMNS), len(sizes)), np.int64)
        np.bitwise_xor.at(
            parity, (tokens // 64 % len(parity), row_ids), np.int64(1) << tokens % 64
        )
        sorted_tokens = pa.ListArray.from_arrays(
            np.append(0, sizes.cumsum()), tokens[order]
        )
        return pa.StructArray.from_arrays(
            [sorted_tokens, *parity], ["tokens", *_PARITY_COLUMNS]
        )

    return sort_tokens


def _filter_matchable_sets(token_sets: DataFrame, min_overlap: float) -> DataFrame:
    """Drop sets whose weight is zero, or too large for any left set to cover the fraction ``min_overlap``."""
    max_left_weight = token_sets.filter("is_left").agg(F.max("mass")).first()[0] or 0
    return token_sets.filter(
        (col("mass") > 0) & (col("mass") * (min_overlap - _EPSILON) <= max_left_weight)
    )


def _find_candidate_pairs(
    token_sets: DataFrame,
    min_overlap: float,
    split_block: Callable[[DataFrame], DataFrame],
    max_block_rows: int,
    extra_cols: Sequence[str],
) -> DataFrame:
    """Pair left sets ``a`` with right sets ``b`` that may share the fraction ``min_overlap`` of each one's weight."""
    payload_cols = ("name", "mass", *extra_cols)
    slack = col("mass") * (1 - min_overlap + _EPSILON)
    rule = BlockingRule(struct(lit(0).alias("next"), slack.alias("slack")), split_block)
    token_sets = materialize(token_sets)
    blocking = Blocking.fit(
        token_sets.filter("is_left"), rule, max_block_rows, _MAX_DEPTH
    )

    def build_join_side(flag_col: str, alias: str) -> JoinSide:
        return blocking.side(
            token_sets.filter(flag_col).drop("is_left", "is_right"),
            rule,
            struct(*payload_cols).alias(alias),
        )

    weights = col("a.mass"), col("b.mass")
    pairs = blocking.join(
        build_join_side("is_right", "b"), build_join_side("is_left", "a")
    )
    return pairs.filter(
        least(*weights) >= greatest(*weights) * (min_overlap - _EPSILON)
    )


def _block_by_next_token(rows: DataFrame, last: str, skipped: str) -> DataFrame:
    """Emit a blocking key for each token reachable without the skipped weight exceeding the slack.

    The position after the last token is a sentinel meaning no further tokens are shared.
    """
    next_state = "struct(place + 1 AS next, slack)"
    return (
        rows.selectExpr("*", f"explode_outer(sequence(state.next, {last})) AS place")
        .selectExpr("*", f"state.slack - ({skipped}) AS slack")
        .withColumns(
            {
                "key": expr("if(slack >= 0, xxhash64(get(tokens, place)), NULL)"),
                "state": expr(f"if(place < size(tokens), {next_state}, NULL)"),
            }
        )
    )
