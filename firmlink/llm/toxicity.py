"""Toxicity classification by multiple-instance learning: a document is toxic if any sentence is.

A sentence's toxicity probability starts at 0 and follows a sigmoid of its summed cue weights.
The document score is the noisy-OR of its sentences and a leak term for toxicity that no cue
explains, so length alone does not make a document toxic. Training uses only document-level labels;
the learned sentence scores then locate the toxic spans.

Features are hashed words and word prefixes, so stems generalise to unseen suffixes. A cue is a
feature that occurs, or repeats, significantly more often in toxic documents. There is no built-in
word list. Cues with stronger evidence are regularised less, so insults that usually co-occur each
keep a weight instead of one explaining away the others.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    log,
    when,
    xxhash64,
)

from firmlink.llm.blocks import (
    to_struct_array,
    iter_block_ranges,
    count_items,
    limit_arrow_batches,
    group_by_parent_index,
    map_texts,
    offsets_to_parent_indices,
    find_run_starts,
    iter_text_parts,
)
from firmlink.llm.characters import (
    NUMBER,
    WHITE,
    SpanHashes,
    as_lines,
    classify_code_points,
    code_points,
    find_true_runs,
)
from firmlink.llm.documents import sanitized_text
from firmlink.sinks.scratch import materialize, scratch_scope

THRESHOLD = 0.3

# Hashes are wide enough to keep rare words from colliding with cues. Their low bits index a prefilter.
_FEATURE_BITS = 52
_FILTER_MASK = 2**20 - 1

_STEM_LENGTHS = range(3, 9)
_SENTENCE_TERMINATORS = [ord(char) for char in ".!?…"]
_HARD_BREAKS = [ord(char) for char in "\n。！？"]

# Minimum G statistic (p < 0.001) and minimum ratio of toxic to clean document frequency for a cue.
_MIN_G_STATISTIC = 10.83
_MIN_LIFT = 3

# Each feature is tested once per threshold, on the documents containing it at least that many times.
_REPEAT_THRESHOLDS = (1, 2, 4)

# Total cue weight at which a sentence's toxicity probability is 0.5.
_MIDPOINT_WEIGHT = 6.0

# Ridge penalty for a cue with the minimum evidence. It scales with the inverse square of the evidence.
_PENALTY = 2.0

_INITIAL_LEAK = 0.05
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.2


class Sentences:
    """Sentences with words in a block of texts, the matched ``cues`` and their sentence indices (``holders``)."""

    def __init__(self, texts: pa.Array, is_cue: Callable[[np.ndarray], np.ndarray]):
        parts, offsets = [], np.zeros(len(texts) + 1, np.int64)
        for points, part_offsets in _iter_lowercase_parts(texts):
            classes = classify_code_points(points)
            starts, ends = find_true_runs(classes <= NUMBER)
            is_break = _matches_any(points, _SENTENCE_TERMINATORS) & np.roll(
                classes == WHITE, -1
            )
            breaks = np.flatnonzero(is_break | _matches_any(points, _HARD_BREAKS))
            features, feature_starts = _extract_features(points, starts, ends)
            hits = np.flatnonzero(is_cue(features))
            position_arrays = (
                starts,
                breaks,
                breaks + (points[breaks] != ord("\n")),
                feature_starts[hits],
            )
            parts.append(
                [
                    features[hits],
                    *(
                        (positions + offsets[-1]).astype(np.int32)
                        for positions in position_arrays
                    ),
                ]
            )
            offsets += part_offsets
        self.cues, starts, breaks, ends, feature_starts = map(
            np.concatenate, zip(*parts)
        )

        word_offsets = np.append(0, np.searchsorted(starts, breaks))
        has_words = np.diff(word_offsets) > 0
        self.text = np.searchsorted(offsets, breaks[has_words], "right") - 1
        self.start = starts[word_offsets[:-1][has_words]] - offsets[self.text]
        self.end = ends[has_words] - offsets[self.text]
        self.holders = np.searchsorted(breaks[has_words], feature_starts)


@dataclass
class ToxicityModel:
    cues: np.ndarray
    weights: np.ndarray
    leak: float

    @cached_property
    def _is_cue(self) -> Callable[[np.ndarray], np.ndarray]:
        return _build_membership_test(self.cues[self.weights > 0])

    def score(
        self, texts: pa.Array, threshold: float = THRESHOLD
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's toxicity score and toxic sentence spans."""
        sentences = Sentences(texts, self._is_cue)
        weights = self.weights[np.searchsorted(self.cues, sentences.cues)]
        hazards = _compute_hazards(
            np.bincount(sentences.holders, weights, len(sentences.text))
        )
        has_words = np.bincount(sentences.text, minlength=len(texts)) > 0
        scores = 1 - np.exp(
            -self.leak * has_words - np.bincount(sentences.text, hazards, len(texts))
        )
        sentence_probs = 1 - np.exp(-hazards)
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, sentences.text, sentence_probs)
        is_toxic = (scores >= threshold)[sentences.text] & (
            sentence_probs >= np.minimum(max_probs, threshold)[sentences.text]
        )
        is_toxic &= sentence_probs > 0
        spans = to_struct_array(
            start=sentences.start[is_toxic],
            end=sentences.end[is_toxic],
            score=sentence_probs[is_toxic],
        )
        return scores, group_by_parent_index(
            spans, sentences.text[is_toxic], len(texts)
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Fit a model to at most ``max_examples`` labelled documents, sampled by a hash of their id.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Null ids and labels are ignored.
    Identical texts are deduplicated into one example, which is toxic if any of its labels is. If no
    toxic example contains a word, the model scores everything 0.
    """
    valid_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    with scratch_scope(docs.sparkSession):
        is_toxic = F.max(col("toxic").cast("int")) > 0
        examples = materialize(
            labelled.groupBy(sanitized_text()).agg(is_toxic.alias("marked"))
        )
        cues, evidence = _find_cues(examples)
        return ToxicityModel(
            cues, *_fit_noisy_or(_build_sentence_bags(examples, cues), evidence)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` (1 if ``score >= threshold``) and ``offending`` per row.

    For a document predicted toxic, ``offending`` lists the sentences that reach the threshold, or the
    top-scoring ones if none do. Each has ``start``, ``end`` (zero-based code point offsets) and ``score``.

    Null texts and texts without words score 0. Texts may have any length. Rows are scored
    independently, including duplicates and rows with a null id. Empty input produces empty output.
    """
    schema = (
        "score double, offending array<struct<start: int, end: int, score: double>>"
    )
    scored = map_texts(
        docs.select("doc_id", sanitized_text()),
        lambda texts: model.score(texts, threshold),
        schema,
    )
    predicted = (col("score") >= threshold).cast("int")
    return scored.select("doc_id", "score", predicted.alias("predicted"), "offending")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`score_toxicity` predicts as clean, without a shuffle."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for rows in iter_block_ranges(pc.binary_length(texts).to_numpy()):
            scores[rows] = model.score(texts[rows])[0]
        return pa.array(scores)

    limit_arrow_batches(docs.sparkSession)
    return docs.filter(score(sanitized_text()) < threshold)


def _compute_hazards(weights: np.ndarray) -> np.ndarray:
    """Convert sentence weights to hazards, -log(1 - p), which are additive under noisy-OR."""
    return np.logaddexp(0, weights - _MIDPOINT_WEIGHT) - np.logaddexp(
        0, -_MIDPOINT_WEIGHT
    )


def _matches_any(points: np.ndarray, targets: list[int]) -> np.ndarray:
    return np.logical_or.reduce([points == target for target in targets])


def _build_membership_test(cues: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build an exact membership test for sorted ``cues``. A prefilter skips the binary search for most non-cues."""
    prefilter = np.zeros(_FILTER_MASK + 1, bool)
    prefilter[cues & _FILTER_MASK] = True

    def is_cue(features: np.ndarray) -> np.ndarray:
        is_match = prefilter.take(features & _FILTER_MASK)
        candidates = np.flatnonzero(is_match)
        is_match[candidates] = (
            cues.take(np.searchsorted(cues, features[candidates]), mode="clip")
            == features[candidates]
        )
        return is_match

    return is_cue


def _iter_lowercase_parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return map(code_points, iter_text_parts(as_lines(pc.utf8_lower(texts))))


def _extract_features(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed word and prefix features, with the start offset of each feature's word."""
    hashes = SpanHashes(points)
    features = [hashes.of(starts, ends)]
    feature_starts = [starts]
    for length in _STEM_LENGTHS:
        longer_words = np.flatnonzero(ends - starts > length)
        starts = starts.take(longer_words)
        ends = ends.take(longer_words)
        features.append(~hashes.of(starts, starts + length))
        feature_starts.append(starts)
    return (np.concatenate(features) >> (64 - _FEATURE_BITS)).view(
        np.int64
    ), np.concatenate(feature_starts)


def _iter_repeat_features(texts: pa.Array) -> Iterator[pa.ListArray]:
    """For each repeat threshold, yield each text's features that reach it, with the threshold in the high bits."""
    pairs = np.zeros(0, np.int64)
    for points, offsets in _iter_lowercase_parts(texts):
        features, feature_starts = _extract_features(
            points, *find_true_runs(classify_code_points(points) <= NUMBER)
        )
        pairs = np.sort(
            np.append(
                pairs,
                offsets_to_parent_indices(offsets).take(feature_starts) << _FEATURE_BITS
                | features,
            )
        )
        run_starts = find_run_starts(pairs)
        repeats = np.arange(1, len(pairs) + 1) - np.repeat(
            run_starts, np.diff(run_starts, append=len(pairs))
        )
        pairs = pairs[repeats <= max(_REPEAT_THRESHOLDS)]
        repeats = repeats[repeats <= max(_REPEAT_THRESHOLDS)]
    for min_repeats in _REPEAT_THRESHOLDS:
        text_indices, features = np.divmod(
            pairs[repeats == min_repeats], 2**_FEATURE_BITS
        )
        yield group_by_parent_index(
            min_repeats << _FEATURE_BITS | features, text_indices, len(texts)
        )


def _find_cues(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the cues in ascending order and the sum of each cue's G statistics."""
    num_examples, num_toxic = examples.agg(count("*"), count_if("marked")).first()
    if num_toxic in (0, num_examples):
        return np.zeros(0, np.int64), np.zeros(0)

    def compute_g_term(observed: Column, class_prior: float) -> Column:
        return when(
            observed > 0, 2 * observed * log(observed / (col("total") * class_prior))
        ).otherwise(0)

    toxic_freq = col("marked")
    clean_freq = col("total") - col("marked")
    g_statistic = compute_g_term(toxic_freq, num_toxic / num_examples) + compute_g_term(
        clean_freq, 1 - num_toxic / num_examples
    )
    counts = count_items(examples, _iter_repeat_features, "long")
    candidates = counts.filter(
        toxic_freq / num_toxic >= _MIN_LIFT * clean_freq / (num_examples - num_toxic)
    )
    by_cue = candidates.groupBy((col("item") % 2**_FEATURE_BITS).alias("cue"))
    # Round the sum so that the model does not depend on task completion order.
    cues = by_cue.agg(
        F.max(g_statistic).alias("best"),
        F.round(F.sum(g_statistic), 3).alias("evidence"),
    )
    cues = cues.filter(col("best") >= _MIN_G_STATISTIC).toArrow().sort_by("cue")
    return cues["cue"].to_numpy(), cues["evidence"].to_numpy()


def _build_sentence_bags(examples: DataFrame, cues: np.ndarray) -> pa.Table:
    """Collect each example's sentence count and cue matches, in deterministic order."""

    def extract_bags(texts: pa.Array) -> tuple:
        sentences = Sentences(texts, _build_membership_test(cues))
        order = np.argsort(sentences.holders, kind="stable")
        sentence_indices = sentences.holders[order]
        pairs = to_struct_array(
            sentence=sentence_indices, cue=np.searchsorted(cues, sentences.cues[order])
        )
        return np.bincount(sentences.text, minlength=len(texts)), group_by_parent_index(
            pairs, sentences.text[sentence_indices], len(texts)
        )

    schema = "sentences long, hits array<struct<sentence: int, cue: int>>"
    bags = map_texts(
        examples.withColumn("rank", xxhash64("text")), extract_bags, schema
    )
    return bags.filter("sentences > 0").toArrow().sort_by("rank")


def _fit_noisy_or(bags: pa.Table, evidence: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit non-negative cue weights and the leak term by penalised maximum likelihood, using projected Adam."""
    num_cues = len(evidence)
    ridge = _PENALTY * (_MIN_G_STATISTIC / evidence) ** 2
    is_toxic = bags["marked"].to_numpy()
    hits = bags["hits"].combine_chunks()
    if not is_toxic.any():
        return np.zeros(num_cues), 0.0
    sentence_ids, cue_indices = (field.to_numpy() for field in hits.flatten().flatten())
    sentence_keys, sentence_indices = np.unique(
        pc.list_parent_indices(hits).to_numpy() << 32 | sentence_ids,
        return_inverse=True,
    )
    bag_indices = sentence_keys >> 32

    parameters = np.append(np.zeros(num_cues), np.log(_INITIAL_LEAK))
    weights = parameters[:-1]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        weight_sums = np.bincount(sentence_indices, weights[cue_indices])
        leak = np.exp(parameters[-1])
        bag_hazards = np.minimum(
            leak + np.bincount(bag_indices, _compute_hazards(weight_sums), len(bags)),
            50,
        )
        grad_hazards = np.where(is_toxic, -1 / np.expm1(bag_hazards), 1)
        grad_sums = grad_hazards[bag_indices] / (
            1 + np.exp(_MIDPOINT_WEIGHT - weight_sums)
        )
        # The sigmoid is flat near weight 0, so ramp up the penalty only after the weights have grown.
        penalty = ridge * weights * np.clip(6 * step / _TRAINING_STEPS - 1, 0, 1)
        gradient = np.append(
            np.bincount(cue_indices, grad_sums[sentence_indices], num_cues) + penalty,
            leak * grad_hazards.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters -= (
            _LEARNING_RATE * min(1, 2 * (1 - step / _TRAINING_STEPS)) * direction
        )
        np.maximum(weights, 0, out=weights)
        parameters[-1] = max(parameters[-1], -np.log(10 * len(bags)))
    return weights, float(np.exp(parameters[-1]))
