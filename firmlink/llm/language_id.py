"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character bigrams and
trigrams. An SVM within a family is trained on only its two languages, so its weights focus on the
features that separate closely related languages. Each SVM is trained in its own task.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64

from firmlink.llm.blocks import (
    to_binary_array,
    get_bytes_and_offsets,
    map_texts,
    iter_text_parts,
)
from firmlink.llm.characters import LETTER, as_lines, classify_code_points, code_points
from firmlink.llm.documents import sanitized_text
from firmlink.operators.sizing import broadcast_if_small
from firmlink.sinks.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "Baltic": "lt lv".split(),
    "Celtic": "br cy ga gd".split(),
    "Dravidian": "kn ml ta te".split(),
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi".split(),
    "Indo-Aryan": "as bn gu hi mr ne or pa si ur".split(),
    "Iranian": "fa ku ps tg".split(),
    "Malayo-Polynesian": "id jv mg ms su tl".split(),
    "Romance": "ca es fr gl it la oc pt ro".split(),
    "Semitic": "am ar he mt".split(),
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "Turkic": "az kk ky tk tr tt uz".split(),
    "Uralic": "et fi hu".split(),
}

_FEATURE_BITS = 12
_NUM_FEATURES = 2**_FEATURE_BITS

# Penalty for margin violations (C) and stopping criteria for dual coordinate descent.
_SVM_COST = 1.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.05

# Sigmoid slope mapping a margin to a confidence: 0.5 on the decision boundary and 0.98 at a margin of 1.
_CONFIDENCE_SLOPE = 4.0


@dataclass
class OneVsOneClassifier:
    """A classifier over ``size`` classes with one SVM per class pair, in ``combinations`` order."""

    size: int
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its lowest pairwise confidence, which also breaks ties."""
        votes = np.zeros((self.size, len(features)))
        min_margins = np.full_like(votes, np.inf)
        for (pos_class, neg_class), margins in zip(
            combinations(range(self.size), 2), self.weights @ features.T
        ):
            for class_id, class_margins in (
                (pos_class, margins),
                (neg_class, -margins),
            ):
                votes[class_id] += class_margins > 0
                min_margins[class_id] = np.minimum(min_margins[class_id], class_margins)
        confidence = 1 / (1 + np.exp(-_CONFIDENCE_SLOPE * min_margins))
        predictions = np.argmax(votes + confidence / 2, axis=0)
        return predictions, confidence[predictions, np.arange(len(features))]


@dataclass
class LanguageModel:
    families: list[list[str]]
    among_families: OneVsOneClassifier
    within_families: list[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = extract_char_ngram_features(texts)
            has_letters = features.any(axis=1)
            family_ids, family_scores = self.among_families.decide(features)
            for family_id in np.unique(family_ids[has_letters]):
                rows = np.flatnonzero(has_letters & (family_ids == family_id))
                language_ids, language_scores = self.within_families[family_id].decide(
                    features[rows]
                )
                languages[rows] = np.array(self.families[family_id], object)[
                    language_ids
                ]
                scores[rows] = family_scores[rows] * language_scores
        return languages, scores


def train_language_model(
    docs: DataFrame,
    max_examples: int = 1_000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a language identifier on at most ``max_examples`` documents per ``lang``, sampled by hash.

    Rows with a null language or no letters are ignored.
    """
    with scratch_scope(docs.sparkSession):
        examples = materialize(_sample_training_examples(docs, max_examples))
        family_by_language = {
            language: family
            for family, languages in families.items()
            for language in languages
        }
        languages_by_family = defaultdict(list)
        for (language,) in sorted(examples.select("lang").distinct().collect()):
            languages_by_family[family_by_language.get(language, (language,))].append(
                language
            )
        language_groups = list(languages_by_family.values())
        class_sets = [
            language_groups,
            *([[language] for language in group] for group in language_groups),
        ]
        family_classifier, *language_classifiers = _train_classifiers(
            examples, class_sets, max_examples
        )
    return LanguageModel(language_groups, family_classifier, language_classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's full text, returning ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model is empty.
    Exact ties are broken alphabetically. Each row is scored independently, including duplicates and
    rows with a null id. Empty input gives empty output.
    """
    return map_texts(
        docs.select("doc_id", sanitized_text()),
        model.predict,
        "lang_pred string, score double",
    )


def extract_char_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative bigram and trigram frequencies.

    All non-letter characters are treated as the same word boundary symbol.
    """
    counts = reduce(np.add, map(_count_char_ngrams, iter_text_parts(texts)))
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def _count_char_ngrams(texts: pa.Array) -> np.ndarray:
    char_codes, offsets = code_points(as_lines(pc.utf8_lower(texts)))
    letters = char_codes * (classify_code_points(char_codes) == LETTER)
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) * _NUM_FEATURES, np.diff(offsets)
    )
    is_letter = letters != 0
    counts = np.zeros(len(texts) * _NUM_FEATURES)
    hashes = letters * np.uint32(0x9E3779B1)
    for neighbor in (np.roll(letters, 1), np.roll(letters, -1)):
        hashes = (hashes ^ (hashes >> 15) ^ neighbor) * np.uint32(0x85EBCA6B)
        counts += np.bincount(
            (row_offsets + (hashes >> (32 - _FEATURE_BITS)))[is_letter],
            minlength=len(counts),
        )
    return counts.reshape(len(texts), _NUM_FEATURES)


def _sample_training_examples(docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample documents per language, returning ``lang``, ``features`` and the 1-based rank ``place``."""

    def featurize(texts: pa.Array) -> tuple:
        features = extract_char_ngram_features(texts).astype(np.float32)
        return (
            to_binary_array(
                features.ravel(), np.arange(len(texts) + 1) * features.strides[0]
            ),
        )

    labeled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labeled = labeled.select(
        "lang", "text", (xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw")
    )
    lang_counts = broadcast_if_small(
        materialize(labeled.groupBy("lang").count()), 2**24
    )
    # Downsample before the shuffle so that no single task has to rank all documents of a language.
    sampled = labeled.join(lang_counts, "lang").filter(
        col("draw") * col("count") <= 1.1 * max_examples + 20
    )
    featurized = map_texts(
        sampled.select("lang", "draw", sanitized_text()), featurize, "features binary"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return featurized.withColumn("place", rank).filter(col("place") <= max_examples)


def _train_classifiers(
    examples: DataFrame, class_sets: list[list[list[str]]], max_examples: int
) -> list[OneVsOneClassifier]:
    """Train a one-vs-one classifier per class set. Each class is a list of languages sharing its sample quota."""
    assignments = [
        (
            classifier_id,
            pair_id,
            language,
            label,
            max(max_examples // len(class_languages), 1),
        )
        for classifier_id, classes in enumerate(class_sets)
        for pair_id, class_pair in enumerate(combinations(classes, 2))
        for label, class_languages in zip((1, -1), class_pair)
        for language in class_languages
    ]
    assignments = examples.sparkSession.createDataFrame(
        assignments, "tournament int, duel int, lang string, sign int, quota int"
    )

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("lang", "ascending")])
        features = (
            get_bytes_and_offsets(table["features"].combine_chunks())[0]
            .view(np.float32)
            .reshape(-1, _NUM_FEATURES)
        )
        weights = _fit_svm(features, table["sign"].to_numpy())
        return table.select(["tournament", "duel"])[:1].append_column(
            "weights", pa.array([weights])
        )

    examples_by_pair = (
        examples.join(assignments, "lang")
        .filter("place <= quota")
        .groupBy("tournament", "duel")
    )
    svms = examples_by_pair.applyInArrow(
        train, "tournament int, duel int, weights array<double>"
    ).toArrow()
    svms = svms.sort_by("duel")
    weights = pc.list_flatten(svms["weights"]).to_numpy().reshape(-1, _NUM_FEATURES)
    classifier_ids = svms["tournament"].to_numpy()
    return [
        OneVsOneClassifier(len(classes), weights[classifier_ids == i])
        for i, classes in enumerate(class_sets)
    ]


def _fit_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a hinge-loss linear SVM on unit vectors by dual coordinate descent (Hsieh et al., ICML 2008)."""
    weights = np.zeros(features.shape[1])
    alphas = np.zeros(len(features))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        prev_alphas = alphas.copy()
        for row in rng.permutation(len(features)):
            margin_violation = 1 - labels[row] * (features[row] @ weights)
            if (
                delta := min(max(alphas[row] + margin_violation, 0), _SVM_COST)
                - alphas[row]
            ):
                alphas[row] += delta
                weights += delta * labels[row] * features[row]
        if np.abs(alphas - prev_alphas).max() < _TOLERANCE:
            break
    return weights
