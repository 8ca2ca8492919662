"""Two-stage language identification: first the family, then the language within it.

Both stages use linear SVMs over hashed character n-grams. Families are classified one-vs-rest, so the
model grows linearly rather than quadratically with their number. Within a family, one-vs-one classifiers
vote: each is trained on only two related languages, so its weights focus on their differences.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.training import (
    SampleBound,
    sample_labelled_texts,
    sigmoid,
    make_scoring_udf,
)

UNDETERMINED = "und"
SAMPLE_BOUND = SampleBound(documents=500, text_bytes=2 * 2**20)
# The model is broadcast to every executor with the tasks. This limit fits 512 binary classifiers.
MAX_MODEL_BYTES = 64 * 2**20

# ISO 639-1 codes by family. Any other language is treated as its own family.
FAMILIES = {
    "Baltic": ["lt", "lv"],
    "Celtic": ["br", "cy", "ga", "gd"],
    "Finnic": ["et", "fi"],
    "Germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "Indo-Aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "Malayic": ["id", "ms"],
    "Romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "Slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "Turkic": ["az", "kk", "ky", "tr", "uz"],
}

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 2**18
_EXCERPT_LENGTHS = (20, 80)
_SVM_COST = 5.0
_EPOCHS = 10
# Maps a text on a classifier's margin to a confidence of about 0.98.
_MARGIN_SLOPE = 4

# A sparse vector as (indices, values).
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class OneVsRestSvm:
    """Linear SVM with one column of `weights` per class, scoring positive for it and negative for the rest."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[tuple[Features, str]]) -> OneVsRestSvm:
        classes = sorted({label for _, label in examples})
        signs = {
            label: [1 if label == positive_class else -1 for positive_class in classes]
            for label in classes
        }
        return cls(classes, _fit_linear_svms(examples, signs, len(classes)))

    def vote(self, vector: Features) -> tuple[str, float]:
        """Return the class with the largest margin, and a confidence based on its lead. Ties are broken by name."""
        indices, values = vector
        margins = values @ self.weights[indices]
        *_, second_margin, top_margin = -np.inf, *np.sort(margins)
        return self.classes[margins.argmax()], float(
            sigmoid(_MARGIN_SLOPE * (top_margin - second_margin) / 2)
        )


@dataclass(frozen=True)
class OneVsOneSvm:
    """Linear SVM with one column of `weights` per pair of `classes`, scoring positive for the first of the pair."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[tuple[Features, str]]) -> OneVsOneSvm:
        classes = sorted({label for _, label in examples})
        pairs = list(combinations(classes, 2))
        signs = {
            label: [(label == first) - (label == second) for first, second in pairs]
            for label in classes
        }
        return cls(classes, _fit_linear_svms(examples, signs, len(pairs)))

    def vote(self, vector: Features) -> tuple[str, float]:
        """Return the class with the most pairwise votes, and a confidence based on its smallest margin.

        Ties are broken by that margin, then by name.
        """
        indices, values = vector
        margins = {label: [np.inf] for label in self.classes}
        for (first, second), margin in zip(
            combinations(self.classes, 2), (values @ self.weights[indices]).tolist()
        ):
            margins[first].append(margin)
            margins[second].append(-margin)
        best = max(
            margins,
            key=lambda label: (
                sum(margin > 0 for margin in margins[label]),
                min(margins[label]),
            ),
        )
        return best, float(sigmoid(_MARGIN_SLOPE * min(margins[best])))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier, plus one language classifier per family."""

    families: OneVsRestSvm
    languages: dict[str, OneVsOneSvm]

    @classmethod
    def train(
        cls,
        texts: Sequence[str],
        languages: Sequence[str],
        families: Mapping[str, Sequence[str]] = FAMILIES,
    ) -> LanguageIdentifier:
        """Train on each text that contains a letter, and on short excerpts of it, which are harder to classify."""
        rng = np.random.default_rng(0)
        examples = []
        for text, language in zip(texts, languages, strict=True):
            starts = rng.integers(np.maximum(len(text) - np.array(_EXCERPT_LENGTHS), 1))
            excerpts = [
                text[start : start + length]
                for start, length in zip(starts, _EXCERPT_LENGTHS)
            ]
            examples += [
                (features(sample), language)
                for sample in (text, *excerpts)
                if _has_letter(sample)
            ]

        family_by_language = {language: language for language in languages}
        family_by_language |= {
            language: family
            for family, members in families.items()
            for language in members
        }
        family_model = OneVsRestSvm.fit(
            [(vector, family_by_language[language]) for vector, language in examples]
        )
        examples_by_family = {
            family: [pair for pair in examples if family_by_language[pair[1]] == family]
            for family in family_model.classes
        }
        return cls(
            family_model,
            {
                family: OneVsOneSvm.fit(subset)
                for family, subset in examples_by_family.items()
            },
        )

    @property
    def model_bytes(self) -> int:
        return sum(
            model.weights.nbytes for model in (self.families, *self.languages.values())
        )

    def identify(self, text: str | None) -> tuple[str, float, str | None]:
        """Return the full text's predicted language, a confidence from 0 to 1, and the language family."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0, None
        vector = features(text)
        family, family_score = self.families.vote(vector)
        language, language_score = self.languages[family].vote(vector)
        return language, family_score * language_score, family

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, `lang_score` and `lang_family` to every row, based only on its full `text`.

        Existing columns with those names are replaced, and duplicate rows get identical results. A text that is
        null or has no letters gets 'und' with score 0 and no family, as does every text if the model is empty.
        """
        if self.model_bytes > MAX_MODEL_BYTES:
            raise ValueError(
                f"a model of {self.model_bytes} bytes is too large to broadcast; use smaller families"
            )
        result_type = pa.struct(
            {
                "lang_pred": pa.string(),
                "lang_score": pa.float64(),
                "lang_family": pa.string(),
            }
        )

        def identify_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.identify(text) for text in texts.to_pylist()], result_type
            )

        result = make_scoring_udf(
            identify_batch, "lang_pred string, lang_score double, lang_family string"
        )("text")
        return docs.withColumns({name: result[name] for name in result_type.names})


def fit_identifier(
    docs: DataFrame,
    bound: SampleBound = SAMPLE_BOUND,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageIdentifier:
    """Train an identifier on a sample, limited by `bound`, of the labelled `docs` (`doc_id`, `text`, `lang`)."""
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    return LanguageIdentifier.train(
        *sample_labelled_texts(docs, labels, bound), families
    )


def features(text: str) -> Features:
    """Return the square roots of the relative frequencies of a text's hashed n-grams, a unit-norm sparse vector."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    counts = np.zeros(2**_FEATURE_BITS, np.int64)
    for start in range(0, len(code_points), _CHARACTERS_AT_ONCE):
        hashes = np.zeros(min(len(code_points), _CHARACTERS_AT_ONCE), np.uint32)
        ngram_buckets = []
        for offset in range(start, start + _MAX_NGRAM_LENGTH):
            next_chars = code_points[offset : offset + _CHARACTERS_AT_ONCE]
            hashes = (hashes[: len(next_chars)] + next_chars) * _HASH_MULTIPLIER
            ngram_buckets.append(hashes >> (32 - _FEATURE_BITS))
        counts += np.bincount(np.concatenate(ngram_buckets), minlength=len(counts))
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices].astype(np.float32)
    return indices.astype(np.uint16), np.sqrt(nonzero_counts / nonzero_counts.sum())


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _fit_linear_svms(
    examples: Sequence[tuple[Features, str]],
    signs: Mapping[str, Sequence[int]],
    n_classifiers: int,
) -> np.ndarray:
    """Minimise the squared hinge loss (Hsieh et al., "A dual coordinate descent method", 2008).

    All classifiers are trained together. A label has one sign per classifier, which is 0 if that classifier
    ignores it. The vectors have unit norm and share their most frequent n-grams, which act as a bias term.
    """
    rng = np.random.default_rng(0)
    ridge = 0.5 / _SVM_COST
    targets = {
        label: np.array(label_signs, np.float32) for label, label_signs in signs.items()
    }
    weights, duals = (
        np.zeros((n_rows, n_classifiers), np.float32)
        for n_rows in (2**_FEATURE_BITS, len(examples))
    )
    for _ in range(_EPOCHS if n_classifiers else 0):
        for i in rng.permutation(len(examples)):
            (indices, values), label = examples[i]
            target = targets[label]
            active_weights = weights.take(indices, axis=0)
            gradient = target * (values @ active_weights - target) + ridge * duals[i]
            delta = np.maximum(-duals[i], -gradient / (1 + ridge))
            if delta.any():
                duals[i] += delta
                weights[indices] = active_weights + np.outer(values, delta * target)
    return weights
