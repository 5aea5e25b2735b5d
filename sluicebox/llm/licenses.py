"""Detect licence statements with a paragraph classifier and confirm them by template matching.

A multinomial logistic regression over binary word n-gram features assigns each paragraph a licence family or
``unknown``. Families are trained on augmented templates, and ``unknown`` on paragraphs sampled from the corpus.
The temperature and the ``unknown`` bias are then calibrated on a holdout set. Each predicted family is verified
by comparing the paragraph with that family's templates.

Each line is treated as a paragraph. Training includes fragments, so hard-wrapped licences are detected line by line.
"""

import random
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, split, xxhash64

from sluicebox.llm.frames import annotate, bounded_sample, sanitized_text, uniform_draw
from sluicebox.llm.license_templates import HARD_NEGATIVES, CONTEXT_PHRASES, TEMPLATES
from sluicebox.llm.words import HashSet, Words
from sluicebox.session import create_small_df

UNKNOWN = "unknown"

_NGRAM_LENGTHS = (1, 2, 3)
_VARIANTS_PER_CLASS = 300
_HOLDOUT_INTERVAL = 4
_MAX_BACKGROUND_LENGTH = 2000
# Minimum number of shared bigrams for a template fragment to score as a full match.
_MIN_FRAGMENT_LENGTH = 8
_CONFIRMATION_THRESHOLD = 0.8
_WORD = re.compile(r"[^\W_]+")
_STATEMENT_TYPE = "struct<family: string, start: int, end: int, probability: double, similarity: double, confirmed: boolean>"

Templates = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class LicenseModel:
    """Linear licence classifier. ``weights`` has shape (n_ngrams, n_classes), and class 0 is ``unknown``."""

    classes: tuple[str, ...]
    ngrams: HashSet
    template_pairs: Mapping[str, list[set]]
    weights: np.ndarray
    biases: np.ndarray

    def features(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph and feature indices of in-vocabulary n-grams, deduplicated per paragraph."""
        words = Words(paragraphs)
        n_features = len(self.ngrams.hashes)
        flat_indices = []
        for starts, hashes in map(words.ngrams, _NGRAM_LENGTHS):
            matched, feature_ids = self.ngrams.find(hashes)
            flat_indices.append(words.rows[starts[matched]] * n_features + feature_ids)
        return np.divmod(np.unique(np.concatenate(flat_indices)), n_features)

    def logits(self, paragraphs: pa.Array) -> np.ndarray:
        """Return logits with shape (n_paragraphs, n_classes)."""
        rows, feature_ids = self.features(paragraphs)
        scores = [
            np.bincount(rows, class_weights[feature_ids], len(paragraphs))
            for class_weights in self.weights.T
        ]
        return np.column_stack(scores) + self.biases

    def similarity(self, paragraph: str, families: Iterable[str]) -> float:
        """Return the highest bigram overlap coefficient between the paragraph and any template in ``families``."""
        bigrams = _extract_bigrams(paragraph)
        effective_size = max(len(bigrams), _MIN_FRAGMENT_LENGTH)
        templates = (
            template
            for family in families
            for template in self.template_pairs[family]
            if template
        )
        return max(
            (
                len(bigrams & template) / min(len(template), effective_size)
                for template in templates
            ),
            default=0.0,
        )


def fit_licenses(
    docs: DataFrame, templates: Templates = TEMPLATES, background_paragraphs: int = 2000
) -> LicenseModel:
    """Train on per-family ``templates``, sampling up to ``background_paragraphs`` negative examples from ``docs``.

    Sampled paragraphs that resemble a template are excluded. An empty corpus uses only the built-in negatives.
    """
    words = Words(
        pa.array(
            [
                *HARD_NEGATIVES,
                *CONTEXT_PHRASES,
                *(text for texts in templates.values() for text in texts),
            ]
        )
    )
    ngrams = HashSet(
        np.unique(
            np.concatenate([words.ngrams(length)[1] for length in _NGRAM_LENGTHS])
        )
    )
    classes = (UNKNOWN, *templates)
    bigrams = {
        name: list(map(_extract_bigrams, texts)) for name, texts in templates.items()
    }
    model = LicenseModel(
        classes,
        ngrams,
        bigrams,
        np.zeros((len(ngrams.hashes), len(classes))),
        np.zeros(len(classes)),
    )

    sampled = _sample_paragraphs(docs, background_paragraphs)
    background = [
        text
        for text in sampled
        if model.similarity(text, templates) < _CONFIRMATION_THRESHOLD / 2
    ]
    examples = [
        *_augment_examples(
            [HARD_NEGATIVES + CONTEXT_PHRASES, *templates.values()], background
        ),
        *product([0], background),
    ]
    train_examples = [
        example for index, example in enumerate(examples) if index % _HOLDOUT_INTERVAL
    ]
    return _calibrate(
        _train(docs.sparkSession, model, train_examples), examples[::_HOLDOUT_INTERVAL]
    )


def with_licenses(
    docs: DataFrame, model: LicenseModel, min_probability: float = 0.5
) -> DataFrame:
    """Add ``license_statements``, ``license_families`` (the confirmed families, sorted) and ``license``.

    A statement is the span of a paragraph whose predicted ``family`` reaches ``min_probability``, along with its
    ``probability``, its ``similarity`` to the family's templates and a ``confirmed`` flag based on that similarity.
    ``license`` is the family of the most probable confirmed statement (earliest on ties), or ``unknown`` if none.

    Every paragraph of every row is classified, regardless of id or length. Null or empty text has no statements.
    """

    def detect_licenses(texts: pa.Array) -> tuple[list, list, list]:
        lines = pc.split_pattern(texts, "\n")
        paragraphs = lines.flatten()
        rows = pc.list_parent_indices(lines).to_numpy()
        lengths = pc.utf8_length(paragraphs).to_numpy()
        starts = np.cumsum(lengths + 1) - (lengths + 1)
        starts -= starts[np.searchsorted(rows, rows)]
        probabilities = np.exp(_log_softmax(model.logits(paragraphs)))
        predictions = probabilities.argmax(axis=1)
        confidence = probabilities.max(axis=1)

        statements = [[] for _ in texts]
        confirmed = [[] for _ in texts]
        for line in np.flatnonzero((predictions > 0) & (confidence >= min_probability)):
            family, span = model.classes[predictions[line]], (
                starts[line],
                starts[line] + lengths[line],
            )
            similarity = model.similarity(paragraphs[line].as_py(), [family])
            statements[rows[line]].append(
                (
                    family,
                    *span,
                    confidence[line],
                    similarity,
                    similarity >= _CONFIRMATION_THRESHOLD,
                )
            )
            if similarity >= _CONFIRMATION_THRESHOLD:
                confirmed[rows[line]].append((-confidence[line], line, family))
        families = [sorted({family for *_, family in matches}) for matches in confirmed]
        return (
            statements,
            families,
            [min(matches)[-1] if matches else UNKNOWN for matches in confirmed],
        )

    schema = f"license_statements array<{_STATEMENT_TYPE}>, license_families array<string>, license string"
    return annotate(docs, lambda: detect_licenses, schema)


def _extract_bigrams(text: str) -> set[tuple[str, str]]:
    return set(pairwise(_WORD.findall(text.lower())))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def _sample_paragraphs(docs: DataFrame, limit: int) -> list[str]:
    sampled_docs = bounded_sample(
        docs.select("doc_id", "text"), limit, uniform_draw("doc_id", "text")
    )
    paragraphs = sampled_docs.select(
        explode(split(sanitized_text(), "\n")).alias("paragraph")
    )
    short_paragraphs = paragraphs.filter(
        F.length("paragraph") <= _MAX_BACKGROUND_LENGTH
    ).distinct()
    return [
        row["paragraph"]
        for row in short_paragraphs.orderBy(xxhash64("paragraph")).take(limit)
    ]


def _augment_examples(
    class_texts: Sequence[Sequence[str]], background: Sequence[str]
) -> Iterator[tuple[int, str]]:
    """Yield labelled texts with random surrounding context. Long texts also get random cropping and word dropout."""
    rng = random.Random(0)

    def sample_context() -> list[str]:
        source = rng.choice([[""], CONTEXT_PHRASES, background or [""]])
        return rng.choice(source).split()[: rng.randint(1, 40)]

    for (label, texts), _ in product(
        enumerate(class_texts), range(_VARIANTS_PER_CLASS)
    ):
        words = rng.choice(texts).split()
        if len(words) > 2 * _MIN_FRAGMENT_LENGTH:
            length = rng.randint(_MIN_FRAGMENT_LENGTH + 1, len(words))
            start = rng.randint(0, len(words) - length)
            words = [
                word for word in words[start : start + length] if rng.random() > 0.05
            ]
        yield label, " ".join(sample_context() + words + sample_context())


def _train(
    spark: SparkSession, model: LicenseModel, examples: Sequence[tuple[int, str]]
) -> LicenseModel:
    labels, texts = zip(*examples)
    rows, feature_ids = model.features(pa.array(texts))
    terms = [
        part.tolist()
        for part in np.split(
            feature_ids.astype(str), np.searchsorted(rows, range(1, len(texts)))
        )
    ]
    train_df = create_small_df(
        spark, list(zip(labels, terms)), "label bigint, terms array<string>"
    ).coalesce(1)
    vocabulary = [str(feature_id) for feature_id in range(len(model.weights))]
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "features"
    ).transform(train_df)
    fitted = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    ).fit(vectors)
    return replace(
        model,
        weights=fitted.coefficientMatrix.toArray().T,
        biases=fitted.interceptVector.toArray(),
    )


def _calibrate(model: LicenseModel, holdout: Sequence[tuple[int, str]]) -> LicenseModel:
    """Apply the temperature and ``unknown`` bias that minimize holdout log loss, found by grid search.

    Labels are smoothed as in Platt scaling, so perfectly separable examples do not make the model overconfident.
    """
    labels, texts = zip(*holdout)
    logits = model.logits(pa.array(texts))
    one_hot = np.eye(len(model.classes))
    smoothing = 1 / (np.bincount(labels)[list(labels), None] + 2)
    targets = (1 - smoothing) * one_hot[list(labels)] + smoothing / len(model.classes)

    def log_loss(params: tuple[float, float]) -> float:
        temperature, bias = params
        return -(targets * _log_softmax(logits / temperature + bias * one_hot[0])).sum()

    temperature, bias = min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)), key=log_loss
    )
    return replace(
        model,
        weights=model.weights / temperature,
        biases=model.biases / temperature + bias * one_hot[0],
    )
