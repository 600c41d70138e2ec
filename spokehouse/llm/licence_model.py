"""Paragraph-level licence family classifier: multinomial logistic regression on sparse word n-grams."""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.columns import let
from spokehouse.llm.licence_catalog import (
    FAMILIES,
    HARD_NEGATIVES,
    OTHER_LICENCE_NAMES,
    STATEMENT_TEMPLATES,
)
from spokehouse.llm.tasks import checkpoint_reliably
from spokehouse.operators.frames import one_row

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *FAMILIES)

# Number of training variants per notice. N-gram dropout applies to all but the first.
N_AUGMENTATIONS = 5
DROPOUT_PERCENT = 15

# Excluded from the vocabulary as unigrams, but still allowed in bigrams.
_STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with".split()
)

# Sampled paragraphs matching this pattern may state a licence, so they cannot be used as negative examples.
_LICENCE_HINT_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|public domain|creative ?commons|gpl|\bcc[ -]?(by|0)"


def ngrams(text: Column) -> Column:
    """Return the lowercase unigrams and bigrams of a text, normalizing "licence" to "license"."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.concat(
            words,
            F.zip_with(
                words, next_words, lambda left, right: F.concat_ws(" ", left, right)
            ),
        )

    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return let(
        F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0), append_bigrams
    )


def literal_table(spark: SparkSession, rows: Iterable[dict], fields: str) -> DataFrame:
    """Build a DataFrame of up to a few thousand rows from a single JSON literal, avoiding Python workers."""
    return one_row(spark).select(
        F.inline(F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{fields}>>"))
    )


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated linear classifier over CLASSES.

    A paragraph's logits are the `intercepts` plus the `weights` (ngram, weights) of its n-grams. The vocabulary comes
    from the catalog and has under two thousand n-grams regardless of the corpus, so it can be broadcast.
    """

    weights: DataFrame
    intercepts: list[float]
    held_out_accuracy: float

    @classmethod
    def train(cls, paragraphs: DataFrame, sample_size: int) -> Self:
        """Train on the catalog's notices, with up to `sample_size` hash-sampled `paragraph` values as negatives.

        A fifth of the examples is held out to fit the temperature and the bias of the unknown class.
        """
        spark = paragraphs.sparkSession
        notices = literal_table(
            spark, _generate_notices(), "label int, number int, text string"
        )
        notices = notices.withColumn("ngrams", ngrams(F.col("text")))
        catalog_ngrams = {
            row.ngram
            for row in notices.select(F.explode("ngrams").alias("ngram"))
            .distinct()
            .collect()
        }
        vocabulary = sorted(catalog_ngrams.difference(_STOP_WORDS))

        examples = _augment_notices(notices).union(
            _sample_negative_examples(paragraphs, sample_size)
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "ngrams", "features", binary=True
        )
        # The training set is small. A single sorted partition makes each pass one task and the weights reproducible.
        examples = vectorizer.transform(
            checkpoint_reliably(
                examples.repartition(1).sortWithinPartitions("draw", "label")
            )
        )
        is_held_out = F.pmod("draw", F.lit(5)) == 0
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=40
        )
        model = estimator.fit(examples.filter(~is_held_out))

        held_out = model.transform(examples.filter(is_held_out)).select(
            vector_to_array("rawPrediction"), "label"
        )
        logits, labels = map(np.array, zip(*held_out.collect()))
        scale, bias = _calibrate(logits, labels)
        coefficients = (scale * model.coefficientMatrix.toArray().T).round(5).tolist()
        rows = (
            {"ngram": ngram, "weights": weights}
            for ngram, weights in zip(vocabulary, coefficients)
        )
        return cls(
            checkpoint_reliably(
                literal_table(spark, rows, "ngram string, weights array<double>")
            ),
            (scale * model.interceptVector.toArray() + bias).tolist(),
            float(np.mean((scale * logits + bias).argmax(axis=1) == labels)),
        )

    def classify(self, paragraphs: DataFrame, key_cols: list[str]) -> DataFrame:
        """Return the in-vocabulary `ngrams` and the `probabilities` of CLASSES for each `paragraph`.

        Paragraphs with no in-vocabulary n-grams are omitted.
        """
        weights = F.broadcast(self.weights)
        exploded = paragraphs.select(
            *key_cols, F.explode(ngrams(F.col("paragraph"))).alias("ngram")
        )
        features = (
            exploded.join(weights, "ngram", "left_semi")
            .distinct()
            .join(weights, "ngram")
        )
        logits = (
            F.sum(F.col("weights")[i]) + intercept
            for i, intercept in enumerate(self.intercepts)
        )
        scored = features.groupBy(*key_cols).agg(
            F.collect_list("ngram").alias("ngrams"), F.array(*logits).alias("logits")
        )
        return scored.select(
            *key_cols, "ngrams", _softmax(F.col("logits")).alias("probabilities")
        )


def _softmax(logits: Column) -> Column:
    exp_logits = let(
        F.array_max(logits),
        lambda max_logit: F.transform(logits, lambda logit: F.exp(logit - max_logit)),
    )
    total = F.aggregate(exp_logits, F.lit(0.0), lambda acc, x: acc + x)
    return let(
        total, lambda denominator: F.transform(exp_logits, lambda x: x / denominator)
    )


def _generate_notices() -> Iterator[dict]:
    for label, (names, passages) in enumerate(
        [(OTHER_LICENCE_NAMES, HARD_NEGATIVES), *FAMILIES.values()]
    ):
        statements = (
            template.format(name) for name in names for template in STATEMENT_TEMPLATES
        )
        # Oversample passages so that each has the same weight as a name, which appears once per template.
        for number, text in enumerate(
            (*statements, *passages * len(STATEMENT_TEMPLATES))
        ):
            yield {"label": label, "number": number, "text": text}


def _augment_notices(notices: DataFrame) -> DataFrame:
    variants = notices.withColumn(
        "variant", F.explode(F.sequence(F.lit(1), F.lit(N_AUGMENTATIONS)))
    )
    variant_hash = F.xxhash64("label", "number", "variant")

    def should_keep(ngram: Column) -> Column:
        return (F.col("variant") == 1) | (
            F.pmod(F.xxhash64(variant_hash, ngram), F.lit(100)) >= DROPOUT_PERCENT
        )

    return variants.select(
        "label",
        variant_hash.alias("draw"),
        F.filter("ngrams", should_keep).alias("ngrams"),
    )


def _sample_negative_examples(paragraphs: DataFrame, sample_size: int) -> DataFrame:
    hashed = paragraphs.select(
        F.xxhash64(*paragraphs.columns).alias("draw"), "paragraph"
    )
    sample = (
        hashed.orderBy("draw")
        .limit(sample_size)
        .filter(~F.col("paragraph").rlike(_LICENCE_HINT_PATTERN))
    )
    return sample.select(
        F.lit(0).alias("label"),
        "draw",
        F.array_distinct(ngrams(F.col("paragraph"))).alias("ngrams"),
    )


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and unknown-class bias that minimize log loss.

    As in Platt scaling, the targets are smoothed so that the scale stays finite on separable examples.
    """
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(CLASSES))[labels] * (1 - smoothing) + smoothing / len(CLASSES)

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        calibrated = params[0] * logits + params[1]
        return (
            np.logaddexp.reduce(calibrated, axis=1).sum() - (targets * calibrated).sum()
        )

    unknown_one_hot = np.eye(len(CLASSES))[CLASSES.index(UNKNOWN)]
    grid = (
        (scale, bias * unknown_one_hot)
        for scale in np.geomspace(0.5, 4, 13)
        for bias in np.linspace(-3, 3, 13)
    )
    return min(grid, key=log_loss)
