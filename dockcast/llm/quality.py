"""Document quality classifier trained with positive-unlabeled (PU) learning, so no negative labels are needed.

Given the class prior ``prior`` (the fraction of good documents in the corpus), the sigmoid-loss risk of a score s is

    prior * mean(1 - s, trusted) + max(0, mean(s, corpus) - prior * mean(s, trusted))

The second term is an unbiased estimate of the loss on the negative class, clamped at zero (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator"). The prior is re-estimated after every step from the
two score distributions (Garg et al., "Mixture Proportion Estimation and PU Learning").

Training is full-batch. Features are extracted once, and each step aggregates them into about a thousand sums.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from dockcast.array_sums import sum_arrays
from dockcast.frames import join_large
from dockcast.llm import text_statistics
from dockcast.llm.batches import as_matrix, as_text, map_texts
from dockcast.llm.columns import column_named, unique_column_name
from dockcast.sources.scratch import materialize

N_WEIGHTS = len(text_statistics.STATISTIC_NAMES) + 1
# Logit thresholds at which the trusted and corpus score distributions are compared.
MARGIN_THRESHOLDS = np.linspace(-16, 16, 257)
# Estimate the prior only at thresholds with at least this recall on the trusted documents. Higher thresholds would
# treat the few documents that the model fits best as the entire positive class.
MIN_TRUSTED_RECALL = 0.95
_CONFIDENCE = 0.9
# Divided by the number of trusted documents and added to the ridge penalty, since small samples overfit easily.
_SMALL_SAMPLE_PENALTY = 0.01


def score_quality(
    docs: DataFrame, trusted: DataFrame, columns: Sequence[str] | None = None, **options
) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 if the score is at least 0.5) to every row.

    ``trusted`` holds the ``doc_id`` of each positive example; null, duplicate and unknown ids are ignored. All of
    ``docs`` is used as the unlabeled set. Scores depend only on ``text``, with null treated as empty. ``columns``
    selects the input columns to return (default: all); omitting ``text`` avoids materializing it. ``options`` are
    passed to ``fit_quality_model``.

    If there are no trusted documents, the model is untrained and every score is 0.5.
    """
    features_col = unique_column_name(docs, "features")
    output_cols = docs.columns if columns is None else columns
    stored_cols = map(column_named, dict.fromkeys(["doc_id", *output_cols]))
    featurized = materialize(
        docs.select(*stored_cols, feature_column().alias(features_col)),
        compression="zstd",
    )
    corpus = featurized.select("doc_id", col(features_col).alias("features"))
    positives = materialize(
        join_large(corpus, trusted.select("doc_id"), "doc_id", "left_semi")
    )
    model = fit_quality_model(positives, corpus, **options)
    scored = featurized.select(
        *map(column_named, output_cols), features_col
    ).withColumn("score", model.score(col(features_col)))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int")).drop(
        features_col
    )


def feature_column() -> Column:
    """Build the feature vector for ``text``: a bias term and the statistics, square-rooted to stabilize variance."""
    compute_statistics = text_statistics.text_statistics
    return map_texts(
        lambda text: [1.0, *map(math.sqrt, compute_statistics(as_text(text)))],
        "array<float>",
    )


@dataclass(frozen=True)
class QualityModel:
    """Linear model weights and the estimated class prior of the training corpus."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features: Column) -> Column:
        """Return the quality score for a feature vector built by ``feature_column()``."""
        margin = sum(
            features[index] * weight for index, weight in enumerate(self.weights)
        )
        return 1 / (1 + exp(-margin))


def fit_quality_model(
    positives: DataFrame, corpus: DataFrame, steps: int = 8, ridge: float = 1e-4
) -> QualityModel:
    """Minimise the non-negative risk in ``steps`` passes over two materialized DataFrames of ``features``.

    The positives do not have to be a subset of the corpus.
    """
    examples = positives.select("features", lit(True).alias("trusted")).union(
        corpus.select("features", lit(False))
    )
    return minimise_risk(lambda weights: _summarise(examples, weights), steps, ridge)


class Summary(NamedTuple):
    """Row count and mean training statistics for a set of documents under given weights."""

    n_rows: float
    score: float
    gradient: np.ndarray
    curvature: np.ndarray
    share_above: np.ndarray

    @staticmethod
    def sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a batch's partial aggregates as a flat vector that can be summed across batches and tasks."""
        margins = features @ weights
        scores = 0.5 + 0.5 * np.tanh(margins / 2)
        derivatives = scores * (1 - scores)
        histogram = np.bincount(
            np.searchsorted(MARGIN_THRESHOLDS, margins),
            minlength=len(MARGIN_THRESHOLDS) + 1,
        )
        curvature = (features.T * derivatives) @ features
        return np.concatenate(
            [
                [len(scores), scores.sum()],
                derivatives @ features,
                curvature.ravel(),
                histogram,
            ]
        )

    @classmethod
    def of(cls, sums: np.ndarray) -> "Summary":
        means = sums[1:] / max(sums[0], 1)
        [score], gradient, curvature, histogram = np.split(
            means, np.cumsum([1, N_WEIGHTS, N_WEIGHTS**2])
        )
        return cls(
            sums[0],
            score,
            gradient,
            curvature.reshape(N_WEIGHTS, -1),
            np.cumsum(histogram[::-1]),
        )


def minimise_risk(
    summarise: Callable[[np.ndarray], tuple[Summary, Summary]], steps: int, ridge: float
) -> QualityModel:
    """Run Newton-like steps and return the iterate with the lowest regularized risk under the final prior.

    The sigmoid's first derivative bounds its second, so using it as the curvature keeps the step size conservative.
    """
    if steps < 2 or ridge <= 0:
        raise ValueError(
            "Fitting takes at least two steps and a positive ridge penalty"
        )
    weights, prior, history = np.zeros(N_WEIGHTS), 0.5, []
    for step in range(steps):
        trusted, corpus = summarise(weights)
        if not trusted.n_rows:
            return QualityModel(tuple(weights.tolist()), math.nan)
        prior = estimate_prior(trusted, corpus) if step else prior
        history.append((weights, trusted.score, corpus.score))
        penalty = ridge + _SMALL_SAMPLE_PENALTY / trusted.n_rows
        gradient = penalty * weights - prior * trusted.gradient
        if corpus.score >= prior * trusted.score:
            gradient += corpus.gradient - prior * trusted.gradient
        weights = weights - np.linalg.solve(
            corpus.curvature + penalty * np.eye(N_WEIGHTS), gradient
        )
    risks = [
        non_negative_risk(prior, *scores) + penalty / 2 * (weights @ weights)
        for weights, *scores in history
    ]
    return QualityModel(tuple(history[np.argmin(risks)][0].tolist()), prior)


def non_negative_risk(prior: float, trusted_score: float, corpus_score: float) -> float:
    return prior * (1 - trusted_score) + max(0.0, corpus_score - prior * trusted_score)


def estimate_prior(trusted: Summary, corpus: Summary) -> float:
    """Estimate the class prior, i.e. the fraction of good documents in the corpus.

    At a threshold that only good documents exceed, the corpus pass rate is ``prior`` times the trusted pass rate; at
    any other threshold it is higher. The estimate is therefore the ratio of the two rates at the threshold that
    minimises the ratio's upper confidence bound.
    """
    margin_of_error = math.sqrt(math.log(4 / (1 - _CONFIDENCE)) / 2) * (
        trusted.n_rows**-0.5 + corpus.n_rows**-0.5
    )
    is_eligible = trusted.share_above >= MIN_TRUSTED_RECALL
    trusted_rates = trusted.share_above[is_eligible]
    corpus_rates = corpus.share_above[is_eligible]
    best_index = np.argmin((corpus_rates + margin_of_error) / trusted_rates)
    return min(1.0, float(corpus_rates[best_index] / trusted_rates[best_index]))


def _summarise(examples: DataFrame, weights: np.ndarray) -> tuple[Summary, Summary]:
    def compute_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            features = as_matrix(batch["features"]).astype(np.float64)
            is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            yield np.concatenate(
                [
                    Summary.sums(features[mask], weights)
                    for mask in (is_trusted, ~is_trusted)
                ]
            )

    size = 2 * len(Summary.sums(np.empty((0, N_WEIGHTS)), weights))
    return tuple(
        map(
            Summary.of,
            np.split(sum_arrays(examples, compute_partial_sums, size, np.float64), 2),
        )
    )
