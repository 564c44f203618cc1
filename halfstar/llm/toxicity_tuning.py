"""Hyperparameter tuning for the toxicity model by cross-validation on the training labels."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.vectors import from_matrix
from halfstar.llm.batches import WorkerResource, map_texts
from halfstar.llm.toxicity import (
    CALIBRATION_PENALTY,
    THRESHOLD,
    UNKNOWN_SHARE,
    ClassModels,
    ToxicitySettings,
    gather_counts,
    fit_smoothed_models,
)
from halfstar.llm.training import LabelledTexts, Logistic, sigmoid, sample_labelled
from halfstar.storage.scratch import scratch_scope, create_local_df

N_FOLDS = 4

# Per-class size limits for the labelled sample used to compare settings.
MAX_ROWS_PER_CLASS = 10_000
MAX_BYTES_PER_CLASS = 32 << 20

# Each search grid is a geometric series that extends well past the useful range at both ends.
EVIDENCE_LEVELS = (4.0, 5.7, 8.0, 11.3, 16.0, 22.6, 32.0)
PRIOR_WORDS = (8, 16, 32, 64, 128, 256, 512, 1024, 2048)

_TRIAL_SCHEMA = """
    min_evidence double, prior_words long, log_loss double, n_missed long, n_false_alarms long
"""


@scratch_scope()
def cross_validate_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    evidence_levels: Sequence[float] = EVIDENCE_LEVELS,
    prior_words: Sequence[int] = PRIOR_WORDS,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Run a grid search and return held-out metrics per combination of settings, best first.

    Uses a bounded sample of the labelled texts. Folds are assigned by text hash, so duplicates
    share a fold. Counts are computed once per fold and reused for all settings.
    """
    sample = sample_labelled(docs, labels, MAX_ROWS_PER_CLASS, MAX_BYTES_PER_CLASS)
    fold_col = F.pmod(F.xxhash64("text"), F.lit(n_folds))
    folds, _, _ = sample.to_arrays(F.array(fold_col), 1)
    totals: Counter[ToxicitySettings] = Counter()
    for fold in range(n_folds):
        with scratch_scope():
            counts = gather_counts(sample.rows.where(fold_col != fold))
        held_out = folds[:, 0] == fold
        for min_evidence in evidence_levels:
            evidence, y_true, weights = _score_sample(
                fit_smoothed_models(*counts, min_evidence), sample
            )
            for settings in (ToxicitySettings(min_evidence, n) for n in prior_words):
                ratios = settings.per_word(evidence)
                calibration = _fit_calibration(
                    ratios[~held_out], y_true[~held_out], weights[~held_out]
                )
                log_odds = calibration.log_odds(ratios[held_out])
                totals[settings] += _error_metrics(
                    log_odds, y_true[held_out], weights[held_out] / len(y_true)
                )
    trials = [
        (*astuple(params), loss, int(fn), int(fp))
        for params, (loss, fn, fp) in totals.items()
    ]
    return create_local_df(docs.sparkSession, trials, _TRIAL_SCHEMA).orderBy("log_loss")


def select_best_settings(trials: DataFrame) -> ToxicitySettings:
    """Return the settings with the lowest log loss, breaking ties by the most conservative."""
    best = trials.orderBy(
        "log_loss", F.desc("min_evidence"), F.desc("prior_words")
    ).first()
    return ToxicitySettings(best.min_evidence, best.prior_words)


def _score_sample(models: ClassModels, sample: LabelledTexts) -> tuple[np.ndarray, ...]:
    """Return the evidence, label and sample weight of each sampled text."""
    worker_models = WorkerResource(sample.rows.sparkSession, lambda: models)

    def compute_evidence(texts: pa.Array) -> pa.Array:
        return from_matrix(worker_models.get().evidence(texts))

    return sample.to_arrays(map_texts("text", compute_evidence, "array<double>"), 2)


def _fit_calibration(
    ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Logistic:
    """Fit the same calibration as `fit_toxicity`, on local arrays."""
    if 0 in labels:
        ratios = np.vstack([ratios, [0.0]])
        labels = np.append(labels, 0)
        weights = np.append(weights, UNKNOWN_SHARE * weights.sum())
    return Logistic.fit(ratios, labels, weights, CALIBRATION_PENALTY)


def _error_metrics(
    log_odds: np.ndarray, y_true: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    flagged = sigmoid(log_odds) >= THRESHOLD
    loss = weights @ (np.logaddexp(0, log_odds) - y_true * log_odds)
    return np.array(
        [loss, np.sum(~flagged & (y_true == 1)), np.sum(flagged & (y_true == 0))]
    )
