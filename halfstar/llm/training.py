"""Shared classifier training utilities: label joins, sampling and logistic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import text_or_empty
from halfstar.operators.joins import lookup
from halfstar.storage.scratch import (
    SizedTable,
    materialize,
    create_local_df,
    to_scratch,
)

# A text counts as long if it exceeds the sample's byte budget divided by this number.
_LONG_TEXTS_PER_SAMPLE = 16

_NEWTON_STEPS = 100
_NEWTON_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelledTexts:
    """Untruncated texts with a `label` of 0 or 1, and the per-label counts before sampling."""

    rows: DataFrame
    n_labelled: tuple[int, int]

    @property
    def base_rate(self) -> float:
        """The fraction of positive labels, Laplace-smoothed so that it is never 0 or 1."""
        return (self.n_labelled[1] + 1) / (sum(self.n_labelled) + 2)

    def to_arrays(self, features: Column, n_features: int) -> tuple[np.ndarray, ...]:
        """Collect the feature matrix, the labels and sample weights that restore the base rate."""
        table = (
            self.rows.select("doc_id", "label", features.alias("x"))
            .toArrow()
            .sort_by("doc_id")
        )
        labels = table["label"].to_numpy()
        values = (
            table["x"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
        )
        class_priors = np.array([1 - self.base_rate, self.base_rate])
        weights = (
            class_priors[labels]
            * len(labels)
            / np.bincount(labels, minlength=2)[labels]
        )
        return values, labels, weights


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model and its final regularised training `loss`."""

    slopes: np.ndarray
    intercept: float
    loss: float

    @classmethod
    def fit(
        cls, x: np.ndarray, y: np.ndarray, weights: np.ndarray, penalty: float
    ) -> "Logistic":
        """Fit by Newton's method on standardised features with an L2 penalty.

        Empty input gives a model that always predicts a probability of 0.5.
        """
        if len(y) == 0:
            return cls(np.zeros(x.shape[1]), 0.0, 0.0)
        mean, std = x.mean(axis=0), x.std(axis=0)
        std = np.where(std > 1e-9, std, np.inf)
        design = np.column_stack([(x - mean) / std, np.ones(len(y))])

        def compute_loss(beta: np.ndarray) -> float:
            log_odds = design @ beta
            return (
                weights @ (np.logaddexp(0, log_odds) - y * log_odds)
                + penalty * beta @ beta / 2
            )

        beta = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            p = sigmoid(design @ beta)
            hessian = design.T * (weights * p * (1 - p)) @ design + penalty * np.eye(
                len(beta)
            )
            step = np.linalg.solve(
                hessian, design.T @ (weights * (y - p)) - penalty * beta
            )
            while compute_loss(beta + step) > compute_loss(beta):
                step /= 2
            beta += step
            if np.abs(step).max() < _NEWTON_TOLERANCE:
                break
        slopes = beta[:-1] / std
        return cls(slopes, float(beta[-1] - slopes @ mean), compute_loss(beta))

    @classmethod
    def fit_table(cls, df: DataFrame, penalty: float) -> "Logistic":
        """Like `fit`, for a DataFrame of any size with one feature `x`, a `label` and a `weight`."""
        x, label, weight = map(F.col, ("x", "label", "weight"))
        n_rows, total = _deterministic_sums(df, F.lit(1), x)
        if n_rows == 0:
            return cls(np.zeros(1), 0.0, 0.0)
        mean = total / n_rows
        std = (_deterministic_sums(df, (x - mean) ** 2)[0] / n_rows) ** 0.5
        std = std if std > 1e-9 else np.inf
        z = (x - mean) / std

        def compute_loss_and_step(beta: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = z * float(beta[0]) + float(beta[1])
            softplus = F.greatest(log_odds, F.lit(0.0)) + F.log1p(
                F.exp(-F.abs(log_odds))
            )
            p = F.exp(log_odds - softplus)
            residual, variance = label - p, p * (1 - p)
            terms = (
                softplus - label * log_odds,
                residual * z,
                residual,
                variance * z * z,
                variance * z,
                variance,
            )
            loss, *gradient, h00, h01, h11 = _deterministic_sums(
                df, *(weight * term for term in terms)
            )
            hessian = np.array([[h00, h01], [h01, h11]]) + penalty * np.eye(2)
            step = np.linalg.solve(hessian, gradient - penalty * beta)
            return loss + penalty * beta @ beta / 2, step

        beta = np.zeros(2)
        loss, step = compute_loss_and_step(beta)
        for _ in range(_NEWTON_STEPS):
            if np.abs(step).max() < _NEWTON_TOLERANCE:
                break
            new_loss, new_step = compute_loss_and_step(beta + step)
            if new_loss > loss * (1 + _NEWTON_TOLERANCE):
                step /= 2
            else:
                beta, loss, step = beta + step, new_loss, new_step
        slopes = beta[:1] / std
        return cls(slopes, float(beta[1] - slopes[0] * mean), loss)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return x @ self.slopes + self.intercept


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def hash_sample(df: DataFrame, key: str, n_rows: int, limit: int) -> DataFrame:
    """Sample up to `limit` of the `n_rows` rows by smallest key hash, added as column `draw`."""
    hashed_df = df.withColumn("draw", F.xxhash64(key) / 2.0**64 + 0.5)
    if n_rows <= limit:
        return hashed_df
    # Pre-filter so that the number of rows merged in a single task stays near the limit.
    return (
        hashed_df.where(F.col("draw") <= (2 * limit + 20) / n_rows)
        .orderBy("draw", key)
        .limit(limit)
    )


def join_all_labelled(docs: DataFrame, labels: DataFrame) -> LabelledTexts:
    """Join all labelled documents to their labels, treating IDs and labels as `sample_labelled` does.

    Only texts with duplicate IDs go through the deduplicating aggregation.
    """
    unique_labels, label_counts = _deduplicate_labels(labels)
    ids = lookup(docs.select("doc_id"), unique_labels, how="inner").groupBy(
        "doc_id", "label"
    )
    ids = materialize(
        ids.agg((F.count("*") > 1).alias("recurs")), "doc_id", n=F.count_if("recurs")
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    labelled_df = lookup(
        texts_df,
        ids.where(~F.col("recurs")).select("label"),
        how="inner",
        read_again=True,
    )
    if n_duplicate_ids := ids.stats["n"]:
        duplicates_df = lookup(
            texts_df, ids.where(F.col("recurs"), n_duplicate_ids), how="inner"
        )
        deduplicated_df = duplicates_df.groupBy("doc_id", "label").agg(
            F.max("text").alias("text")
        )
        labelled_df = labelled_df.unionByName(to_scratch(deduplicated_df))
    return LabelledTexts(labelled_df, label_counts)


def sample_labelled(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int | None = None
) -> LabelledTexts:
    """Sample up to `max_rows` untruncated texts per label, totalling at most `max_bytes` per label.

    `labels` has `doc_id` and `label`. Null IDs and labels other than 0 and 1 are ignored. Duplicate
    IDs are deduplicated by taking the maximum label and the maximum text. Very long texts are
    included only if they fit in the byte budget left after the others.
    """
    unique_labels, label_counts = _deduplicate_labels(labels)
    negatives_df, positives_df = (
        hash_sample(
            unique_labels.frame.where(F.col("label") == label),
            "doc_id",
            count,
            max_rows,
        )
        for label, count in enumerate(label_counts)
    )
    sampled_labels = materialize(negatives_df.union(positives_df), "doc_id")
    texts_df = lookup(docs.select("doc_id", "text"), sampled_labels, how="inner")
    sample_df = to_scratch(
        texts_df.groupBy("doc_id", "label", "draw").agg(
            F.max(text_or_empty()).alias("text")
        )
    )
    return LabelledTexts(
        sample_df if max_bytes is None else _limit_total_bytes(sample_df, max_bytes),
        label_counts,
    )


def _deduplicate_labels(labels: DataFrame) -> tuple[SizedTable, tuple[int, int]]:
    """Return the maximum valid label for each ID, and the number of IDs labelled 0 and 1."""
    valid_df = labels.where(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    deduplicated_df = valid_df.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    table = materialize(
        deduplicated_df, "doc_id", n_ones=F.count_if(F.col("label") == 1)
    )
    return table, (table.n_rows - table.stats["n_ones"], table.stats["n_ones"])


def _deterministic_sums(df: DataFrame, *terms: Column) -> list[float]:
    """Sum each term as a decimal, since floating-point sums depend on the order of the rows."""
    sums = df.agg(*(F.sum(term.cast("decimal(38, 20)")) for term in terms)).first()
    return [float(total or 0) for total in sums]


def _limit_total_bytes(df: DataFrame, max_bytes: int) -> DataFrame:
    """Greedily fill each label's byte budget in `draw` order, skipping texts that do not fit.

    Texts that would take a large part of the budget are considered last, shortest first.
    """
    sort_key = F.greatest(
        F.octet_length("text"), F.lit(max_bytes // _LONG_TEXTS_PER_SAMPLE)
    )
    sizes_df = df.select(sort_key, "draw", "doc_id", "label", F.octet_length("text"))
    used_bytes, skipped_ids = [0, 0], []
    for *_, doc_id, label, size in sorted(sizes_df.collect()):
        if used_bytes[label] + size <= max_bytes:
            used_bytes[label] += size
        else:
            skipped_ids.append((doc_id,))
    skipped_ids = create_local_df(
        df.sparkSession, skipped_ids, df.select("doc_id").schema.toDDL()
    )
    return df.join(F.broadcast(skipped_ids), "doc_id", "left_anti")
