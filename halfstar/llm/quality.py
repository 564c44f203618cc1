"""Document quality scoring with hierarchical empirical Bayes over hosts and paths.

A classifier scores each text from its surface and n-gram features. The prior is learned from other
documents on the same site: a path's rate of good documents is shrunk towards its host's rate, and
a host's rate towards the corpus mean. The shrinkage strength is estimated from the variance at
each level, so scores are unaffected when the site does not predict quality.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.vectors import from_matrix
from halfstar.llm.batches import WorkerResource, Ragged, map_texts
from halfstar.llm.training import Logistic, sample_labelled
from halfstar.llm.wording import (
    N_FEATURES,
    count_ngrams,
    scramble_letters,
    spelling_order,
    ngram_features,
)
from halfstar.llm.words import WHITE_SPACE, distinct_per_row, hash_shingles, hash_words
from halfstar.operators.joins import lookup
from halfstar.storage.scratch import materialize, scratch_scope, to_scratch

# Per-class size limits for the labelled sample.
MAX_ROWS_PER_CLASS = 20_000
MAX_BYTES_PER_CLASS = 64 << 20

# Labelled data rarely includes gibberish formatted like prose, and never covers every language.
# Each good text is therefore augmented with two variants, at VARIANT_WEIGHT times its weight: a
# scrambled negative, and a simulated foreign-language positive whose n-gram features are
# interpolated MIN_SCRIPT_FAMILIARITY of the way from the scrambled text's to the original's.
VARIANT_WEIGHT = 0.1
MIN_SCRIPT_FAMILIARITY = 1 / 3

# Prior strength is a pseudo-count of documents. Priors are clipped so neither class is ruled out.
PRIOR_STRENGTH_BOUNDS = (1.0, 1e9)
MIN_PRIOR = 1e-3

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    WHITE_SPACE,
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
N_SURFACE_FEATURES = 2 * len(_BYTE_CLASSES) + 9


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression on text length, repetition, character class and n-gram features."""

    model: Logistic
    wording_scores: WorkerResource[np.ndarray]
    base_rate: float

    def log_odds(self, text: Column | str) -> Column:
        """Return the log odds that a text is good, before applying any site prior."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.model.log_odds(_extract_features(texts, self.wording_scores.get()))
            )

        return map_texts(text, predict_batch, "double")


@dataclass(frozen=True)
class SitePriors:
    """The corpus-wide rate of good documents, and each level's prior strength as a pseudo-count."""

    mean: float
    host_strength: float
    path_strength: float


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
    max_bytes_per_class: int = MAX_BYTES_PER_CLASS,
) -> QualityClassifier:
    """Fit a classifier on a bounded sample of the documents with a `label` of 0 or 1 in `labels`.

    With no labels, every text gets even odds. Text in a writing system that appears in no positive
    example is scored like gibberish.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        unseen_table, *class_tables = score_tables.get()
        rows = np.hstack(
            [
                _extract_features(scramble_letters(texts), unseen_table),
                _extract_features(texts, *class_tables),
            ]
        )
        return from_matrix(rows)

    with scratch_scope():
        sample = sample_labelled(docs, labels, max_rows_per_class, max_bytes_per_class)
        ngram_counts = count_ngrams(sample.rows)
        score_tables = WorkerResource(
            docs.sparkSession, lambda: list(map(ngram_counts.scores, (None, 0, 1)))
        )
        block_ends = np.cumsum(
            [
                N_SURFACE_FEATURES + N_FEATURES,
                N_SURFACE_FEATURES,
                N_FEATURES,
                N_FEATURES,
            ]
        )
        x, y, weights = sample.to_arrays(
            map_texts("text", featurize, "array<double>"), block_ends[-1]
        )

    (scrambled, surface, ngrams_if_bad, ngrams_if_good), is_good = (
        np.hsplit(x, block_ends[:-1]),
        y == 1,
    )
    scrambled_ngrams = scrambled[:, N_SURFACE_FEATURES:]
    foreign = np.hstack(
        [
            surface,
            scrambled_ngrams
            + MIN_SCRIPT_FAMILIARITY * (ngrams_if_good - scrambled_ngrams),
        ]
    )
    labelled = np.hstack(
        [surface, np.where(is_good[:, None], ngrams_if_good, ngrams_if_bad)]
    )
    model = Logistic.fit(
        np.vstack([labelled, scrambled[is_good], foreign[is_good]]),
        np.append(y, np.repeat([0, 1], is_good.sum())),
        np.append(weights, np.tile(VARIANT_WEIGHT * weights[is_good], 2)),
        penalty=1.0,
    )
    return QualityClassifier(
        model, WorkerResource(docs.sparkSession, ngram_counts.scores), sample.base_rate
    )


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, host: Column, path: Column
) -> DataFrame:
    """Return `doc_id`, `score` and its components `text_score`, `host_quality` and `path_quality`.

    Rows with a null host belong to no site and use the corpus prior. A null path means the host's
    root. Null text is treated as empty, and each duplicate row counts towards its site.
    """
    predictions = docs.select(
        "doc_id",
        host.cast("string").alias("host"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        classifier.log_odds("text").alias("log_odds"),
    )
    return apply_site_priors(to_scratch(predictions), classifier.base_rate)


def apply_site_priors(predictions: DataFrame, base_rate: float) -> DataFrame:
    """Replace the `base_rate` prior in each row's `log_odds` with its `host` and `path` prior.

    The prior is a leave-one-out estimate, so a row's own evidence is not counted twice.
    """
    scored = predictions.withColumn("text_score", _sigmoid(F.col("log_odds")))
    score_sum, n = F.col("good"), F.col("n")
    path_stats = to_scratch(
        scored.groupBy("host", "path").agg(
            F.count("*").cast("double").alias("n"),
            F.sum("text_score").alias("good"),
            F.sum(F.col("text_score") ** 2).alias("squares"),
        )
    )
    priors = estimate_priors(path_stats, base_rate)
    with_priors = lookup(
        scored, materialize(_compute_path_priors(path_stats, priors), "host", "path")
    )

    def posterior_mean(n_good: Column, n_total: Column) -> Column:
        strength = F.col("strength")
        smoothed = (n_good + strength * F.col("expected")) / (n_total + strength)
        return F.coalesce(smoothed, F.lit(priors.mean))

    prior = posterior_mean(score_sum - F.col("text_score"), n - 1)
    prior = F.least(F.greatest(prior, F.lit(MIN_PRIOR)), F.lit(1 - MIN_PRIOR))
    logit_shift = F.log(prior / (1 - prior)) - math.log(base_rate / (1 - base_rate))
    return with_priors.select(
        "doc_id",
        _sigmoid(F.col("log_odds") + logit_shift).alias("score"),
        "text_score",
        F.coalesce("host_quality", F.lit(priors.mean)).alias("host_quality"),
        posterior_mean(score_sum, n).alias("path_quality"),
    )


def estimate_priors(path_stats: DataFrame, fallback_mean: float) -> SitePriors:
    """Estimate priors from host, path and document variance components (method of moments)."""
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "good", "squares")),
        F.count("*").alias("n_paths"),
        F.expr("sum(good * good / n) AS by_path"),
        F.expr("sum(n * n) AS path_n2"),
    )
    sum_exprs = {
        "n": "n",
        "n_paths": "n_paths",
        "n_hosts": "1",
        "good": "good",
        "by_row": "squares",
        "by_path": "by_path",
        "by_host": "good * good / n",
        "path_n2": "path_n2",
        "host_n2": "n * n",
        "path_size": "path_n2 / n",
    }
    stats = host_stats.agg(
        F.expr("sum(good) / sum(n) AS mean"),
        *(
            F.expr(f"sum({expr}) FILTER (WHERE host IS NOT NULL) AS {alias}")
            for alias, expr in sum_exprs.items()
        ),
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if stats.n is None:
        return SitePriors(
            fallback_mean if stats.mean is None else stats.mean,
            max_strength,
            max_strength,
        )

    def estimate_variance(sum_squares: float, divisor: float) -> float:
        return max(sum_squares, 0.0) / divisor if divisor > 0.5 else 0.0

    within_var = estimate_variance(
        stats.by_row - stats.by_path, stats.n - stats.n_paths
    )
    path_var = estimate_variance(
        stats.by_path - stats.by_host - (stats.n_paths - stats.n_hosts) * within_var,
        stats.n - stats.path_size,
    )
    explained_ss = (stats.n_hosts - 1) * within_var + (
        stats.path_size - stats.path_n2 / stats.n
    ) * path_var
    host_var = estimate_variance(
        stats.by_host - stats.good**2 / stats.n - explained_ss,
        stats.n - stats.host_n2 / stats.n,
    )
    host_strength, path_strength = (
        (
            min(max(within_var / between_var, min_strength), max_strength)
            if between_var
            else max_strength
        )
        for between_var in (host_var, path_var)
    )
    return SitePriors(stats.mean, host_strength, path_strength)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without a leading `www.` or `m.`, or null if there is no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def extract_section(url: Column | str) -> Column:
    """Return the first directory in the URL path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def extract_visible_text(html: Column | str) -> Column:
    """Strip scripts, styles, menus, comments and tags. Approximate, but sufficient for scoring."""
    hidden_pattern = (
        r"(?is)<(script|style|nav|footer|title)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)"
    )
    line_break_pattern = r"(?i)</(p|div|li|h\d)>|<br\s*/?>"
    lines = F.regexp_replace(
        F.regexp_replace(html, hidden_pattern, ""), line_break_pattern, "\n"
    )
    return F.trim(F.regexp_replace(lines, r"<[^<>]*>|&#?\w+;", ""))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _compute_path_priors(path_stats: DataFrame, priors: SitePriors) -> DataFrame:
    """Compute each path's prior mean (`expected`) and `strength` from its host's other paths."""
    n = F.col("n")
    weight = F.col("weight")
    weighted_score = F.col("weighted")
    # Down-weight large paths: each is a single sample from its host, regardless of size.
    discount = priors.path_strength / (n + priors.path_strength)
    path_stats = path_stats.where(F.isnotnull("host")).withColumns(
        {"weight": n * discount, "weighted": F.col("good") * discount}
    )
    host_stats = path_stats.groupBy("host").agg(
        (F.sum(weight) + priors.host_strength).alias("host_weight"),
        (F.sum(weighted_score) + priors.host_strength * priors.mean).alias(
            "host_weighted"
        ),
    )
    other_weight = F.col("host_weight") - weight
    return lookup(path_stats, materialize(host_stats, "host")).select(
        "host",
        "path",
        "n",
        "good",
        (F.col("host_weighted") / F.col("host_weight")).alias("host_quality"),
        ((F.col("host_weighted") - weighted_score) / other_weight).alias("expected"),
        (1 / (1 / priors.path_strength + 1 / other_weight)).alias("strength"),
    )


def _extract_features(texts: pa.Array, *score_tables: np.ndarray) -> np.ndarray:
    """Return a row per text: `N_SURFACE_FEATURES` values, then n-gram features per score table."""
    text_bytes = Ragged.of_bytes(texts)
    histograms = np.stack(
        [np.bincount(row, minlength=256) for row in text_bytes.rows()]
    )
    class_counts = np.column_stack(
        [histograms[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES]
    )
    class_ratios = class_counts / np.maximum(text_bytes.lengths, 1)[:, None]

    words = hash_words(pc.ascii_lower(texts))
    lines = hash_words(texts, b"\n")
    distinct_ratios = [
        distinct_per_row(hashes).lengths / np.maximum(hashes.lengths, 1)
        for hashes in (words, hash_shingles(words, 3), lines)
    ]
    log_word_count = np.log1p(words.lengths)
    return np.column_stack(
        [
            class_ratios,
            np.sqrt(class_ratios),
            *distinct_ratios,
            log_word_count,
            log_word_count**2,
            1 / (words.lengths + 1),
            np.log1p(text_bytes.lengths) - log_word_count,
            log_word_count - np.log1p(lines.lengths),
            list(map(spelling_order, text_bytes.rows())),
            ngram_features(texts, *score_tables),
        ]
    )
