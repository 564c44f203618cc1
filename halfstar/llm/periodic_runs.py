"""Detect periodic runs: spans of text in which a word sequence repeats consecutively.

These loops come from broken generators and keyword stuffing, and a model trained on them learns to
loop too. Detection is exact for any period and uses a dictionary of basic factors (Karp, Miller
and Rosenberg, 1972). A basic factor is a sequence of 1, 2, 4, ... words. Equal factors get the same
ID, derived from the IDs of their two halves.

Within a run, a factor at least as long as the period recurs exactly one period later, and no
sooner. At the smallest such length, its next occurrences therefore form an arithmetic progression
within twice that length, whose step is a candidate period. Adjacent positions yield candidates for
the same run, so they are merged and the run is reported once.

Factors that are too rare in their text to start a progression are pruned, along with any factor
that contains them. Ordinary prose therefore finishes after a few lengths. In the worst case a text
takes about n log n sorting steps, and only the IDs for one length are held in memory at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import Ragged, map_texts, lengths_to_offsets
from halfstar.llm.words import factorize, split_words

_RUN_FIELDS = ("start", "length", "period")
_ANALYSIS_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: it must span at least `min_words` words and `min_repeats` periods."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError(f"a run needs at least 3 repeats, not {self.min_repeats}")

    @property
    def n_steps(self) -> int:
        """Number of arithmetic progression steps that every run is guaranteed to contain."""
        return min(self.min_repeats - 2, 2)


def find_runs(text: Column | str, rule: RunRule = RunRule()) -> Column:
    """Return a struct with all `runs` in the text and the `collapsed` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run is maximal
    and has a `start`, a `length` and its smallest `period`. Runs may overlap or nest, and are
    sorted by start, then period. Collapsing drops every word after the first period of a run and
    joins the remaining words with single spaces. Null or blank text has no runs and collapses to
    an empty string.
    """
    return map_texts(text, lambda texts: _analyse_runs(texts, rule), _ANALYSIS_SCHEMA)


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Collapse runs in `text`, keeping all rows and columns. Text without runs is unchanged."""
    analysed = docs.select(
        F.struct("*").alias("row"), find_runs("text", rule).alias("found")
    )
    text = F.when(F.size("found.runs") > 0, F.col("found.collapsed")).otherwise(
        F.col("row.text")
    )
    return analysed.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def build_run_report(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Report `n_runs`, the most repetitive run and two SHA-256 digests for each row.

    Duplicate rows and null IDs are included. The most repetitive run has the highest exact ratio
    of length to period, reported in thousandths as `exponent_milli`. Ties are broken by earliest
    start, then shortest period. Its columns are null if the text has no runs. The digests cover
    the runs (one per line) and the collapsed text.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        has_higher_ratio = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_higher_ratio, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", *(run[name] for name in _RUN_FIELDS)), F.lit("\n")
        )

    runs = F.col("found.runs")
    analysed = docs.select("doc_id", find_runs("text", rule).alias("found"))
    return analysed.withColumn(
        "best", F.aggregate(runs, F.get(runs, 0), pick_more_repetitive)
    ).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(runs, format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )


def compute_runs(words: Ragged, rule: RunRule) -> np.ndarray:
    """Return sorted (start, length, period) rows. Starts index the flattened words of all texts."""
    candidates = [np.empty((0, 3), np.int64)]
    for length, positions, factor_ids in _iter_basic_factors(words, rule.n_steps + 1):
        starts, periods = _find_progressions(
            positions, factor_ids, length, rule.n_steps
        )
        candidates.append(
            _extend_runs(starts, periods, rule.n_steps * periods + length)
        )
    runs = np.concatenate(candidates)
    runs = runs[runs[:, 1] >= np.maximum(rule.min_repeats * runs[:, 2], rule.min_words)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _iter_basic_factors(
    words: Ragged, min_count: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, positions, IDs) for factors that occur at least `min_count` times in a text.

    Factors are sorted by ID, then position. IDs are never shared between texts.
    """
    text_ids = words.row_numbers
    n_words = len(words.values)
    length = 1
    positions = np.arange(n_words)
    keys = text_ids << 32 | words.values
    while len(positions):
        factor_ids = factorize(keys)
        is_frequent = np.bincount(factor_ids)[factor_ids] >= min_count
        positions = positions[is_frequent]
        factor_ids = factor_ids[is_frequent]
        packed = np.sort(factor_ids << 32 | positions)
        yield length, packed & 0xFFFFFFFF, packed >> 32

        id_by_position = np.full(n_words, -1)
        id_by_position[positions] = factor_ids
        positions = positions[
            positions + 2 * length <= words.offsets[text_ids[positions] + 1]
        ]
        positions = positions[id_by_position[positions + length] >= 0]
        keys = id_by_position[positions] << 32 | id_by_position[positions + length]
        length *= 2


def _find_progressions(
    positions: np.ndarray, factor_ids: np.ndarray, length: int, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions from which a factor recurs at a fixed step, and those steps.

    Steps of at most half the factor length are skipped, since shorter factors already cover them.
    """
    steps = np.where(factor_ids[1:] == factor_ids[:-1], np.diff(positions), 0)
    steps = np.append(steps, np.zeros(n_steps, np.int64))
    start_indices = np.flatnonzero((length < 2 * steps) & (steps <= length))
    for offset in range(1, n_steps):
        start_indices = start_indices[
            steps[start_indices + offset] == steps[start_indices]
        ]
    start_indices = start_indices[np.argsort(positions[start_indices])]
    return positions[start_indices], steps[start_indices]


def _extend_runs(
    starts: np.ndarray, periods: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Merge adjacent candidates with the same period into runs. `lengths` are in words."""
    is_boundary = np.ones(len(starts) + 1, np.bool_)
    is_boundary[1:-1] = (np.diff(starts) != 1) | (np.diff(periods) != 0)
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    return np.column_stack(
        [
            starts[is_first],
            (starts + lengths)[is_last] - starts[is_first],
            periods[is_first],
        ]
    )


def _analyse_runs(texts: pa.Array, rule: RunRule) -> pa.Array:
    vocabulary, words = split_words(texts)
    starts, lengths, periods = compute_runs(words, rule).T

    n_positions = len(words.values) + 1
    drop_starts, drop_ends = (
        np.bincount(starts + n, minlength=n_positions) for n in (periods, lengths)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    kept_offsets = lengths_to_offsets(Ragged(keep_mask, words.offsets).sums())
    kept_words = pa.ListArray.from_arrays(
        kept_offsets.astype(np.int32), vocabulary.take(words.values[keep_mask])
    )

    starts_by_text = Ragged(starts, np.searchsorted(starts, words.offsets))
    relative_starts = starts - words.offsets[starts_by_text.row_numbers]
    runs = pa.StructArray.from_arrays([relative_starts, lengths, periods], _RUN_FIELDS)
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(starts_by_text.offsets.astype(np.int32), runs),
            pc.binary_join(kept_words, b" ").cast(pa.string()),
        ],
        ["runs", "collapsed"],
    )
