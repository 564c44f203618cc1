"""Resample sources to target weights using entropy balancing. No Python runs on the executors.

Among all per-document sampling rates that give each source its target word count, those with the
lowest relative entropy to a uniform rate of 1 are exponential: a document's rate is
`exp(tilt * size)`, capped at the maximum number of copies (Hainmueller, 2012). The tilts, one per
source, solve the convex dual problem. Newton's method solves for all of them together, with one
aggregation per iteration. They are kept in a DataFrame, so the number of sources is unbounded. The
rates are then rounded to integer copy counts in a way that preserves the word totals.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.rows import ROW_KEY, row_key, wrap_rows
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import number_rows
from halfstar.storage.scratch import (
    SizedTable,
    materialize_and_cleanup,
    create_literal_df,
    materialize,
    to_scratch,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Newton's method stops when every source is within this tolerance, or half a word, of its target.
RELATIVE_TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100

# Documents are rounded in groups of about this size, so a large source is spread across tasks.
ROUNDING_GROUP_SIZE = 256
# Fixed-point scale for word counts during rounding. Integer sums are independent of row order.
_PARTS = 1024

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixSettings:
    """Mixing parameters. `share` is the ratio of the output size to the corpus size.

    `length_power` controls how sampling rates depend on document length. At 1, divergence from the
    corpus is minimized over documents, so long documents are affected most. At 0, it is minimized
    over words, and all documents in a source have the same rate.
    """

    share: float = 1.0
    max_copies: int = 3
    length_power: float = 1.0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_copies < 1 or not 0 <= self.length_power <= 1:
            raise ValueError(f"impossible settings: {self}")


def cyclic_weights(*weights: float) -> WeightFunction:
    """Assign the weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [F.asc_nulls_last("source")], "number")
        weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.lit(list(map(float, weights)))[weight_index]
        ).drop("number")

    return add_weights


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using `default` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [
            {"name": name, "weight": float(weight)} for name, weight in weights.items()
        ]
        weights_df = create_literal_df(
            sources.sparkSession, rows, "name string, weight double"
        )
        joined = sources.join(
            F.broadcast(weights_df), F.equal_null("source", "name"), "left"
        )
        return joined.drop("name").fillna({"weight": float(default)})

    return add_weights


def plan_mix(
    docs: DataFrame, weight_fn: WeightFunction, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are `doc_id`, `source`, `size`, `source_size`, `target`, `rate`, `copies` and
    `taken`. Sizes are in words. Each source's target is proportional to its weight, but capped at
    `max_copies` times its size; any shortfall is redistributed to the other sources. A null source
    is treated like any other. A text that is null or has no words is kept once. Rows with the same
    id, source and text get the same number of copies. The plan is independent of row order and
    partitioning.
    """
    distinct_plan = _plan_distinct_docs(docs, weight_fn, settings)
    return _replicate_rows(distinct_plan, F.col("n_rows")).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def mix(
    docs: DataFrame, weight_fn: WeightFunction, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each row, with all its columns, as many times as `plan_mix` specifies."""
    copy_overrides = (
        _plan_distinct_docs(docs, weight_fn, settings)
        .where("copies != 1")
        .select(*ROW_KEY, "copies")
    )
    joined = lookup(wrap_rows(docs, "source"), materialize(copy_overrides, *ROW_KEY))
    repeat_array = F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)).cast("int"))
    return joined.select("row", F.explode(repeat_array)).select("row.*")


def _plan_distinct_docs(
    docs: DataFrame, weight_fn: WeightFunction, settings: MixSettings
) -> DataFrame:
    """Return the plan for each distinct (id, source, text), with its row count in `n_rows`."""

    def compute() -> DataFrame:
        distinct_docs = to_scratch(_count_words(docs))
        by_size = distinct_docs.groupBy("source_key", "source", "size")
        size_histogram = to_scratch(
            by_size.agg(F.sum("words").alias("words"), F.count("*").alias("n"))
        )
        sources = size_histogram.groupBy("source_key", "source").agg(
            F.sum("words").alias("source_size"),
            F.ceil(F.sum("n") / ROUNDING_GROUP_SIZE).alias("n_lots"),
            F.min(F.nullif("size", F.lit(0))).alias("least_size"),
        )
        targets = _with_source_targets(weight_fn(to_scratch(sources)), settings)
        tilts = _solve_dual(
            size_histogram.select("source_key", "size", "words"), targets, settings
        )
        with_rates = lookup(distinct_docs.drop("source"), tilts).withColumn(
            "rate", _sampling_rate(settings)
        )
        return _round_to_copies(with_rates)

    return materialize_and_cleanup(docs.sparkSession, compute)


def _count_words(docs: DataFrame) -> DataFrame:
    source = F.col("source").cast("string")
    with_sizes = docs.select(
        *row_key("source"),
        "doc_id",
        source.alias("source"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("source_key"),
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size"),
    )
    distinct_docs = with_sizes.groupBy(*with_sizes.columns).agg(
        F.count("*").alias("n_rows")
    )
    return distinct_docs.withColumn("words", F.col("size") * F.col("n_rows"))


def _with_source_targets(
    weighted_sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add `target` by water-filling: raise words per weight until uncapped sources cover the rest."""
    sources = materialize(
        weighted_sources, total=F.sum("source_size"), lightest=F.min("weight")
    )
    if (sources.stats["lightest"] or 0) < 0:
        raise ValueError("a source has a negative weight")
    total_target = settings.share * (sources.stats["total"] or 0)
    capacity = settings.max_copies * F.col("source_size")
    weight = F.col("weight")

    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * weight
        capped_words, uncapped_weight = sources.frame.agg(
            F.zeroifnull(F.sum(F.when(is_capped, capacity))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (total_target - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.frame.withColumn(
                "target", F.least(capacity.cast("double"), words_per_weight * weight)
            )
        words_per_weight = (total_target - capped_words) / uncapped_weight


def _sampling_rate(settings: MixSettings) -> Column:
    max_rate = F.lit(float(settings.max_copies))
    target = F.col("target")
    return (
        F.when(F.col("size") == 0, 1.0)
        .when(target == 0, 0.0)
        .when(target >= max_rate * F.col("source_size"), max_rate)
        .otherwise(
            F.least(
                max_rate, F.exp(F.col("tilt") * F.col("size") ** settings.length_power)
            )
        )
    )


def _solve_dual(
    size_histogram: DataFrame, targets: DataFrame, settings: MixSettings
) -> SizedTable:
    """Solve for each source's `tilt`, given its total `words` for each document `size`.

    The dual's gradient is a source's expected word count minus its target, and its Hessian is
    diagonal. Newton steps use the log of the expected count, which is nearly linear. A step that
    would leave the interval bracketing the root falls back to bisection.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    rate = F.col("rate")
    # Bracket the root: at `tilt_bound`, even the shortest document reaches the source's mean rate.
    mean_rate = F.try_divide(target, "source_size")
    tilt_bound = F.zeroifnull(
        F.log(mean_rate) / F.col("least_size") ** settings.length_power
    )
    static_cols = ["source_key", "source", "source_size", "n_lots", "target"]
    initial_state = targets.select(
        *static_cols,
        F.lit(0.0).alias("tilt"),
        F.least(2 * tilt_bound, F.lit(0.0)).alias("low"),
        F.greatest(2 * tilt_bound, F.lit(0.0)).alias("high"),
    )

    expected_words = F.col("yielded")
    is_converged = F.abs(expected_words - target) <= F.greatest(
        RELATIVE_TOLERANCE * target, F.lit(0.5)
    )
    low = F.when(expected_words < target, tilt).otherwise(F.col("low"))
    high = F.when(expected_words > target, tilt).otherwise(F.col("high"))
    newton_tilt = tilt + F.try_divide(
        (F.log(target) - F.log(expected_words)) * expected_words, "curvature"
    )
    next_tilt = F.when(is_converged, tilt).when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    )
    derivative = F.col("words") * rate * F.col("size") ** settings.length_power

    state = materialize(initial_state, "source_key")
    for _ in range(MAX_NEWTON_STEPS):
        with_rates = lookup(size_histogram, state).withColumn(
            "rate", _sampling_rate(settings)
        )
        totals = with_rates.groupBy(*initial_state.columns).agg(
            F.sum(F.col("words") * rate).alias("yielded"),
            F.sum(F.when(rate < settings.max_copies, derivative)).alias("curvature"),
        )
        next_state = totals.select(
            *static_cols,
            next_tilt.otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"),
            high.alias("high"),
            is_converged.alias("is_met"),
        )
        previous_state = state
        state = materialize(next_state, "source_key", n_met=F.count_if("is_met"))
        previous_state.discard()
        if state.stats["n_met"] == state.n_rows:
            return state
    raise ArithmeticError(f"the rates did not converge in {MAX_NEWTON_STEPS} steps")


def _round_to_copies(with_rates: DataFrame) -> DataFrame:
    """Round each `rate` up or down, keeping each group (`lot`) close to its expected word count.

    A group is processed from its longest document to its shortest. Each rate is rounded
    stochastically, and the error is carried over to the shorter documents. The random draw is
    overridden if they could not compensate for that error.
    """
    floor_rate = F.floor("rate")
    scaled_words = F.col("words") * _PARTS
    docs = with_rates.withColumns(
        {
            "lot": F.pmod("content_key", "n_lots"),
            "draw": F.xxhash64("content_key") / 2.0**64 + 0.5,
            "owed": F.round((F.col("rate") - floor_rate) * scaled_words).cast("long"),
        }
    ).withColumn("step", F.when(F.col("owed") > 0, scaled_words).otherwise(0))

    sort_keys = [-F.col("step"), *ROW_KEY]
    group_window = Window.partitionBy("source_key", "lot").orderBy(*sort_keys)
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    docs = docs.withColumns(
        {
            "turn": F.row_number().over(group_window),
            "owed_so_far": F.sum("owed").over(cumulative_window),
            "steps_so_far": F.sum("step").over(cumulative_window),
        }
    )
    passthrough_cols = [*ROW_KEY, "doc_id", "size", "n_rows", "rate"]
    doc_struct = F.struct(
        "turn", "step", "draw", "owed_so_far", "steps_so_far", *passthrough_cols
    )
    groups = docs.groupBy("source_key", "lot", "source", "source_size", "target").agg(
        F.sort_array(F.collect_list(doc_struct)).alias("members"),
        F.sum("owed").alias("owed"),
        F.sum("step").alias("steps"),
    )

    def append_residual(residuals: Column, doc: Column) -> Column:
        """Append the group's unallocated word count after rounding this document."""
        residual = F.element_at(residuals, -1)
        excess_if_up = F.greatest(doc["step"] - residual, F.lit(0))
        shortfall_if_down = F.greatest(
            residual - (F.col("steps") - doc["steps_so_far"]), F.lit(0)
        )
        adjusted_target = residual - (F.col("owed") - doc["owed_so_far"])
        forced_direction = F.when(
            excess_if_up != shortfall_if_down, excess_if_up < shortfall_if_down
        )
        should_round_up = forced_direction.otherwise(
            adjusted_target > doc["draw"] * doc["step"]
        )
        return F.concat(
            residuals,
            F.array(
                F.when(should_round_up, residual - doc["step"]).otherwise(residual)
            ),
        )

    def with_copies(doc: Column, index: Column) -> Column:
        is_rounded_up = F.get("debts", index) != F.get("debts", index + 1)
        copies = F.floor(doc["rate"]) + is_rounded_up.cast("long")
        return F.struct(
            *(doc[name].alias(name) for name in passthrough_cols),
            copies.alias("copies"),
        )

    with_residuals = groups.withColumn(
        "debts", F.aggregate("members", F.array("owed"), append_residual)
    )
    plan_cols = F.inline(F.transform("members", with_copies))
    return with_residuals.select("source", "source_size", "target", plan_cols)


def _replicate_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row `n_copies` (at least 1) times, exploding in chunks to avoid large arrays."""
    chunk_size = 4096
    chunks = df.withColumn(
        "run_start", F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(chunk_size)))
    )
    chunk_length = F.least(n_copies - F.col("run_start"), F.lit(chunk_size)).cast("int")
    return chunks.withColumn(
        "repeat", F.explode(F.array_repeat(F.lit(0), chunk_length))
    )
