"""Score and rank frequent phrases by the strength of association between their subphrases."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.collocations.counting import count_phrases
from halfstar.operators.joins import get_shuffle_partitions
from halfstar.operators.ordering import top_k

# Maximum score, reached when a phrase's subphrases only ever occur together.
SCORE_SCALE = 1_000_000

# The top k per language is computed in rounds, each merging this many partial top-k lists.
TOP_K_MERGE_FAN_IN = 64


@dataclass(frozen=True)
class CollocationRule:
    """Candidates have `min_words` to `max_words` words and occur at least `min_count` times.

    A candidate is dropped as a fragment if a longer candidate accounts for at least
    `absorbing_share` of its occurrences.
    """

    min_words: int = 2
    max_words: int = 3
    min_count: int = 10
    absorbing_share: Fraction = Fraction(1, 2)

    def __post_init__(self) -> None:
        is_positive = self.min_count > 0 and self.absorbing_share > 0
        if not (is_positive and 2 <= self.min_words <= self.max_words):
            raise ValueError(f"impossible settings: {self}")


def score_collocations(
    docs: DataFrame, rule: CollocationRule = CollocationRule()
) -> DataFrame:
    """Return `phrase`, `a`, `l`, `r`, `n` and `score` for each non-fragment candidate per `lang`.

    Texts are lowercased (A-Z only) and tokenized on ASCII whitespace. Phrases never span a line
    break or any of `.,;:!?`, and overlapping occurrences are all counted. A null language is
    treated as `und` and a null text as empty. Duplicate rows are counted each time. Only `lang` and
    `text` are read.

    `a` is the phrase count and `n` is the language's total word count. `l` and `r` are the left and
    right subphrase counts at the lowest-scoring split, with ties going to the earliest. The score
    at that split is `floor(SCORE_SCALE * a * a / (l * r))`.
    """
    counts = count_phrases(docs, rule.max_words, rule.min_count)
    return score_phrases(counts.with_parts(rule.min_words), rule.absorbing_share)


def get_top_collocations(
    docs: DataFrame, k: int, rule: CollocationRule = CollocationRule()
) -> DataFrame:
    """Return the top `k` per language with their `rank`, by score, count, then phrase bytes."""
    top_df = score_collocations(docs, rule)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    n_buckets = get_shuffle_partitions(docs.sparkSession)
    while n_buckets > 1:
        bucket = F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        top_df = top_k(
            top_df.withColumn("shortlist", bucket), ["lang", "shortlist"], order, k
        )
        n_buckets = math.ceil(n_buckets / TOP_K_MERGE_FAN_IN)
    rank = F.col("position").cast("long").alias("rank")
    return top_k(top_df, ["lang"], order, k).select(
        "lang", rank, "phrase", *"alrn", "score"
    )


def score_phrases(phrases: DataFrame, absorbing_share: Fraction) -> DataFrame:
    """Score the output of `PhraseCounts.with_parts`. Scores are exact for counts below 10^16."""

    def to_decimal(count: Column | str) -> Column:
        return (F.col(count) if isinstance(count, str) else count).cast(
            "decimal(19, 0)"
        )

    def score_split(head: Column, index: Column) -> Column:
        tail = F.col("tails")[index]
        dividend = to_decimal("count") * to_decimal("count") * SCORE_SCALE
        divisor = to_decimal(head) * to_decimal(tail)
        score = F.call_function("div", dividend, divisor)
        return F.struct(
            score.alias("score"), index.alias("k"), head.alias("l"), tail.alias("r")
        )

    numerator, denominator = absorbing_share.as_integer_ratio()
    non_fragments_df = phrases.where(
        to_decimal("longer") * denominator < to_decimal("count") * numerator
    )
    return non_fragments_df.withColumn(
        "weakest", F.array_min(F.transform("heads", score_split))
    ).selectExpr(
        "lang",
        "phrase",
        "count AS a",
        "weakest.l",
        "weakest.r",
        "n_words AS n",
        "weakest.score",
    )
