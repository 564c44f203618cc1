"""The metric space of document shingle sets under Jaccard distance."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.llm.batches import Ragged, map_texts
from halfstar.llm.words import distinct_per_row, hash_shingles, hash_words

# Added to the radius to get the fraction of the shingle hash space that is sampled as `probes`.
PROBE_MARGIN = 0.1


@dataclass(frozen=True)
class ShingleSpace:
    """Two texts link if their `width`-word shingle sets have at least this Jaccard `similarity`.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than `width` words
    yields one shingle, and a text with no words yields none. Shingles are identified by a 64-bit
    hash and sets by a 128-bit hash. The similarity is converted to a fraction and compared using
    integer arithmetic.
    """

    width: int = 5
    similarity: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.similarity <= 1:
            raise ValueError(f"impossible settings: {self}")

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)

    @property
    def radius(self) -> Fraction:
        """The maximum Jaccard distance between linked sets."""
        return 1 - self.threshold

    def links(self, intersection_size, union_size):
        """Return whether these sizes meet the similarity threshold. Accepts arrays or columns."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def excess(self, diff_size, size):
        """Return how far a set's symmetric difference from a pivot exceeds its difference budget.

        At similarity t, two sets link if they differ in at most (1 - t) / (1 + t) of their combined
        size, so each set contributes its own budget. The result is scaled to an integer.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        return diff_size * (denominator + numerator) - size * (denominator - numerator)

    def overlap_links(self, n_shared_diffs, pair_excess):
        """Return whether a pair's combined excess is positive but offset by shared diff shingles."""
        return (pair_excess > 0) & (self.excess(2 * n_shared_diffs, 0) >= pair_excess)

    def shingles(self, text: Column | str) -> Column:
        """Return the text's distinct shingle hashes as a sorted array."""
        return map_texts(
            text, lambda texts: self._sets(texts).to_lists(), "array<long>"
        )

    def outline(self, text: Column | str) -> Column:
        """Return a struct of the set's `size`, `fingerprint` and sampled shingles (`probes`)."""
        return map_texts(
            text, self._outlines, "size long, fingerprint binary, probes array<long>"
        )

    def _sets(self, texts: pa.Array) -> Ragged:
        return distinct_per_row(
            hash_shingles(hash_words(pc.ascii_lower(texts)), self.width)
        )

    def _outlines(self, texts: pa.Array) -> pa.Array:
        sets = self._sets(texts)
        sample_idx = np.flatnonzero(
            sets.values & 0xFFFF < (self.radius + PROBE_MARGIN) * 0x10000
        )
        samples = Ragged(
            sets.values[sample_idx], np.searchsorted(sample_idx, sets.offsets)
        )
        fingerprints = pa.array(map(xxhash.xxh3_128_digest, sets.rows()), pa.binary())
        return pa.StructArray.from_arrays(
            [sets.lengths, fingerprints, samples.to_lists()],
            ["size", "fingerprint", "probes"],
        )


def jaccard_distance(left: Column, right: Column) -> Column:
    """Return the Jaccard distance, rearranged so that the union is computed only once."""
    return 2 - (F.size(left) + F.size(right)) / F.size(F.array_union(left, right))
