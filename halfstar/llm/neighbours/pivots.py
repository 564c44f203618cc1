"""Encode vectors as pivot permutations: lists of pivots sorted by distance to the vector."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.llm.batches import Ragged, lengths_to_offsets
from halfstar.llm.neighbours.points import by_length

# The dtype of pivot ids.
PIVOT_DTYPE = np.dtype("<u2")
MAX_PIVOTS = 1 << 16

# A point is encoded by this many pivots, and indexed in the files of the first POSTINGS_PER_POINT.
PERMUTATION_LENGTH = 64
POSTINGS_PER_POINT = 8
# A query ranks this many pivots. All other pivots are treated as tied for the next rank.
QUERY_PERMUTATION_LENGTH = 1024

# A pivot's radius is this multiple of its distance to the nearest earlier pivot. Points outside it
# rank that pivot last, so a dense cluster's pivots encode its members without crowding other
# points' permutations. Queries ignore radii, so they can find those members from outside too.
PIVOT_RADIUS_FACTOR = 3

# Maximum number of vector-to-pivot distances held in memory at once.
_BLOCK_CELLS = 1 << 21


@dataclass(frozen=True)
class Pivots:
    """The pivot matrix and squared pivot radii for each vector dimension."""

    by_length: Mapping[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, table: pa.Table) -> "Pivots":
        """Build from a table with `embedding` and `horizon` (radius) columns."""
        squared_radii = table["horizon"].to_numpy() ** 2
        groups = by_length(table["embedding"].combine_chunks())
        return cls(
            {matrix.shape[1]: (matrix, squared_radii[rows]) for rows, matrix in groups}
        )

    def describe_points(self, vectors: pa.Array) -> pa.Array:
        return self._describe(
            vectors, PERMUTATION_LENGTH, POSTINGS_PER_POINT, is_query=False
        )

    def describe_queries(self, vectors: pa.Array, n_files: int) -> pa.Array:
        return self._describe(
            vectors, max(QUERY_PERMUTATION_LENGTH, n_files), n_files, is_query=True
        )

    def _describe(
        self, vectors: pa.Array, n_pivots: int, n_files: int, is_query: bool
    ) -> pa.Array:
        """Encode each vector as `order` (its permutation, as bytes) and its top pivots' `files`.

        A dimension with too few pivots for a full permutation is searched exhaustively. If it has
        no pivots, the origin is used as its only pivot.
        """
        encoded, row_indices = [], []
        for rows, matrix in by_length(vectors):
            dim = matrix.shape[1]
            pivots, squared_radii = self.by_length.get(
                dim, (np.zeros((1, dim)), np.inf)
            )
            permutations = _find_nearest_pivots(
                pivots, np.inf if is_query else squared_radii, matrix, n_pivots
            )
            is_exhaustive = is_query and len(pivots) < PERMUTATION_LENGTH
            file_ids = dim * MAX_PIVOTS + (
                permutations if is_exhaustive else permutations[:, :n_files]
            ).astype(int)
            fields = (
                _matrix_to_ragged(permutations).to_binary(),
                _matrix_to_ragged(file_ids).to_lists(),
            )
            encoded.append(pa.StructArray.from_arrays(fields, ["order", "files"]))
            row_indices.append(rows)
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(row_indices)))


def compute_pivot_radii(pivots: pa.Array) -> np.ndarray:
    """Return each pivot's radius. Points outside the radius rank that pivot last."""
    min_squared_dists = np.empty(len(pivots))
    for rows, matrix in by_length(pivots):
        pivot_ids = np.arange(len(rows))
        for block_slice, squared_dists in _squared_distances(matrix, matrix):
            is_earlier = pivot_ids < pivot_ids[block_slice, None]
            min_squared_dists[rows[block_slice]] = squared_dists.min(
                axis=1, initial=np.inf, where=is_earlier
            )
    return PIVOT_RADIUS_FACTOR * np.sqrt(np.maximum(min_squared_dists, 0))


def footrule_distances(ranks: np.ndarray) -> np.ndarray:
    """Return Spearman's footrule per row, given the ranks of a point's pivots for a query.

    Permutations shorter than `PERMUTATION_LENGTH` carry too little information, so all score 0.
    """
    if ranks.shape[1] < PERMUTATION_LENGTH:
        return np.zeros(len(ranks), np.int64)
    displacements = np.minimum(ranks, QUERY_PERMUTATION_LENGTH) - np.arange(
        PERMUTATION_LENGTH, dtype=ranks.dtype
    )
    return np.abs(displacements).sum(axis=1, dtype=np.int64)


def _find_nearest_pivots(
    pivots: np.ndarray, squared_radii: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    permutations = np.empty((len(vectors), min(k, len(pivots))), PIVOT_DTYPE)
    for block_slice, squared_dists in _squared_distances(vectors, pivots):
        np.add(
            squared_dists,
            squared_dists.max(axis=1, keepdims=True),
            squared_dists,
            where=squared_dists > squared_radii,
        )
        nearest = np.argpartition(squared_dists, permutations.shape[1] - 1, axis=1)[
            :, :k
        ]
        sort_indices = np.argsort(
            np.take_along_axis(squared_dists, nearest, axis=1), axis=1
        )
        permutations[block_slice] = np.take_along_axis(nearest, sort_indices, axis=1)
    return permutations


def _squared_distances(
    vectors: np.ndarray, pivots: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    centroid = pivots.mean(axis=0)
    block_size = max(_BLOCK_CELLS // len(pivots), 1)
    pivots = pivots - centroid
    augmented_pivots = np.column_stack(
        [-2 * pivots, (pivots**2).sum(axis=1), np.ones(len(pivots))]
    ).T
    for start in range(0, len(vectors), block_size):
        block = vectors[start : start + block_size] - centroid
        augmented_block = np.column_stack(
            [block, np.ones(len(block)), (block**2).sum(axis=1)]
        )
        yield slice(start, start + block_size), augmented_block @ augmented_pivots


def _matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    return Ragged(matrix.ravel(), lengths_to_offsets(np.full(*matrix.shape)))
