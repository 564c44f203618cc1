"""Approximate nearest neighbour search by Euclidean distance, using a permutation index.

Nearby vectors rank the same pivots in roughly the same order (Amato and Savino, 2008). Each vector
is encoded as a permutation of its nearest pivots and added to the inverted files of the first few.
A query probes only the files of its own nearest pivots, ranks the candidates by Spearman's
footrule distance between permutations, and reranks a shortlist by exact distance.

- `points` filters out invalid vectors and deduplicates the rest.
- `pivots` computes permutations and footrule distances.
- `files` stores the inverted files and routes queries to them.
- `index` builds, calibrates and searches the index.
"""
