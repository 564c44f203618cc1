"""Exact similarity self-join of documents, using Jaccard distance on word shingle sets.

- `space` defines the shingle sets and the distance metric.
- `regions` computes the initial partitioning of the corpus around pivot documents.
- `voronoi` recursively partitions large regions into cells around pivots.
- `cells` joins within the leaf cells, using `crowds` to split dense cells and `tiles` to compare
  sets in bounded blocks.
- `join` runs the pipeline and clusters links (matching pairs) into near-duplicate groups.

The same invariant holds at every level: each set is a primary member (`is_resident`) of exactly one
region, and that region also contains every set within the distance threshold of it, as a replica if
necessary. Each set is therefore matched with each of its neighbours once, and regions can be joined
independently.
"""
