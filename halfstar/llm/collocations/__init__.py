"""Collocation mining: find phrases that occur far more often than their parts' counts predict.

- `automata` implements the weighted acyclic automata used to shuffle counts.
- `ranges` partitions the phrase space into prefix ranges of roughly equal load.
- `counting` builds, splits, unions and composes the automata in Spark.
- `mining` scores and ranks the phrases.
"""
