"""Combine item, user and day statistics into one long-format table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each entity kind to its key column in the ratings table.
ENTITY_KEYS = {"item": "item_id", "user": "user_id", "day": "day"}


def entity_number(kind: str) -> Column:
    """Encode an entity key as a number: the item or user id, or days since 1970-01-01."""
    return (
        F.unix_date("day").cast("long") if kind == "day" else F.col(ENTITY_KEYS[kind])
    )


def entity_key(kind: str) -> Column:
    """Decode `entity` back into the key column for `kind`; the inverse of `entity_number`."""
    entity = F.col("entity")
    key = F.date_from_unix_date(entity.cast("int")) if kind == "day" else entity
    return key.alias(ENTITY_KEYS[kind])


def stack_entities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables that differ only in their key column, replacing it with `kind` and `entity`."""
    normalized = [
        table.select(
            F.lit(kind).alias("kind"),
            entity_number(kind).alias("entity"),
            *(name for name in table.columns if name != ENTITY_KEYS[kind]),
        )
        for kind, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, normalized)
