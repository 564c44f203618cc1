"""Load `::`-delimited text exports into typed tables, quarantining invalid lines.

Each job publishes one version containing the typed table and a `quarantine`, so a rerun replaces
both without creating duplicates. `lines` must have a `line` column; other columns pass through.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_datetime
from halfstar.operators.cleaning import with_day
from halfstar.sources.text import (
    filter_accepted,
    clear_accepted_text,
    parse_movie_lines,
    parse_rating_lines,
    filter_rejected,
)
from halfstar.storage.folders import Folder
from halfstar.storage.scratch import scratch_scope, to_scratch
from halfstar.storage.versions import Versions


def load_rating_lines(lines: DataFrame, output: Folder) -> DataFrame:
    """Publish `ratings` and `quarantine`, and return each line's status and parsed values."""
    parsed = parse_rating_lines(lines).withColumn("rated_at", utc_datetime(F.col("ts")))
    return _publish(with_day(parsed), output, "ratings")


def load_movie_lines(lines: DataFrame, output: Folder) -> DataFrame:
    """Publish `movies` and `quarantine`, and return each line's status and parsed values."""
    return _publish(parse_movie_lines(lines), output, "movies")


@scratch_scope()
def _publish(parsed: DataFrame, output: Folder, name: str) -> DataFrame:
    parsed = to_scratch(clear_accepted_text(parsed))
    with Versions(output).publish() as version:
        loaded = (version / name).write(filter_accepted(parsed).drop("line", "status"))
        quarantined = (version / "quarantine").write(filter_rejected(parsed))
    return loaded.withColumn("status", F.lit("ok")).unionByName(
        quarantined.drop("line")
    )
