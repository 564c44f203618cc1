"""Load ratings and movies from archives and text exports into tables."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.catalogue import enrich_ratings
from halfstar.operators.cleaning import RATING_FIELDS
from halfstar.plans.archive_ingest import IngestedArchives, ingest_archives
from halfstar.plans.text_load import load_movie_lines, load_rating_lines
from halfstar.plans.upserts import Catalogue, CurrentRatings
from halfstar.queries import sql_parts as sql
from halfstar.queries.inputs import catalogue
from halfstar.sources.archive_folders import export_archives
from halfstar.sources.archives import UnpackedArchives, describe_archives
from halfstar.sources.tables import read_table
from halfstar.storage.scratch import resolve_output_folder
from halfstar.storage.versions import publish_table


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's readability, completeness, line counts and duplicate status."""
    return describe_archives(read_table(spark, data_dir, "rating_archives"))


def archive_member_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the numbered lines of every `ratings.dat` and `movies.dat` in the uploaded archives.

    Corrupt archives yield no lines and are published to the `unreadable` table.
    """
    unpacked = UnpackedArchives(read_table(spark, data_dir, "rating_archives"))
    output = resolve_output_folder(spark, output_dir, "archive_member_lines")
    publish_table(output, "unreadable", unpacked.unreadable())
    return unpacked.lines().drop("file_name")


def archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the uploaded archives into one ratings table with title, genres and day."""
    return _ingest_uploads(spark, data_dir, output_dir).ratings()


def archive_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the uploaded archives and return each quarantined file and line with its reason."""
    quarantined = _ingest_uploads(spark, data_dir, output_dir).quarantine()
    return quarantined.select("archive_id", "member", "line_no", "line", "reason")


def _ingest_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> IngestedArchives:
    output = resolve_output_folder(spark, output_dir, "archive_ingest")
    inbox = export_archives(
        read_table(spark, data_dir, "rating_archives"), output / "inbox"
    )
    return ingest_archives(inbox.path, output)


def rating_text_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a `user::item::rating::seconds` export, and tell for each line how that went."""
    lines = read_table(spark, data_dir, "rating_lines")
    loaded = load_rating_lines(
        lines, resolve_output_folder(spark, output_dir, "rating_text_load")
    )
    return loaded.select("line_id", "status", *RATING_FIELDS, "rated_at", "day")


_WITHOUT_CR = "if(ends_with(line, chr(13)), line[:-2], line)"


def _parse_number_sql(
    field: str, pattern: str = "[0-9]{1,18}", data_type: str = "BIGINT"
) -> str:
    well_formed = f"regexp_full_match({field}, ' *-?{pattern} *')"
    return f"if({well_formed}, try_cast({field} AS {data_type}), NULL)"


_DECIMAL = "[0-9]{1,18}([.][0-9]+)?"

RATING_TEXT_LOAD_SQL = f"""
WITH cut AS (
    SELECT line_id, string_split({_WITHOUT_CR}, '::') AS pieces,
           if(len(pieces) = 4, pieces, NULL) AS f
    FROM rating_lines),
parsed AS (
    SELECT line_id, f, {_parse_number_sql("f[1]")} AS user_id, {_parse_number_sql("f[2]")} AS item_id,
           {_parse_number_sql("f[3]", _DECIMAL, "DOUBLE")} AS rating,
           {_parse_number_sql("f[4]", "[0-9]{1,10}")} AS ts
    FROM cut)
SELECT line_id,
       CASE WHEN f IS NULL THEN 'field_count' WHEN {sql.IS_USABLE} THEN 'ok' ELSE 'bad_value' END
           AS status,
       user_id, item_id, rating, ts, make_timestamp(ts * 1000000) AS rated_at, {sql.DAY} AS day
FROM parsed
"""


def movie_text_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load an `item::title::genres` export, preserving titles verbatim."""
    lines = read_table(spark, data_dir, "movie_lines")
    loaded = load_movie_lines(
        lines, resolve_output_folder(spark, output_dir, "movie_text_load")
    )
    return loaded.select("line_id", "status", "item_id", "title", "genres")


MOVIE_TEXT_LOAD_SQL = f"""
WITH cut AS (SELECT line_id, string_split({_WITHOUT_CR}, '::') AS f FROM movie_lines),
parsed AS (SELECT *, {_parse_number_sql("f[1]")} AS item_id FROM cut)
SELECT line_id, if(item_id IS NULL, 'bad_id', 'ok') AS status, item_id,
       coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
FROM parsed
"""


def enriched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all ratings, including invalid ones, with title, genres, UTC time and nearest day."""
    return enrich_ratings(
        read_table(spark, data_dir, "ratings"), catalogue(spark, data_dir)
    )


ENRICHED_RATINGS_SQL = f"""
SELECT ratings.*, movies.item_id IS NOT NULL AS listed, title, genres,
       make_timestamp(ts * 1000000) AS rated_at, {sql.DAY} AS day
FROM ratings LEFT JOIN movies ON ratings.item_id = movies.item_id
"""


def rating_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the latest rating per user and movie, then upsert the rating feed."""
    target = CurrentRatings(resolve_output_folder(spark, output_dir, "rating_upsert"))
    target.load(read_table(spark, data_dir, "ratings"))
    target.merge(read_table(spark, data_dir, "rating_feed"))
    return target.table.read()


RATING_UPSERT_SQL = f"""
WITH {sql.USABLE_RATINGS}, {sql.EVENTS},
contenders AS (SELECT * FROM used UNION ALL BY NAME SELECT * FROM events)
SELECT user_id, item_id, rating, ts, event_id,
       CASE WHEN bool_and(event_id IS NOT NULL) OVER (PARTITION BY user_id, item_id) THEN 'inserted'
            WHEN event_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM contenders
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC, event_id DESC NULLS LAST, rating DESC) = 1
"""


def catalogue_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the catalogue, then upsert new and corrected movies from a text export."""
    target = Catalogue(resolve_output_folder(spark, output_dir, "catalogue_upsert"))
    target.load(catalogue(spark, data_dir))
    return target.merge(read_table(spark, data_dir, "movie_lines"))


CATALOGUE_UPSERT_SQL = f"""
WITH delivered AS (
    SELECT * FROM ({MOVIE_TEXT_LOAD_SQL}) WHERE status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY item_id))
SELECT item_id, coalesce(d.title, m.title) AS title, coalesce(d.genres, m.genres) AS genres,
       CASE WHEN m.item_id IS NULL THEN 'inserted'
            WHEN d.item_id IS NULL OR (d.title = m.title AND d.genres = m.genres) THEN 'kept'
            ELSE 'updated' END AS outcome
FROM movies AS m FULL JOIN delivered AS d USING (item_id)
"""
