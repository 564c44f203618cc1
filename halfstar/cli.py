"""Load, split, profile and model film ratings. Paths may be on any file system that Spark reads."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from halfstar.evaluation.search import LAMBDA_GRID
from halfstar.models.bias import DEFAULT_LAM
from halfstar.operators.cleaning import RatingColumns
from halfstar.operators.sampling import Draw
from halfstar.operators.splits import (
    HOLDOUT_SAMPLE_SPEC,
    TEST_SAMPLE_SPEC,
    SplitSettings,
)
from halfstar.plans.archive_ingest import ingest_archives
from halfstar.plans.ensembling import build_ensemble, score_with_ensemble
from halfstar.plans.factorisation import (
    fit_factors_and_save,
    fold_in_users,
    load_factor_model,
)
from halfstar.plans.scoring import (
    fit_and_save,
    fit_jointly_and_save,
    refresh_model,
    score_with_saved_model,
)
from halfstar.plans.study import Study, StudySettings, run_archive_study, run_study
from halfstar.plans.text_load import load_movie_lines, load_rating_lines
from halfstar.plans.upserts import Catalogue, CurrentRatings
from halfstar.queries.index import all_queries, writes_output
from halfstar.session import get_session
from halfstar.sources.archive_folders import (
    ArchiveOptions,
    archive_id_of,
    archive_id_per_series,
)
from halfstar.sources.tables import FEED_SCHEMA, MOVIE_SCHEMA, RATING_SCHEMA
from halfstar.sources.text import read_lines, read_numbered_lines
from halfstar.storage.folders import Folder
from halfstar.storage.versions import publish_table, read_published
from halfstar.streaming.effects import ItemEffects, UserEffects
from halfstar.streaming.ingest import RatingIngest
from halfstar.streaming.job import FILES_PER_BATCH, FeedJob
from halfstar.streaming.monitor import ErrorMonitor
from halfstar.streaming.profile import DailyProfile
from halfstar.streaming.sessions import RatingSessions
from halfstar.trends.smoothers import DEFAULT_SMOOTHER, SMOOTHERS

PATH_HELP = {
    "archives": "folder of zip files holding ratings.dat and movies.dat",
    "text": "headerless '::' text file, or a folder of them",
    "ratings": "Parquet table of user_id, item_id, rating and ts",
    "movies": "Parquet table of item_id, title and genres",
    "feed": "Parquet deliveries: event_id, the rating columns and received_at",
    "rows": "Parquet table with user_id, item_id and ts",
    "model": "folder of the saved model; a study's is <output>/model",
    "store": "folder of the stored table",
    "data": "folder of <table>.parquet inputs",
    "output": "folder to publish into",
}
COMPACT_HELP = (
    "afterwards, rewrite all batches as one and list the folders that can be deleted"
)


def study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the whole study on zipped exports, or carry on with a stopped one."""
    output = Folder(spark, args.output)
    settings = _build_study_settings(args, RatingColumns())
    return run_archive_study(
        args.archives, output, settings, args.trends, _build_archive_options(args)
    )


def study_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the whole study on a table of ratings, or carry on with a stopped one."""
    settings = _build_study_settings(args, RatingColumns(*args.columns))
    ratings = Folder(spark, args.ratings).read()
    return run_study(Study(ratings, Folder(spark, args.output), settings), args.trends)


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new zipped exports into a catalogue and a table of ratings."""
    output = Folder(spark, args.output)
    return ingest_archives(
        args.archives, output, _build_archive_options(args)
    ).ratings()


def load_ratings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a text export of ratings, setting bad lines aside."""
    return load_rating_lines(read_lines(spark, args.text), Folder(spark, args.output))


def load_movies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a text export of the catalogue, setting bad lines aside."""
    return load_movie_lines(
        read_numbered_lines(spark, args.text), Folder(spark, args.output)
    )


def merge_ratings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge delivered ratings into the table of each user's current ones."""
    current = CurrentRatings(Folder(spark, args.store))
    if args.start_from:
        current.load(Folder(spark, args.start_from).read(RATING_SCHEMA))
    current.merge(Folder(spark, args.feed).read(FEED_SCHEMA))
    if args.compact:
        _report_obsolete_folders(current.table.compact())
    return current.table.read()


def merge_movies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a text delivery of films into the stored catalogue."""
    catalogue = Catalogue(Folder(spark, args.store))
    if args.start_from:
        catalogue.load(Folder(spark, args.start_from).read(MOVIE_SCHEMA))
    return catalogue.merge(read_numbered_lines(spark, args.text))


def fit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and save the item, user and day model."""
    job = fit_jointly_and_save if args.jointly else fit_and_save
    ratings = Folder(spark, args.ratings).read(RATING_SCHEMA)
    return job(ratings, Folder(spark, args.model), args.lam).effect_rows()


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict rows with a saved model."""
    rows = Folder(spark, args.rows).read()
    return score_with_saved_model(
        Folder(spark, args.model), rows, Folder(spark, args.output)
    )


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring a saved model up to date with delivered ratings."""
    ratings = Folder(spark, args.ratings).read(RATING_SCHEMA)
    feed = Folder(spark, args.feed).read(FEED_SCHEMA)
    return refresh_model(ratings, feed, Folder(spark, args.model))


def fit_factors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and save a factor model."""
    fit_factors_and_save(
        Folder(spark, args.ratings).read(RATING_SCHEMA), Folder(spark, args.model)
    )
    return load_factor_model(Folder(spark, args.model)).items.frame


def fold_in(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring the users of delivered ratings into a saved factor model, without retraining it."""
    ratings = Folder(spark, args.ratings).read(RATING_SCHEMA)
    feed = Folder(spark, args.feed).read(FEED_SCHEMA)
    return fold_in_users(ratings, feed, Folder(spark, args.model))


def fit_ensemble(spark: SparkSession, args: Namespace) -> DataFrame:
    """Blend four models on a study's sets, save them in <output>/ensemble, and show the errors."""
    output = Folder(spark, args.output)
    movies = Folder(spark, args.movies).read(MOVIE_SCHEMA)
    sets = Study(Folder(spark, args.ratings).read(RATING_SCHEMA), output).sets
    build_ensemble(sets, movies, output / "ensemble")
    return read_published(spark, (output / "ensemble").path, "errors").orderBy(
        "set_name", "rmse"
    )


def score_ensemble(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict rows with a saved ensemble."""
    rows = Folder(spark, args.rows).read()
    return score_with_ensemble(
        Folder(spark, args.model), rows, Folder(spark, args.output)
    )


def stream_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land arriving ratings in a table, each once."""
    movies = Folder(spark, args.movies).read(MOVIE_SCHEMA)
    return _consume_feed(RatingIngest(Folder(spark, args.output), movies), args)


def stream_days(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep daily counts and means up to date."""
    return _consume_feed(DailyProfile(Folder(spark, args.output)), args)


def stream_items(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep item effects up to date."""
    return _consume_feed(ItemEffects(Folder(spark, args.output)), args)


def stream_users(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a saved model's user effects up to date."""
    return _consume_feed(
        UserEffects(Folder(spark, args.output), Folder(spark, args.model)), args
    )


def stream_errors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Track a saved model's daily error on arriving ratings."""
    return _consume_feed(
        ErrorMonitor(Folder(spark, args.output), Folder(spark, args.model)), args
    )


def stream_sessions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep each user's sittings up to date."""
    return _consume_feed(RatingSessions(Folder(spark, args.output)), args)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a data folder."""
    chosen = all_queries()[args.name]
    result = chosen(spark, args.data, *([args.output] if writes_output(chosen) else []))
    if args.output is None:
        return result
    return publish_table(Folder(spark, args.output) / args.name, "result", result)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable[..., DataFrame], *paths: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(path, help=PATH_HELP[path])
        return command

    of_table = add(study_table, "ratings", "output")
    of_table.add_argument(
        "--columns",
        nargs=4,
        default=RatingColumns(),
        metavar=("USER", "ITEM", "RATING", "TIME"),
        help="what the table calls its columns",
    )
    of_archives = add(study, "archives", "output")
    for studying in (of_archives, of_table):
        _add_study_options(studying)
    for ingesting in (of_archives, add(ingest, "archives", "output")):
        _add_archive_options(ingesting)
    add(load_ratings, "text", "output")
    add(load_movies, "text", "output")
    merging = add(merge_ratings, "feed", "store")
    merging.add_argument("--compact", action="store_true", help=COMPACT_HELP)
    for merge in (merging, add(merge_movies, "text", "store")):
        merge.add_argument(
            "--start-from", help="Parquet table that first replaces the stored one"
        )

    fitting = add(fit, "ratings", "model")
    fitting.add_argument(
        "--lam", type=float, default=DEFAULT_LAM, help="shrinkage of the effects"
    )
    fitting.add_argument(
        "--jointly", action="store_true", help="iterate to the joint minimum"
    )
    add(score, "model", "rows", "output")
    add(refresh, "ratings", "feed", "model")
    add(fit_factors, "ratings", "model")
    add(fold_in, "ratings", "feed", "model")
    add(fit_ensemble, "ratings", "movies", "output")
    add(score_ensemble, "model", "rows", "output")

    for stream in (
        add(stream_ingest, "feed", "movies", "output"),
        add(stream_days, "feed", "output"),
        add(stream_items, "feed", "output"),
        add(stream_users, "feed", "model", "output"),
        add(stream_errors, "feed", "model", "output"),
        add(stream_sessions, "feed", "output"),
    ):
        stream.add_argument(
            "--every", help="keep running, with a batch every, say, '5 minutes'"
        )
        stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
        stream.add_argument("--compact", action="store_true", help=COMPACT_HELP)

    querying = add(query, "data")
    querying.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those below"
    )
    querying.add_argument("--output", help=PATH_HELP["output"])
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(function).splitlines()[0]}"
        for name, function in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    args.run(get_session(), args).show()


def _add_study_options(command: argparse.ArgumentParser) -> None:
    for name, draw in (("holdout", HOLDOUT_SAMPLE_SPEC), ("test", TEST_SAMPLE_SPEC)):
        shown = "default: %(default)s"
        command.add_argument(
            f"--{name}-share", type=Fraction, default=draw.share, help=shown
        )
        command.add_argument(f"--{name}-seed", type=int, default=draw.seed, help=shown)
    command.add_argument(
        "--lambdas",
        nargs="+",
        type=float,
        default=LAMBDA_GRID,
        help="shrinkage values to try",
    )
    command.add_argument(
        "--trends",
        nargs="?",
        const=DEFAULT_SMOOTHER,
        choices=SMOOTHERS,
        help="also smooth the training set's means",
    )


def _add_archive_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--ids-per-series",
        action="store_true",
        help="eu-1.zip and us-1.zip are different exports",
    )
    command.add_argument(
        "--max-whole-bytes",
        type=int,
        default=ArchiveOptions.max_whole_bytes,
        help="the largest file that Spark hands to a task whole; default: %(default)s",
    )
    command.add_argument(
        "--stream-large",
        action="store_true",
        help="let tasks open larger files through PyArrow, instead of setting them aside",
    )


def _build_archive_options(args: Namespace) -> ArchiveOptions:
    id_of = archive_id_per_series if args.ids_per_series else archive_id_of
    return ArchiveOptions(id_of, args.max_whole_bytes, args.stream_large)


def _build_study_settings(args: Namespace, columns: RatingColumns) -> StudySettings:
    draws = Draw(args.holdout_share, args.holdout_seed), Draw(
        args.test_share, args.test_seed
    )
    return StudySettings(columns, SplitSettings(*draws), args.lambdas)


def _consume_feed(job: FeedJob, args: Namespace) -> DataFrame:
    job.start(args.feed, args.files_per_batch, args.every).awaitTermination()
    if args.compact:
        _report_obsolete_folders(job.compact())
    return job.read()


def _report_obsolete_folders(folders: list[str]) -> None:
    for folder in folders:
        print(f"no longer needed: {folder}")
