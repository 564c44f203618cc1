"""Single-machine reference implementations used to verify the library's results."""

import hashlib
import io
import math
import re
import zipfile
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tests.helpers import DAY

_ID = " *(-?[0-9]{1,18}) *"
_SECONDS = " *(-?[0-9]{1,10}) *"
_RATING_LINE = re.compile(
    f"{_ID}::{_ID}:: *(-?[0-9]{{1,18}}(?:[.][0-9]+)?) *::{_SECONDS}"
)


def load_valid_ratings(data_dir, table="ratings"):
    df = pq.read_table(f"{data_dir}/{table}.parquet").drop_null().to_pandas()
    df = df[np.isfinite(df.rating)]
    return df.assign(day=(df.ts + DAY // 2) // DAY)


def add_bias_effects(train, df, lam=5, keys=("item_id", "user_id", "day"), mu=None):
    """Add `b_<key>` effects fitted on `train` and the `residual`, dropping cold-start rows."""
    mu = train.rating.mean() if mu is None else mu
    train_residuals = train.rating - mu
    df = df.assign(residual=df.rating - mu)
    for key in keys:
        effects = train_residuals.groupby(train[key]).sum() / (
            train.groupby(key).size() + lam
        )
        train_residuals = train_residuals - train[key].map(effects)
        row_effects = df[key].map(effects)
        df[f"b_{key}"] = row_effects.fillna(0) if key == "day" else row_effects
        df["residual"] -= df[f"b_{key}"]
    return df.dropna()


def split_datasets(data_dir, holdout=(Fraction(1, 10), 1), test=(Fraction(1, 2), 2)):
    """Return the `dev`, `validation`, `train` and `test` sets, given a fraction and seed per split."""

    def split(df, fraction, seed):
        pairs = zip(df.user_id, df.item_id, strict=True)
        hashes = [
            hashlib.md5(f"{seed}:{user}:{item}".encode()).hexdigest()
            for user, item in pairs
        ]
        hashes = pd.Series(hashes, df.index)
        inner_breaks = np.unique(df.rating.quantile([0, 0.25, 0.5, 0.75, 1]))[1:-1]
        strata = hashes.groupby(np.searchsorted(inner_breaks, df.rating))
        is_sampled = hashes <= strata.transform(
            lambda s: sorted(s)[math.ceil(len(s) * fraction) - 1]
        )
        rest = df[~is_sampled]
        return rest, is_sampled & df.user_id.isin(rest.user_id) & df.item_id.isin(
            rest.item_id
        )

    df = load_valid_ratings(data_dir)
    _, is_validation = split(df, *holdout)
    dev = df[~is_validation]
    train, is_test = split(dev, *test)
    return {
        "dev": dev,
        "validation": df[is_validation],
        "train": train,
        "test": dev[is_test],
    }


def run_model_study(splits, lambdas):
    """Return the test RMSE for each lambda and the RMSE of each of the seven modeling steps."""
    train = splits["train"]
    test = splits["test"]
    mu = splits["train"].rating.mean()

    def rmse(residuals):
        return math.sqrt((residuals**2).mean())

    keys = ("item_id", "user_id", "day")
    errors = [
        rmse(add_bias_effects(train, test, 0, keys[:n]).residual) for n in range(4)
    ]

    frequency = np.log10(train.groupby("day").day.transform("size")) / 4
    by_item = train.assign(frequency=frequency).groupby("item_id").mean()
    b_i = (by_item.rating - mu) / (1 - by_item.frequency / 1000)
    b_u = (train.rating - mu - train.item_id.map(b_i)).groupby(train.user_id).mean()
    errors.insert(
        3, rmse(test.rating - mu - test.item_id.map(b_i) - test.user_id.map(b_u))
    )

    curve = {lam: rmse(add_bias_effects(train, test, lam).residual) for lam in lambdas}
    final = add_bias_effects(
        splits["dev"], splits["validation"], min(curve, key=curve.get), mu=mu
    )
    return curve, [*errors, min(curve.values()), rmse(final.residual)]


def read_archive_members(data_dir):
    """Map each archive id to its bytes and the lines of each data file (None if unreadable)."""
    archives = {}
    for upload in pq.read_table(f"{data_dir}/rating_archives.parquet").to_pylist():
        try:
            archive = zipfile.ZipFile(io.BytesIO(upload["content"]))
            members = {
                name: _split_lines(archive.read(name))
                for name in archive.namelist()
                if name.split("/")[-1] in ("ratings.dat", "movies.dat")
            }
        except zipfile.BadZipFile:
            members = None
        archives[upload["archive_id"]] = (upload["content"], members)
    return archives


def read_archive_lines(data_dir):
    return sorted(
        (archive_id, member, line_no, line)
        for archive_id, (_, members) in read_archive_members(data_dir).items()
        for member, lines in (members or {}).items()
        for line_no, line in enumerate(lines, start=1)
    )


def parse_archive_ratings(data_dir):
    """Return tuples of archive id, the four rating fields, title and genres."""
    ratings, movies = [], {}
    for archive_id, member, _, line in read_archive_lines(data_dir):
        if member.endswith("movies.dat"):
            item, title, genres = (line.split("::", 2) + ["", ""])[:3]
            if re.fullmatch(_ID, item):
                movies[int(item)] = (title, genres)
        elif match := _RATING_LINE.fullmatch(line):
            user, item, rating, seconds = match.groups()
            ratings.append(
                (archive_id, int(user), int(item), float(rating), int(seconds))
            )
    return [(*row, *movies.get(row[2], (None, None))) for row in ratings]


def get_rejected_archive_lines(data_dir):
    def is_accepted(member, line):
        if member.endswith("movies.dat"):
            return re.fullmatch(_ID, line.split("::")[0])
        return _RATING_LINE.fullmatch(line)

    return [
        row for row in read_archive_lines(data_dir) if not is_accepted(row[1], row[3])
    ]


def compute_trend_series(data_dir):
    """Return the four trend series, each indexed by x."""
    df = load_valid_ratings(data_dir)
    keys = {"item": "item_id", "user": "user_id", "day": "day"}
    means = {name: df.groupby(key).rating.mean() for name, key in keys.items()}
    return {**means, "frequency": np.log10(df.groupby("day").size()) / 4}


def build_residual_matrix(data_dir):
    """Build the user-item residual matrix, with 0 for missing ratings."""
    df = load_valid_ratings(data_dir)
    df = add_bias_effects(df, df, keys=("item_id", "user_id"))
    return pd.pivot_table(df, "residual", "user_id", "item_id", fill_value=0)


def _split_lines(content):
    lines = re.split("\r?\n", content.decode(errors="replace"))
    return lines if lines[-1] else lines[:-1]
