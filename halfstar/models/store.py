"""Save a bias model to a folder and load it without the training data."""

from collections.abc import Callable, Mapping
from typing import Any

from halfstar.models.bias import ITEM_USER_DAY, BiasModel, FitMethod
from halfstar.storage.folders import COMPACT_OPTIONS, Folder
from halfstar.storage.scratch import SizedTable, measure_table
from halfstar.storage.versions import Versions

# Written last as a commit marker: a folder without it is incomplete.
DESCRIPTION_FILE = "model.json"


class IncompleteModelError(RuntimeError):
    """Raised when a saved model is missing or only partially written."""


def write_tables(
    folder: Folder,
    file_name: str,
    settings: Mapping[str, Any],
    tables: Mapping[str, SizedTable],
) -> None:
    """Write a model's tables, then a JSON manifest of settings, schemas, keys and row counts."""
    table_metadata = {}
    for name, table in tables.items():
        schema = (folder / name).write(table.frame, **COMPACT_OPTIONS).schema.toDDL()
        table_metadata[name] = {
            "schema": schema,
            "key": table.key,
            "n_rows": table.n_rows,
        }
    folder.write_json(file_name, {**settings, "tables": table_metadata})


def read_tables(
    folder: Folder, file_name: str
) -> tuple[dict[str, Any], dict[str, SizedTable]]:
    """Read the output of `write_tables`, raising on a missing file or a row count mismatch."""
    if not (folder / file_name).exists():
        raise IncompleteModelError(f"{folder.path} has no {file_name}")
    settings, tables = folder.read_json(file_name), {}
    for name, expected in settings.pop("tables").items():
        if not (folder / name).exists():
            raise IncompleteModelError(f"{folder.path} has no table {name}")
        table = tables[name] = measure_table(
            (folder / name).read(expected["schema"]), *expected["key"]
        )
        if table.n_rows != expected["n_rows"]:
            raise IncompleteModelError(
                f"{folder.path} has {table.n_rows} rows in {name} instead of {expected['n_rows']}"
            )
    return settings, tables


def write_model(model: BiasModel, folder: Folder) -> None:
    """Write one Parquet table per effect, plus the fit settings."""
    if not set(model.tables) <= set(ITEM_USER_DAY):
        raise ValueError(
            f"only item, user and day effects can be saved, not {model.method}"
        )
    tables = {
        effect.kind: table.select("n", effect.column)
        for effect, table in model.tables.items()
    }
    settings = {"mu": model.mu, "lam": model.lam, "fitting": model.fitting}
    write_tables(folder, DESCRIPTION_FILE, settings, tables)


def read_model(folder: Folder) -> BiasModel:
    """Read a model written by `write_model`, raising if it is incomplete."""
    settings, tables = read_tables(folder, DESCRIPTION_FILE)
    effects_by_kind = {effect.kind: effect for effect in ITEM_USER_DAY}
    effect_tables = {effects_by_kind[kind]: table for kind, table in tables.items()}
    return BiasModel(
        settings["mu"], settings["lam"], effect_tables, FitMethod(settings["fitting"])
    )


def save_model(model: BiasModel, model_folder: Folder) -> Folder:
    """Publish the model as a new version and return its folder. Older versions are retained."""
    with Versions(model_folder).publish() as version:
        write_model(model, version)
    return version


def load_model(model_folder: Folder) -> BiasModel:
    """Load the latest fully saved model in the folder."""
    return read_model(_latest_version(model_folder))


def load_pinned_model(model_folder: Folder, pin_folder: Folder) -> BiasModel:
    """Load the model version resolved by `pinned_version`."""
    return read_model(pinned_version(model_folder, pin_folder))


def pinned_version(
    model_folder: Folder,
    pin_folder: Folder,
    validate: Callable[[BiasModel], None] | None = None,
) -> Folder:
    """Return the pinned version, pinning the latest on first use so a restarted job reuses it.

    The model is not pinned if `validate` raises.
    """

    def write_pin(folder: Folder) -> None:
        version = _latest_version(model_folder)
        if validate is not None:
            validate(read_model(version))
        folder.write_json("pin.json", {"model": version.path})

    pin = Versions(pin_folder).publish_once("pinned", write_pin).read_json("pin.json")
    return Folder(pin_folder.spark, pin["model"])


def _latest_version(model_folder: Folder) -> Folder:
    latest = Versions(model_folder).latest()
    if latest is None:
        raise IncompleteModelError(
            f"{model_folder.path} holds no completely saved model"
        )
    return latest.folder
