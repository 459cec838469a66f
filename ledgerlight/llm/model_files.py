"""Keep a fitted model or index, to apply it to other documents in a later application.

This serves ``KneserNey``, ``MultiIndex``, ``QualityClassifier``, ``LanguageProfiles`` and ``Lexicon``.
Tables, which grow with the corpus, are written by the executors as Parquet. Everything else goes into
one JSON file, so loading runs no code from the folder. That file comes last and marks a complete model.
"""

import json
from collections.abc import Mapping
from dataclasses import is_dataclass
from typing import Any, TypeVar, get_type_hints

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgerlight.sources import folders

METADATA_FILE = "model.json"

Model = TypeVar("Model")


def save(spark: SparkSession, model: object, folder: str) -> None:
    """Write the model to a folder that is empty or does not exist yet."""
    if folders.list_children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")

    def stored(value: Any, name: str) -> Any:
        if parts := _get_field_types(type(value)):
            return {part: stored(getattr(value, part), part) for part in parts}
        if isinstance(value, DataFrame):
            value.write.parquet(folders.join(folder, name))
            return name
        if isinstance(value, np.ndarray):
            return value.tolist()
        return dict(value) if isinstance(value, Mapping) else value

    kind = type(model).__name__
    folders.write_text(
        spark,
        folders.join(folder, METADATA_FILE),
        json.dumps({kind: stored(model, kind)}),
    )


def load(spark: SparkSession, kind: type[Model], folder: str) -> Model:
    """The model of this kind that was saved there. Its tables are read from the folder whenever it is applied."""
    description = folders.join(folder, METADATA_FILE)
    if not folders.exists(spark, description):
        raise FileNotFoundError(f"{folder} holds no complete model")
    [(found, model)] = json.loads(folders.read_text(spark, description)).items()
    if found != kind.__name__:
        raise ValueError(f"{folder} holds a {found}, not a {kind.__name__}")

    def restored(value: Any, declared: type) -> Any:
        if parts := _get_field_types(declared):
            return declared(
                **{part: restored(value[part], parts[part]) for part in parts}
            )
        if declared is DataFrame:
            return spark.read.parquet(folders.escape_glob(folders.join(folder, value)))
        return np.array(value) if declared is np.ndarray else value

    return restored(model, kind)


def _get_field_types(kind: type) -> dict[str, type]:
    """The fields of a dataclass or named tuple; none for any other type."""
    return (
        get_type_hints(kind) if is_dataclass(kind) or hasattr(kind, "_fields") else {}
    )
