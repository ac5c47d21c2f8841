"""Persistence for fitted models, so that every batch of a corpus is scored by the same model without refitting.

A model is a record of arrays, numbers, strings and nested records. It is stored as JSON, so loading executes no code.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, TypeVar, get_origin, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from vulnlake.sources.folders import Folder

Model = TypeVar("Model")

_MODEL_FILENAME = "model.json"


def _serialize(value_type: type, value: Any) -> Any:
    if value_type is np.ndarray:
        return {
            "dtype": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    if get_origin(value_type) or value_type is float:
        return value
    return {
        name: _serialize(field_type, getattr(value, name))
        for name, field_type in get_type_hints(value_type).items()
    }


def _deserialize(value_type: type, data: Any) -> Any:
    if value_type is np.ndarray:
        return np.array(data["values"], data["dtype"]).reshape(data["shape"])
    if get_origin(value_type) or value_type is float:
        return value_type(data)
    return value_type(
        **{
            name: _deserialize(field_type, data[name])
            for name, field_type in get_type_hints(value_type).items()
        }
    )


def save_model(spark: SparkSession, model_dir: str, model: object) -> None:
    """Write a new version of the model. Models of different classes can share the same `model_dir`."""
    with (
        Folder(spark, str(model_dir)) / type(model).__name__
    ).new_version() as version:
        version.write_document(_MODEL_FILENAME, _serialize(type(model), model))


def load_model(
    spark: SparkSession, model_dir: str, model_cls: type[Model]
) -> Model | None:
    """Load the latest complete version of `model_cls`, or return None if there is none."""
    version = (Folder(spark, str(model_dir)) / model_cls.__name__).latest()
    return version and _deserialize(model_cls, version.read_document(_MODEL_FILENAME))


def load_or_fit_model(
    spark: SparkSession,
    model_dir: str | None,
    model_cls: type[Model],
    fit: Callable[[], Model],
) -> Model:
    """Load the model from `model_dir`, or fit and save it if missing. With no `model_dir`, fit without saving."""
    if not model_dir:
        return fit()
    if (model := load_model(spark, model_dir, model_cls)) is None:
        save_model(spark, model_dir, model := fit())
    return model
