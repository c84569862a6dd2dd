"""Save and load fitted models, so that every new crawl is scored by the same model.

A model is serialized as a NumPy archive of its fields. Nothing is pickled, so loading runs no code.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from dataclasses import fields, is_dataclass
from typing import Any, get_args, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from loipe import files
from loipe.llm.language_id import LanguageModel
from loipe.llm.quality_classifier import QualityClassifier
from loipe.llm.toxicity import ToxicityModel

Model = LanguageModel | QualityClassifier | ToxicityModel


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to any Spark-supported file system, failing if the path already exists."""
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists and stays as it is.")
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **dict(_flatten(model, type(model).__name__)))
    files.write_bytes(spark, path, buffer.getvalue())


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by `save_model`."""
    with np.load(io.BytesIO(files.read_bytes(spark, path))) as arrays:
        for model_type in get_args(Model):
            if any(key.startswith(f"{model_type.__name__}/") for key in arrays):
                return _unflatten(model_type, arrays, model_type.__name__)
    raise ValueError(f"{path} holds no model.")


def _flatten(value: Any, key: str) -> Iterator[tuple[str, Any]]:
    """Yield (key path, value) for each nested array or scalar. A list's key stores its length."""
    if is_dataclass(value):
        for field in fields(value):
            yield from _flatten(getattr(value, field.name), f"{key}/{field.name}")
    elif isinstance(value, list):
        yield key, len(value)
        for index, element in enumerate(value):
            yield from _flatten(element, f"{key}/{index}")
    else:
        yield key, value


def _unflatten(target_type: Any, arrays: Mapping[str, np.ndarray], key: str) -> Any:
    if is_dataclass(target_type):
        hints = get_type_hints(target_type).items()
        return target_type(
            **{
                field: _unflatten(hint, arrays, f"{key}/{field}")
                for field, hint in hints
            }
        )
    if type_args := get_args(target_type):
        return [
            _unflatten(*type_args, arrays, f"{key}/{index}")
            for index in range(arrays[key])
        ]
    return arrays[key] if target_type is np.ndarray else target_type(arrays[key])
