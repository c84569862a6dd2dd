"""Apply vectorised functions to a text column in size-bounded slices of each Arrow batch."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loipe import files
from loipe.scratch import get_shared_dir

Columns = Mapping[str, Any]

# Vectorised code needs tens of bytes of working memory per byte of text.
SLICE_BYTES = 1 << 20

_PACKAGE = __name__.partition(".")[0]
_shipped_to: WeakSet[SparkContext] = WeakSet()


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def add_batch_columns(
    documents: DataFrame,
    batch_fn: Callable[..., Columns],
    schema: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the `schema` columns, for which `batch_fn(texts, *extra_cols)` returns a value per text.

    The other columns of `documents` never leave the JVM.
    """
    ship_package(documents.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def compute_columns(*columns: pa.Array) -> pa.Array:
        slice_results = (
            batch_fn(*(column[row_slice] for column in columns))
            for row_slice in _slice_by_bytes(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [
                pa.record_batch(dict(result), arrow_schema).to_struct_array()
                for result in slice_results
            ]
        )

    struct_col = f"computed_{uuid4().hex}"
    return (
        documents.withColumn(struct_col, compute_columns(sanitized_text(), *extra_cols))
        .withColumns({name: F.col(struct_col)[name] for name in output_schema.names})
        .drop(struct_col)
    )


def flat_map_batches(
    documents: DataFrame,
    batch_fn: Callable[..., Columns],
    schema: str,
    *extra_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the columns from `batch_fn(texts, *extra_cols)`, with any number of rows per text."""
    ship_package(documents.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _slice_by_bytes(batch.column(0), slice_bytes):
                yield pa.record_batch(
                    dict(batch_fn(*batch[row_slice].columns)), arrow_schema
                )

    return documents.select(sanitized_text(), *extra_cols).mapInArrow(
        process_batches, schema
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including replacements for lost ones."""
    context = spark.sparkContext
    if context in _shipped_to:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    path = f"{get_shared_dir(spark)}/{_PACKAGE}-{uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, path))
    _shipped_to.add(context)


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Split `texts` into contiguous row slices, each at most `slice_bytes` plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    return [
        slice(start, end)
        for start, end in zip([0, *boundaries], [*boundaries, len(texts)])
    ]
