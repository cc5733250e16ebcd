"""Cluster runtime helpers: Arrow batch limits, code distribution and intermediate table staging."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from feiralake.session import (
    apply_defaults,
    create_scratch_folder,
    scratch_table,
    working_folder,
)
from feiralake.sources.folders import Folder

ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Text processing uses many times the input size in memory and is fastest when it fits in CPU cache.
SLICE_BYTES = 1 << 18

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"
_UPLOAD_LOCK = threading.Lock()


def stage_to_scratch(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` to shared scratch storage and clean up the upstream shuffle files.

    This truncates the lineage, so losing an executor only reruns its in-flight tasks.
    """
    spark = rows.sparkSession
    apply_defaults(spark)
    if spark.conf.get(SHUFFLE_CLEANUP, None) is not None:
        return scratch_table(rows, folder)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return scratch_table(rows, folder)
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `stage_to_scratch` wrapper whose tables are deleted when the context exits."""
    with working_folder(spark) as folder:
        table_ids = count()
        yield lambda rows: stage_to_scratch(rows, f"{folder}/{next(table_ids)}")


@contextmanager
def configured(spark: SparkSession, overrides: dict[str, str | int]) -> Iterator[None]:
    """Temporarily apply Spark config `overrides`, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size for Python workers and distribute this package to them once."""
    apply_defaults(spark, ARROW_DEFAULTS)
    sc = spark.sparkContext
    with _UPLOAD_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            folder = Folder(spark, create_scratch_folder(spark))
            folder.write_file(_ARCHIVE_NAME, _zip_package())
            sc.addPyFile((folder / _ARCHIVE_NAME).path)


def text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
    once: bool = False,
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF whose first argument is a text column.

    `func` receives whole texts in slices of about `slice_bytes`. Invalid UTF-8 bytes are converted
    to replacement characters. `once` marks the UDF as nondeterministic, so the optimizer does not
    duplicate an expensive call in filters and other expressions that use its result. This also
    prevents predicate pushdown past the UDF.
    """
    prepare_workers(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = _slice_by_bytes(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(column[s] for column in columns)) for s in slices]
        )

    udf = arrow_udf(apply_in_slices, return_type)
    udf = udf.asNondeterministic() if once else udf
    return lambda text, *other_cols: udf(make_valid_utf8(text), *other_cols)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    )
