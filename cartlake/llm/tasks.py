"""Helpers for shipping this library to executors and running Python on size-bounded Arrow slices."""

from __future__ import annotations

import io
import threading
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.arrays import slice_by_size
from cartlake.llm.columns import sanitize_text, expand_struct
from cartlake.sources import files
from cartlake.sources.scratch import persistent_path

# Bytes of text a task processes at a time. Its NumPy arrays use tens of times as much memory.
SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, np.ndarray | pa.Array]
Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_apps_with_library: set[str] = set()
_lock = threading.Lock()


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of whole texts and add the columns it returns.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _coalesce_batches(batches, slice_bytes - SLICE_BYTES):
            for row_slice in slice_by_size(texts, slice_bytes):
                columns = func(texts[row_slice])
                yield pa.StructArray.from_arrays(
                    list(columns.values()), names=list(columns)
                )
            pa.default_memory_pool().release_unused()

    prepare_session(docs.sparkSession)
    return expand_struct(docs, F.arrow_udf(process_batches, schema)(sanitize_text()))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``mapInArrow`` after preparing the session to run this library's functions."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless it is already configured.

    Each batch is buffered several times, off-heap in the JVM and in the Python worker. At Spark's
    default of 64 MiB, that costs hundreds of megabytes per executor with no benefit.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    _ship_library(spark)


def _coalesce_batches(
    batches: Iterator[pa.Array], min_bytes: int
) -> Iterator[pa.Array]:
    """Concatenate consecutive batches until they reach ``min_bytes``, so slices can span batches."""
    for first_batch in batches:
        buffered = [first_batch]
        n_bytes = first_batch.nbytes
        while n_bytes < min_bytes and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            n_bytes += batch.nbytes
        yield pa.concat_arrays(buffered) if len(buffered) > 1 else first_batch


def _ship_library(spark: SparkSession) -> None:
    """Ship the library to executors once per application, unless it was submitted as an archive."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id in _apps_with_library or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = persistent_path(spark, f"{_PACKAGE_DIR.name}-modules.zip")
        files.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _apps_with_library.add(app_id)
