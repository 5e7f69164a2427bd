"""Running this package's Python code on executors, on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from pingloom import files
from pingloom.scratch import create_scratch_dir

# Text handed to a function at once. Its arrays of words and hashes take some thirty times as much.
BATCH_BYTES = 2 << 20

_ARCHIVE_NAME = "pingloom-code.zip"
_PACKAGE_DIR = Path(__file__).parents[1]
_distribution_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    with _distribution_lock:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        location = files.qualify_path(
            spark, files.join(create_scratch_dir(spark), _ARCHIVE_NAME)
        )
        file_system, path = files.resolve_hadoop_path(spark, location)
        with closing(file_system.create(path)) as stream:
            stream.write(content.getvalue())
        spark.sparkContext.addPyFile(location)


def make_text_udf(
    spark: SparkSession,
    function: Callable[[Any, pa.Array], pa.Array],
    model: Any,
    returns: str,
    slice_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function that calls ``function(model, texts)`` on slices of whole texts, with "" for null.

    The model is broadcast, so its size must not depend on the corpus.
    """
    distribute_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_batches(batch, slice_bytes):
                yield function(shared.value, pc.fill_null(texts, ""))
            pa.default_memory_pool().release_unused()

    apply.__name__ = function.__name__
    return arrow_udf(apply, returns)


def iter_text_batches(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Cut between texts into runs that exceed ``slice_bytes`` by one text at most."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]
