"""Running this package's functions inside Spark's Python workers."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame

_shared: set[str] = set()


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` for functions that use this package, which need not be installed on the workers."""
    share_package(df.sparkSession.sparkContext)
    return df.mapInArrow(function, schema)


def share_package(context: SparkContext) -> None:
    """Send this package to the application's workers, once."""
    if context.applicationId in _shared:
        return
    package = Path(__file__).parents[1]
    archive = Path(tempfile.mkdtemp(prefix=f"{package.name}-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as target:
        for file in package.rglob("*"):
            if file.is_file() and file.suffix != ".pyc":
                target.write(file, file.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shared.add(context.applicationId)
