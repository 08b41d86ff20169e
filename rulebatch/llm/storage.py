"""Tables that operators keep in shared storage between their steps."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rulebatch.session import checkpoint_dir

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Folders written inside each open ``temporary_tables`` block, outermost first.
_OPEN: ContextVar[tuple[list[str], ...]] = ContextVar("open_blocks", default=())
#: Folders written by this process and not removed yet.
_WRITTEN: set[str] = set()


def stored(df: DataFrame, compression: str = "zstd", outlives: bool = False) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Cuts the lineage like a checkpoint, but keeps columns apart, so that later
    steps read only those they use, and gives the planner the true size. With
    ``outlives`` the table stays after the innermost ``temporary_tables`` block.

    What was shuffled on the way is of no use any more, so Spark removes it at once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stored/{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.option("compression", compression).parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    _WRITTEN.add(path)
    blocks = _OPEN.get()[:-1] if outlives else _OPEN.get()
    if blocks:
        blocks[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


def short_batches(spark: SparkSession) -> None:
    """Send rows to Python in batches of 4 MB from now on, unless the session has a limit of its own.

    Spark's own limit is 64 MB. Each task holds several copies of a batch, in the JVM and
    in Python, and long texts reach that limit.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables stored inside the block when it ends.

    What the block returns must be stored with ``outlives``, since a plan that still
    reads one of the other tables fails afterwards.
    """
    made: list[str] = []
    token = _OPEN.set((*_OPEN.get(), made))
    try:
        yield
    finally:
        _OPEN.reset(token)
        for path in made:
            _remove(spark, path)


def discard(df: DataFrame) -> None:
    """Remove a table that ``stored`` has returned; any other DataFrame is left alone."""
    folders = {file.rsplit("/", 2)[-2] for file in df.inputFiles()}
    for path in [path for path in _WRITTEN if path.rsplit("/", 1)[1] in folders]:
        _remove(df.sparkSession, path)


def _remove(spark: SparkSession, path: str) -> None:
    _WRITTEN.discard(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
