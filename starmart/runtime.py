"""Spark session setup, shared scratch storage and concurrent execution of independent actions."""

import io
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock
from typing import ClassVar, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starmart.errors import StarmartError
from starmart.sources.files import TemporaryFolder

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 8
PACKAGE_ARCHIVE = "starmart-sources.zip"
# Limit the combined buffers of a task's concurrent writers to one default-sized row group.
MAX_OPEN_FILES = 4
ROW_GROUP_BYTES = 128 * 2**20 // MAX_OPEN_FILES

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # End-to-end jobs generate far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Spark falls back to sorting by partition columns only once a task has this many files open.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES + 1)}
# Concurrent actions share the session config, so changes to this setting must be serialized.
_UNSORTED_WRITES_LOCK = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with AQE enabled, which the jobs rely on to handle skewed joins."""
    merged = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("starmart").config(map=merged).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Scratch:
    """Tracks scratch directories created in its ``with`` block, including by concurrent actions."""

    current: ClassVar[ContextVar["Scratch | None"]] = ContextVar(
        "scratch", default=None
    )

    def __init__(self):
        self.folders: list[TemporaryFolder] = []

    def __enter__(self) -> "Scratch":
        self._token = self.current.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.current.reset(self._token)

    def release(self) -> None:
        """Delete the tracked directories. DataFrames backed by them must not be used afterwards."""
        while self.folders:
            self.folders.pop().remove()


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete a block's or function's scratch data on exit. Its result must not depend on it."""
    with Scratch() as scratch:
        try:
            yield
        finally:
            scratch.release()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory under ``spark.checkpoint.dir``, kept until release or application exit."""
    folder = _create_shared_folder(spark, label)
    if scratch := Scratch.current.get():
        scratch.folders.append(folder)
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in shared scratch storage and read it back.

    The data survives executor loss, later scans benefit from column pruning, and Spark gets
    accurate size statistics for deciding whether to broadcast the table in a join.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_by(df: DataFrame, kind: str) -> DataFrame:
    """Materialize ``df`` partitioned by the column named by ``kind`` to enable partition pruning.

    With at most ``MAX_OPEN_FILES`` distinct values, the write needs neither a shuffle nor a sort.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'table')}/rows"
    with _UNSORTED_WRITES_LOCK, session_settings(spark, _UNSORTED_WRITES):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            path, partitionBy=kind
        )
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for work that Spark cannot size from its input: the shuffle
    partition count if set, otherwise the default parallelism (one task per core).
    """
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )


def concurrently(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle.

    Results are returned in input order. An exception is raised only after all actions finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so Python workers can import it without installation."""
    sc = spark.sparkContext
    if any(path.endswith(f"/{PACKAGE_ARCHIVE}") for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files(__package__), __package__)
    folder = _create_shared_folder(spark, "package")
    folder.create_file(PACKAGE_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{PACKAGE_ARCHIVE}")


def _create_shared_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if base_dir is None:
        if not spark.sparkContext.master.startswith("local"):
            raise StarmartError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return TemporaryFolder(spark, base_dir, f"starmart-{label}")


def _add_sources(archive: zipfile.ZipFile, package: Traversable, path: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
