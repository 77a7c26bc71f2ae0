"""Spark session setup and helpers for storing intermediate results in a shared directory."""

import atexit
import io
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cabcarbon.sources.storage import Storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LOCAL_SETTINGS = {
    # Listing a few hundred local directories on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

Item = TypeVar("Item")
Result = TypeVar("Result")

_shipped_app_ids: set[str] = set()


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the CLI session. The library itself works with any session and time zone."""
    is_local = master is not None and master.startswith("local")
    conf = _SETTINGS | (_LOCAL_SETTINGS if is_local else {}) | (settings or {})
    builder = SparkSession.builder.appName("cabcarbon").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def session_with(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Copy the config of ``spark`` to a new session and apply ``overrides`` to that one only."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    runtime_conf = dict(spark.conf.getAll.items() - inherited_conf.items())
    for key, value in (runtime_conf | overrides).items():
        session.conf.set(key, value)
    return session


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It gets a temporary folder that
    lasts as long as the Python process.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="cabcarbon-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return a :func:`checkpoint` and its row count, for deciding whether to broadcast it."""
    checkpointed_df = checkpoint(rows)
    return checkpointed_df, checkpointed_df.count()


def stash(rows: DataFrame) -> DataFrame:
    """Materialize as Parquet, which is smaller and faster than :func:`checkpoint` for trip rows."""
    spark = rows.sparkSession
    temp_dir = make_temp_path(spark, "stash")
    rows.write.parquet(temp_dir)
    return spark.read.schema(rows.schema).parquet(temp_dir)


@contextmanager
def stashed(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as zstd Parquet in a temporary directory that is deleted on exit."""
    spark = rows.sparkSession
    temp_dir = make_temp_path(spark, "stash")
    storage = Storage(spark, temp_dir)
    storage.make_own_folder(temp_dir)
    try:
        rows.write.parquet(temp_dir, "append", compression="zstd")
        yield spark.read.schema(rows.schema).parquet(temp_dir)
    finally:
        storage.remove_if_own(temp_dir)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make queries built in this context clean up their shuffle files as soon as they finish."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so tasks can import it without installing it."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package = Path(__file__).parent
    buffer = io.BytesIO()
    # If the package is not a directory, it came from an archive that Spark already distributes.
    if package.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        path = make_temp_path(spark, package.name) + ".zip"
        storage = Storage(spark, path)
        storage.write_bytes(path, buffer.getvalue())
        sc.addPyFile(storage.uri(path))
    _shipped_app_ids.add(sc.applicationId)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model and ship the code it needs. Model size is bounded by its parameters."""
    ship_package(spark)
    return spark.sparkContext.broadcast(model)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently to make use of idle task slots."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
