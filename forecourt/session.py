"""Spark session setup, the shared working folder, and concurrent execution of independent writes."""

import os
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_BROADCAST_BYTES = 32 << 20
MAX_DIMENSION_BYTES = 512 << 20
# Limits for tasks that must hold their rows in memory: compressed bytes per task, and rows per shuffle partition.
MAX_TASK_BYTES = 16 << 20
ROWS_PER_PARTITION = 500_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join key even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column operation makes building a plan many times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates hundreds of classes. With isolation, each stream would compile its own copies of them.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Per session and setting: the values of the active `session_settings` blocks, newest first, then the original value.
_setting_stacks: dict[tuple[SparkSession, str], list[str | None]] = {}
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("forecourt").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Set the path up front, since workers started with a different environment are not reused.
    add_package_to_worker_path(spark)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' `PYTHONPATH`.

    If executors cannot access that folder, the package must be installed or shipped with `--py-files`.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    The result survives executor loss and has no lineage. Spark also gets accurate size statistics,
    so a later join can broadcast it if it is small, or split skewed keys otherwise.
    """
    path = new_work_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(stored: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the rows fit in `max_bytes`, measured as JSON because compressed files understate row size."""
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    return (stored.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its size is at most `max_bytes`."""
    materialized_df = materialize(df)
    return (
        materialized_df.hint("broadcast")
        if fits_broadcast(materialized_df, max_bytes)
        else materialized_df
    )


def broadcast_if_fits_heap(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its size is at most 1/12 of the smallest heap.

    Use this for a dimension table whose join would otherwise shuffle a much larger table.
    """
    sc = stored.sparkSession.sparkContext
    jvm_roles = (
        ["driver"]
        if re.fullmatch(r"local(\[.*])?", sc.master)
        else ["driver", "executor"]
    )
    heap_bytes = min(
        _parse_byte_size(sc.getConf().get(f"spark.{role}.memory", "1g"), "m")
        for role in jvm_roles
    )
    return (
        stored.hint("broadcast")
        if fits_broadcast(stored, min(heap_bytes // 12, MAX_DIMENSION_BYTES))
        else stored
    )


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame by `key` across all cores, ahead of an operation that multiplies its rows."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def map_concurrently(
    spark: SparkSession, task: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call `task` on each item concurrently, so that small Spark jobs use the cores that large ones leave idle.

    All calls finish before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda step: step(), steps)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. Blocks in different threads may overlap and exit in any order."""
    applied = {}
    try:
        with _settings_lock:
            for key, value in settings.items():
                previous_values = _setting_stacks.get((spark, key)) or [
                    spark.conf.get(key, None)
                ]
                spark.conf.set(key, value)
                _setting_stacks[spark, key], applied[key] = [
                    value,
                    *previous_values,
                ], value
        yield
    finally:
        with _settings_lock:
            for key, value in applied.items():
                stack = _setting_stacks[spark, key]
                stack.remove(value)
                if len(stack) == 1:
                    del _setting_stacks[spark, key]
                if stack[0] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, stack[0])


@contextmanager
def limit_task_size(spark: SparkSession, nb_rows: int = 0) -> Iterator[None]:
    """Temporarily cap partition sizes so that tasks can sort or aggregate in memory, regardless of table size.

    Spark sizes tasks by compressed bytes, and a listing is about 30 times larger in memory. Pass the `nb_rows`
    to be shuffled to also ensure enough shuffle partitions. Stricter session settings are preserved.
    """
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    settings = {
        key: str(min(_parse_byte_size(spark.conf.get(key)), MAX_TASK_BYTES))
        for key in size_keys
    }
    if (min_partitions := nb_rows // ROWS_PER_PARTITION + 1) >= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        settings["spark.sql.shuffle.partitions"] = str(min_partitions)
    with session_settings(spark, settings):
        yield


def _parse_byte_size(size: str, default_unit: str = "b") -> int:
    number, unit = re.match(r"(\d+)([bkmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or default_unit)
