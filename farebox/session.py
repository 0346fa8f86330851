"""Spark session defaults and the shared work folder for written tables."""

from __future__ import annotations

import functools
import logging
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: ANSI arithmetic stays on, timestamps are
# naive local time, and adaptive execution re-plans joins (broadcast only
# when the measured side is small, skew splitting otherwise).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Checkpoint files of a run are removed once the frames using them are gone,
    # and are compressed on their way to shared storage.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Lets the CSV reader decode windows-1251 forecast files.
    "spark.sql.legacy.javaCharsets": "true",
}


def build_session(app_name: str = "farebox", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write, taken from ``spark.checkpoint.dir``.

    On a cluster this must name shared storage that every executor reaches,
    and it must be set. Only a local-mode session without the setting gets a
    fresh folder of its own, which is then also set as the checkpoint
    directory so later calls reuse it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="farebox-work-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and returns a frame reading it back.

    Used where a plan reuses an intermediate result several times: the
    result is computed once, survives the loss of executors, and later
    plans start from it instead of repeating (and re-analysing) its lineage.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/farebox/{purpose}/{uuid.uuid4().hex}"


# Lets Spark remove the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that the innermost running function under ``keeps_result_only`` wrote.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    Cuts the lineage on storage that outlives executors. Unlike a checkpoint,
    the result carries no partitioning, so a later join shuffles both sides
    and adaptive execution can split a hot key. Shuffle files of the write go when it ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    written = _written.get()
    if written is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def keeps_result_only(purpose: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Has a function store its result and remove the tables that it stored on the way there."""

    def decorate(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(function)
        def run(*args, **kwargs) -> DataFrame:
            mine: list[str] = []
            token = _written.set(mine)
            try:
                result = function(*args, **kwargs)
            finally:
                _written.reset(token)
            result = stored(result, purpose)
            context = result.sparkSession.sparkContext
            for folder in mine:
                path = context._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            return result

        return run

    return decorate
