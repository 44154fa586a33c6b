"""Spark session defaults and the shared scratch folder.

On a cluster the session comes from the platform; ``build_session`` only adds
defaults for local runs.  Lineage cuts and streaming progress live under the
folder the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Defaults that matter for these jobs: adaptive execution (runtime coalescing,
# broadcast of small join sides measured at run time, skew-join splitting) and
# UTC for every timestamp rendered as text.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "vivarium", **conf) -> SparkSession:
    """A session with the defaults above; explicit ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    a local-mode session without one gets a fresh temporary folder; a cluster
    session without a shared folder is an error, because a machine-local folder
    would not survive the loss of an executor."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
        configured = tempfile.mkdtemp(prefix="vivarium-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


_scopes: list[list[str]] = []  # folders made within each open temporary_files block


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there, so that neither a later step
    nor the loss of an executor computes it again.  ``temporary_files`` deletes the copy."""
    checkpoint_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    folder = saved._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if _scopes and folder.isDefined():
        _scopes[-1].append(folder.get())
    return saved


def delete_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders that this process made in the shared scratch folder."""
    jvm, settings = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(settings).delete(path, True)


@contextmanager
def temporary_files(spark: SparkSession) -> Iterator[None]:
    """Delete at the end of the block every copy that ``cut_lineage`` made within it.  Results that
    build on them have to be written before."""
    _scopes.append([])
    try:
        yield
    finally:
        delete_folders(spark, _scopes.pop())


def leaves_only_results(job: Callable[..., dict]) -> Callable[..., dict]:
    """A job, whose first argument is the session, that deletes its temporary files when it ends."""

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> dict:
        with temporary_files(spark):
            return job(spark, *args, **kwargs)

    return run
