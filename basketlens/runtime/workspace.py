"""Manage the shared directory for checkpoints and intermediate tables."""

import atexit
import posixpath
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from basketlens.runtime.files import FileSystemClient, OwnedDirectory
from basketlens.runtime.observing import store_and_observe

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SETUP_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    A cluster has to name that folder. Only a single-machine session falls back to a temporary
    folder of its own, which is removed when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _SETUP_LOCK:
        current_dir = sc.getCheckpointDir()
        if current_dir is not None and (
            not configured_dir
            or posixpath.normpath(urlparse(configured_dir).path) in current_dir
        ):
            return current_dir
        sc.setCheckpointDir(configured_dir or _create_local_dir(sc.master))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def create_owned_dir(spark: SparkSession, purpose: str) -> OwnedDirectory:
    """Create an empty subdirectory of the shared directory. The caller may remove it."""
    return FileSystemClient(spark, get_shared_dir(spark)).make_folder(
        f"{get_shared_dir(spark)}/{purpose}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary subdirectory of the shared directory and remove it on exit."""
    scratch_dir = create_owned_dir(spark, purpose)
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


def checkpoint(table: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss.

    With ``free_shuffles``, upstream shuffle files are removed immediately instead of at a later garbage collection.
    """
    get_shared_dir(table.sparkSession)
    checkpointed_df = table.checkpoint()
    if free_shuffles:
        table.rdd.cleanShuffleDependencies()
    return checkpointed_df


def checkpoint_with_aggregates(
    table: DataFrame, *aggregates: str, free_shuffles: bool = False
) -> tuple:
    """Return the checkpointed DataFrame, followed by the values of SQL aggregates computed in the same pass."""
    return store_and_observe(
        table, partial(checkpoint, free_shuffles=free_shuffles), aggregates
    )


def _create_local_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors of {master} can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="basketlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
