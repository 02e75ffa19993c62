"""Scratch storage and DataFrame checkpoints accessible to all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tiermart.storage.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[str, ManagedFolder] = {}
_checkpoint_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_scoped_checkpoints: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "pins_of_block", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to the temp folder."""
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new folder under the application's scratch root, which is deleted on exit."""
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _scratch_roots:
        scratch_root = ManagedFolder(spark, shared_folder, "tiermart-")
        scratch_root.remove_at_exit()
        _scratch_roots[shared_folder] = scratch_root
    return ManagedFolder(spark, _scratch_roots[shared_folder].path, f"{prefix}-")


def pin(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` by writing them to shared scratch storage and reading them back.

    Unlike caching, this survives executor loss, truncates the lineage and gives Spark accurate
    size statistics. The files last until the application or enclosing `short_lived_pins` block ends.
    """
    folder = create_scratch_folder(rows.sparkSession, "pinned")
    if (scoped_folders := _scoped_checkpoints.get()) is not None:
        scoped_folders.append(folder)
    rows.write.parquet(folder.path)
    checkpointed_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _checkpoint_folders[checkpointed_df] = folder
    return checkpointed_df


def release_checkpoints(*checkpointed_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `pin`. They must not be read afterwards."""
    for df in checkpointed_dfs:
        _checkpoint_folders.pop(df).remove()


@contextmanager
def short_lived_pins() -> Iterator[None]:
    """Delete checkpoints created within the block on exit. Required for long-running jobs."""
    folders: list[ManagedFolder] = []
    token = _scoped_checkpoints.set(folders)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for folder in folders:
            folder.remove()
