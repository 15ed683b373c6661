"""Shared storage utilities: file checks, scratch directories and lineage truncation.

All operations use the Hadoop FileSystem API, so paths may point to HDFS or an object store.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Spark's readers skip directories whose names start with an underscore.
REPLACED_DIR = "_replaced"
# Parquet codec that overrides the session default for wide, repetitive rows such as JSON events.
HIGH_COMPRESSION_CODEC = "zstd"

_SCRATCH_NAME = f"accountwire-{uuid.uuid4().hex}"
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. ``path`` must not already exist."""
    with draft_beside(spark, path) as staging_path:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
        move(spark, staging_path, path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the ``column=value`` partitions directly under ``path``, sorted as strings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        name.partition("=")[2] for name in names if name.startswith(f"{column}=")
    )


def require_replaceable(spark: SparkSession, path: str, extension: str) -> None:
    """Raise unless ``path`` is absent or a directory containing only Spark output with ``extension``.

    Jobs call this before replacing previous output, so a mistyped path cannot move unrelated data.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    if not fs.getFileStatus(hadoop_path).isDirectory():
        raise FileExistsError(f"{path} is a file, and is not replaced.")
    output_pattern = re.compile(rf"part-.*\.{extension}|_SUCCESS|_temporary|\..*\.crc")
    for status in fs.listStatus(hadoop_path):
        if not output_pattern.fullmatch(name := status.getPath().getName()):
            raise FileExistsError(
                f"{path} is not replaced, as {name} in it is no earlier output."
            )


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to ``new_path``, which must not already exist."""
    fs, target = _get_fs_and_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(_get_fs_and_path(spark, path)[1], target):
        raise OSError(f"{path} could not be moved to {new_path}.")
    spark.catalog.refreshByPath(new_path)


def _make_timestamped_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def archive_path(spark: SparkSession, path: str) -> None:
    """Move ``path``, if it exists, into a sibling ``_replaced`` directory with a timestamp suffix."""
    if exists(spark, path):
        parent, _, name = qualify_path(spark, path).rpartition("/")
        move(spark, path, f"{parent}/{REPLACED_DIR}/{name}-{_make_timestamped_id()}")


@contextmanager
def draft_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path next to ``path`` and delete anything left there on exit."""
    staging_path = (
        f"{qualify_path(spark, path).rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    try:
        yield staging_path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        fs.delete(hadoop_path, True)


@contextmanager
def new_folder_in(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique ``label=...`` path under ``parent`` and delete it if the block raises."""
    path = f"{parent}/{label}={_make_timestamped_id()}"
    try:
        yield path
    except BaseException:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        raise


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an absent or empty directory to append to, which ends up at ``path`` on success.

    Existing contents stay in place until the block succeeds, and are then archived, not deleted.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not (fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path))):
        yield path
        return
    with draft_beside(spark, path) as staging_path:
        yield staging_path
        archive_path(spark, path)
        move(spark, staging_path, path)


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"


def _scratch_root(spark: SparkSession) -> str:
    fs, hadoop_path = _get_fs_and_path(
        spark, f"{_get_shared_dir(spark)}/{_SCRATCH_NAME}"
    )
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir`` that lasts until the application ends."""
    path = f"{_scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    scoped_paths = _scoped_folders.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's scratch directories on exit, so long-running jobs do not accumulate them.

    Yields a :func:`materialize` wrapper for results that must outlive the block.
    """
    scoped_paths: list[str] = []
    outer_context = copy_context()
    token = _scoped_folders.set(scoped_paths)
    try:
        yield lambda df: outer_context.run(materialize, df)
    finally:
        _scoped_folders.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def create_writer(df: DataFrame, codec: str | None) -> DataFrameWriter:
    """Return a writer that compresses with ``codec``, or with the session default if it is None."""
    return df.write if codec is None else df.write.option("compression", codec)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, codec: str | None = None
) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back, so it survives executor loss.

    Pass ``spark`` to read it in another session, e.g. to move a micro-batch out of its stream's session.
    """
    spark = spark or df.sparkSession
    path = scratch_folder(spark, "table")
    create_writer(df, codec).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_rolling_materializer() -> Callable[[DataFrame], DataFrame]:
    """Return a function like :func:`materialize` for loop state, retaining only the latest version.

    Each call writes its table and then deletes the one written by the previous call.
    """
    version_paths: list[str] = []

    def materialize_next(df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        path = scratch_folder(spark, "version")
        df.write.parquet(path)
        if version_paths:
            fs, hadoop_path = _get_fs_and_path(spark, version_paths.pop())
            fs.delete(hadoop_path, True)
        version_paths.append(path)
        return spark.read.schema(df.schema).parquet(path)

    return materialize_next
