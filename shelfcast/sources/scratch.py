"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PACKAGE = "shelfcast"

_applications_with_package: set[str] = set()
_ship_lock = threading.Lock()
_checkpoint_owner: ContextVar["Checkpoints | None"] = ContextVar(
    "checkpoint_owner", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix=f"{PACKAGE}-")
        fs, hadoop_path = storage.resolve_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{PACKAGE}-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = storage.resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that later actions see the same rows.

    Inside a :class:`Checkpoints` block, the files are deleted when the block exits.
    """
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if scope := _checkpoint_owner.get():
        scope.made.append(checkpointed_df)
    return checkpointed_df


class Checkpoints:
    """Context manager that cleans up the checkpoints :func:`materialize` creates in its scope."""

    def __enter__(self) -> "Checkpoints":
        self.made: list[DataFrame] = []
        self._retained: tuple[DataFrame, ...] = ()
        self._token = _checkpoint_owner.set(self)
        return self

    def retain_only(self, *dfs: DataFrame) -> None:
        """Delete this scope's checkpoints except ``dfs``. Those in the last call outlive the scope."""
        self._retained, retained_ids = dfs, set(map(id, dfs))
        for df in self.made:
            if id(df) not in retained_ids:
                checkpoint_path = (
                    df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
                )
                fs, hadoop_path = storage.resolve_path(df.sparkSession, checkpoint_path)
                fs.delete(hadoop_path, True)
        self.made = [df for df in self.made if id(df) in retained_ids]

    def __exit__(self, *_exc_info) -> None:
        _checkpoint_owner.reset(self._token)
        self.retain_only(*self._retained)
        if outer_scope := _checkpoint_owner.get():
            outer_scope.made += self.made


def drop_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete an RDD's checkpoint files. Call this only once nothing depends on them."""
    if rdd.isCheckpointed():
        fs, hadoop_path = storage.resolve_path(spark, rdd.getCheckpointFile())
        fs.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    with _ship_lock:
        if spark.sparkContext.applicationId not in _applications_with_package:
            spark.sparkContext.addPyFile(_write_archive(spark))
            _applications_with_package.add(spark.sparkContext.applicationId)


def _write_archive(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _sources(resources.files(PACKAGE), PACKAGE):
            archive.writestr(name, source)
    path = f"{create_scratch_folder(spark, 'code')}/{PACKAGE}-{uuid.uuid4().hex}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    fs, hadoop_path = storage.resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def _sources(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
