"""The cluster's shared folder, and the file system operations that Spark's writers do not cover.

Intermediate results are always written to shared storage, so they survive executor loss.
"""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_COMPLETE_MARKER = "_complete"

_discarded_folder: ContextVar[str | None] = ContextVar("discarded_folder", default=None)

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all nodes. Only a local session may leave it unconfigured."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
            )
        folder = tempfile.mkdtemp(prefix="streamlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, name: str) -> str:
    """Return a unique, unused path in the shared folder."""
    parent = _discarded_folder.get() or f"{get_shared_folder(spark)}/streamlens"
    folder = f"{parent}/{name}-{uuid.uuid4().hex}"
    log.info("writing to %s", folder)
    return folder


@contextmanager
def discarding_new_folders(spark: SparkSession, name: str) -> Iterator[None]:
    """Redirect :func:`new_temp_path` to a scratch folder that is deleted if the block succeeds."""
    with Location(spark, f"{get_shared_folder(spark)}/streamlens").scratch(
        name
    ) as folder:
        token = _discarded_folder.set(folder.path)
        try:
            yield
        finally:
            _discarded_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, for plans that read it more than once."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class Location:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the qualified, escaped URI, as Spark reports it in ``_metadata.file_path``."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def fingerprint(self) -> tuple:
        """Return a metadata fingerprint that changes when files are added, removed or rewritten."""
        status = self._files.getFileStatus(self._path)
        if status.isFile():
            return 1, status.getLen(), status.getModificationTime()
        files = self.spark.read.load(
            self._as_pattern(), "binaryFile", recursiveFileLookup=True
        )
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        hidden = ((path, (self / path).fingerprint()) for path in self.hidden_files())
        return *files.agg(F.count("*"), digest).first(), *hidden

    def entries(self) -> list[tuple[str, bool]]:
        """List sorted ``(name, is_directory)`` pairs; empty if this folder does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(
            (entry.getPath().getName(), entry.isDirectory()) for entry in statuses
        )

    def names(self) -> list[str]:
        return [name for name, _ in self.entries()]

    def hidden_files(self) -> list[str]:
        """List the relative paths that Spark's readers skip, excluding checksums and empty files.

        Globs one directory level at a time, so other files are never transferred to Python.
        """
        root = self._files.makeQualified(self._path).toString()
        pattern, paths = self._as_pattern(), set()
        while self._matching(f"{pattern}/*"):
            for entry in self._matching(f"{pattern}/[_.]*"):
                files = self._files.listFiles(entry.getPath(), True)
                while files.hasNext():
                    if (file := files.next()).getLen():
                        paths.add(file.getPath().toString().removeprefix(f"{root}/"))
            pattern += "/*"
        return sorted(
            path for path in paths if not re.search(r"(^|/)\.[^/]*\.crc$", path)
        )

    def set_written_ts(self, ts: int) -> None:
        self._files.setTimes(self._path, ts, -1)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def write_text(self, text: str = "") -> None:
        stream = self._files.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def mark_complete(self) -> None:
        """Write a completion marker, since clusters may disable Spark's ``_SUCCESS`` file."""
        (self / _COMPLETE_MARKER).write_text()

    def is_complete(self) -> bool:
        return (self / _COMPLETE_MARKER).exists()

    @contextmanager
    def scratch(self, name: str) -> Iterator["Location"]:
        """Yield a temporary subfolder that is deleted on success and kept on failure."""
        folder = OwnedFolder(self, name)
        yield folder
        folder.remove()

    def move_to(self, target: "Location") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _as_pattern(self) -> str:
        """Return an escaped glob pattern that matches only this path."""
        full_path = self._files.makeQualified(self._path).toString()
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", full_path)

    def _matching(self, pattern: str):
        return (
            self._files.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(pattern))
            or []
        )


class OwnedFolder(Location):
    """A uniquely named folder that this object creates and can therefore safely delete."""

    def __init__(self, parent: Location, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._path, True)
