"""Directory helpers for Hadoop-compatible file systems, including per-run working directories."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

from weirline.session import ensure_checkpoint_root

log = logging.getLogger(__name__)


class Folder:
    """A directory accessible from every cluster node. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return type(self)(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.uri!r})"

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.uri.rpartition("/")[0])

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def full_uri(self) -> str:
        """Return the fully qualified URI, for use outside Spark."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> "Folder":
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)
        return self

    def glob(self, pattern: str) -> list["Folder"]:
        matches = self._files.globStatus((self / pattern)._path) or []
        return [
            Folder(self.spark, matches[i].getPath().toString())
            for i in range(len(matches))
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def move_to(self, target: "Folder") -> "Folder":
        """Atomically rename this directory to ``target``, which must not exist."""
        target.parent.create()
        # If a concurrent writer creates the target first, the rename nests this directory inside it instead of failing.
        if (
            target.exists()
            or not self._files.rename(self._path, target._path)
            or (target / self.name).exists()
        ):
            raise FileExistsError(f"cannot move {self.uri} to {target.uri}")
        return type(self)(self.spark, target.uri)

    def write_text(self, name: str, text: str) -> None:
        with closing(self._files.create((self / name)._path, False)) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._files.open((self / name)._path)) as file:
            return bytes(file.readAllBytes()).decode()


class OwnFolder(Folder):
    """A randomly named directory created by this run, or a subdirectory of one. Only these are ever deleted."""

    @classmethod
    def new(cls, parent: Folder, label: str) -> "OwnFolder":
        return cls(parent.spark, f"{parent.uri}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)


def create_run_folder(spark: SparkSession, label: str) -> OwnFolder:
    """A new folder under ``spark.checkpoint.dir`` for the topics, stores and checkpoints of one run."""
    folder = OwnFolder.new(
        Folder(spark, ensure_checkpoint_root(spark)), f"weirline-{label}"
    )
    log.info("%s writes to %s", label, folder.uri)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a temporary run directory and delete it on exit."""
    folder = create_run_folder(spark, label)
    try:
        yield folder.create()
    finally:
        folder.remove()
