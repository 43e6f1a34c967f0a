"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import posixpath
import uuid
from contextlib import closing

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class StoragePath:
    """A path on local disk, HDFS or an object store, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop("fs.Path")(path)
        self._system = self._path.getFileSystem(self._settings)

    def __str__(self) -> str:
        return self._path.toString()

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List this folder's entry names, sorted. A missing path gives an empty list and a file gives its own name."""
        if not self.exists():
            return []
        # Join the paths in the JVM to avoid a Py4J round trip per entry.
        paths = self._hadoop("fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = self._spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(posixpath.basename(path) for path in listing.split("\0") if path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_file = StoragePath(
            self._spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(str(self))

    def move_to(self, target: str) -> None:
        """Rename this path to `target`, which must not already exist."""
        destination = self._hadoop("fs.Path")(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path, destination):
            raise OSError(f"could not move {self} to {target}")

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, f"org.apache.hadoop.{class_name}")
