"""Read and write small control files on any file system that Spark can write to."""

import re
import uuid
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    """Return Hadoop's ``Path`` class and configuration, which PySpark only exposes through its JVM gateway."""
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class StoragePath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri
        self._spark = spark
        path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
        self._path = path_class(uri)
        self._files = self._path.getFileSystem(hadoop_conf)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def last_match(self) -> str | None:
        """Expand the path as a glob and return the last name in sort order, or ``None`` if nothing matches."""
        matches = self._files.globStatus(self._path)
        return matches[-1].getPath().getName() if matches else None

    def holds_name(self, prefix: str) -> bool:
        """Return whether any direct child's name starts with ``prefix``. Listing stops at the first match."""
        if not self.exists():
            return False
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            if entries.next().getPath().getName().startswith(prefix):
                return True
        return False

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> "OwnPath":
        return self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> "OwnPath":
        """Create the file atomically by renaming a temporary file. Never overwrites an existing file."""
        temp_path = StoragePath(
            self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft"
        )._path
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            self._files.delete(temp_path, False)
            raise (FileExistsError if self.exists() else OSError)(
                f"cannot create {self.uri}"
            )
        return OwnPath(self._spark, self.uri)


class OwnPath(StoragePath):
    """A file or folder created by this run. These are the only paths the library ever deletes."""

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


class UniqueFolder(OwnPath):
    """A folder with a unique, randomly generated name."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
