"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on storage shared across the cluster."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def visible_names(self) -> Iterator[str]:
        """Return the names of entries visible to Spark; empty if the path does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else ()
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if not name.startswith(("_", ".")))

    def empty_files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the URI and modification time (ms) of each visible zero-byte file."""
        for entry in self._files.listStatus(self._path):
            path = entry.getPath()
            if (
                entry.getLen()
                and entry.isFile()
                or path.getName().startswith(("_", "."))
            ):
                continue
            if entry.isFile():
                yield path.toUri().toString(), entry.getModificationTime()
            else:
                yield from SharedPath(self._spark, path.toString()).empty_files()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write the file atomically by renaming a temporary file. The target must not exist."""
        temp_path = self._path.getParent().suffix(f"/_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(
                f"Another writer has already created {self.absolute()}"
            )


class ScratchFolder(SharedPath):
    """A uniquely named temporary directory. The library deletes no other kind of path."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/barwright-scratch-{uuid4().hex}"
        super().__init__(spark, self.location)
        self._files.mkdirs(self._path)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
