"""File utilities for any file system that Spark is configured to access."""

import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(location)
        self.path: str = self._location.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """List the folder's entry names in sorted order, excluding hidden and marker files."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        return self.read_file(name).decode()

    def read_file(self, name: str) -> bytes:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content)
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def move_to(self, path: str) -> None:
        """Move the folder to ``path``, which must not already exist."""
        target = self._hadoop_path(path)
        if self._fs.exists(target) or not self._fs.rename(self._location, target):
            raise OSError(f"{self.path} could not be moved to {path}")

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)


class TemporaryFolder(Folder):
    """A new subfolder that is deleted when the Spark application exits, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def remove(self) -> None:
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)


def read_first_bytes(spark: SparkSession, uri: str, n_bytes: int) -> bytes:
    """Read the first ``n_bytes`` of a file, decompressing it if its extension matches a codec."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    location = hadoop.fs.Path(unquote(uri))
    codec = hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(location)
    with closing(location.getFileSystem(hadoop_conf).open(location)) as stream:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(n_bytes)
        )
