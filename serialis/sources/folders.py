"""Folder operations on any Hadoop file system available to the Spark session."""

import os
import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

_URL_OR_GLOB_PATTERN = re.compile(r"\Ahttps?:|[*?\[\]{}]", re.IGNORECASE)


class UnsupportedLocationError(ValueError):
    """Raised when a location is not the path of a writable folder."""


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme that the session resolves it to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs.makeQualified(hadoop_path).toString()


class Folder:
    """A folder with the file system operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, location: str):
        location = str(location or "")
        if not location.strip() or _URL_OR_GLOB_PATTERN.search(location):
            raise UnsupportedLocationError(f"{location!r} is not the path of a folder")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        try:
            root = self._new_path(location)
            self._files = root.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            )
        except (Py4JJavaError, PySparkException) as error:
            raise UnsupportedLocationError(
                f"no file system serves {location!r}"
            ) from error
        if self._files.isFile(root):
            raise UnsupportedLocationError(f"{location!r} is a file, not a folder")
        self.location = self._files.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{name}"

    def _entry(self, name: str):
        return self._new_path(self.path(name))

    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def subfolders(self, name: str) -> list[str]:
        """Return the sorted names of an entry's subfolders."""
        statuses = self._files.listStatus(self._entry(name))
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def create_folder(self, name: str) -> None:
        """Create an empty folder."""
        self._files.mkdirs(self._entry(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file, which must not already exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.location.startswith("file:"):
            # A local rename would overwrite a concurrent writer's file; a hard link fails instead.
            os.link(
                *(self._entry(entry).toUri().getPath() for entry in (temp_name, name))
            )
            self._files.delete(self._entry(temp_name), False)
        else:
            self.move(temp_name, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder inside ``parent`` that is removed when the application ends."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(spark, f"{parent}/serialis-{purpose}-{uuid.uuid4().hex}")
        self._root = self._new_path(self.location)
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Remove the folder immediately."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
