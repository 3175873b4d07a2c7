"""File operations that the DataFrame API lacks, for any file system that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession

# By default a file stream skips files over a week older than its latest file, which can drop late-arriving copies.
FILES_OF_ANY_AGE = {"maxFileAge": "36500d"}


class Folder:
    """A directory on a Hadoop-compatible file system. Names are relative paths or absolute URIs."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)
        self.uri: str = self._path.toString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def resolve(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._child(name).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._system.exists(self._child(name))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._child(subdir))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically. An existing file is never overwritten."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename an entry, failing if the target exists."""
        destination = self._child(target)
        if self._system.exists(destination):
            raise FileExistsError(self.resolve(target))
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._child(source), destination):
            raise OSError(
                f"cannot move {self.resolve(source)} to {self.resolve(target)}"
            )

    def _child(self, name: str):
        return self._new_path(self._path, name)


class TemporaryFolder(Folder):
    """A new, uniquely named directory under `parent` that is deleted when the application exits.

    This is the only kind of directory that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/fundloom-{uuid4().hex}")
        self.create()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now instead of on exit."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
