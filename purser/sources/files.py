"""File operations on any Hadoop-compatible file system."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory whose files are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop.Path(path).getFileSystem(self._settings)
        self._root = self._system.makeQualified(self._hadoop.Path(path)).toString()

    def names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the directory does not exist."""
        entries = self._system.listStatus(self._path()) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def files(self) -> Iterator[str]:
        """Recursively yield the relative path of every file."""
        file_statuses = self._system.listFiles(self._path(), True)
        while file_statuses.hasNext():
            yield file_statuses.next().getPath().toString().removeprefix(
                f"{self._root}/"
            )

    def exists(self, name: str = "") -> bool:
        """Return whether a file or subdirectory exists. Defaults to the directory itself."""
        return self._system.exists(self._path(name))

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._system.create(self._path(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move a file into ``target``, overwriting any existing file. Atomic where supported."""
        destination = target._path(new_name)
        rename_enum = self._hadoop.Options.Rename
        self._system.mkdirs(destination.getParent())
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        file_context.rename(self._path(name), destination, options)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on data created by the current run."""
        self._system.delete(self._path(), True)

    def _path(self, name: str = ""):
        return self._hadoop.Path(f"{self._root}/{name}")
