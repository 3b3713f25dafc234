"""Hadoop FileSystem helpers for operations Spark's readers and writers lack. They work on any storage Spark supports."""

from contextlib import closing

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so readers and the catalog resolve it consistently."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    fs, path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob pattern."""
    fs, path = _resolve(spark, pattern)
    return bool(fs.globStatus(path))


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = _resolve(spark, location)
    fs.create(path, False).close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, path = _resolve(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small text file."""
    fs, path = _resolve(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it does not exist."""
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)


def make_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a folder that is deleted on application exit, failing if it already exists."""
    fs, path = _resolve(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def remove_temporary_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder this application created with ``make_temporary_folder``. Raise ``ValueError`` for other paths."""
    fs, path = _resolve(spark, location)
    if not fs.cancelDeleteOnExit(path):
        raise ValueError(f"{location} is not a temporary folder of this application")
    fs.delete(path, True)


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
