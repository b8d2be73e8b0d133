"""File system operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any location that Spark can read.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def require_locations(**locations: str | None) -> None:
    """Raise ``ValueError`` if any of the named locations is None or empty."""
    missing = [name for name, location in locations.items() if not location]
    if missing:
        raise ValueError(f"no location given for {', '.join(missing)}")


def join(folder: str, *names: str) -> str:
    """Join ``names`` onto ``folder``, which may be a path or a URI."""
    return posixpath.join(folder, *names)


def literal(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", location)


def to_glob_pattern(spark: SparkSession, location: str) -> str:
    """Return a glob pattern for Spark readers, escaping ``location`` if it exists as written."""
    escaped = literal(location)
    return escaped if escaped == location or exists(spark, location) else location


def uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI that resolves the same on every machine."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def get_modified_millis(spark: SparkSession, location: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, path = _resolve(spark, location)
    return fs.getFileStatus(path).getModificationTime()


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last result of :func:`list_matching_paths` without fetching the others."""
    fs, path = _resolve(spark, pattern)
    statuses = fs.globStatus(path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def has_data(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file, or a directory with entries visible to Spark."""
    fs, path = _resolve(spark, location)
    return fs.isFile(path) or bool(last_match(spark, join(literal(location), "[!_.]*")))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if it already exists."""
    write_bytes(spark, location, text.encode("utf-8"))


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small binary file. Fails if it already exists."""
    fs, path = _resolve(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and any missing parents. Does nothing if it already exists."""
    fs, path = _resolve(spark, location)
    if not fs.mkdirs(path):
        raise OSError(f"cannot create {location}")


def make_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a directory that is deleted on application exit. Fails if it already exists."""
    fs, path = _resolve(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def remove_temporary_folder(spark: SparkSession, location: str) -> None:
    """Delete a directory immediately, but only if :func:`make_temporary_folder` created it."""
    fs, path = _resolve(spark, location)
    if fs.cancelDeleteOnExit(path):
        fs.delete(path, True)


@contextmanager
def draft_of(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a unique staging path next to ``location`` that is hidden from Spark readers.

    Anything left at the staging path is deleted when the block exits.
    """
    staging_path = join(
        posixpath.dirname(location.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )
    try:
        yield staging_path
    finally:
        fs, path = _resolve(spark, staging_path)
        fs.delete(path, True)


def remove_checksums(spark: SparkSession, draft: str) -> None:
    """Delete a local staging directory's CRC files, so later edits don't cause checksum errors."""
    fs, path = _resolve(spark, join(literal(draft), ".*.crc"))
    if fs.getUri().getScheme() == "file":
        for status in fs.getRawFileSystem().globStatus(path) or ():
            fs.getRawFileSystem().delete(status.getPath(), False)


def publish(spark: SparkSession, draft: str, location: str) -> None:
    """Commit the staging path ``draft`` with a single rename. Never overwrites ``location``."""
    fs, target = _resolve(spark, location)
    _, source = _resolve(spark, draft)
    # If a concurrent writer creates the target directory first, the rename nests the source in it.
    _, nested_path = _resolve(spark, join(location, source.getName()))
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(
            f"cannot publish {location}: it exists or cannot be created"
        )
    if fs.isDirectory(target) and fs.exists(nested_path):
        raise FileExistsError(f"cannot publish {location}: another writer created it")


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
