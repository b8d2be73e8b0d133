"""Text file I/O: numbered lines, key=value files and stop-word files."""

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.binary import raw_lines
from tallyloom.functions.text import decode_utf8
from tallyloom.operators.partitioning import pin_partitions
from tallyloom.operators.stop_list import StopList
from tallyloom.scratch import materialize
from tallyloom.sources import files
from tallyloom.sources.versions import VersionedFolder

# Maximum number of splits for which the offsets table (24 bytes per split) is broadcast.
MAX_BROADCAST_SPLITS = 4_000_000

_LINE_BREAK = r"[\r\n]"
# File names that Spark skips, excluding the _SUCCESS markers and checksum files left by writers.
_HIDDEN_FILE_PATTERN = re.compile(r"(?!_SUCCESS$|\..*\.crc$)[_.]")
_MAX_NAMES_IN_ERRORS = 10


class TextFolder(VersionedFolder):
    """A directory of text files, fully overwritten on each write. Reads use the latest version."""

    KIND = "folder of text files"
    FILES = "files"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a text file, or of all text files under a directory.

    Returns ``file_id, file_path, modified_at, line_no, body, line``: ``body`` holds the line's
    bytes and ``line`` its text. Lines end at CRLF, LF or CR, and a leading byte-order mark is
    dropped. Large files are read in parallel: a first pass counts the lines in each split, and
    line numbers are then computed from per-split offsets.
    """
    split = F.col("_metadata.file_block_start").alias("split")
    body = F.col("value").cast("binary").alias("body")
    lines_df = pin_partitions(
        _scan(spark, path, "text").select(*_file_columns(), split, body)
    )
    lines_df = lines_df.withColumn("position", F.monotonically_increasing_id())
    split_sizes_df = lines_df.groupBy("file_id", "split").agg(
        F.count("*").alias("n_lines"), F.max("position").alias("last")
    )
    last_line_no = F.sum("n_lines").over(Window.partitionBy("file_id").orderBy("split"))
    offset = (last_line_no - F.col("last")).alias("offset")
    offsets_df = materialize(
        split_sizes_df.select("file_id", "split", offset), "splits"
    )
    if offsets_df.count() <= MAX_BROADCAST_SPLITS:
        offsets_df = F.broadcast(offsets_df)
    return lines_df.join(offsets_df, ["file_id", "split"]).select(
        "file_id",
        "file_path",
        "modified_at",
        (F.col("position") + F.col("offset")).alias("line_no"),
        "body",
        decode_utf8(F.col("body")).alias("line"),
    )


def read_property_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read key=value text files into the loader's two inputs: lines and submitted files.

    A file's submission time is its modification time. Ties in load order are broken by path.
    """
    files_df = _scan(spark, path, "binaryFile")
    listing_df = files_df.select(*_file_columns())
    # Spark lists zero-byte files in inputFiles() but returns no rows for them.
    uris_df = spark.createDataFrame(
        [(uri,) for uri in files_df.inputFiles()], "uri string"
    )
    missing_df = uris_df.select(_normalize_uri(F.col("uri"))).subtract(
        listing_df.select("file_path")
    )
    mtimes = [
        (name, files.get_modified_millis(spark, name))
        for (name,) in missing_df.collect()
    ]
    empty_files_df = spark.createDataFrame(mtimes, "name string, millis bigint")
    empty_files_df = empty_files_df.select(
        *_file_identity_columns(F.col("name"), F.timestamp_millis("millis"))
    )
    submitted_df = listing_df.union(empty_files_df).withColumnRenamed(
        "modified_at", "submitted_at"
    )
    lines_df = read_lines(spark, path).select("file_id", "line_no", "line")
    return lines_df, submitted_df.withColumn("tie_break", F.col("file_path"))


def read_stop_list(spark: SparkSession, path: str) -> StopList:
    """Read a stop list from a UTF-8 file with one entry per line.

    The file must exist but may be empty. Entries are read verbatim: nothing is trimmed, not even
    a byte-order mark.
    """
    files.require_locations(stop_words=path)
    files_df = _scan(spark, path, "binaryFile")
    if not files_df.inputFiles():
        raise FileNotFoundError(f"there is no stop-word file in {path}")
    lines_df = files_df.select(
        F.explode(raw_lines(F.col("content"), keep_mark=True)).alias("line")
    )
    return StopList(lines_df.select(decode_utf8(F.col("line")).alias("word")))


def write_stop_list(entries_df: DataFrame, path: str) -> None:
    """Write the distinct values of the ``word`` column as a new stop-word file.

    Entries containing a line break are dropped: they match no word, but their fragments could
    once read back. A list too large for one task is written as a directory of part files, which
    can be read the same way.
    """
    spark = entries_df.sparkSession
    lines_df = entries_df.select("word").where(~F.col("word").rlike(_LINE_BREAK))
    with files.draft_of(spark, path) as staging_path:
        lines_df.distinct().sortWithinPartitions("word").write.text(
            staging_path, compression="none"
        )
        files.remove_checksums(spark, staging_path)
        part_files = files.list_matching_paths(
            spark, files.join(files.literal(staging_path), "part-*")
        )
        files.publish(
            spark, part_files[0] if len(part_files) == 1 else staging_path, path
        )


def _scan(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read ``path`` recursively, raising an error that lists any hidden files Spark would skip."""
    files.require_locations(text_files=path)
    folder = VersionedFolder(spark, path)
    if folder.kind == TextFolder.KIND:
        path = files.join(folder.head.path, TextFolder.FILES)
    pattern = files.to_glob_pattern(spark, path)
    if hidden_paths := _find_hidden_names(spark, pattern):
        examples = ", ".join(hidden_paths[:_MAX_NAMES_IN_ERRORS])
        raise ValueError(
            f"Spark skips names that start with '_' or '.'; rename or move {examples}"
        )
    return (
        spark.read.format(file_format).option("recursiveFileLookup", True).load(pattern)
    )


def _find_hidden_names(spark: SparkSession, pattern: str) -> list[str]:
    """Find hidden paths breadth-first, without fetching full listings below the top level."""
    candidates = files.list_matching_paths(spark, pattern)
    while files.last_match(spark, files.join(pattern, "*")):
        candidates += files.list_matching_paths(spark, files.join(pattern, "[_.]*"))
        pattern = files.join(pattern, "[!_.]*")
    return [
        path
        for path in candidates
        if _HIDDEN_FILE_PATTERN.match(posixpath.basename(path))
    ]


def _file_columns() -> list[Column]:
    """Return the columns that identify a scanned row's source file."""
    path = _normalize_uri(F.col("_metadata.file_path"))
    return _file_identity_columns(path, F.col("_metadata.file_modification_time"))


def _file_identity_columns(path: Column, modified_at: Column) -> list[Column]:
    """Return ``file_id, file_path, modified_at``. The ID is stable until the file is modified."""
    file_id = F.xxhash64(path, modified_at)
    return [
        file_id.alias("file_id"),
        path.alias("file_path"),
        modified_at.alias("modified_at"),
    ]


def _normalize_uri(uri: Column) -> Column:
    """Percent-decode a URI and remove the slashes before an empty host."""
    shortened = F.replace(uri, F.lit(":///"), F.lit(":/"))
    return F.url_decode(F.replace(shortened, F.lit("+"), F.lit("%2B")))
