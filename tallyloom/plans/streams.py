"""Streaming jobs replayed over stored tables in two batches, with a restart in between."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans.workspace import Workspace
from tallyloom.sources.dataset import Dataset
from tallyloom.sources.event_log import LINE_EVENT_SCHEMA, EventLog
from tallyloom.streaming import ingest, top_words, word_counts


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the count table by streaming the log. The result matches the batch word count."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "stream-counts")
    stop_list = dataset.stop_list()
    table_path = workspace.path("counts")
    workspace.replay(
        dataset.events(),
        "logged_at",
        lambda log_path, checkpoint: word_counts.count_words(
            spark, log_path, stop_list, table_path, checkpoint
        ),
    )
    return workspace.read("counts", word_counts.COUNTS)


def stream_word_count_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming word counts over deduplicated events."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "stream-distinct-counts")
    stop_list = dataset.stop_list()
    table_path = workspace.path("counts")
    workspace.replay(
        dataset.events(),
        "logged_at",
        lambda log_path, checkpoint: word_counts.count_distinct_events(
            spark, log_path, stop_list, table_path, checkpoint
        ),
    )
    return workspace.read("counts", word_counts.DISTINCT_EVENT_COUNTS)


def stream_hourly_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming hourly word counts, excluding events logged more than two hours late."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "stream-hourly-counts")
    stop_list = dataset.stop_list()
    table_path = workspace.path("counts")
    late_log_path = workspace.path("late")
    workspace.replay(
        dataset.events(),
        "logged_at",
        lambda log_path, checkpoint: word_counts.count_by_hour(
            spark, log_path, stop_list, table_path, late_log_path, checkpoint
        ),
    )
    return workspace.read("counts", word_counts.HOURLY_COUNTS)


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stream's top ten words per 24-hour window, sliding every six hours."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "stream-top-words")
    stop_list = dataset.stop_list()
    table_path = workspace.path("lists")
    panes_path = workspace.path("panes")
    workspace.replay(
        dataset.events(),
        "logged_at",
        lambda log_path, checkpoint: top_words.track_top_words(
            spark, log_path, stop_list, table_path, panes_path, checkpoint
        ),
    )
    return workspace.read("lists", top_words.TOP_LISTS)


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed words that are missing from the count table, each with its first event."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "stream-new-words")
    stop_list = dataset.stop_list()
    known_words_df = dataset.stored_counts()
    table_path = workspace.path("sightings")
    workspace.replay(
        dataset.events(),
        "logged_at",
        lambda log_path, checkpoint: word_counts.watch_for_new_words(
            spark, log_path, stop_list, known_words_df, table_path, checkpoint
        ),
    )
    return workspace.read("sightings", word_counts.FIRST_OCCURRENCES).select(
        "word", "first_seen.event_id", "first_seen.logged_at", "first_seen.sender"
    )


def stream_load_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pair table from a stream of lines, where a file may span several batches."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "stream-properties")
    files_df = dataset.property_files()
    table_path = workspace.path("pairs")
    quarantine_path = workspace.path("rejected")
    workspace.replay(
        dataset.property_lines(),
        "line_no",
        lambda input_path, checkpoint: ingest.load_properties(
            spark, input_path, files_df, table_path, quarantine_path, checkpoint
        ),
    )
    return ingest.read_current_pairs(spark, table_path)


def stream_append_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream text files into an event log, one event per line, skipping duplicate files."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "stream-text-files")
    log_path = workspace.path("log")
    workspace.replay(
        dataset.text_files(),
        "file_id",
        lambda input_path, checkpoint: ingest.append_text_files(
            spark, input_path, log_path, checkpoint
        ),
    )
    events_df = EventLog(spark, log_path).read(LINE_EVENT_SCHEMA)
    return events_df.select(
        "file_path", "ts", "line_no", F.hex("body").alias("body_hex")
    )
