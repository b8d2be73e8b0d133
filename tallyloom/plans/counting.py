"""Queries for the word count job, its variants and its individual steps."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.times import from_epoch_micros
from tallyloom.jobs import word_count as jobs
from tallyloom.operators import aliases, counting, sender_lists
from tallyloom.operators.events import decode_events
from tallyloom.operators.partitioning import repartition_if_needed
from tallyloom.operators.stop_list import StopList
from tallyloom.plans.workspace import Workspace, in_first_half
from tallyloom.sources.dataset import BASE_LIST, REVISED_LIST, Dataset
from tallyloom.sources.event_log import EventLog

# Cutover time from the base stop list to the revised one.
LIST_CHANGE = datetime(2025, 3, 15, tzinfo=timezone.utc)

# Default retention cutoff: events logged before this time expire.
EXPIRY = datetime(2025, 3, 15, tzinfo=timezone.utc)

# The default stop list for documents: the most common English function words.
DOCUMENT_STOP_WORDS = ("a", "and", "in", "is", "of", "the", "to")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log's words, excluding stop words, and upsert into the stored count table."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "word-count")
    stop_words_path = workspace.stop_file("stop-words.txt", data.stop_list())
    table_path = workspace.table_from("counts", jobs.COUNTS, data.stored_counts())
    return jobs.count_words(spark, data.log, stop_words_path, table_path)


def word_count_rerun(
    spark: SparkSession, data_dir: str, list_change: datetime = LIST_CHANGE
) -> DataFrame:
    """Count words logged before ``list_change``, then recount the full log with the revised list.

    Both runs write to the same table. ``last_run`` identifies words the second run did not update.
    """
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "word-count-rerun")
    table_path = workspace.path("counts")
    base_list_path = workspace.stop_file("base.txt", data.stop_list(BASE_LIST))
    jobs.count_words(
        spark, data.log, base_list_path, table_path, run=1, logged_before=list_change
    )
    revised_list_path = workspace.stop_file("revised.txt", data.stop_list(REVISED_LIST))
    return jobs.count_words(spark, data.log, revised_list_path, table_path, run=2)


def word_count_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the log's word counts to the stored all-time totals in two incremental runs."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "word-totals")
    events = data.events()
    stop_list = data.stop_list()
    table_path = workspace.table_from("totals", jobs.TOTALS, data.stored_counts())
    logged_at = F.unix_micros("logged_at")
    cutoffs = events.agg(
        F.percentile_approx(logged_at, 0.5, 100), F.max(logged_at)
    ).first()
    for cutoff in cutoffs:
        if cutoff is not None:
            jobs.add_new_events(
                events, stop_list, table_path, from_epoch_micros(cutoff)
            )
    return workspace.read("totals", jobs.TOTALS)


def daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build counts per event day from the first half of the log, then refresh from the full log."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "daily-counts")
    events = data.events()
    stop_list = data.stop_list()
    first_half = events.where(in_first_half(events, "logged_at"))
    jobs.refresh_daily_counts(first_half, stop_list, workspace.path("counts"))
    return jobs.refresh_daily_counts(events, stop_list, workspace.path("counts"))


def expire_event_log(
    spark: SparkSession, data_dir: str, before: datetime = EXPIRY
) -> DataFrame:
    """Expire old events, roll them up into the stored totals and return expired and live counts."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "expire-log")
    log_path = workspace.path("log")
    stop_list = data.stop_list()
    EventLog(spark, log_path).append(repartition_if_needed(data.events()))
    table_path = workspace.table_from("totals", jobs.TOTALS, data.stored_counts())
    totals = jobs.expire_events(
        spark, log_path, workspace.stop_file("stop.txt", stop_list), table_path, before
    )
    live_counts = counting.word_count(
        decode_events(EventLog(spark, log_path).read()), stop_list
    )
    joined = totals.toDF("word", "expired_cnt").join(
        live_counts.toDF("word", "live_cnt"), "word", "full"
    )
    return joined.fillna(0)


def purge_stopped_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete words in the revised stop list from the stored count table."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "purge")
    table_path = workspace.table_from("counts", jobs.COUNTS, data.stored_counts())
    return jobs.purge_stop_words(spark, data.stop_list(REVISED_LIST), table_path)


def count_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the word count and report what would change and which stored rows would go stale."""
    data = Dataset(spark, data_dir)
    stop_list = data.stop_list()
    new_counts = counting.word_count(data.texts(), stop_list)
    return counting.diff_counts(data.stored_counts(), new_counts, stop_list)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log's words, excluding stop words, without storing the result."""
    data = Dataset(spark, data_dir)
    return counting.word_count(data.texts(), data.stop_list())


def word_count_documents(
    spark: SparkSession,
    data_dir: str,
    stop_words: tuple[str, ...] = DOCUMENT_STOP_WORDS,
) -> DataFrame:
    """Count words in the ``text`` column of the ``documents`` table, excluding ``stop_words``."""
    documents = repartition_if_needed(
        Dataset(spark, data_dir).table("documents", "text string")
    )
    return counting.word_count(documents, StopList.of(spark, stop_words))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every word in the log, including stop words."""
    return counting.count_tokens(Dataset(spark, data_dir).texts())


def tokenize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token with its event ID and position, for tracing counts back to events."""
    return counting.tokenize(
        Dataset(spark, data_dir).texts().select("event_id", "text")
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each event's text and count the words kept and dropped."""
    data = Dataset(spark, data_dir)
    cleaned = counting.remove_stop_words(data.texts(), data.stop_list())
    return cleaned.select("event_id", "kept_text", "n_kept", "n_dropped")


def folded_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after normalizing case and stripping surrounding punctuation."""
    data = Dataset(spark, data_dir)
    return counting.merge_normalized_counts(
        counting.count_tokens(data.texts()), data.stop_list()
    )


def glued_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words undercounted because non-delimiter whitespace joins them to an adjacent word."""
    data = Dataset(spark, data_dir)
    return counting.count_concatenated_words(
        counting.count_tokens(data.texts()), data.stop_list()
    )


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and lift for recurring bigrams that contain no stop words."""
    data = Dataset(spark, data_dir)
    return counting.count_bigrams(data.texts(), data.stop_list())


def word_count_aliased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after mapping spelling variants to their canonical forms in the pair table."""
    data = Dataset(spark, data_dir)
    word_aliases = aliases.extract_aliases(data.stored_pairs())
    return aliases.apply_aliases(
        counting.count_tokens(data.texts()), word_aliases, data.stop_list()
    )


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest pair table aliases for rare words at edit distance 1 from a far more frequent one."""
    data = Dataset(spark, data_dir)
    word_aliases = aliases.extract_aliases(data.stored_pairs())
    return aliases.suggest_aliases(counting.count_tokens(data.texts()), word_aliases)


def word_count_configured_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words using the stop list configured for each event's sender as of ``logged_at``."""
    data = Dataset(spark, data_dir)
    stop_lists = data.stopword_lines()
    property_lines = data.property_lines()
    property_files = data.property_files()
    assignments = sender_lists.get_list_assignments(
        property_lines, property_files, stop_lists, BASE_LIST
    )
    events = data.events().select("sender", "logged_at", "body", "_metadata.row_index")
    texts = decode_events(repartition_if_needed(events)).select(
        "sender", "logged_at", "text", "row_index"
    )
    return sender_lists.count_with_assigned_lists(
        texts, assignments, stop_lists, BASE_LIST
    )
