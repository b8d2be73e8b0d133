"""Reports on the log's vocabulary and on the stop lists that filter it."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs.word_count import extend_stop_list
from tallyloom.operators import stop_list_reports, vocabulary
from tallyloom.operators.counting import count_tokens, word_count
from tallyloom.operators.events import with_event_day
from tallyloom.operators.sender_tasks import SenderPartitioner
from tallyloom.plans.workspace import Workspace
from tallyloom.sources.dataset import Dataset


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words, excluding stop words."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.top_words(word_count(dataset.texts(), dataset.stop_list()))


def top_words_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's ten most frequent words, excluding stop words."""
    dataset = Dataset(spark, data_dir)
    counts_df = word_count(dataset.texts(), dataset.stop_list(), by=["sender"])
    return vocabulary.top_words_by(counts_df, "sender")


def sender_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's ten most distinctive words, ranked by TF-IDF across senders."""
    dataset = Dataset(spark, data_dir)
    texts_df = dataset.texts()
    partitioner = SenderPartitioner(texts_df)
    counts_df = word_count(
        partitioner.deal(texts_df), dataset.stop_list(), by=partitioner.keys
    )
    return vocabulary.sender_keywords(partitioner.merge_parts(counts_df))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 trending words relative to the previous seven days."""
    dataset = Dataset(spark, data_dir)
    counts_df = word_count(
        with_event_day(dataset.texts()), dataset.stop_list(), by=["event_day"]
    )
    return vocabulary.trending_words(counts_df)


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency, with the cumulative share of tokens at each rank."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.rank_coverage(count_tokens(dataset.texts()), dataset.stop_list())


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words at each frequency and report what a minimum-count threshold would retain."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.frequency_spectrum(
        word_count(dataset.texts(), dataset.stop_list())
    )


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new words added to the count table each day, to forecast its size."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.vocabulary_growth(
        with_event_day(dataset.texts()), dataset.stop_list()
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in the word distribution, to detect changes in the feed."""
    dataset = Dataset(spark, data_dir)
    counts_df = word_count(
        with_event_day(dataset.texts()), dataset.stop_list(), by=["event_day"]
    )
    return vocabulary.vocabulary_drift(counts_df)


def stop_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the copies and matches of each stop-list entry, to find unused entries."""
    dataset = Dataset(spark, data_dir)
    return stop_list_reports.audit_lists(
        dataset.stopword_lines(), count_tokens(dataset.texts())
    )


def stop_list_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many of the log's tokens each stop list would remove."""
    dataset = Dataset(spark, data_dir)
    return stop_list_reports.compare_lists(
        dataset.stopword_lines(), count_tokens(dataset.texts())
    )


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-stop words found in at least 1% of events, and save the extended stop list."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "stop-word-candidates")
    return extend_stop_list(
        dataset.events(), dataset.stop_list(), workspace.path("extended.txt")
    )


def stopword_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find capitalised or punctuated variants of stop words that end up in the counts."""
    dataset = Dataset(spark, data_dir)
    return stop_list_reports.find_stop_word_variants(
        count_tokens(dataset.texts()), dataset.stop_list()
    )
