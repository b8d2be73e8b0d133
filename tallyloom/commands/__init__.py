"""CLI command registry.

Each command is a function that takes a SparkSession. Its keyword-only parameters become CLI
options, its docstring is the help text, and its return value, if any, is the exit status.
"""

from tallyloom.commands import events, models, properties, streams, tables, words

COMMANDS = {
    "append-files": events.append_files,
    "append-rows": events.append_rows,
    "compact-log": events.compact_log,
    "expire-log": events.expire_log,
    "count-words": words.count_words,
    "add-new-events": words.add_new_events,
    "count-by-day": words.count_by_day,
    "purge-stop-words": words.purge_stop_words,
    "extend-stop-list": words.extend_stop_list,
    "summarize-vocabulary": words.summarize_vocabulary,
    "estimate-vocabulary": words.estimate_vocabulary,
    "summarize-counts": words.summarize_counts,
    "estimate-counts": words.estimate_counts,
    "load-properties": properties.load_properties,
    "load-good-lines": properties.load_good_lines,
    "load-backlog": properties.load_backlog,
    "record-history": properties.record_history,
    "write-properties": properties.write_properties,
    "stream-words": streams.count_words,
    "stream-words-once": streams.count_words_once,
    "stream-hourly-words": streams.count_by_hour,
    "stream-top-words": streams.track_top_words,
    "stream-new-words": streams.watch_for_new_words,
    "stream-properties": streams.load_properties,
    "stream-text-files": streams.append_text_files,
    "train-topics": models.train_topics,
    "label-events": models.label_events,
    "export-tables": tables.export_tables,
    "import-dump": tables.import_dump,
    "import-table": tables.import_table,
    "compact-table": tables.compact_table,
    "show": tables.show,
    "query": tables.query,
}
