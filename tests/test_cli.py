"""End-to-end CLI tests, from input text files to stored tables."""

import os

import pytest

from tallyloom import cli
from tallyloom.jobs.word_count import COUNTS
from tallyloom.sources import dataset
from tallyloom.sources.event_log import LINE_EVENT_SCHEMA, EventLog, read_events
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.streaming.ingest import read_current_pairs
from tests.helpers import as_dict, at, event, events, frame, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""

    def run_command(command_line: str, *extra_args: str) -> int:
        args = [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()]
        return cli.main([*args, *extra_args], spark)

    return run_command


@pytest.fixture
def stored(spark, place):
    return lambda name: as_dict(KeyedTable(spark, place(name)).read())


def test_counts_words_from_text_file_end_to_end(run, stored, tmp_path, capsys):
    (tmp_path / "story.txt").write_text("the cat\n\nThe cat, the cat\n")
    (tmp_path / "stop.txt").write_text("\nthe\n")
    input_options = "--log @log --stop-words @stop.txt"
    assert run("append-files --source @story.txt --log @log") == 0
    assert run(f"count-words {input_options} --table @batch") == 0
    assert (
        run(f"stream-words {input_options} --table @live --checkpoint @progress") == 0
    )
    assert (
        run(f"add-new-events {input_options} --table @totals --until 2999-01-01") == 0
    )
    assert (
        stored("batch")
        == stored("live")
        == stored("totals")
        == {"cat": 2, "The": 1, "cat,": 1}
    )

    assert run("show --table @batch --rows 1") == 0
    assert "|The |1  |" in capsys.readouterr().out
    assert run(f"count-by-day {input_options} --table @daily") == 0
    assert run("compact-log --log @log --table @compacted") == 0
    assert run(f"extend-stop-list {input_options} --output @more.txt") == 0
    assert run("purge-stop-words --stop-words @more.txt --table @batch") == 0
    assert run("compact-table --table @batch") == 0
    assert capsys.readouterr().out.count("/batch/version=") == 2
    assert stored("batch") == {}


@pytest.fixture
def inputs(spark, tmp_path, place):
    """Write a stop list and a log with one retried and one late event; return their CLI options."""
    (tmp_path / "stop.txt").write_text("the\n")
    event_rows = [*[event(1, "the cat cat")] * 2, event(2, "dog", logged_at=at(3))]
    EventLog(spark, place("log")).append(events(spark, *event_rows))
    return "--log @log --stop-words @stop.txt"


@pytest.mark.parametrize(
    "command, expected",
    [
        ("stream-words-once", [("cat", 2, 1), ("dog", 1, 1)]),
        ("stream-hourly-words --late-log @late", [(at(), "cat", 4)]),
        (
            "stream-top-words --panes @panes --top 1",
            [(at(hour=hour), "cat", 1, 4) for hour in (-18, -12, -6, 0)],
        ),
        (
            "stream-new-words --counts @known",
            [("dog", {"logged_at": at(3), "event_id": 2, "sender": "feed"})],
        ),
    ],
)
def test_streaming_command_writes_expected_rows(
    spark, run, inputs, place, command, expected
):
    KeyedTable(spark, place("known"), COUNTS).upsert(
        frame(spark, COUNTS.schema, [("cat", 1)])
    )
    assert run(f"{command} {inputs} --table @table --checkpoint @progress") == 0
    assert collect_sorted_rows(KeyedTable(spark, place("table")).read()) == expected


def test_ingests_lines_and_files_from_inbox(spark, run, place):
    frame(spark, dataset.PROPERTY_FILES_SCHEMA, [(1, "app", at())]).write.parquet(
        place("submitted")
    )
    frame(spark, dataset.PROPERTY_LINES_SCHEMA, [(1, 1, "a=1")]).write.parquet(
        place("lines")
    )
    table_options = "--submitted @submitted --table @pairs --quarantine @rejected"
    assert (
        run(
            f"stream-properties --inbox @lines {table_options} --checkpoint @lines-progress"
        )
        == 0
    )
    assert collect_sorted_rows(read_current_pairs(spark, place("pairs"))) == [
        ("a", "1", at(), 1)
    ]

    frame(
        spark, dataset.TEXT_FILES_SCHEMA, [(1, "a.txt", at(), b"x\ny")]
    ).write.parquet(place("files"))
    assert (
        run("stream-text-files --inbox @files --log @log --checkpoint @files-progress")
        == 0
    )
    column_options = "--text-column file_path --time-column submitted_at"
    assert (
        run(
            f"append-rows --parquet @submitted {column_options} --log @log --quarantine @aside"
        )
        == 0
    )
    bodies_df = EventLog(spark, place("log")).read().select("body")
    assert collect_sorted_rows(bodies_df) == [(b"app",), (b"x",), (b"y",)]


def test_computes_estimates_from_stored_sketches(spark, run, inputs, tmp_path, capsys):
    assert run(f"summarize-vocabulary {inputs} --table @days") == 0
    assert run("estimate-vocabulary --table @days") == 0
    assert "|2025-03-01|2|2|2|" in capsys.readouterr().out.replace(" ", "")
    (tmp_path / "asked.txt").write_text("cat\nthe\n")
    assert run(f"summarize-counts {inputs} --table @sketch") == 0
    assert (
        run("estimate-counts --words @asked.txt --table @sketch --output @answers") == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/answers")) == [
        ("cat", 4, 5),
        ("the", 0, 5),
    ]


def test_logs_written_key_count_and_exit_status(run, inputs, caplog):
    assert (
        run(f"count-words {inputs} --table @counts --run 1 --logged-before 2025-03-02")
        == 0
    )
    assert "Wrote 1 keys to" in caplog.text
    assert "count-words ended with status 0" in caplog.text


def test_failed_file_is_reported_and_sets_exit_status(run, stored, tmp_path, capsys):
    (tmp_path / "good.conf").write_text("a=1\nb = 2\n")
    (tmp_path / "bad.conf").write_text("a=9\nno separator\n")
    assert (
        run("load-properties --source @good.conf --table @pairs --report @report") == 0
    )
    assert (
        run("load-properties --source @bad.conf --table @pairs --report @report") == 1
    )
    assert "no separator" in capsys.readouterr().out
    assert run("load-backlog --source @*.conf --table @backlog --ledger @ledger") == 0
    assert stored("pairs") == stored("backlog") == {"a": "1", "b": "2"}
    assert (
        run(
            "load-good-lines --source @bad.conf --table @lenient --quarantine @rejected"
        )
        == 0
    )
    assert run("record-history --source @*.conf --table @history") == 0


def test_imports_and_exports_legacy_dump(run, stored, odd_dir, capsys):
    dump_path = f"{odd_dir}/legacy_rows.parquet"
    table_options = "--counts @counts --pairs @pairs"
    assert (
        run(f"import-dump {table_options} --quarantine @damaged --dump", dump_path) == 0
    )
    assert run(f"export-tables {table_options} --output @bytes") == 0
    assert stored("bytes/mr_output") == {
        b"cat": b"\x00\x00\x01\x00",
        b"": b"\x7f\xff\xff\xff",
    }
    assert (
        capsys.readouterr().out
        == "Rows in quarantine: 7\nCounts too large to export: 0\n"
    )


def test_trained_model_is_reusable_across_runs(spark, run, odd_dir, tmp_path, place):
    (tmp_path / "stop.txt").touch()
    log_path = f"{odd_dir}/stream_events.parquet"
    shared_options = "--stop-words @stop.txt --model @model"
    assert (
        run(
            f"train-topics {shared_options} --report @report --test-from 2025-03-22 --log",
            log_path,
        )
        == 0
    )
    assert run(f"label-events {shared_options} --output @labels --log", log_path) == 0
    assert as_dict(spark.read.parquet(place("labels")))[19] == "bills"


def test_predefined_query_writes_parquet(spark, run, odd_dir, place):
    assert (
        run("query --name word_count_documents --output @result --data", odd_dir) == 0
    )
    assert as_dict(spark.read.parquet(place("result"))) == {
        "The": 2,
        "the,": 2,
        "a\vb": 2,
    }


def test_new_events_increment_totals_imported_from_parquet(
    spark, run, inputs, stored, place
):
    frame(spark, COUNTS.schema, [("cat", 10), ("owl", 1)]).write.parquet(place("old"))
    assert run("import-table --parquet @old --kind totals --table @totals") == 0
    assert run(f"add-new-events {inputs} --table @totals --until 2025-04-01") == 0
    assert run("import-table --parquet @old --kind totals --table @totals") == 2
    assert stored("totals") == {"cat": 14, "dog": 1, "owl": 1}


@pytest.mark.parametrize(
    "line",
    [
        "show --table @missing",
        "count-words --log @missing --stop-words @x --table @counts",
    ],
)
def test_missing_path_is_reported_without_traceback(run, caplog, place, line):
    assert run(line) == 2
    assert place("missing") in caplog.text


def test_missing_stop_words_option_is_usage_error(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("count-words --log @log --table @counts")
    assert "--stop-words" in capsys.readouterr().err


def test_compaction_and_late_event_routing_preserve_line_provenance(
    spark, run, tmp_path, place
):
    (tmp_path / "old.txt").write_text("a\nb\n")
    os.utime(tmp_path / "old.txt", (1, 1))
    (tmp_path / "stop.txt").touch()
    run("append-files --source @old.txt --log @log")
    run("compact-log --log @log --table @compacted")
    stream_command = (
        "stream-hourly-words --log @log --stop-words @stop.txt --table @hours"
    )
    run(f"{stream_command} --late-log @late --checkpoint @cp")
    for name in ("compacted", "late"):
        provenance_df = read_events(spark, place(name), LINE_EVENT_SCHEMA).select(
            "file_path", "line_no"
        )
        assert collect_sorted_rows(provenance_df) == [
            (f"file:{tmp_path}/old.txt", n) for n in (1, 2)
        ]


def test_expires_log_and_exports_properties_to_files(
    spark, run, stored, tmp_path, place, capsys
):
    (tmp_path / "app.conf").write_text("a=1\n")
    (tmp_path / "stop.txt").touch()
    run("append-files --source @app.conf --log @log")
    run(
        "expire-log --log @log --stop-words @stop.txt --table @totals --logged-before 2999-01-01"
    )
    assert stored("totals") == {"a=1": 1} and read_events(spark, place("log")).isEmpty()
    assert "version=0000000001" in capsys.readouterr().out
    run("load-properties --source @app.conf --table @pairs --report @report")
    run("write-properties --pairs @pairs --folder @out --quarantine @aside")
    assert (
        b"".join(path.read_bytes() for path in tmp_path.glob("out/*/files/*"))
        == b"a=1\n"
    )
