"""Tests for text file and stop-word file I/O. The malformed bytes are synthetic test data."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyloom.operators.stop_list import StopList
from tallyloom.sources.text_files import read_lines, read_stop_list, write_stop_list
from tests import brute_force, odd_tables
from tests.helpers import (
    force_large_data_paths,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    texts,
)


def entries(stop_list: StopList) -> set[str]:
    return {word for (word,) in collect_sorted_rows(stop_list.words)}


def test_reads_lines_in_order_from_all_files_in_directory(spark, tmp_path):
    expected = []
    for file_id, _, _, content in odd_tables.TEXT_FILES:
        path = tmp_path / f"box={file_id % 2}" / f"é {file_id}+100%.txt"
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content or b"")
        expected += [
            (f"file:{path}", line_no, line, line.decode("utf-8", errors="replace"))
            for line_no, line in enumerate(brute_force.lines(content), 1)
        ]
    lines_df = read_lines(spark, str(tmp_path)).select(
        "file_path", "line_no", "body", "line"
    )
    assert collect_sorted_rows(lines_df) == sorted(expected)


def test_lines_are_numbered_across_input_splits(spark, tmp_path):
    path = tmp_path / "large.txt"
    line_endings = [b"\n", b"\r\n", b"\r", b"\n\n"]
    path.write_bytes(
        b"".join(b"line %d%s" % (n, line_endings[n % 4]) for n in range(3000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 20
        numbered_lines = collect_sorted_rows(
            read_lines(spark, str(path)).select("line_no", "body")
        )
    assert numbered_lines == list(enumerate(path.read_bytes().splitlines(), 1))


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "lines.txt.gz").write_bytes(gzip.compress(b"a\nb\n"))
    lines_df = read_lines(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df.select("line_no", "line")) == [
        (1, "a"),
        (2, "b"),
    ]


def test_lines_are_numbered_without_shuffle(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("line\n" * 500)
    with force_large_data_paths(spark), settings(
        spark, {"spark.sql.files.maxPartitionBytes": "300"}
    ):
        lines_df = read_lines(spark, str(tmp_path))
        assert "- Exchange" not in get_executed_plan(lines_df)
    assert collect_sorted_rows(lines_df.select("line_no")) == [
        (n,) for n in range(1, 501)
    ]


def test_error_lists_hidden_files_that_spark_would_skip(spark, tmp_path):
    (tmp_path / "deep" / "er").mkdir(parents=True)
    for name in ("a.conf", "_SUCCESS", "_over.conf", "deep/er/.env"):
        (tmp_path / name).write_text("a=1")
    with pytest.raises(ValueError, match=r"move \S*/_over.conf, \S*/deep/er/.env$"):
        read_lines(spark, str(tmp_path))


def test_literal_path_takes_precedence_over_glob(spark, tmp_path, place):
    for name in ("app[1].conf", "app1.conf"):
        (tmp_path / name).write_text(name)
    assert collect_sorted_rows(
        read_lines(spark, place("app[1].conf")).select("line")
    ) == [("app[1].conf",)]
    assert collect_sorted_rows(
        read_lines(spark, place("app[12].conf")).select("line")
    ) == [("app1.conf",)]


def test_read_stop_list_rejects_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stop_list(spark, str(tmp_path))


@pytest.mark.parametrize(
    "other_entry", ["short", "long" * 100], ids=["filtered", "joined"]
)
def test_stop_list_ignores_file_changes_after_load(spark, tmp_path, other_entry):
    (tmp_path / "stop.txt").write_text(f"old\n{other_entry}")
    stop_list = read_stop_list(spark, str(tmp_path / "stop.txt"))
    (tmp_path / "stop.txt").write_text(f"new\n{other_entry}")
    assert collect_sorted_rows(stop_list.drop(texts(spark, "old", "new"), "text")) == [
        ("new",)
    ]
    assert entries(stop_list) == {"old", other_entry}


def test_stop_words_are_read_verbatim(spark, tmp_path):
    path = tmp_path / "stop.txt"
    path.write_bytes("\nthe\r\nthe\r padded \nÉté\ndon't".encode())
    assert entries(read_stop_list(spark, str(path))) == {
        "",
        "the",
        " padded ",
        "Été",
        "don't",
    }


def test_stop_list_file_may_be_empty_but_not_missing_or_hidden(spark, tmp_path, place):
    (tmp_path / "empty.txt").touch()
    assert entries(read_stop_list(spark, place("empty.txt"))) == set()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_stop_list(spark, place("missing.txt"))
    (tmp_path / ".stop").write_text("the")
    with pytest.raises(ValueError, match="skips names"):
        read_stop_list(spark, place(".stop"))


@pytest.mark.parametrize(
    "words", [[], ["b", "é", " a", ""], ["\N{ZERO WIDTH NO-BREAK SPACE}first"]]
)
def test_stop_list_round_trips_through_single_file(spark, place, words):
    write_stop_list(StopList.of(spark, [*words, "two\nlines"]).words, place("stop.txt"))
    assert Path(place("stop.txt")).read_text("utf-8").splitlines() == sorted(words)
    assert entries(read_stop_list(spark, place("stop.txt"))) == set(words)


def test_write_stop_list_does_not_overwrite_existing_file(spark, tmp_path):
    path = tmp_path / "stop.txt"
    path.write_text("mine")
    with pytest.raises(FileExistsError):
        write_stop_list(StopList.of(spark, ["other"]).words, str(path))
    assert (path.read_text(), list(tmp_path.iterdir())) == ("mine", [path])
