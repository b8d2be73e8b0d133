"""Tests for loading key=value files and for binary table export and import."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyloom.jobs import load_properties as loader
from tallyloom.jobs import migration, write_properties
from tallyloom.operators.byte_store import COUNT_STORE, PAIR_STORE
from tallyloom.operators.properties import MalformedLinesError, parse_properties
from tallyloom.sources.dataset import Dataset
from tallyloom.sources.keyed_table import KeyedTable
from tallyloom.sources.text_files import read_property_files
from tests import odd_tables
from tests.helpers import as_dict, frame, collect_sorted_rows, snapshot


@pytest.fixture
def backlog(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    return dataset.property_lines(), dataset.property_files()


def test_parse_properties_keeps_last_value_per_key(spark):
    lines_df = frame(
        spark, "line_no int, line string", [(3, "a =3"), (1, "a=9"), (2, "b= 02=x")]
    )
    assert as_dict(parse_properties(lines_df)) == {"a": "3", "b": "02"}


@pytest.mark.parametrize("line", ["", "# note", "a=", None])
def test_malformed_line_fails_fast_with_line_number(spark, line):
    lines_df = frame(spark, "line_no int, line string", [(1, "a=1"), (2, line)])
    with pytest.raises(MalformedLinesError, match="'line_no': 2"):
        parse_properties(lines_df)


def test_text_files_load_oldest_first_and_atomically_per_file(spark, tmp_path, place):
    contents = {
        "z-oldest": "a=old\nb=1\r\nb=2\n",
        "m-newer": "a = new",
        "a-broken": "a=lost\n\nc=lost\n# note\n",
        "empty": "",
    }
    (tmp_path / "in").mkdir()
    for mtime, (name, content) in enumerate(contents.items(), 1):
        (tmp_path / "in" / name).write_bytes(content.encode())
        os.utime(tmp_path / "in" / name, (mtime, mtime))
    for _ in range(2):
        result = loader.load_text_files(
            spark, place("in"), place("pairs"), place("report")
        )
        assert as_dict(result.pairs) == {"a": "new", "b": "2"}
        malformed_uri = f"file:{tmp_path}/in/a-broken"
        assert collect_sorted_rows(result.rejected.drop("file_id")) == [
            (malformed_uri, 2, ""),
            (malformed_uri, 4, "# note"),
        ]


def test_missing_source_raises_and_writes_nothing(spark, tmp_path, place):
    with pytest.raises(ValueError, match="source"):
        loader.load_text_files(spark, None, place("pairs"), place("report"))
    assert not list(tmp_path.iterdir())


def test_lenient_loader_quarantines_each_invalid_line_once(place, backlog):
    for _ in range(2):
        result = loader.load_good_lines(*backlog, place("pairs"), place("quarantine"))
    file_paths_df = result.rejected.select("file_id", "file_path").distinct()
    assert as_dict(file_paths_df) == {
        4: backlog[1].where("file_id = 4").first().file_path,
        99: None,
    }
    assert collect_sorted_rows(result.rejected.drop("line", "file_path")) == [
        *((4, line_no, "malformed") for line_no in (2, 4, 5, 6, 7)),
        *((99, line_no, "unknown_file") for line_no in (1, 2, 3)),
    ]
    assert ("only", "here", 4, 3) in collect_sorted_rows(result.pairs)


def test_backlog_resumed_after_partial_runs_and_crash_matches_uninterrupted_load(
    spark, place, backlog, monkeypatch
):
    def resume_load(max_files=None):
        return collect_sorted_rows(
            loader.load_backlog(*backlog, place("pairs"), place("ledger"), max_files)
        )

    def fail_on_ledger_upsert(table, rows, original_upsert=KeyedTable.upsert):
        if table.layout == loader.LEDGER:
            raise ConnectionError("lost between the pairs and the ledger")
        original_upsert(table, rows)

    assert len(resume_load(max_files=3)) == 3
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "upsert", fail_on_ledger_upsert)
        resume_load()
    assert len(resume_load(max_files=1)) == 4
    uninterrupted_ledger_df = loader.load_backlog(
        *backlog, place("other-pairs"), place("other-ledger")
    )
    assert (
        resume_load() == resume_load() == collect_sorted_rows(uninterrupted_ledger_df)
    )
    full_load_df = loader.load_files(*backlog, place("at-once"), place("report")).pairs
    assert as_dict(KeyedTable(spark, place("pairs")).read()) == as_dict(full_load_df)


def write_input_file(directory, name: str, content: str, mtime: int) -> None:
    directory.mkdir(exist_ok=True)
    (directory / name).write_text(content)
    os.utime(directory / name, (mtime, mtime))


def test_late_arriving_older_file_does_not_overwrite_newer_values(
    spark, tmp_path, place
):
    def resume_load():
        inputs = read_property_files(spark, place("in"))
        return loader.load_backlog(*inputs, place("pairs"), place("ledger"))

    write_input_file(tmp_path / "in", "new", "k=new", 20)
    write_input_file(tmp_path / "in", "no bytes+100%", "", 30)
    resume_load()
    (tmp_path / "in" / "new").unlink()
    write_input_file(tmp_path / "in", "old", "k=old\nonly=old", 10)
    assert collect_sorted_rows(
        resume_load().select("load_no", "file_path", "status", "n_lines")
    ) == [
        (1, f"file:{tmp_path}/in/new", "loaded", 1),
        (2, f"file:{tmp_path}/in/no bytes+100%", "loaded", 0),
        (3, f"file:{tmp_path}/in/old", "loaded", 2),
    ]
    assert as_dict(KeyedTable(spark, place("pairs")).read()) == {
        "k": "new",
        "only": "old",
    }


def test_files_with_equal_mtime_load_in_path_order(spark, tmp_path, place):
    for n in range(10, 18):
        write_input_file(tmp_path / "in", f"{n}.conf", f"k={n}", 5)
    inputs = read_property_files(spark, place("in"))
    assert as_dict(
        loader.load_files(*inputs, place("pairs"), place("report")).pairs
    ) == {"k": "17"}
    versions_df = loader.record_history(*inputs, place("history")).select(
        "version_no", "prop_value"
    )
    assert as_dict(versions_df) == {n - 9: str(n) for n in range(10, 18)}


def test_written_files_round_trip_and_are_overwritten_on_rerun(spark, place):
    def write_pairs(pairs: dict):
        table = KeyedTable(spark, place("pairs"), loader.PAIRS)
        table.replace(frame(spark, loader.PAIRS.schema, pairs.items()))
        snapshot_before = snapshot(place("pairs"))
        result = write_properties.write_files(
            spark, place("pairs"), place("out"), place("aside")
        )
        assert snapshot(place("pairs")) == snapshot_before
        return result

    valid_pairs = {"#a b": "007", "c": "\ufeffx\\n\u2028y"}
    invalid_pairs = {
        "": "=",
        "two": "li\rnes=",
        "url": " x?page=2",
        "wide": "x\u3000",
        "\ufeffk": "v",
    }
    result = write_pairs(valid_pairs | invalid_pairs)
    assert as_dict(result.loaded) == valid_pairs
    statuses = "empty", "line_break", "separator", "padded", "padded"
    assert collect_sorted_rows(result.set_aside) == list(
        zip(invalid_pairs, invalid_pairs.values(), statuses)
    )

    (output_file,) = (
        path
        for path in Path(write_pairs({"k": "v"}).folder).iterdir()
        if path.stat().st_size
    )
    assert output_file.read_bytes() == b"k=v\n"
    output_file.write_text("k=edited\n")
    reloaded = loader.load_text_files(
        spark, place("out"), place("again"), place("report")
    )
    assert as_dict(reloaded.pairs) == {"k": "edited"}


def test_files_failing_round_trip_validation_are_not_published(
    spark, place, monkeypatch
):
    monkeypatch.setattr(write_properties, "round_trip_status", lambda *_: F.lit("ok"))
    pairs_df = frame(spark, loader.PAIRS.schema, [("url", "x?page=2")])
    KeyedTable(spark, place("pairs"), loader.PAIRS).replace(pairs_df)
    with pytest.raises(write_properties.RoundTripError, match="url"):
        write_properties.write_files(
            spark, place("pairs"), place("out"), place("aside")
        )
    assert snapshot(place("out")) == {}


def test_tables_round_trip_through_export_and_import(spark, odd_dir, place):
    dataset = Dataset(spark, odd_dir)
    exported = migration.export_tables(
        dataset.stored_counts(), dataset.stored_pairs(), place("bytes")
    )
    out_of_range_counts = as_dict(exported.set_aside)
    assert out_of_range_counts == {"dog": 2**31, "below": -(2**31) - 1}
    dump_df = exported.counts.withColumn("store_name", F.lit(COUNT_STORE)).union(
        exported.pairs.withColumn("store_name", F.lit(PAIR_STORE))
    )
    imported = migration.import_dump(
        dump_df, place("counts"), place("pairs"), place("quarantine")
    )
    negative_counts = {"least": -(2**31)}
    assert (
        as_dict(imported.counts) | out_of_range_counts | negative_counts
        == odd_tables.STORED_COUNTS
    )
    assert as_dict(imported.pairs) == odd_tables.STORED_PAIRS
    assert collect_sorted_rows(imported.set_aside) == [
        (COUNT_STORE, b"least", b"\x80\0\0\0", "wrapped")
    ]
