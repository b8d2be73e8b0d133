"""Tests for column expressions. The malformed byte sequences are synthetic test data."""

from datetime import date, datetime, timedelta, timezone
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.functions import binary, pairs, text, times
from tests import brute_force
from tests.helpers import at, frame


def evaluate(spark, column_fn, input_type, values) -> list:
    df = frame(spark, f"n int, value {input_type}", enumerate(values))
    results = df.select("n", column_fn(F.col("value")).alias("result")).toArrow()
    return results.sort_by("n")["result"].to_pylist()


def assert_maps(spark, column_fn, input_type, expected: dict):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, input_type, expected)))
        == expected
    )


def generate_byte_sequences(parts, max_length):
    return [
        b"".join(sequence)
        for n in range(max_length + 1)
        for sequence in product(parts, repeat=n)
    ]


def test_words_splits_on_only_five_whitespace_characters(spark):
    single_words = ["a\vb", "a\xa0b", "a\x85", "a\x1fb"]
    single_words += ["a\N{IDEOGRAPHIC SPACE}b", "a\N{LINE SEPARATOR}"]
    expected = {
        "  a  b ": ["a", "b"],
        "a\tb\nc\rd\fe": ["a", "b", "c", "d", "e"],
        "The the the, don't": ["The", "the", "the,", "don't"],
        "": [],
        " \t": [],
        None: None,
    }
    assert_maps(
        spark, text.words, "string", expected | {word: [word] for word in single_words}
    )


def test_decode_utf8_emits_one_replacement_per_maximal_ill_formed_subpart(spark):
    boundary_bytes = [
        bytes([byte]) for byte in b"a\x80\x90\xa0\xc0\xc2\xe0\xe2\xed\xf0\xf4\xff"
    ]
    bodies = generate_byte_sequences(boundary_bytes, 4)
    expected = [body.decode("utf-8", errors="replace") for body in bodies]
    assert evaluate(spark, text.decode_utf8, "binary", bodies) == expected
    expected_validity = [
        decoded.encode() == body for body, decoded in zip(bodies, expected)
    ]
    assert evaluate(spark, text.is_utf8, "binary", bodies) == expected_validity


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.binary() | st.text().map(str.encode), min_size=20, max_size=60))
def test_tokenizing_arbitrary_bytes_matches_python_reference(spark, bodies):
    actual = evaluate(
        spark, lambda body: text.words(text.decode_utf8(body)), "binary", bodies
    )
    assert actual == [brute_force.words(body) for body in bodies]


def test_is_word_rejects_empty_strings_and_separators(spark):
    expected = {
        "a": True,
        "a\vb": True,
        "": False,
        "a\n": False,
        " a": False,
        "a b": False,
    }
    assert_maps(spark, text.is_word, "string", expected)


def test_fold_lowercases_and_strips_only_leading_and_trailing_non_letters(spark):
    expected = {
        "(ZO)": "zo",
        "zo.[2]": "zo",
        "Zo-Ka's!": "zo-ka's",
        "ÉTÉ": "été",
        "E\N{COMBINING ACUTE ACCENT},": "e\N{COMBINING ACUTE ACCENT}",
        "ΟΔΟΣ": "οδος",
        "a\x85b.\x85": "a\x85b",
        "007": "",
    }
    assert_maps(spark, text.fold, "string", expected)


def test_pieces_are_trimmed_and_never_empty(spark):
    padded_line = "\ta\xa0=\N{IDEOGRAPHIC SPACE}1\N{MONGOLIAN VOWEL SEPARATOR}\x85"
    equivalent_lines = [
        "a=1",
        "a = 1",
        "a= 1",
        "a =1",
        "a==1",
        "=a=1",
        "a= =1",
        padded_line,
    ]
    expected = dict.fromkeys(equivalent_lines, ["a", "1"]) | {
        "a=1=2": ["a", "1", "2"],
        "a b = c d": ["a b", "c d"],
        "#a=007": ["#a", "007"],
        "a\\=b=c": ["a\\", "b", "c"],
        "\x1fa=1\N{ZERO WIDTH SPACE}": ["\x1fa", "1\N{ZERO WIDTH SPACE}"],
        "a=": ["a"],
        "a:1": ["a:1"],
        "===": [],
        "": [],
        None: None,
    }
    assert_maps(spark, pairs.pieces, "string", expected)


def test_is_pair_requires_at_least_two_non_blank_fields(spark):
    lines = [
        line.decode()
        for line in generate_byte_sequences(
            [b"a", b"=", b" ", b"\n", "\xa0".encode()], 5
        )
    ]
    expected = [
        sum(bool(field.strip()) for field in line.split("=")) >= 2 for line in lines
    ]
    assert evaluate(spark, pairs.is_pair, "string", [*lines, None]) == [
        *expected,
        False,
    ]


def test_pieces_handles_very_long_line(spark):
    value = "é\N{ROCKET} x" * 50_000
    assert evaluate(spark, pairs.pieces, "string", [f"k={value}{' ' * 100_000}"]) == [
        ["k", value]
    ]


def test_raw_lines_splits_on_crlf_lf_or_cr_and_preserves_bytes(spark):
    contents = generate_byte_sequences(
        [b"a", b"\r", b"\n", b"\xef\xbb\xbf", b"\xff", b"\x85"], 5
    )
    actual = evaluate(spark, binary.raw_lines, "binary", contents)
    assert actual == [brute_force.lines(content) for content in contents]


def test_int32_encoding_round_trips_and_returns_null_for_invalid_input(spark):
    in_range = [0, 1, 256, -1, binary.INT32_MAX, binary.INT32_MIN]
    encoded = {number: number.to_bytes(4, "big", signed=True) for number in in_range}
    out_of_range = dict.fromkeys([2**31, -(2**31) - 1, 2**63 - 1])
    assert_maps(spark, binary.int32_to_bytes, "bigint", encoded | out_of_range)
    wrong_length = dict.fromkeys([b"", b"\x01\x02\x03", b"\xff" * 8, b"\xff" * 20])
    decoded = {data: number for number, data in encoded.items()}
    assert_maps(spark, binary.int32_from_bytes, "binary", decoded | wrong_length)


def test_utc_day_uses_utc_day_boundaries(spark):
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    expected = {
        at(2): date(2025, 3, 2),
        at(2, microsecond=-1): date(2025, 3, 1),
        epoch - timedelta(microseconds=1): date(1969, 12, 31),
    }
    assert_maps(spark, times.utc_day, "timestamp", expected)


def test_naive_timestamps_are_interpreted_as_utc(spark):
    dst_gap_ts = at(9, 2.5, microsecond=123456)
    naive_ts = dst_gap_ts.replace(tzinfo=None)
    assert_maps(
        spark, times.assume_utc, "timestamp_ntz", {naive_ts: dst_gap_ts, None: None}
    )
    assert times.from_epoch_micros(times.epoch_micros(naive_ts)) == dst_gap_ts
