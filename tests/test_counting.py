"""Tests for word counting, with stop lists applied as an inline set or through a join."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.operators import aliases, counting
from tallyloom.operators.stop_list import MAX_INLINE_ENTRY_BYTES, StopList
from tallyloom.plans.counting import alias_suggestions
from tests import brute_force
from tests.helpers import (
    as_dict,
    force_large_data_paths,
    get_executed_plan,
    frame,
    collect_sorted_rows,
    texts,
)


@pytest.fixture(params=["inline", "joined"])
def stop_list(request, spark):
    entries_df = frame(
        spark, "word string", [("",), ("the",), ("the",), ("cat ",), ("of",), (None,)]
    )
    with force_large_data_paths(spark):
        yield StopList(
            entries_df, max_inline_entries=100 if request.param == "inline" else 2
        )


def test_stop_words_require_exact_match(spark, stop_list):
    counts_df = counting.word_count(
        texts(spark, "the cat The cat", "cat, the", None), stop_list
    )
    assert as_dict(counts_df) == {"cat": 2, "The": 1, "cat,": 1}


def test_stop_word_removal_preserves_order_and_duplicates(spark, stop_list):
    texts_df = texts(spark, "b the a\tb of", "b the a\tb of", "the", "", None)
    assert collect_sorted_rows(counting.remove_stop_words(texts_df, stop_list)) == [
        (None, "", 0, 0),
        ("", "", 0, 0),
        ("b the a\tb of", "b a b", 3, 2),
        ("b the a\tb of", "b a b", 3, 2),
        ("the", "", 0, 1),
    ]


def test_null_is_not_a_stop_word(spark, stop_list):
    words_df = frame(spark, "word string", [("the",), ("cat",), (None,)])
    assert collect_sorted_rows(stop_list.flag(words_df)) == [
        (None, False),
        ("cat", False),
        ("the", True),
    ]
    assert collect_sorted_rows(stop_list.drop(words_df)) == [(None,), ("cat",)]


def test_bigrams_span_line_breaks_but_not_stop_words(spark, stop_list):
    bigrams_df = counting.count_bigrams(
        texts(spark, "a\nb the a b b", "a"), stop_list, min_count=1
    )
    assert collect_sorted_rows(bigrams_df) == [
        ("a", "b", 2, 2 * 6 / 9),
        ("b", "b", 1, 6 / 9),
    ]


def test_special_characters_in_stop_words_match_literally(spark):
    entries = ["don't", "back\\slash", "${spark.master}", "`", "%", "\0", "\N{ROCKET}"]
    counts_df = counting.word_count(
        texts(spark, *entries, "kept"), StopList.of(spark, entries)
    )
    assert as_dict(counts_df) == {"kept": 1}


def test_empty_stop_list_drops_nothing(spark):
    counts_df = counting.word_count(texts(spark, "the the"), StopList.of(spark, []))
    assert as_dict(counts_df) == {"the": 2}


def test_stop_list_with_oversized_entry_uses_anti_join(spark):
    oversized_entry = "x" * (MAX_INLINE_ENTRY_BYTES + 1)
    counts_df = counting.word_count(
        texts(spark, f"{oversized_entry} y"), StopList.of(spark, [oversized_entry])
    )
    assert "LeftAnti" in get_executed_plan(counts_df)
    assert as_dict(counts_df) == {"y": 1}


@settings(max_examples=8, deadline=None, database=None)
@given(
    lines=st.lists(st.text("ab \n", max_size=12), max_size=12),
    stopped=st.sets(st.text("ab", max_size=2)),
    partitions=st.integers(1, 5),
)
def test_counts_do_not_depend_on_partitioning(spark, lines, stopped, partitions):
    texts_df = texts(spark, *lines).repartition(partitions)
    counts_df = counting.count_words_and_events(texts_df, StopList.of(spark, stopped))
    occurrences = Counter(
        word for line in lines for word in line.split() if word not in stopped
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (word, cnt, sum(word in line.split() for line in lines))
        for word, cnt in occurrences.items()
    )


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        mismatches = [n for n, (a, b) in enumerate(zip(shorter, longer)) if a != b]
        is_transposition = (
            len(mismatches) == 2
            and shorter[mismatches[0] : mismatches[1] + 1]
            == longer[mismatches[1]] + longer[mismatches[0]]
        )
        return len(mismatches) == 1 or is_transposition
    return any(longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer)))


def brute_force_suggestions(
    counts: dict[str, int], aliased_words: set[str]
) -> list[tuple]:
    unaliased_words = sorted(word for word in counts if word not in aliased_words)
    frequent_words = sorted(
        (word for word in unaliased_words if counts[word] >= 20),
        key=lambda w: -counts[w],
    )
    suggestions = []
    for word in unaliased_words:
        candidates = [
            target for target in frequent_words if is_one_edit_apart(word, target)
        ]
        if candidates and counts[candidates[0]] >= 20 * counts[word]:
            suggestions.append(
                (word, counts[word], candidates[0], counts[candidates[0]])
            )
    return suggestions


def test_alias_suggestions_match_brute_force_on_similar_words(spark):
    rng = random.Random(4)
    random_words = (
        "".join(rng.choices("aé\N{ROCKET}", k=rng.randint(1, 7))) for _ in range(900)
    )
    counts = {word: rng.choice([1, 1, 2, 19, 20, 40, 900]) for word in random_words}
    counts |= {"x" * 39: 20, "x" * 40: 1, "x" * 41: 900, "y" * 2000: 1, "y" * 2001: 20}
    aliased_words = set(rng.sample(sorted(counts), 50))
    with force_large_data_paths(spark):
        suggestions_df = aliases.suggest_aliases(
            frame(spark, "word string, cnt bigint", counts.items()),
            frame(
                spark,
                "word string, target string",
                [(word, "any") for word in aliased_words],
            ),
        )
        expected = brute_force_suggestions(counts, aliased_words)
        assert collect_sorted_rows(suggestions_df.drop("difference")) == expected != []


def test_alias_suggestions_distinguish_misspellings_from_form_variants(spark):
    counts = {"the": 100, "teh": 1, "The": 2, "the,": 3, "then": 6, "z" * 1_000_000: 1}
    suggestions_df = aliases.suggest_aliases(
        frame(spark, "word string, cnt bigint", counts.items()),
        frame(spark, "word string, target string", []),
    )
    assert collect_sorted_rows(suggestions_df) == [
        ("The", 2, "the", 100, "form"),
        ("teh", 1, "the", 100, "spelling"),
        ("the,", 3, "the", 100, "form"),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_alias_suggestions_match_brute_force_on_event_log(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bodies = (row["body"] for row in brute_force.table(data_dir, "stream_events"))
    counts = Counter(word for body in bodies for word in brute_force.words(body))
    property_keys = {
        row["prop_key"] for row in brute_force.table(data_dir, "stored_pairs")
    }
    aliased_words = {word for word in counts if f"alias.{word}" in property_keys}
    expected = brute_force_suggestions(counts, aliased_words)
    assert (
        collect_sorted_rows(alias_suggestions(spark, data_dir).drop("difference"))
        == expected
    )


def test_resolves_long_alias_chains_and_detects_cycles(spark):
    chain = [(f"w{n}", f"w{n + 1}") for n in range(70)]
    cycles = [(f"r{n}", f"r{(n + 1) % 7}") for n in range(7)] + [
        ("into", "r3"),
        ("self", "self"),
    ]
    resolved_df = aliases.resolve_chains(
        frame(spark, "word string, target string", chain + cycles)
    )
    assert set(collect_sorted_rows(resolved_df)) == {
        *((f"w{n}", "w70", 70 - n, False) for n in range(70)),
        *((word, None, None, True) for word, _ in cycles),
    }
