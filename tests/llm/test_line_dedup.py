"""Tests for line, paragraph and passage deduplication."""

import re
import unicodedata

from pyspark.sql import functions as F

from tallyloom.llm.line_dedup import remove_repeated_units
from tests.helpers import as_dict, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    corpus,
    edited,
    make_edge_case_rows,
    generate_text,
    texts_by_id,
)


def reference_line_dedup(texts: dict[int, str]) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in texts.items():
        mask, deduped_text, n_removed = [], "", 0
        for line in re.findall(r"[^\n]*\n|[^\n]+", text):
            words = tuple(
                brute_force.WORD_PATTERN.findall(
                    unicodedata.normalize("NFD", line.lower())
                )
            )
            is_duplicate = bool(words) and words in seen
            seen.add(words)
            mask += [is_duplicate] * len(line)
            deduped_text += "" if is_duplicate else line
            n_removed += is_duplicate
        rows.append(
            (
                doc_id,
                len(text),
                deduped_text,
                brute_force.find_marked_spans(mask),
                n_removed,
                0,
            )
        )
    return rows


def test_edge_cases_match_reference(spark):
    rows = [
        *make_edge_case_rows(),
        (1000, "Café  au lait\n\nnew\n  CAFÉ au\tlait \nnew", "fr", "src"),
    ]
    result_df = remove_repeated_units(corpus(spark, rows), passage_words=None)
    assert collect_sorted_rows(result_df) == reference_line_dedup(texts_by_id(rows))


def test_keeps_paragraph_with_lowest_rank(spark):
    rows = [
        (1, "a\nb\n\nc", "", None),
        (2, "a b\n \nd", "", "5"),
        (3, "c\nd\n\nA B", "", "4"),
    ]
    result_df = remove_repeated_units(
        corpus(spark, rows), "paragraph", rank=F.col("source")
    )
    assert as_dict(result_df.select("doc_id", "text")) == {
        1: "\nc",
        2: " \nd",
        3: "c\nd\n\nA B",
    }


def test_removes_inline_duplicate_passages_and_preserves_other_text(spark, at_scale):
    passages = [generate_text(1000 + n, 48) for n in range(40)] + [
        generate_text(999, 100)
    ] * 20
    parts_by_id = {
        n: (generate_text(n, 20), passages[n % 60], generate_text(-n - 500, 20))
        for n in range(120)
    }
    rows = [(n, " | ".join(parts)) for n, parts in parts_by_id.items()]
    for row in remove_repeated_units(corpus(spark, rows)).collect():
        prefix, passage, suffix = parts_by_id[row.doc_id]
        assert (row.n_passages > 0) == (row.doc_id > 40) == (passage not in row.text)
        assert row.text.startswith(prefix[:-12]) and row.text.endswith(suffix[12:])


def test_removes_duplicate_passages_in_full(spark):
    source = generate_text(1, 400)
    passages = [" ".join(source.split()[7 * n :][: 30 + n]) for n in range(40)]
    wrapped_passages = [
        f"before{n} {passage} after{n}" for n, passage in enumerate(passages)
    ]
    texts = [source, *wrapped_passages, edited(source, 100, 133)]
    result_df = remove_repeated_units(corpus(spark, list(enumerate(texts))))
    expected = [(n, texts[n], 0) for n in range(3)]
    expected += [(n + 1, f"before{n}  after{n}", n - 1) for n in range(2, 40)]
    expected += [(41, " changed100  changed133 ", 398 - 3 * 31)]
    assert (
        collect_sorted_rows(result_df.select("doc_id", "text", "n_passages"))
        == expected
    )


def test_passage_dedup_output_matches_removed_spans_on_edge_cases(spark):
    texts = texts_by_id(make_edge_case_rows())
    actual = {
        row.doc_id: row
        for row in remove_repeated_units(corpus(spark, make_edge_case_rows())).collect()
    }
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        for span in reversed(actual[doc_id].removed):
            text = text[: span.start] + text[span.end :]
        assert actual[doc_id].text == text
    assert actual[120].text == texts[120] and len(actual[130].text) < 1000


def test_empty_corpus(spark):
    assert remove_repeated_units(corpus(spark, [])).isEmpty()
