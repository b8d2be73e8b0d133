"""Tests for the corpus CLI commands. All texts, including the password, are synthetic."""

import pytest

from tallyloom.cli import USAGE_ERROR
from tallyloom.llm.commands import main
from tallyloom.llm.queries import TOKEN_RANKS, TOKENIZER
from tallyloom.llm.token_store import TokenStore
from tests.helpers import as_dict, frame, collect_sorted_rows, snapshot
from tests.llm.corpora import DOCUMENTS_SCHEMA, edited, generate_text

STORY = generate_text(1, 80)
TEXTS = {1: STORY, 2: STORY, 3: edited(STORY, 79), 4: "password=made-up", 5: ""}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("commands") / "corpus")
    rows = [
        (n, text, "en", "web" if n in (3, 5) else "books") for n, text in TEXTS.items()
    ]
    frame(spark, DOCUMENTS_SCHEMA, rows).write.parquet(path)
    return path


@pytest.fixture
def result_of(spark, corpus, place):
    def run_command(*args: str):
        assert (
            main([*args, "--corpus", corpus, "--output", place("result")], spark) == 0
        )
        return spark.read.parquet(place("result"))

    return run_command


@pytest.mark.parametrize(
    "command, kept",
    [
        ("filter-quality --order 1 --trusted {corpus}", [1, 2, 3, 4]),
        ("dedup-exact", [1, 3, 4, 5]),
        ("dedup-near --threshold 0.9", [1, 4, 5]),
        ("mix --weights books=0 web=1", [3, 3, 3, 5, 5, 5]),
    ],
)
def test_selection_commands_output_expected_documents(result_of, corpus, command, kept):
    result_df = result_of(*(arg.format(corpus=corpus) for arg in command.split()))
    assert collect_sorted_rows(result_df.select("doc_id", "text")) == [
        (n, TEXTS[n]) for n in kept
    ]


@pytest.mark.parametrize(
    "command, doc_id, text",
    [
        ("dedup-lines --unit paragraph", 2, ""),
        ("dedup-strings --min-length 20", 2, b""),
        (f"scan-secrets --ranks {TOKEN_RANKS} --mask #", 4, "#"),
    ],
)
def test_rewrite_commands_output_expected_text(result_of, command, doc_id, text):
    texts = as_dict(result_of(*command.split()).select("doc_id", "text"))
    assert (texts.keys(), texts[doc_id]) == (TEXTS.keys(), text)


def test_pack_and_write_tokens_commands(spark, result_of, corpus, place, encode):
    sequences = result_of("pack", "--tokenizer", TOKENIZER, "--length", "100").collect()
    assert max(len(row.ids) for row in sequences) == 100
    assert sum(sum(row.lengths) for row in sequences) == sum(
        len(encode(t)) for t in TEXTS.values()
    )
    options = "--corpus", corpus, "--output", place("tokens"), "--tokenizer", TOKENIZER
    assert main(["write-tokens", *options], spark) == 0
    assert TokenStore.open(place("tokens")).get(3).tolist() == encode(TEXTS[3])


def test_dedup_vectors_command_groups_similar_vectors(spark, place):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [0.0, 1.0], 0)]
    frame(spark, "vec_id long, embedding array<float>, label int", rows).write.parquet(
        place("in")
    )
    assert (
        main(
            ["dedup-vectors", "--vectors", place("in"), "--output", place("out")], spark
        )
        == 0
    )
    result_df = spark.read.parquet(place("out"))
    assert as_dict(result_df.select("vec_id", "component_id")) == {1: 1, 2: 1, 3: 3}


def test_rejects_existing_output_and_missing_input(spark, corpus, place):
    before = snapshot(corpus)
    for source, output in ((corpus, corpus), (place("missing"), place("result"))):
        assert (
            main(["dedup-exact", "--corpus", source, "--output", output], spark)
            == USAGE_ERROR
        )
    assert snapshot(corpus) == before
