import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallyloom.llm.queries import TOKENIZER
from tallyloom.llm.support import shards
from tallyloom.operators import joins
from tests.helpers import force_large_data_paths


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes a whole text with ``tokenizers`` and appends the EOS ID."""
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture
def many_shards(spark, monkeypatch):
    """Force more shards than a task's single-step fan-out; operators use at least one per core."""
    monkeypatch.setattr(
        type(spark.sparkContext), "defaultParallelism", 10 * shards.FAN_OUT
    )


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force large-data code paths on small inputs: shuffle joins, salted keys and many blocks."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    with force_large_data_paths(spark):
        yield
