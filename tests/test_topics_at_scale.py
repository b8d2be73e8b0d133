"""Tests for the shuffle volume of topic prediction."""

import random

import pytest

from tallyloom.models import topics
from tallyloom.operators.stop_list import StopList
from tests.helpers import (
    force_large_data_paths,
    frame,
    collect_sorted_rows,
    measure_shuffle_bytes,
)


@pytest.mark.parametrize("max_broadcast_bytes", [topics.MAX_BROADCAST_BYTES, 70_000])
def test_predict_shuffles_about_one_row_per_event(
    spark, place, monkeypatch, max_broadcast_bytes
):
    rng = random.Random(4)
    stop_list = StopList.of(spark, ["w0"])
    vocabulary, weights = zip(*((f"w{n}", 1 / (n + 1)) for n in range(200)))
    event_rows = [
        (
            n,
            f"topic{n % 8}",
            " ".join([f"own{n}", *rng.choices(vocabulary, weights, k=30)]),
        )
        for n in range(3000)
    ]
    events_df = frame(
        spark,
        "event_id bigint, topic string, text string",
        [*event_rows, (-1, None, None)],
    )
    topics.train(events_df, stop_list, place("model"))
    model = topics.TopicModel.load(spark, place("model"), max_broadcast_bytes)
    with force_large_data_paths(spark):
        predictions, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: collect_sorted_rows(model.predict(events_df, stop_list))
        )
    assert shuffle_bytes < 170 * len(event_rows)

    monkeypatch.setattr(topics, "MAX_TOPIC_COLUMNS", 0)
    assert predictions == collect_sorted_rows(model.predict(events_df, stop_list))
