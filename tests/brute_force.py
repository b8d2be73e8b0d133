"""Pure-Python reference implementations used to verify Spark results."""

import re
from pathlib import Path

import pyarrow.parquet as pq


def words(body: bytes | None) -> list[str]:
    text = (body or b"").decode("utf-8", errors="replace")
    return [word for word in re.split("[ \t\n\r\f]", text) if word]


def lines(content: bytes | None) -> list[bytes]:
    return (content or b"").removeprefix(b"\xef\xbb\xbf").splitlines()


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def log(data_dir: str) -> list[dict]:
    """Return the event log rows, adding ``kept``: each row's words not in the base stop list."""
    entries = table(data_dir, "stopword_lines")
    stop_words = {entry["line"] for entry in entries if entry["list_name"] == "base"}
    return [
        {**row, "kept": [word for word in words(row["body"]) if word not in stop_words]}
        for row in table(data_dir, "stream_events")
    ]
