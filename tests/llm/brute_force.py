"""Brute-force reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations, groupby

import numpy as np

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def exact_duplicates(texts: dict[int, str]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(WORD_PATTERN.findall(text))].append(doc_id)
    rows = []
    for ids in groups.values():
        keep_id = min(ids, key=lambda doc_id: (-len(texts[doc_id]), doc_id))
        rows += [(doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids]
    return sorted(rows)


def shingles(text: str) -> set[tuple]:
    words = WORD_PATTERN.findall(text.encode().lower().decode())
    return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} - {()}


def near_duplicates(texts: dict[int, str]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= 75 * (len(left) + len(right) - overlap)

    roots = components(
        shingle_sets,
        [
            p
            for p in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, p))
        ],
    )
    return sorted(
        (n, len(shingle_sets[n]), roots[n], n == roots[n]) for n in shingle_sets
    )


def similar_vectors(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(dict)
    for vec_id, vector, label in rows:
        values = np.array(vector or [], np.float32).astype(float)
        if label is not None and np.isfinite(values).all() and values.any():
            groups[label, len(values)][vec_id] = values / np.linalg.norm(values)
    edges = []
    for vectors in groups.values():
        ids, unit_vectors = list(vectors), np.array(list(vectors.values()))
        edges += [
            (ids[a], ids[b])
            for a, b in np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.93, 1))
        ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = components((row[0] for row in rows), edges)
    return sorted(
        (node, degrees[node], root, node == root) for node, root in roots.items()
    )


def find_marked_spans(mask: Iterable[bool]) -> list[dict]:
    spans, start = [], 0
    for is_marked, run in groupby(mask):
        end = start + len(list(run))
        spans += [{"start": start, "end": end}] * bool(is_marked)
        start = end
    return spans


def remove_repeated_substrings(
    texts: dict[int, str], min_length: int = 50
) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        windows = [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        is_removed = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                is_removed[start : start + min_length] = True
        seen.update(windows)
        deduped_bytes = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        rows.append(
            (doc_id, len(data), deduped_bytes, find_marked_spans(is_removed.tolist()))
        )
    return rows


def secrets_by_form(text: str) -> list[tuple]:
    """Match each secret pattern without a length limit, then drop matches that are too short."""
    key_pattern = r"(?ai)(password|passwd|secret|token|api_?key)"
    assignments = re.finditer(
        key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text
    )
    findings = [("assign", *m.span()) for m in assignments if len(m[2]) >= 6]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        findings += [
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    return sorted(findings, key=lambda finding: finding[1])


class KneserNey:
    """Reference Kneser-Ney model using the textbook recursion over n-gram count dictionaries."""

    def __init__(self, texts: Iterable[str], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self._grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter()
            for ngram, count in self.counts[length + 1].items():
                self.counts[length][ngram[1:]] += count if ngram[1] == "begin" else 1
        self.discounts = {
            length: self._discounts(counts) for length, counts in self.counts.items()
        }
        self.totals, self.freed = Counter(), Counter()
        for length, counts in self.counts.items():
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 2.0**-32
        backoff_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        count = self.counts[len(ngram)][ngram]
        discounted = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted + self.freed[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def perplexity(self, text: str) -> float:
        log_probs = [math.log(self.probability(ngram)) for ngram in self._grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))

    def _grams(self, text: str) -> list[tuple]:
        words = [
            token
            for _, run in groupby(WORD_PATTERN.findall(text))
            for token in enumerate(run)
        ]
        tokens = ["begin"] * (self.order - 1) + words + ["end"]
        return [tuple(tokens[n : n + self.order]) for n in range(len(words) + 1)]

    @staticmethod
    def _discounts(counts: Counter) -> list[float]:
        n1, n2, n3, n4 = map(Counter(counts.values()).__getitem__, (1, 2, 3, 4))
        if n1 and n2 and n3 and n4:
            y = n1 / (n1 + 2 * n2)
            discounts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]
