"""Shingle sets, MinHash signatures, and the LSH bands and odd sketches built from the signatures."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tallyloom.llm.support import arrays
from tallyloom.llm.support.texts import Texts

# Standard deviations allowed above the mean sketch distance of a pair at the threshold.
_TOLERATED_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity and sampling parameters for MinHash near-duplicate detection.

    ``threshold``    minimum Jaccard similarity between two shingle sets
    ``width``        number of words per shingle
    ``n_samples``    number of MinHash samples per document (the signature length)
    ``sketch_bits``  size of the odd sketch, a multiple of 64
    ``miss_rate``    probability that a pair exactly at the threshold shares no band
    """

    threshold: float = 0.75
    width: int = 5
    n_samples: int = 384
    sketch_bits: int = 1024
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1 or self.sketch_bits % 64:
            raise ValueError("threshold, width or sketch_bits is out of range")
        if (1 - self.threshold) ** self.n_samples > self.miss_rate:
            raise ValueError("too few samples for this threshold and miss rate")

    @property
    def band_samples(self) -> int:
        """Maximum samples per band that keep the false negative rate within ``miss_rate``."""
        return max(
            band_size
            for band_size in range(1, self.n_samples + 1)
            if (1 - self.threshold**band_size) ** (self.n_samples // band_size)
            <= self.miss_rate
        )

    @property
    def expected_distance(self) -> float:
        """Expected Hamming distance between the odd sketches of a pair at the threshold."""
        return self.sketch_bits / 2 * (1 - self._agreement)

    @property
    def max_distance(self) -> int:
        """Sketch Hamming distance above which two documents are considered dissimilar."""
        n_flips = self._n_flips
        agreement_squared = self._agreement**2
        sampling_variance = agreement_squared * 2 * n_flips * self.threshold
        collision_variance = (
            self.sketch_bits / 4 * (1 - agreement_squared) - n_flips * agreement_squared
        )
        stddev = math.sqrt(sampling_variance + collision_variance)
        return math.ceil(self.expected_distance + _TOLERATED_DEVIATIONS * stddev)

    @property
    def _n_flips(self) -> float:
        """Expected bit flips at the threshold. Each differing sample flips one bit per sketch."""
        return 2 * self.n_samples * (1 - self.threshold)

    @property
    def _agreement(self) -> float:
        return math.exp(-2 * self._n_flips / self.sketch_bits)

    def reaches_threshold(self, numerator, denominator):
        """Check ``numerator / denominator >= threshold`` exactly, for integers, arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return numerator * ratio.denominator >= denominator * ratio.numerator

    def may_reach_threshold(self, total_size, n_differing):
        """Check whether two sets whose sizes sum to ``total_size`` can reach the threshold.

        ``n_differing`` is a lower bound on the size of their symmetric difference.
        """
        return self.reaches_threshold(
            total_size - n_differing, total_size + n_differing
        )

    def shingle_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and per-text offsets."""
        words = texts.lower_case().words()
        counts, padding = words.counts, self.width - 1
        # Zero-pad each text so that a short text yields one shingle containing all of its words.
        starts = words.offsets[:-1] + padding * np.arange(len(counts))
        padded = np.zeros(words.offsets[-1] + padding * len(counts), np.uint64)
        padded[arrays.concat_ranges(starts, counts)] = words.hashes()
        rolling_hashes = padded[: len(padded) - padding].copy()
        for step in range(1, self.width):
            rolling_hashes *= arrays.GOLDEN_RATIO_64
            rolling_hashes += padded[step : step + len(rolling_hashes)]
        n_shingles = np.maximum(counts - padding, np.minimum(counts, 1))
        shingles = arrays.mix(rolling_hashes[arrays.concat_ranges(starts, n_shingles)])
        offsets = arrays.lengths_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_indices = arrays.run_offsets(
            shingles, arrays.parent_indices(n_shingles)
        )[:-1]
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def samples(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one MinHash signature per set, with each sample hashed together with its index.

        Rows for empty sets are not meaningful.
        """
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        min_hashes = np.zeros((self.n_samples, len(offsets) - 1), np.uint32)
        for row, multiplier in zip(
            min_hashes, arrays.random_uint64(self.n_samples).astype(np.uint32) | 1
        ):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return arrays.mix(
            min_hashes.T + (np.arange(self.n_samples, dtype=np.uint64) << 32)
        )

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Documents share a key if all samples in the band match."""
        band_size = self.band_samples
        truncated = signatures[:, : self.n_samples // band_size * band_size]
        return (
            truncated.reshape(len(signatures), -1, band_size).sum(axis=2).view(np.int64)
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Build bitmaps in which each sample flips one bit (Mitzenmacher, Pagh and Pham, 2014).

        Shared samples cancel out in the XOR of two sketches, so all of its bits are used to
        estimate the number of differing samples. The estimate is most precise when few differ.
        """
        return _build_parity_sketches(
            signatures,
            np.arange(len(signatures))[:, None],
            len(signatures),
            self.sketch_bits,
        )

    def set_parities(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build odd sketches of ``2 * sketch_bits`` bits from all shingles instead of the samples.

        The Hamming distance between two sketches is a guaranteed lower bound on the size of the
        sets' symmetric difference. The bound is close for documents of up to a few thousand words.
        """
        sizes = np.diff(offsets)
        return _build_parity_sketches(
            shingles >> 32,
            arrays.parent_indices(sizes),
            len(sizes),
            2 * self.sketch_bits,
        )


def _build_parity_sketches(
    hashes: np.ndarray, rows: np.ndarray, n_rows: int, n_bits: int
) -> np.ndarray:
    bit_indices = (hashes % n_bits).astype(np.int64) + n_bits * rows
    parities = (
        np.bincount(bit_indices.ravel(), minlength=n_bits * n_rows).astype(np.uint8) & 1
    )
    return np.packbits(parities).view(np.int64).reshape(n_rows, -1)
