"""Shingle sets, and parity sketches whose Hamming distance is a lower bound on set difference.

Each shingle is XORed into one position of a sketch. Shingles shared by two sets cancel out, so the
sketches' Hamming distance is at most the size of the sets' symmetric difference. A position is a
64-bit block in sketches used for joining, and one bit in those used to filter candidate pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import (
    count_pairwise_intersections,
    sorted_distinct,
    mix_hash_bits,
)

# Maximum set size in the first size band. The limit doubles with each subsequent band.
_FIRST_BAND_SIZE = 64


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches sets of ``width``-word shingles with Jaccard similarity of at least ``threshold``."""

    width: int
    threshold: Fraction

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.width, len(words))
        num_shingles = len(words) - width + 1
        hashes = mix_hash_bits(word_hashes[:num_shingles])
        for offset in range(1, width):
            hashes = mix_hash_bits(hashes + word_hashes[offset : offset + num_shingles])
        return sorted_distinct(hashes)

    def blocks(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield (band, block hashes, max_distance) for each size band in which the set may match.

        A pair is joined in the band of its smaller set. A similar set's sketch differs in at most
        ``max_distance`` blocks, so it shares one of any ``max_distance + 1``. Empty blocks are
        common to many sets, so they are included only as needed to reach that count.
        """
        size, (numer, denom) = len(shingles), self.threshold.as_integer_ratio()
        for band in (
            range(_get_size_band(-(-size * numer // denom)), _get_size_band(size) + 1)
            if size
            else ()
        ):
            max_size = _FIRST_BAND_SIZE << band
            max_distance = min(size, max_size) * (denom - numer) // numer
            num_blocks = max(
                2 * (max_size * (denom - numer) // numer) + 1, _FIRST_BAND_SIZE
            )
            sketch = np.zeros(num_blocks, np.uint64)
            np.bitwise_xor.at(sketch, (shingles % num_blocks).view(np.int64), shingles)
            positions = sketch.nonzero()[0]
            if (num_missing := max_distance + 1 - len(positions)) > 0:
                positions = np.append(
                    positions, np.flatnonzero(sketch == 0)[:num_missing]
                )
            yield band, mix_hash_bits(
                sketch[positions] + positions.view(np.uint64)
            ), max_distance

    def spanning_links(
        self, shingle_sets: Sequence[np.ndarray], components: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs of similar sets that form a spanning forest over the given components.

        Pairs that are already connected are skipped, so a cluster of near-duplicates takes about
        one comparison per member.
        """
        numer, denom = self.threshold.as_integer_ratio()
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        components = components.copy()
        num_bits = 64 * (int(sizes.max()) // 32 + 4)
        sketches = np.stack(
            [_build_parity_sketch(shingles, num_bits) for shingles in shingle_sets]
        )
        for i in range(len(shingle_sets) - 1):
            candidates = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                axis=1, dtype=np.int64
            )
            max_distances = (
                (sizes[candidates] + sizes[i]) * (denom - numer) // (denom + numer)
            )
            for j in candidates[distances <= max_distances].tolist():
                if components[j] != components[i] and self._holds(
                    shingle_sets[i], shingle_sets[j]
                ):
                    components[components == components[j]] = components[i]
                    yield i, j

    def link_matrix(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return a boolean adjacency matrix of similar sets. All sets must be non-empty."""
        numer, denom = self.threshold.as_integer_ratio()
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        overlaps = count_pairwise_intersections(shingle_sets)
        return denom * overlaps >= numer * (sizes[:, None] + sizes - overlaps)

    def _holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = int(
            np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
        )
        return overlap >= self.threshold * (len(left) + len(right) - overlap)


def _get_size_band(size: int) -> int:
    return ((size - 1) // _FIRST_BAND_SIZE).bit_length()


def _build_parity_sketch(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    counts = np.bincount((shingles % num_bits).view(np.int64), minlength=num_bits)
    return np.packbits(counts & 1).view(np.uint64)
