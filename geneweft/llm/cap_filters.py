"""Spherical-cap filters from random product codes.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with
applications to lattice sieving", SODA 2016. A filter is a direction, and a unit vector passes it if
their inner product exceeds the cap height. The directions are all concatenations of one short
codeword per coordinate block, so millions of filters can be stored and searched using a few hundred
codewords.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from geneweft.llm.batches import mix

# Shorter vectors are zero-padded, which preserves cosine similarity.
_MIN_DIMENSIONS = 48
# Fewer, longer blocks cost more to score, but give filters that overlap less.
_MAX_CODEWORDS_PER_BLOCK = 2048
# Expected number of filters that a vector passes per code.
_PASSES_PER_CODE = 2
# Expected number of unrelated vectors that a vector collides with per filter.
_FALSE_POSITIVES_PER_FILTER = 0.04
# Caps much narrower than the angle between two similar vectors would rarely contain both.
_MAX_THRESHOLD_FRACTION = 0.8
_TRIAL_PAIRS = 2000


@dataclass(frozen=True)
class CapFilters:
    """Several independent product codes, all derived from a seed."""

    dimensions: int
    blocks: int
    words: int
    height: float
    seed: int
    codes: int = 1

    @classmethod
    def design(
        cls, input_dim: int, n_vectors: int, threshold: float, recall: float, seed: int
    ) -> CapFilters:
        """Build filters so that a pair at cosine ``threshold`` collides with probability ``recall``.

        The caps shrink as the table grows, to keep false positives rare. The codes are randomly
        rotated, so a pair's collision probability depends only on its angle. It can therefore be
        estimated from random pairs and holds for any dataset.
        """
        dimensions = max(input_dim, _MIN_DIMENSIONS)
        heights = np.linspace(1, 0, 20_001)
        tail_probs = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
        tail_probs /= 2 * tail_probs[-1]
        wide_enough = tail_probs >= _FALSE_POSITIVES_PER_FILTER / max(n_vectors, 1)
        cap_index = np.argmax(
            wide_enough & (heights <= _MAX_THRESHOLD_FRACTION * threshold)
        )
        n_filters = _PASSES_PER_CODE / tail_probs[cap_index]
        n_blocks = max(2, math.ceil(math.log(n_filters, _MAX_CODEWORDS_PER_BLOCK)))
        n_codewords = math.ceil(n_filters ** (1 / n_blocks))
        single_code = cls(
            n_blocks * math.ceil(dimensions / n_blocks),
            n_blocks,
            n_codewords,
            heights[cap_index],
            seed,
        )
        miss_prob = 1 - single_code._meeting_chance(threshold)
        return replace(
            single_code, codes=math.ceil(math.log(1 - recall) / math.log(miss_prob))
        )

    def _meeting_chance(self, cosine: float) -> float:
        rng = np.random.default_rng(self.seed)
        left, orthogonal = _l2_normalize(
            rng.standard_normal((2, _TRIAL_PAIRS, self.dimensions))
        )
        orthogonal = _l2_normalize(
            orthogonal - left * np.sum(left * orthogonal, axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        hits = [
            set(zip(*map(np.ndarray.tolist, self.decode(side))))
            for side in (left, right)
        ]
        colliding_pairs = {pair for pair, _ in hits[0] & hits[1]}
        return (len(colliding_pairs) + 1) / (_TRIAL_PAIRS + 2)

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (row indices, filter ids) for every filter that each unit vector passes."""
        rows, filter_ids = [], []
        for code in range(self.codes):
            code_rows, local_ids = list_decode(
                self.block_scores(vectors, code), self.height
            )
            rows.append(code_rows)
            filter_ids.append(
                mix((local_ids * self.codes + code).astype(np.uint64)).view(np.int64)
            )
        return np.concatenate(rows), np.concatenate(filter_ids)

    def block_scores(self, vectors: np.ndarray, code: int) -> np.ndarray:
        """Return partial inner products with the filters, indexed by (block, vector, codeword)."""
        rng = np.random.default_rng([self.seed, code])
        rotated = np.pad(vectors, [(0, 0), (0, self.dimensions - vectors.shape[1])])
        # Random sign flips followed by a Hartley transform rotate vectors without a stored matrix.
        for signs in rng.choice([-1.0, 1.0], (2, self.dimensions)):
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        block_dim = self.dimensions // self.blocks
        codewords = _l2_normalize(
            rng.standard_normal((self.blocks, self.words, block_dim))
        )
        subvectors = rotated.reshape(-1, self.blocks, block_dim).swapaxes(
            0, 1
        ) / math.sqrt(self.blocks)
        return subvectors.astype(np.float32) @ codewords.swapaxes(1, 2).astype(
            np.float32
        )


def list_decode(scores: np.ndarray, height: float) -> tuple[np.ndarray, np.ndarray]:
    """Find each row's combinations of one codeword per block that score at least ``height``.

    A partial combination is pruned once the best codewords of the remaining blocks cannot bring its
    total to ``height``, so the cost scales with the number of filters passed, not the code size.
    Returns row indices and filter ids, where the digits of an id are its codeword indices.
    """
    _, n_vectors, n_codewords = scores.shape
    max_scores = scores.max(axis=2)
    rows = np.arange(n_vectors)
    filter_ids = np.zeros(n_vectors, np.int64)
    slack = max_scores.sum(axis=0) - np.float32(height)
    for block_scores, block_max in zip(scores, max_scores):
        next_slack = block_scores[rows] + (slack - block_max[rows])[:, None]
        prefix, codeword = np.divmod(np.flatnonzero(next_slack >= 0), n_codewords)
        rows = rows[prefix]
        filter_ids = filter_ids[prefix] * n_codewords + codeword
        slack = next_slack[prefix, codeword]
    return rows, filter_ids


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
