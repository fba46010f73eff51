"""Locality-sensitive spherical-cap filters built from random product codes.

Based on Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor Searching with
Applications to Lattice Sieving" (SODA 2016). A unit vector passes a filter if its inner product
with the filter's direction is at least a threshold. A code's directions are all concatenations of
one codeword per block of a randomly rotated space. Inner products are therefore sums over blocks,
so the few filters that a vector passes can be enumerated without scanning millions of others.
"""

import math
from dataclasses import dataclass

import numpy as np

_MAX_CODEWORDS, _MIN_BLOCK_DIMENSION = 128, 8
# Directions per code for each input vector, chosen to give about one random collision per vector.
_DIRECTIONS_PER_VECTOR = 200
_PASSES_PER_CODE = 3
_NUM_TRIAL_PAIRS = 4_000
_MAX_ENTRIES = 1 << 27


@dataclass(frozen=True)
class SphericalCapFilters:
    """A set of independent product codes. ``codes[c, b, :, w]`` is codeword ``w`` of block ``b``."""

    codes: np.ndarray
    threshold: float

    @classmethod
    def design(
        cls, dimension: int, vectors: int, cosine: float, recall: float, seed: int = 0
    ):
        """Build filters where two vectors with similarity ``cosine`` collide with probability ``recall``.

        Code size grows with the number of ``vectors`` to keep random collisions rare. The collision
        rate of a single code is estimated on random pairs and determines how many codes are needed.
        The estimate holds for any data because each code is randomly rotated.
        """
        num_directions = _DIRECTIONS_PER_VECTOR * max(vectors, 16)
        num_blocks = math.ceil(math.log(num_directions, _MAX_CODEWORDS))
        num_codewords = math.ceil(num_directions ** (1 / num_blocks))
        padded_dim = num_blocks * max(
            math.ceil(dimension / num_blocks), _MIN_BLOCK_DIMENSION
        )
        threshold = _compute_cap_threshold(
            padded_dim, _PASSES_PER_CODE / num_codewords**num_blocks
        )
        rng = np.random.default_rng(seed)

        def sample_code() -> np.ndarray:
            rotation, upper_triangular = np.linalg.qr(
                rng.normal(size=(padded_dim, padded_dim))
            )
            basis = (rotation * np.sign(upper_triangular.diagonal())).reshape(
                padded_dim, num_blocks, -1
            )
            codewords = l2_normalize(
                rng.normal(size=(num_blocks, num_codewords, padded_dim // num_blocks))
            )
            return (
                basis.swapaxes(0, 1) @ codewords.swapaxes(1, 2) / math.sqrt(num_blocks)
            )

        collision_rate = cls(sample_code()[None], threshold)._meeting_rate(cosine, rng)
        num_codes = math.ceil(math.log1p(-recall) / math.log1p(-collision_rate))
        if num_codes * num_blocks * dimension * num_codewords > _MAX_ENTRIES:
            raise ValueError(
                f"a cosine of {cosine} needs {num_codes} codes, too many to broadcast"
            )
        codes = [
            sample_code()[:, :dimension].astype(np.float32) for _ in range(num_codes)
        ]
        return cls(np.stack(codes), threshold)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter ID for every filter that each unit vector passes.

        A codeword prefix is pruned once the best scores in the remaining blocks can no longer reach
        the threshold, so every prefix that is expanded leads to a matching filter.
        """
        matches = []
        for code_idx, code in enumerate(self.codes):
            scores = unit_vectors @ code[:, : unit_vectors.shape[1]]
            max_scores = scores.max(axis=2)
            row_idx = np.arange(len(unit_vectors))
            filter_ids = np.full(len(unit_vectors), code_idx)
            slack = max_scores.sum(axis=0) - self.threshold
            for block_scores, block_max in zip(scores, max_scores, strict=True):
                remaining_slack = (slack - block_max[row_idx])[:, None] + block_scores[
                    row_idx
                ]
                prefix_idx, codeword_idx = np.nonzero(remaining_slack >= 0)
                row_idx = row_idx[prefix_idx]
                slack = remaining_slack[prefix_idx, codeword_idx]
                filter_ids = filter_ids[prefix_idx] * code.shape[2] + codeword_idx
            matches.append(np.stack((row_idx, filter_ids)))
        row_idx, filter_ids = np.concatenate(matches, axis=1)
        order = row_idx.argsort(kind="stable")
        return row_idx[order], filter_ids[order]

    def _meeting_rate(self, cosine: float, rng: np.random.Generator) -> float:
        anchors, orthogonals = l2_normalize(
            rng.normal(size=(2, _NUM_TRIAL_PAIRS, self.codes.shape[2]))
        )
        orthogonals = l2_normalize(
            orthogonals - (orthogonals * anchors).sum(axis=1, keepdims=True) * anchors
        )
        neighbours = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonals
        collisions = set(zip(*self.decode(anchors))) & set(
            zip(*self.decode(neighbours))
        )
        return (len({row for row, _ in collisions}) + 0.5) / (_NUM_TRIAL_PAIRS + 1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, even if squaring their components would overflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _compute_cap_threshold(dimension: int, area_fraction: float) -> float:
    """Return the inner product threshold of a cap covering ``area_fraction`` of the unit sphere."""
    angles = np.linspace(0, np.pi, 20_001)
    cumulative_area = np.cumsum(np.sin(angles) ** (dimension - 2))
    return float(
        np.cos(
            angles[cumulative_area.searchsorted(area_fraction * cumulative_area[-1])]
        )
    )
