"""Subspace partitioning for the pigeonhole similarity join: rotation, distance bounds and grids.

Unit vectors with cosine similarity of at least t have a squared distance of at most 2 - 2t. If that
bound is split across coordinate blocks in proportion to their widths, such a pair satisfies it in
at least one block. A random rotation is applied first so all blocks are about equally selective.

Each rotated coordinate is clipped and quantized to one byte. Clipping never increases a distance,
and the bound is widened by the maximum rounding error. Distances between quantized vectors are
exact even in single precision, so all tasks agree on the first block in which a pair matches.
"""

from dataclasses import dataclass, replace
from functools import lru_cache
from statistics import NormalDist

import numpy as np

from forecourt.llm.shingles import mix64

# Target standard deviation of a quantized coordinate, subject to a cap on the vector's L2 norm.
_SPREAD = 32
_MAX_CODE_LENGTH = 1024


@dataclass(frozen=True)
class Subspaces:
    """Splits vectors with ``dimensions`` components into blocks of ``width`` coordinates."""

    dimensions: int
    width: int
    threshold: float

    def __len__(self) -> int:
        return -(-self.dimensions // self.width)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize vectors to int8 codes."""
        rotated = (
            _l2_normalize(vectors)
            @ _build_rotation_matrix(self.dimensions)
            * self._scale
        )
        return np.rint(rotated.clip(-127, 127)).astype(np.int8)

    def undivided(self) -> "Subspaces":
        """Return a copy with a single block, whose distance bound holds for every similar pair."""
        return replace(self, width=self.dimensions)

    def block(self, codes: np.ndarray, block_id: int) -> tuple[np.ndarray, int]:
        """Return a block's coordinates and the maximum squared distance for a pair in it."""
        points = codes[:, block_id * self.width : (block_id + 1) * self.width].astype(
            np.float32
        )
        radius = np.sqrt(2 - 2 * self.threshold) * self._scale + np.sqrt(
            self.dimensions
        )
        return points, int(np.ceil(radius**2 * points.shape[1] / self.dimensions))

    def range_factors(
        self, codes: np.ndarray, block_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two matrices whose product is the bound minus each pair's squared distance."""
        points, max_sq_dist = self.block(codes, block_id)
        sq_norms = (points**2).sum(axis=1, keepdims=True)
        ones = np.ones_like(sq_norms)
        left = np.hstack([2 * points, max_sq_dist - sq_norms, ones])
        return left, np.ascontiguousarray(np.hstack([points, ones, -sq_norms]).T)

    def within_budget(
        self, left: np.ndarray, right: np.ndarray, block_id: int
    ) -> np.ndarray:
        """Return a mask of the (left, right) code pairs within the block's distance bound."""
        return (
            self.range_factors(left, block_id)[0]
            @ self.range_factors(right, block_id)[1]
            >= 0
        )

    def cells(
        self, codes: np.ndarray, block_id: int, num_splits: int
    ) -> tuple[np.ndarray, ...]:
        """Assign points to a grid of ``2 ** num_splits`` cells over one block.

        Each point has a home cell and is replicated to other cells within the distance bound.
        Replication between any two cells goes in one direction only, so a close pair shares exactly
        one cell that is the home cell of either point.

        Returns:
            The row index, cell id and home-cell flag of each assignment.
        """
        points, max_sq_dist = self.block(codes, block_id)
        rows = np.arange(len(points))
        home_cells = cells = np.zeros(len(points), np.int64)
        sq_dists = np.zeros(len(points))
        for axis, values in enumerate(points.T[:num_splits]):
            edges = self._edges(2 ** len(range(axis, num_splits, points.shape[1])))
            home_cells = (
                home_cells * (len(edges) - 1) + edges.searchsorted(values, "right") - 1
            )
            gaps = values[:, None] - np.clip(values[:, None], edges[:-1], edges[1:])
            bin_sq_dists = sq_dists[:, None] + gaps[rows] ** 2
            assignments, bins = (bin_sq_dists <= max_sq_dist).nonzero()
            rows = rows[assignments]
            sq_dists = bin_sq_dists[assignments, bins]
            cells = cells[assignments] * (len(edges) - 1) + bins
        home_cells = home_cells[rows]
        to_higher_cell = (mix64(cells + home_cells) & np.uint64(1)).astype(bool)
        mask = (cells == home_cells) | ((cells > home_cells) == to_higher_cell)
        return rows[mask], cells[mask], (cells == home_cells)[mask]

    def in_cliques(self, vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Test whether each vector is safely within half the threshold angle of each centroid."""
        return (
            _l2_normalize(vectors) @ _l2_normalize(centroids).T
            >= np.sqrt((1 + self.threshold) / 2) + 1e-9
        )

    def clique_centres(self, vectors: np.ndarray, min_size: int) -> np.ndarray:
        """Return the centroids of cliques with at least ``min_size`` vectors, largest first."""
        adjacency = self.in_cliques(vectors, vectors)
        centroids = []
        sizes = adjacency.sum(axis=1)
        while sizes.max() >= min_size:
            clique = np.flatnonzero(adjacency[sizes.argmax()])
            centroids.append(_l2_normalize(vectors[clique]).mean(axis=0))
            sizes -= adjacency[:, clique].sum(axis=1)
            adjacency[:, clique] = False
        return np.reshape(centroids, (-1, self.dimensions))

    @property
    def _scale(self) -> float:
        return min(_SPREAD * self.dimensions**0.5, _MAX_CODE_LENGTH)

    def _edges(self, num_bins: int) -> np.ndarray:
        """Return edges that split an axis into equally likely bins for a random unit vector."""
        distribution = NormalDist(0, self._scale / self.dimensions**0.5)
        inner_edges = [
            round(distribution.inv_cdf(i / num_bins)) for i in range(1, num_bins)
        ]
        return np.array([-np.inf, *inner_edges, np.inf])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _build_rotation_matrix(dimensions: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(0).normal(size=(dimensions, dimensions)))
    return q * np.sign(r.diagonal())
