"""Word segmentation lattices over a byte-level vocabulary, with forward-backward inference."""

from __future__ import annotations

import numpy as np

from agendario.llm.batches import lengths_to_offsets


def build_trie(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie as sorted ``parent * 256 + byte`` keys and their piece ids (-1 if non-terminal).

    The root is node 0, and the key at index i leads to node i + 1.
    """
    prefixes = {
        token[:length] for token in ranks for length in range(1, len(token) + 1)
    }
    ordered = sorted(sorted(prefixes), key=len)
    node_ids = {prefix: node_id for node_id, prefix in enumerate([b"", *ordered])}
    keys = np.array([node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in ordered])
    return keys, np.array([ranks.get(prefix, -1) for prefix in ordered])


class Lattice:
    """A lattice with one node per byte boundary of each word and one edge per matching piece."""

    def __init__(
        self, words: list[bytes], keys: np.ndarray, piece_ids: np.ndarray
    ) -> None:
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        word_idx = np.arange(len(words)).repeat(lengths)
        word_ends = offsets[1:][word_idx]

        edges, length = [], 0
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        while len(start):
            lookup_keys = node * 256 + data[start + length]
            key_idx = np.searchsorted(keys, lookup_keys)
            found = keys.take(key_idx, mode="clip") == lookup_keys
            start = start[found]
            key_idx = key_idx[found]
            length = length + 1
            is_piece = piece_ids[key_idx] >= 0
            edges.append(
                (
                    start[is_piece],
                    start[is_piece] + length,
                    piece_ids[key_idx[is_piece]],
                )
            )
            can_extend = start + length < word_ends[start]
            start = start[can_extend]
            node = key_idx[can_extend] + 1

        starts, ends, self.pieces = map(np.concatenate, zip(*edges))
        self.words = word_idx[starts]
        self._sources, self._targets = starts + self.words, ends + self.words
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = self._firsts + lengths

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood over all segmentations, given log edge weights."""
        return self._sweep(weights, self._sources, self._targets, self._firsts)[
            self._lasts
        ]

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each edge given its word, using forward-backward."""
        forward = self._sweep(weights, self._sources, self._targets, self._firsts)
        backward = self._sweep(weights, self._targets, self._sources, self._lasts)
        log_joint = forward[self._sources] + weights + backward[self._targets]
        return np.exp(log_joint - forward[self._lasts][self.words])

    def _sweep(
        self,
        weights: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        origins: np.ndarray,
    ) -> np.ndarray:
        """Return each node's log-sum-exp over paths from its origin, vectorized across words."""
        n_nodes = self._lasts[-1] + 1
        depths = np.abs(targets - origins[self.words])
        order = np.argsort(depths * n_nodes + targets)
        sources = sources[order]
        targets = targets[order]
        weights = weights[order]
        edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        nodes = targets[edge_offsets[:-1]]
        level_offsets = np.flatnonzero(
            np.diff(depths[order[edge_offsets[:-1]]], prepend=0, append=0)
        )

        log_sums = np.zeros((n_nodes, *weights.shape[1:]))
        for start, stop in zip(level_offsets.tolist(), level_offsets[1:].tolist()):
            edges = slice(edge_offsets[start], edge_offsets[stop])
            path_scores = log_sums[sources[edges]] + weights[edges]
            group_starts = edge_offsets[start:stop] - edges.start
            log_sums[nodes[start:stop]] = np.logaddexp.reduceat(
                path_scores, group_starts
            )
        return log_sums
