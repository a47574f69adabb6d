"""Similarity verification in three stages: LSH banding, Bayesian pruning and exact comparison.

Two signatures match in a given byte with probability J + (1 - J) / 256, where J is the Jaccard
similarity of the shingle sets. Texts are candidates if they match on a whole eight-byte band. Their
signatures are then compared batch by batch, following Satuluri and Parthasarathy, and a pair is
pruned as soon as its posterior probability of reaching the threshold is too small. The remaining
pairs are verified on their full shingle sets.
"""

import math

import numpy as np
import pyarrow as pa

from jobsieve.llm.shingle_sets import ShingleSets

BAND_HASHES = 8
BATCH_HASHES = 32

# Below this threshold, bands of eight hashes would need signatures of several kilobytes.
MIN_SUPPORTED_PERCENT = 70


class SequentialVerifier:
    """Finds pairs at least `min_percent` similar, missing each with at most `miss_probability`.

    Half of this false negative budget goes to banding and determines the number of bands. The
    other half is split across the batches.
    """

    def __init__(
        self, shingle_words: int, min_percent: int, miss_probability: float
    ) -> None:
        if not MIN_SUPPORTED_PERCENT <= min_percent <= 100:
            raise ValueError(f"min_percent must be from {MIN_SUPPORTED_PERCENT} to 100")
        if shingle_words < 1 or not 0 < miss_probability < 1:
            raise ValueError(
                "a shingle needs a word, and miss_probability lies between 0 and 1"
            )
        self.shingle_words = shingle_words
        self.min_percent = min_percent
        match_rate = 1 - (100 - min(min_percent, 99)) / 100 * 255 / 256
        n_bands = math.log(miss_probability / 2) / math.log1p(
            -(match_rate**BAND_HASHES)
        )
        n_batches = math.ceil(n_bands * BAND_HASHES / BATCH_HASHES)
        self.n_hashes = n_batches * BATCH_HASHES
        # A pair at the threshold is pruned with probability <= min_posterior / (1 - match_rate).
        min_posterior = miss_probability / 2 / n_batches * (1 - match_rate)
        self.min_matches = [
            int(
                np.searchsorted(
                    compute_posteriors(n_compared, match_rate), min_posterior
                )
            )
            for n_compared in range(BATCH_HASHES, self.n_hashes + 1, BATCH_HASHES)
        ]

    def survivors(
        self,
        signatures: np.ndarray,
        sizes: np.ndarray,
        left_rows: np.ndarray,
        right_rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that pass both the set size filter and signature pruning."""
        min_sizes = np.minimum(sizes[left_rows], sizes[right_rows])
        keep_mask = 100 * min_sizes >= self.min_percent * np.maximum(
            sizes[left_rows], sizes[right_rows]
        )
        left_rows, right_rows, matches = (
            left_rows[keep_mask],
            right_rows[keep_mask],
            np.zeros(keep_mask.sum(), np.int32),
        )
        batches = signatures.reshape(-1, BATCH_HASHES)
        n_batches = len(self.min_matches)
        for batch_idx, required_matches in enumerate(self.min_matches):
            if not len(left_rows):
                break
            left, right = (
                batches.take(n_batches * rows + batch_idx, 0)
                for rows in (left_rows, right_rows)
            )
            matches += sum(np.bitwise_count((left == right).view(np.uint64)).T)
            if not (keep_mask := matches >= required_matches).all():
                left_rows, right_rows, matches = (
                    left_rows[keep_mask],
                    right_rows[keep_mask],
                    matches[keep_mask],
                )
        return left_rows, right_rows

    def spanning_links(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Return (root, member) edges between the group ids connected by similar texts.

        Texts whose groups are already connected are not compared, so n near-duplicates of one text
        take about n comparisons.
        """
        shingle_sets = ShingleSets(texts, self.shingle_words)
        signatures = shingle_sets.signatures(self.n_hashes)
        sizes = shingle_sets.sizes
        bands = signatures.view(np.uint64)
        roots = group_ids.copy()
        for row in range(len(roots)):
            candidates = row + np.flatnonzero(roots[row:] != roots[row])
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            _, candidates = self.survivors(
                signatures, sizes, np.full(len(candidates), row), candidates
            )
            if len(candidates):
                n_shared = shingle_sets.overlaps(row, candidates)
                is_similar = 100 * n_shared >= self.min_percent * (
                    sizes[row] + sizes[candidates] - n_shared
                )
                roots[np.isin(roots, roots[candidates[is_similar]])] = roots[row]
        return np.unique(
            np.column_stack([roots, group_ids])[roots != group_ids], axis=0
        )


def compute_posteriors(n_compared: int, match_rate: float) -> np.ndarray:
    """Return P(true rate >= `match_rate`) for each match count from 0 to `n_compared`.

    Under a uniform prior the rate has a beta distribution, whose tail is a sum of binomial terms.
    """
    matches = np.arange(n_compared + 1)
    trials = n_compared + 1
    log_binomials = np.append(
        0, np.cumsum(np.log((trials - matches[:-1]) / matches[1:]))
    )
    log_probs = matches * math.log(match_rate) + (trials - matches) * math.log1p(
        -match_rate
    )
    return np.cumsum(np.exp(log_binomials + log_probs))
