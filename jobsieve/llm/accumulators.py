"""Term-at-a-time scoring with accumulator pruning that preserves the exact top-k results.

Terms are processed rarest first, each updating the accumulators of the documents that contain it.
Once the remaining terms' upper bounds sum to less than the k-th best partial score, no new
candidates are added. The long posting lists of frequent terms are then probed only for the
remaining candidates.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class PostingList(NamedTuple):
    """A term's `documents` (ascending), score contributions (`adds`) and score upper `bound`."""

    documents: np.ndarray
    adds: np.ndarray
    bound: int


def find_top_k_candidates(
    terms: Sequence[PostingList], n_documents: int, k: int, other_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k documents and their scores, including ties. Only positive scores qualify.

    `other_scores` holds the final scores of other documents, which also count towards the top k.
    """

    def compute_threshold(scores: np.ndarray) -> int:
        scores = np.concatenate([other_scores, scores[scores >= threshold]])
        return threshold if len(scores) < k else int(np.partition(scores, -k)[-k])

    accumulators = np.zeros(n_documents, np.int64)
    max_remaining, threshold, i = sum(term.bound for term in terms), 1, 0
    threshold = compute_threshold(accumulators[:0])
    while max_remaining >= threshold:
        documents, impacts, bound = terms[i]
        accumulators[documents] += impacts
        max_remaining, threshold, i = (
            max_remaining - bound,
            compute_threshold(accumulators),
            i + 1,
        )

    candidates = np.flatnonzero(accumulators + max_remaining >= threshold)
    scores = accumulators[candidates]
    for documents, impacts, bound in terms[i:]:
        if not len(candidates):
            break
        indices = np.minimum(np.searchsorted(documents, candidates), len(documents) - 1)
        scores += impacts[indices] * (documents[indices] == candidates)
        max_remaining, threshold = max_remaining - bound, compute_threshold(scores)
        keep_mask = scores + max_remaining >= threshold
        candidates, scores = candidates[keep_mask], scores[keep_mask]
    return candidates, scores
