"""Evaluate one query against one segment with hybrid term- and document-at-a-time scoring.

Rare terms have short posting lists and high weights. Their scores are summed term at a time into
accumulators. These partial scores set the initial threshold and then act as a single posting list.
Its upper bound is their maximum, which is much tighter than the sum of the per-term bounds.

That list and the long lists are traversed document at a time. Lists whose combined upper bound is
below the threshold are non-essential: they are only probed for candidates from the essential lists.
A candidate is pruned once the remaining bounds show it cannot reach the threshold. This is the
hybrid of Fontoura et al. (VLDB 2011) over MaxScore. Each NumPy step scores a batch of documents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import numpy as np

# A posting list is short if it contains at most 1 / _SHORT_RATIO of the segment's documents.
_SHORT_RATIO = 8
_STRIDE = 1024


class ScoredList(NamedTuple):
    """A posting list with ascending document positions, their scores and a score upper bound."""

    places: np.ndarray
    scores: np.ndarray
    bound: int

    def following(self, start: int, count: int) -> np.ndarray:
        """Return the first ``count`` positions at or after ``start``."""
        return self.places[self.places.searchsorted(start) :][:count]

    def skip_to(self, positions: np.ndarray) -> np.ndarray:
        """Look up the scores at ``positions`` by binary search, returning 0 for missing ones."""
        indices = self.places.searchsorted(positions)
        is_match = self.places.take(indices, mode="clip") == positions
        return self.scores.take(indices, mode="clip") * is_match


class TopKCollector:
    """Track a query's top ``k`` documents and the minimum competitive score, ``bar``."""

    def __init__(self, k: int) -> None:
        self._k = k
        self.doc_ids = self.scores = np.empty(0, np.int64)
        self.bar = 1

    def expect(self, partial_scores: np.ndarray) -> None:
        """Raise the threshold using lower bounds on the scores of documents not yet collected."""
        lower_bounds = np.append(self.scores, partial_scores[partial_scores > self.bar])
        if len(lower_bounds) >= self._k:
            self.bar = max(
                self.bar, int(np.partition(lower_bounds, -self._k)[-self._k])
            )

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge fully scored documents into the top ``k``. Ties go to the smaller id."""
        doc_ids = np.append(self.doc_ids, doc_ids)
        scores = np.append(self.scores, scores)
        top_indices = np.lexsort((doc_ids, -scores))[: self._k]
        self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]
        if len(top_indices) == self._k:
            self.bar = max(self.bar, int(self.scores[-1]))


def collect_top_k(
    posting_lists: Sequence[ScoredList], doc_ids: np.ndarray, collector: TopKCollector
) -> None:
    """Pass ``collector`` every document in a segment whose total score reaches its threshold."""
    max_short_length = len(doc_ids) // _SHORT_RATIO
    scan_lists = [
        postings
        for postings in posting_lists
        if len(postings.places) > max_short_length
    ]
    if short_lists := [
        postings
        for postings in posting_lists
        if postings.bound and len(postings.places) <= max_short_length
    ]:
        accumulators = _sum_scored_lists(short_lists, len(doc_ids))
        collector.expect(accumulators.scores)
        scan_lists.append(accumulators)

    scan_lists.sort(key=attrgetter("bound"))
    # Entry i is the upper bound on the combined score of the first i lists.
    cumulative_bounds = [0, *accumulate(postings.bound for postings in scan_lists)]
    cursor = 0
    while essential_lists := scan_lists[
        bisect_left(cumulative_bounds, collector.bar) - 1 :
    ]:
        positions = _next_stride(essential_lists, cursor)
        if not len(positions):
            return
        cursor, scores = positions[-1] + 1, 0
        for i in reversed(range(len(scan_lists))):
            scores = scores + scan_lists[i].skip_to(positions)
            is_competitive = scores >= collector.bar - cumulative_bounds[i]
            positions = positions[is_competitive]
            scores = scores[is_competitive]
            if not len(positions):
                break
        else:
            collector.offer(doc_ids[positions], scores)


def _sum_scored_lists(
    posting_lists: Sequence[ScoredList], n_documents: int
) -> ScoredList:
    sums = np.zeros(n_documents, np.int64)
    for postings in posting_lists:
        sums[postings.places] += postings.scores
    positions = np.flatnonzero(sums)
    return ScoredList(positions, sums[positions], int(sums.max()))


def _next_stride(posting_lists: Sequence[ScoredList], start: int) -> np.ndarray:
    positions = np.sort(
        np.concatenate(
            [postings.following(start, _STRIDE) for postings in posting_lists]
        )
    )
    return positions[np.diff(positions, prepend=-1) > 0][:_STRIDE]
