"""Prefix filtering with k-wise token signatures for a Jaccard similarity join (Wang et al., 2016).

Tokens are processed in ascending frequency order. A rare token is a signature by itself. Frequent tokens would
generate too many candidates, so they are indexed in pairs or triples, and the prefix is extended to compensate.

Tokens are combined only within their group. Two sets with no common signature share at most ``k - 1`` of a
group's prefix tokens, so each additional token adds a guaranteed mismatch. The prefix ends once there are more
guaranteed mismatches than the threshold allows. The number of groups grows with set size, which keeps the
signature count linear in it; signatures are generated for every size level that could contain a smaller match.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

# Maximum document frequencies for indexing tokens singly and in pairs; more frequent tokens use triples.
CLASS_LIMITS = (32, 1024)


def _groups_per_class(
    level: int, threshold: Fraction, class_limits: Sequence[int]
) -> int:
    """Return a group count low enough for the level's smallest set to complete its prefix, or 0 if there is none."""
    min_size = 1 << (level - 1)
    overhead_per_group = max(1, sum(range(len(class_limits) + 1)))
    slack = math.ceil(threshold * min_size) - 1
    return min(math.ceil((1 - threshold) * min_size / 2), slack // overhead_per_group)


def prefix_signatures(
    shared_tokens: Sequence[int],
    frequencies: Sequence[int],
    size: int,
    threshold: Fraction,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> dict[int, int]:
    """Map each signature of a set to the maximum size of a match for which it can be the first common signature.

    ``shared_tokens`` lists, in global order, those of the set's ``size`` tokens that also occur in another set.
    """
    min_overlap = math.ceil(threshold * size)
    signatures = {}
    numerator, denominator = threshold.as_integer_ratio()
    for level in range(min_overlap.bit_length(), size.bit_length() + 1):
        n_groups = _groups_per_class(level, threshold, class_limits)
        groups = defaultdict(list)
        max_overlap = len(shared_tokens)
        for token, frequency in zip(shared_tokens, frequencies, strict=True):
            if max_overlap < min_overlap:
                break
            n_extra_tokens = bisect_left(class_limits, frequency) if n_groups else 0
            group_tokens = (
                groups[n_extra_tokens, token % n_groups] if n_extra_tokens else []
            )
            max_match_size = max_overlap * (numerator + denominator) // numerator - size
            for extra_tokens in combinations(group_tokens, n_extra_tokens):
                signature = sum(extra_tokens, token) % (1 << 63)
                signatures[signature] = max(
                    signatures.get(signature, 0), max_match_size
                )
            max_overlap -= len(group_tokens) >= n_extra_tokens
            group_tokens.append(token)
    return signatures
