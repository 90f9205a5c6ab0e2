"""DartMinHash (Christiani 2020): weighted MinHash with a cost additive in set size and signature length.

An element of weight w covers regions 0 to w - 1 of its axis. Darts arrive in each region as a Poisson
process with rate 1, seeded only by the region, so two sets get the same darts wherever they overlap.
Each dart maps to one signature coordinate, which keeps the earliest arrival. Two sets then match in a
coordinate with probability equal to their weighted Jaccard similarity. About k ln k darts fill k
coordinates, whereas classic MinHash would hash every element k times.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np

from sharesift.llm.hashing import splitmix64, number_occurrences, expand_runs

# Inverse CDF sampling: the number of thresholds below a random 64-bit value is Poisson(1) distributed.
POISSON_CDF_THRESHOLDS = np.array(
    [
        int(cdf * 2**64)
        for cdf in accumulate(1 / math.e / math.factorial(n) for n in range(14))
    ],
    np.uint64,
)


def weight_regions(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return region IDs for concatenated multisets, mapping an element's n-th occurrence to its region n.

    The unweighted Jaccard similarity of two region sets equals the weighted similarity of the multisets.
    """
    return splitmix64(
        elements, number_occurrences(elements, np.repeat(np.arange(len(sizes)), sizes))
    )


def dart_signatures(
    regions: np.ndarray, sizes: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return each set's signature: the earliest dart arrival time per coordinate, reinterpreted as uint64."""
    min_times = np.full((len(sizes), num_hashes), np.inf)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    # Smaller sets need longer intervals for as many darts. One round fills all coordinates about 7/8 of the time.
    intervals = np.ceil(
        num_hashes * (math.log(num_hashes) + 2) / np.maximum(sizes, 1)
    ).astype(np.int64)
    num_rounds = 0
    while len(regions):
        region_indices, time_steps = expand_runs(intervals[set_ids])
        cell_set_ids = set_ids[region_indices]
        time_steps += num_rounds * intervals[cell_set_ids]
        cell_hashes = splitmix64(regions[region_indices], time_steps)
        cell_indices, dart_indices = expand_runs(
            np.searchsorted(POISSON_CDF_THRESHOLDS, cell_hashes)
        )
        darts = splitmix64(cell_hashes[cell_indices], dart_indices)
        arrival_times = (
            time_steps[cell_indices] + (darts >> 24).view(np.int64) * 2.0**-40
        )
        coordinates = (darts & 0xFFFFFF).view(np.int64) * num_hashes >> 24
        np.minimum.at(
            min_times.ravel(),
            cell_set_ids[cell_indices] * num_hashes + coordinates,
            arrival_times,
        )

        is_unfilled = np.isinf(min_times).any(axis=1)[set_ids]
        regions = regions[is_unfilled]
        set_ids = set_ids[is_unfilled]
        num_rounds = num_rounds + 1
    return min_times.view(np.uint64)
