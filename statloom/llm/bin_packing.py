"""Best-fit decreasing bin packing and lower bounds on the bin count, for the items of one partition."""

import numpy as np

# Largest k for the dual-feasible functions u(1) to u(k). Higher ones are close to the identity.
_LAST_STEP_FUNCTION = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and offset in the bin. Ties keep input order."""
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit r is set while some bin has exactly r free, so the best fit is the lowest set bit at or above the item length.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required by any packing.

    A dual-feasible function resizes items so that any set that fitted in a bin still fits, so the resized total is
    also a lower bound. This uses the step functions of Fekete and Schepers, "New classes of fast lower bounds for bin
    packing problems" (2001), each after dropping items below a size threshold and counting items that leave less free
    space than the threshold as full bins. This subsumes the total-size bound and the Martello-Toth bound.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    large_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    functions = [sizes]
    for k in range(1, _LAST_STEP_FUNCTION + 1):
        steps, remainders = np.divmod(sizes * (k + 1), capacity)
        functions.append(steps * np.where(remainders == 0, k, k + 1))
    bound = 0
    for resized in functions:
        totals = np.cumsum(resized * counts)
        medium_totals = totals[capacity - thresholds] - totals[thresholds - 1]
        bound = max(
            bound, int((large_counts - (-medium_totals // resized[capacity])).max())
        )
    return bound
