"""Non-recursive suffix array construction that groups suffixes by their Lyndon prefixes.

The algorithm is from Baier, "Linear-time suffix sorting: a new approach for suffix array
construction" (CPM 2016). A group's id is the first slot that it occupies in the suffix array.
"""

from collections import Counter, defaultdict

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of non-negative ``symbols`` in lexicographic order."""
    group_ids, prev_smaller = _lyndon_groups(np.append(symbols.astype(np.int64) + 1, 0))
    return np.array(_induce_suffix_order(group_ids, prev_smaller)[1:], np.int64)


def _lyndon_groups(text: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's final group and pointer to the nearest earlier suffix in a lower group.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order.
    A group's prefix is appended to the prefixes of the suffixes it points to, which moves them to
    the top of their groups. A pointer of -1 wraps around to the terminating sentinel, the only
    member of the lowest group.
    """
    counts = np.bincount(text)
    first_slots = np.cumsum(counts) - counts
    by_symbol = np.argsort(
        text.astype(np.min_scalar_type(len(counts))), kind="stable"
    ).tolist()
    group_ids = first_slots[text].tolist()
    prev_smaller = [-1] * len(text)
    # Promoted suffixes stay in their old member list as stale entries; ``sizes`` excludes them.
    members = [None] * len(text)
    sizes = [0] * len(text)
    for slot, count in zip(
        first_slots[counts > 0].tolist(), counts[counts > 0].tolist()
    ):
        members[slot], sizes[slot] = by_symbol[slot : slot + count], count

    def promote(suffixes: list[int], old_group: int) -> None:
        sizes[old_group] -= len(suffixes)
        new_group = old_group + sizes[old_group]
        members[new_group], sizes[new_group] = suffixes, len(suffixes)
        for suffix in suffixes:
            group_ids[suffix] = new_group

    for slot in range(len(text) - 1, 0, -1):
        if members[slot] is None:
            continue
        parents = []
        for suffix in members[slot]:
            if group_ids[suffix] == slot:
                parent = suffix - 1
                while group_ids[parent] >= slot:
                    parent = prev_smaller[parent]
                prev_smaller[suffix] = parent
                parents.append(parent)
        members[slot] = None
        if len(parents) == 1:
            promote(parents, group_ids[parents[0]])
            continue
        # Parents followed by more repetitions of this prefix sort higher.
        parent_buckets = defaultdict(list)
        for parent, n_children in Counter(parents).items():
            parent_buckets[n_children, group_ids[parent]].append(parent)
        for key in sorted(parent_buckets, reverse=True):
            promote(parent_buckets[key], key[1])
    return group_ids, prev_smaller


def _induce_suffix_order(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Fill groups front to back: each sorted suffix induces those whose prefix ends before it."""
    order = [len(group_ids) - 1] * len(group_ids)
    next_slot = list(range(len(group_ids)))
    for suffix in order:
        predecessor = suffix - 1
        while slot := group_ids[predecessor]:
            order[next_slot[slot]] = predecessor
            next_slot[slot] += 1
            group_ids[predecessor] = 0
            predecessor = prev_smaller[predecessor]
    return order


def repeated_windows(
    symbols: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the duplicates among the windows of ``length`` symbols at ``starts``.

    Suffixes with a common prefix are adjacent in the suffix array, so only adjacent windows are
    compared. Every window must be within the bounds of ``symbols``.
    """
    window_ids = np.full(len(symbols), -1)
    window_ids[starts] = np.arange(len(starts))
    sorted_ids = window_ids[suffix_array(symbols)]
    sorted_ids = sorted_ids[sorted_ids >= 0]
    windows = np.lib.stride_tricks.sliding_window_view(symbols, length)[
        starts[sorted_ids]
    ]
    equals_next = (windows[:-1] == windows[1:]).all(axis=1)
    is_repeated = np.zeros(len(starts), bool)
    is_repeated[sorted_ids[:-1][equals_next]] = is_repeated[
        sorted_ids[1:][equals_next]
    ] = True
    return is_repeated
