"""Co-occurrence counts for all pairs between two blocks of products, computed in one task.

Each tile row has ``left`` and ``right`` item lists. A row with a ``user_id`` holds that user's
products in both blocks. A row without one holds a single pair and its precomputed ``n_users``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_USER_CHUNK_SIZE = 2048


class _ItemBlock:
    """A block's distinct ``items``, sorted by id, and its sparse row-item incidence matrix."""

    def __init__(self, lists: pa.ChunkedArray) -> None:
        lists = lists.combine_chunks()
        flat_items = lists.flatten()
        self.rows = lists.value_parent_indices().to_numpy()
        ranks = pc.rank(flat_items.field("parent_asin"), tiebreaker="dense")
        self.numbers = ranks.to_numpy().astype(np.intp) - 1
        self.items = flat_items.take(np.unique(self.numbers, return_index=True)[1])
        self.audiences = self.items.field("audience").to_numpy()

    def of_row(self, row: int) -> np.ndarray:
        """Return the item indices for one row."""
        return self.numbers[slice(*np.searchsorted(self.rows, [row, row + 1]))]

    def bits(self, start: int, stop: int) -> np.ndarray:
        """Return the dense binary row-item matrix for a range of rows."""
        entries = slice(*np.searchsorted(self.rows, [start, stop]))
        matrix = np.zeros((stop - start, len(self.items)), np.float32)
        matrix[self.rows[entries] - start, self.numbers[entries]] = 1
        return matrix


class Tile:
    """``counts[i, j]`` is the exact number of users with left item ``i`` and right item ``j``."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("user_id")
        self.users = rows["user_id"].drop_null()
        self.left, self.right = left, right = _ItemBlock(rows["left"]), _ItemBlock(
            rows["right"]
        )
        self.counts = np.zeros((len(left.items), len(right.items)))
        # Multiplying the binary user-item matrices gives the co-occurrence count of every pair.
        for start in range(0, len(self.users), _USER_CHUNK_SIZE):
            stop = min(start + _USER_CHUNK_SIZE, len(self.users))
            self.counts += left.bits(start, stop).T @ right.bits(start, stop)
        precomputed = tuple(
            side.numbers[side.rows >= len(self.users)] for side in (left, right)
        )
        self.counts[precomputed] += rows["n_users"].drop_null().to_numpy()

        items = pa.Table.from_struct_array(pa.concat_arrays([left.items, right.items]))
        id_ranks = (
            pc.rank(items["parent_asin"], tiebreaker="dense")
            .to_numpy()
            .astype(np.int64)
        )
        sort_keys = items["audience"].to_numpy() * (len(items) + 1) + id_ranks
        self._left_rarity, self._right_rarity = np.split(sort_keys, [len(left.items)])

    def nearest(self, k: int, min_users: int, decimals: int) -> pa.Table:
        """Return each left item's top ``k`` pairs by rounded cosine, breaking ties by lowest id."""
        sq_norms = self.left.audiences[:, None].astype(float) * self.right.audiences
        scores = np.floor(
            self.counts / np.sqrt(sq_norms) * 10**decimals + 0.5
        ).astype(np.int64)
        is_distinct = self._left_rarity[:, None] != self._right_rarity
        is_eligible = is_distinct & (self.counts >= min_users)
        width = scores.shape[1]
        sort_keys = (scores * width + np.arange(width, 0, -1)) * is_eligible
        kth = max(width - k, 0)
        return self._pairs(
            is_eligible & (sort_keys >= np.partition(sort_keys, kth)[:, kth, None])
        )

    def frequent(self, min_users: int) -> pa.Table:
        """Return pairs with at least ``min_users`` users and the less frequent item on the left."""
        return self._pairs(self._is_frequent(min_users))

    def holdings(self, min_users: int) -> Iterator[pa.Table]:
        """Yield each user's ``items`` that form a ``frequent`` pair with each ``first`` item."""
        is_frequent = self._is_frequent(min_users)
        for row, user in enumerate(self.users if is_frequent.any() else []):
            left_idx = self.left.of_row(row)
            right_idx = self.right.of_row(row)
            rows, cols = np.nonzero(is_frequent[np.ix_(left_idx, right_idx)])
            rows, starts = np.unique(rows, return_index=True)
            offsets = np.append(starts, len(cols)).astype(np.int32)
            items = pa.ListArray.from_arrays(
                offsets, self.right.items.take(right_idx[cols])
            )
            first = self.left.items.take(left_idx[rows])
            yield pa.table(
                {"first": first, "user_id": pa.repeat(user, len(rows)), "items": items}
            )

    def _is_frequent(self, min_users: int) -> np.ndarray:
        return (self.counts >= min_users) & (
            self._left_rarity[:, None] < self._right_rarity
        )

    def _pairs(self, mask: np.ndarray) -> pa.Table:
        left_idx, right_idx = np.nonzero(mask)
        columns = self.left.items.take(left_idx), self.right.items.take(right_idx)
        n_users = self.counts[mask].astype(np.int64)
        return pa.table([*columns, n_users], names=["first", "second", "n_users"])
