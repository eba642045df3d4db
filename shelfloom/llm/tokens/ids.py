"""The two forms of a column of token ids: arrays, or *packed* as little-endian 32-bit integers."""

import numpy as np
import pyarrow as pa

from shelfloom.llm.arrays import Texts, to_list_array

ID_TYPE = np.dtype("<i4")


def ids_type(packed: bool) -> str:
    """The column's type in SQL."""
    return "binary" if packed else "array<int>"


def ids_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Flat ``ids`` as a column, with a row between every two ``offsets``."""
    if packed:
        return Texts(ids.view(np.uint8), offsets * ID_TYPE.itemsize).to_arrow()
    return to_list_array(offsets, ids)
