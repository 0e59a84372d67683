"""Arrays that lie in a document's row, worked on for a whole Arrow batch at once.

All elements of a column of arrays are taken together with the number of the row that each lies in. A
running sum or a search over one long sequence then serves every document of the batch, and no
document's tokens leave its row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def elements(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of each element, and the elements; a null array has none."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()


def in_rows(rows: np.ndarray, n_rows: int, values: pa.Array) -> pa.Array:
    """Values as one array for each of ``n_rows`` rows; ``rows`` says, in order, where each value goes."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)), values)


def field(structs: pa.StructArray, name: str) -> pa.Array:
    """A field of all structs, null where the struct is."""
    return structs.flatten()[structs.type.get_field_index(name)]


def numbers(values: pa.Array, missing: int = -1) -> np.ndarray:
    return values.fill_null(missing).to_numpy(zero_copy_only=False).astype(np.int64)


def places(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets in the texts of different rows as numbers in one order."""
    return rows << 32 | offsets
