"""Helpers that operate on a single Arrow batch."""

import numpy as np
import pyarrow as pa


def is_first_occurrence(dedup_keys: pa.StructArray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each key in the batch."""
    keys = pa.Table.from_struct_array(dedup_keys)
    indexed = keys.append_column("_row", pa.arange(0, len(keys)))
    first_rows = indexed.group_by(keys.column_names, use_threads=False).aggregate(
        [("_row", "min")]
    )
    return np.bincount(first_rows["_row_min"].to_numpy(), minlength=len(keys)) > 0
