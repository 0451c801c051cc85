"""Conversions between per-group Arrow tables and the NumPy arrays used for model fitting."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def schema_ddl(df: DataFrame, cols: Sequence[str]) -> str:
    """Return the DDL schema string for the given columns."""
    dtypes = dict(df.dtypes)
    return ", ".join(f"{name} {dtypes[name]}" for name in cols)


def sort_by_date(group: pa.Table) -> pa.Table:
    """Sort the group by ``obs_date``. Already sorted input, such as window output, is returned without copying."""
    dates = group["obs_date"].to_numpy()
    return group if (dates[:-1] <= dates[1:]).all() else group.sort_by("obs_date")


def to_matrix(
    group: pa.Table, cols: Sequence[str], dtype: type = np.float64
) -> np.ndarray:
    """Convert the given columns to a 2D NumPy array, with nulls as NaN."""
    return np.array([group[name].to_numpy() for name in cols], dtype).T


def to_list_column(vectors: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert ``vectors`` to an Arrow list array with one vector per row."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, vectors)]), np.concatenate(vectors)
    )


def prepend_key_columns(
    group: pa.Table, key_cols: Sequence[str], result: pa.Table
) -> pa.Table:
    """Prepend the group's key columns to ``result``."""
    for position, name in enumerate(key_cols):
        result = result.add_column(
            position, name, pa.repeat(group[name][0], len(result))
        )
    return result
