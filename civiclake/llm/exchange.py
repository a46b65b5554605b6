"""Shuffle large numbers of small entries as packed arrays.

Each task packs its entries into rows by destination key, and a single `groupBy` shuffles those
rows. More destinations mean fewer entries per packed row.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from civiclake.llm.arrays import to_binary_array, get_bytes_and_offsets, run_bounds

Columns = dict[str, np.ndarray]

# Keep packed rows small, because Spark reads thousands of them at once.
_ENTRIES_PER_ROW = 512


class Exchange:
    """Shuffles entries with the given NumPy `dtypes` by destination key."""

    def __init__(self, dtypes: Mapping[str, str]):
        self._kinds = dtypes
        self.schema = pa.schema(
            {"destination": pa.int64()} | dict.fromkeys(dtypes, pa.binary())
        )

    def pack(self, destinations: np.ndarray, entries: Columns) -> pa.RecordBatch:
        """Pack entries into rows by destination, which can be any integer. Runs inside a task."""
        order = np.argsort(destinations, kind="stable")
        sorted_keys = destinations[order].astype(np.int64)
        offsets = np.union1d(
            run_bounds(sorted_keys), np.arange(0, len(sorted_keys), _ENTRIES_PER_ROW)
        )
        packed = {
            name: to_binary_array(
                entries[name].astype(dtype, copy=False)[order], offsets
            )
            for name, dtype in self._kinds.items()
        }
        return pa.record_batch({"destination": sorted_keys[offsets[:-1]], **packed})

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Group the packed rows by `destination`."""
        return packed_df.select(*self.schema.names).groupBy("destination")

    def unpack(self, table: pa.Table) -> Columns:
        """Unpack the entries from shuffled rows. Runs inside a task."""
        return unpack_columns(table, self._kinds)


def unpack_columns(table: pa.Table, dtypes: Mapping[str, str]) -> Columns:
    """Decode each binary column in `dtypes` into a NumPy array, concatenated across rows."""
    return {
        name: get_bytes_and_offsets(table[name].combine_chunks())[0].view(dtype)
        for name, dtype in dtypes.items()
    }


def align_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Cast a batch to a wider schema, filling missing columns with nulls."""
    existing = dict(zip(batch.column_names, batch.columns, strict=True))
    aligned = {
        name: existing.get(name, pa.nulls(batch.num_rows)) for name in schema.names
    }
    return pa.record_batch(aligned).cast(schema)
