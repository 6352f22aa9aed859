"""Group state that holds a whole table, for streams that keep many keys in each group.

Calling Python once per key costs far more than the work on the key. A stream therefore deals its keys into
groups by a hash, and keeps each group's keys as one table.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa

#: State of a group: its table in Arrow's stream format.
STATE_SCHEMA = "packed binary"


def pack(table: pd.DataFrame) -> tuple[bytes]:
    rows = pa.Table.from_pandas(table, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write_table(rows)
    return (sink.getvalue().to_pybytes(),)


def unpack(state: tuple[bytes]) -> pd.DataFrame:
    return pa.ipc.open_stream(bytes(state[0])).read_pandas()
