"""Groups of rows out of the sorted Arrow batches of a partition, where a group may span batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def group_starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """First row of every run of equal keys; keys are integers without nulls."""
    changed = np.zeros(len(batch), bool)
    changed[:1] = True
    for key in keys:
        values = batch[key].to_numpy(zero_copy_only=False)
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """(rows, first row of each group, and their end) such that no group is cut.

    Rows of a group that may go on are kept back until the next batch, so memory holds one
    batch and the largest group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        last = group_starts(batch, keys)[-1]
        if held and last == 0 and all(batch[key][0] == held[0][key][0] for key in keys):
            held.append(batch)
            continue
        ready = pa.concat_batches([*held, batch.slice(0, last)])
        if len(ready):
            yield ready, np.append(group_starts(ready, keys), len(ready))
        held = [batch.slice(last)]
    if held:
        ready = pa.concat_batches(held)
        yield ready, np.append(group_starts(ready, keys), len(ready))
