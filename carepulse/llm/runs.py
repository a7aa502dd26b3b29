"""Groups of rows inside Python tasks, without one call per group.

Spark brings the rows of a group together and sorts them; a task then walks
over the runs of equal keys. With very many small groups this is far cheaper
than a grouped function, and only one group is held at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def sorted_runs(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole runs with the offsets at which runs begin and the last one ends.

    ``batches`` are sorted by ``keys``, integer columns without nulls.
    """

    def edges(table: pa.Table) -> np.ndarray:
        change = np.zeros(table.num_rows - 1, bool)
        for key in keys:
            values = table[key].to_numpy()
            change |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(change) + 1, [table.num_rows]])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        cuts = edges(table)
        if len(cuts) > 2:
            yield table.slice(0, cuts[-2]), cuts[:-1]
        held = table.slice(cuts[-2])
    if held is not None:
        yield held, np.array([0, held.num_rows])


def spread(matrix: np.ndarray) -> np.ndarray:
    """Smallest index that each node of a symmetric boolean link matrix can reach."""
    labels = np.arange(len(matrix))
    while True:
        least = np.minimum(labels, np.where(matrix, labels, len(matrix)).min(1, initial=len(matrix)))
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least
