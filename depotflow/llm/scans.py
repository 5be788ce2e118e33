"""Running totals over a sorted table, with no group bound to one task.

A window function gives all rows of a key to one task. Here the table is range-partitioned by key and order, so a key
that holds a third of all rows spans many partitions. Each partition sums its own rows, and what earlier partitions hold
of its first key is added afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from depotflow.llm.tables import stored


def running_totals(frame: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``frame`` with each of ``values`` (longs) summed from its key's first row to this one.

    ``{value}_before`` is the total without the row itself. Sums wrap around at 64 bits, so that hashes can be summed.
    ``key`` is a long without nulls, and ``order`` numbers its rows uniquely. One row a partition reaches the driver.
    """
    names = [*frame.columns, *(f"{v}_before" for v in values)]
    fields = [*frame.schema.fields, *(StructField(f"{v}_before", LongType()) for v in values)]
    places = [frame.columns.index(v) for v in values]
    key_place, width = frame.columns.index(key), len(frame.columns)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        carry, current, runs, waiting = np.zeros(len(values), np.uint64), None, 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if waiting is not None:
                yield waiting
            keys = batch.column(key_place).to_numpy()
            fresh = np.append(keys[0] != current, keys[1:] != keys[:-1])
            starts = np.flatnonzero(fresh)
            run = np.cumsum(fresh)  # 0 where the last batch's run goes on
            opening = runs + run == 1
            runs += int(run[-1])
            columns, before = list(batch.columns), []
            for k, place in enumerate(places):
                own = columns[place].to_numpy().view(np.uint64)
                total = np.cumsum(own, dtype=np.uint64)
                base = np.append(np.zeros(1, np.uint64) - carry[k:k + 1], (total - own)[starts])[run]
                columns[place] = pa.array((total - base).view(np.int64))
                before.append(pa.array((total - base - own).view(np.int64)))
                carry[k] = (total - base)[-1]
            current = keys[-1]
            last = np.zeros(len(keys), bool)
            waiting = pa.RecordBatch.from_arrays(
                [*columns, *before, pa.array(np.full(len(keys), part, np.int64)), pa.array(opening), pa.array(last)],
                [*names, "scan_part", "scan_opening", "scan_last"])
        if waiting is not None:
            last[-1] = True
            yield waiting.set_column(len(names) + 2, "scan_last", pa.array(last))

    flags = [StructField("scan_part", LongType()), StructField("scan_opening", BooleanType()), StructField("scan_last", BooleanType())]
    ordered = frame.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    sums = stored(ordered.mapInArrow(within, StructType([*fields, *flags])), "running-totals")
    ends = sorted(sums.filter("scan_last").select("scan_part", key, *values).collect())
    offsets, open_key, held = {}, None, np.zeros(len(values), np.uint64)
    for part, end_key, *totals in ends:
        # The last partitions' totals count here if this partition starts with the key that they ended with.
        offsets[part] = (open_key, held.copy())
        totals = np.array(totals, np.int64).view(np.uint64)
        held = held + totals if end_key == open_key else totals
        open_key = end_key

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns[:len(names)])
            parts, opening = batch.column(len(names)).to_numpy(), batch.column(len(names) + 1).to_numpy(zero_copy_only=False)
            keys = columns[key_place].to_numpy()
            for part in np.unique(parts[opening]):
                end_key, extra = offsets[int(part)]
                rows = opening & (parts == part) & (keys == end_key) if end_key is not None else ()
                if np.any(rows):
                    for k, place in enumerate(places):
                        for column in (place, width + k):
                            more = columns[column].to_numpy().view(np.uint64).copy()
                            more[rows] += extra[k]
                            columns[column] = pa.array(more.view(np.int64))
            yield pa.RecordBatch.from_arrays(columns, names)

    return sums.select(*names, "scan_part", "scan_opening").mapInArrow(joined, StructType(fields))
