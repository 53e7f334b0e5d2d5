"""Sums over the rows of many training runs at once: the step that all joint fits repeat.

Rows are kept in order of their run, so a task holds the partial sum of one run at a
time and sends it once.  A run of any size is spread over as many tasks as its rows
need, and small runs share a task.
"""
from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Task-side code of this module travels with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Columns = dict[str, np.ndarray]
#: Rows that are worth a task of their own, and the most that one passes over.
ROWS_PER_TASK, MOST_ROWS_PER_TASK = 5_000, 4_000_000


def by_run(rows: DataFrame, count: int) -> DataFrame:
    """Deal ``count`` rows out in order of their ``run_id``, to as many tasks as they are worth.

    Each task of a pass sends sums whose size does not depend on its rows, so there
    are no more tasks than run side by side, unless their rows would be too many.
    """
    side_by_side = rows.sparkSession.sparkContext.defaultParallelism
    tasks = min(math.ceil(count / ROWS_PER_TASK), side_by_side * math.ceil(count / side_by_side / MOST_ROWS_PER_TASK))
    return rows.repartitionByRange(max(1, tasks), "run_id", F.xxhash64("record_id")).sortWithinPartitions("run_id")


def _columns(batch: pa.RecordBatch) -> Columns:
    found = {}
    for name, column in zip(batch.schema.names, batch.columns):
        if pa.types.is_binary(column.type):
            found[name] = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
        elif pa.types.is_list(column.type):
            found[name] = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        else:
            found[name] = column.to_numpy(zero_copy_only=False)
    return found


def runs_of(batch: pa.RecordBatch) -> Iterator[tuple[int, Columns]]:
    """The columns of each run in a batch, with lists and bytes as the rows of a matrix."""
    found = _columns(batch)
    run = found["run_id"]
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)]
    for low, high in zip(cuts[:-1], cuts[1:]):
        if high > low:
            yield int(run[low]), {name: column[low:high] for name, column in found.items()}


def added(parts: list[np.ndarray]) -> np.ndarray:
    return sum(parts[1:], parts[0])


def sum_runs(rows: DataFrame, partial: Callable[[int, Columns], np.ndarray | None], finish: Callable[[int, np.ndarray], np.ndarray] | None = None,
             add: Callable[[list[np.ndarray]], np.ndarray] = added) -> dict[int, np.ndarray]:
    """``finish`` of the sum of all ``partial`` results of each run; both work in tasks.

    Without ``finish`` the partial sums, which should then be small, are added up on the driver.

    ``partial`` gives an array of doubles for some rows of a run, or null to leave
    the run out.  ``add`` puts several of them together.  Only what ``finish`` returns,
    an array as well, comes to the driver.
    """
    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([np.ascontiguousarray(add(held)).tobytes()], pa.binary())], ["run_id", "part"])

        for batch in batches:
            for run, columns in runs_of(batch):
                part = partial(run, columns)
                if part is None:
                    continue
                if run != now and held:
                    yield sent()
                    held = []
                now = run
                held = [add([*held, part])] if held else [part]
        if held:
            yield sent()

    def merged(table: pa.Table) -> pa.Table:
        run = table.column("run_id")[0].as_py()
        total = add([np.frombuffer(p.as_py()) for p in table.column("part")])
        return pa.table({"run_id": pa.array([run], pa.int64()), "part": pa.array([np.ascontiguousarray(finish(run, total), np.float64).tobytes()], pa.binary())})

    kind = "run_id long, part binary"
    parts = rows.mapInArrow(partials, kind)
    if finish is None:
        of_run: dict[int, list[np.ndarray]] = {}
        for part in parts.toArrow().to_batches():
            for run, sums in zip(part["run_id"].to_pylist(), part["part"].to_pylist()):
                of_run.setdefault(run, []).append(np.frombuffer(sums))
        return {run: add(sums) for run, sums in of_run.items()}
    found = parts.groupBy("run_id").applyInArrow(merged, kind).toArrow()
    return {run: np.frombuffer(part) for run, part in zip(found.column("run_id").to_pylist(), found.column("part").to_pylist())}
