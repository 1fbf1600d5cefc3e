"""Tables that hold the latest row of each key, fed by micro-batches.

Each micro-batch adds one small run: its own latest row per key. Readers merge the runs, and the
row with the greatest order wins, so late and repeated rows change nothing, and a deletion
kept as a row outlives updates that arrive after it. When RUNS runs of a size have
gathered, they are merged into one of the next size; over its life a row is thus rewritten a few
times, however large the table grows.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import child_paths, path_exists, remove_path

#: Runs of a size that are merged into one of the next.
RUNS = 8


class LatestRows:
    """A table at ``path`` with one row per ``key``: the one with the greatest ``order`` columns.

    The names of runs tell which micro-batches they cover, so a table belongs to the one stream that
    feeds it. A stopped merge or micro-batch leaves a run without Spark's success mark, which is
    never read. Merged runs are removed one merge later, so that readers can finish, and only if
    this object wrote them; those of a job that was stopped before stay on disk unread.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: list[str], runs: int = RUNS) -> None:
        self.spark, self.path, self.key, self.order, self.runs = spark, path, key, order, runs
        self.written: dict[tuple[int, int], str] = {}
        self.replaced: list[str] = []

    def latest(self, rows: DataFrame) -> DataFrame:
        """The row with the greatest order of each key; rows without a key are left out."""
        return (rows.where(F.col(self.key).isNotNull()).groupBy(self.key)
                .agg(F.max_by(F.struct(*[c for c in rows.columns if c != self.key]), F.struct(*self.order)).alias("latest"))
                .select(self.key, "latest.*").select(rows.columns))

    def current(self) -> dict[tuple[int, int], str]:
        """The paths of the whole runs by the first and last micro-batch they cover, without those that a larger one covers."""
        found = {}
        for path in child_paths(self.spark, self.path):
            name = re.search(r"/run-(\d+)-(\d+)-\w+$", path)
            if name and path_exists(self.spark, f"{path}/_SUCCESS"):
                found[int(name[1]), int(name[2])] = path
        return {(first, last): found[first, last] for first, last in sorted(found)
                if not any(a <= first and last <= b and (a, b) != (first, last) for a, b in found)}

    def read(self) -> DataFrame | None:
        """The latest row of each key over all micro-batches, or None before the first one."""
        runs = [*self.current().values()]
        return self.latest(self.spark.read.parquet(*runs)) if runs else None

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch. One that is repeated after a restart though the table holds it changes nothing."""
        if any(first <= batch_id <= last for first, last in self.current()):
            return
        self._write(rows, batch_id, batch_id)
        self._merge(self.current())

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        path = f"{self.path}/run-{first:010d}-{last:010d}-{uuid.uuid4().hex[:8]}"
        self.latest(rows).write.parquet(path)
        self.written[first, last] = path

    def _merge(self, runs: dict[tuple[int, int], str]) -> None:
        """Merge the newest runs, from the first of a size that has enough of them on."""
        size = lambda span: int(math.log(span[1] - span[0] + 1, self.runs) + 1e-9)
        sizes = Counter(map(size, runs))
        start = next((span for span in runs if sizes[size(span)] >= self.runs), None)
        if start is None:
            return
        merged = [span for span in runs if span >= start]
        self._write(self.spark.read.parquet(*[runs[span] for span in merged]), start[0], merged[-1][1])
        for path in self.replaced:
            remove_path(self.spark, path)
        self.replaced = [self.written.pop(span) for span in merged if span in self.written]
