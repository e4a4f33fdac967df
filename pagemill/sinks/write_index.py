"""A Parquet index, partitioned by year and extended by each numbered write to a table.

    entries/writes=1-16/anio=2020/...     a *segment*: the entries of consecutive writes
    notes/0000000017.begun                start marker for write 17
    notes/0000000016-0000000001.done      commit marker for the segment of writes 1 to 16

A segment is visible only once committed, so partial output from a failed job is never read.
Segments of the same tier are compacted as they accumulate. After `n` writes a reader therefore
opens about `log(n)` segments, and no entry has been rewritten more often than that. Superseded
segments may be deleted. Each file is sorted by key, so a key range scan can skip Parquet pages.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pagemill.sinks.append_table import AppendTable
from pagemill.workspace import create_marker, list_dir

# Number of segments merged per compaction.
_FAN_IN = 16
_WRITE_MARKER_RE = re.compile(r"([0-9]+)(?:\.begun|-([0-9]+)\.done)")


class WriteIndex:
    """The current index state: committed `segments`, oldest first, and the `last` write started."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        markers = list(
            filter(
                None, map(_WRITE_MARKER_RE.fullmatch, list_dir(spark, f"{path}/notes"))
            )
        )
        self.last = max((int(marker[1]) for marker in markers), default=0)
        # Markers are sorted, so reversing keeps the longest of the segments with the same end.
        start_by_end = {
            int(marker[1]): int(marker[2]) for marker in reversed(markers) if marker[2]
        }
        self.segments: list[range] = []
        end = max(start_by_end, default=-1)
        while end in start_by_end:
            self.segments.insert(0, range(start_by_end[end], end + 1))
            end = start_by_end[end] - 1

    @property
    def unfinished(self) -> range:
        """The writes that have started but are not in a committed segment."""
        return range(self.segments[-1].stop if self.segments else 1, self.last + 1)

    def read(self) -> DataFrame:
        """Read the entries of all committed segments."""
        return self._read(self.segments)

    @contextmanager
    def extending(self, since: int | None = None) -> Iterator[AppendTable]:
        """Start the next write and yield its segment, committing it if the block succeeds.

        With `since`, the segment covers all writes from that one onward. Each attempt gets its own
        write number, and therefore its own directory.
        """
        self.last += 1
        create_marker(self.spark, f"{self.path}/notes/{self.last:010d}.begun")
        writes = range(self.last if since is None else since, self.last + 1)
        yield self._table(self._folder(writes))
        create_marker(
            self.spark, f"{self.path}/notes/{writes[-1]:010d}-{writes[0]:010d}.done"
        )
        self.segments = [
            *(segment for segment in self.segments if segment[0] < writes[0]),
            writes,
        ]

    def merge(self) -> None:
        """Compact the newest segments while there are enough in the same tier."""
        while len(candidates := self.segments[-_FAN_IN:]) == _FAN_IN:
            if _compaction_tier(candidates[0]) > _compaction_tier(candidates[-1]):
                return
            with self.extending(since=candidates[0][0]) as merged:
                merged.write(self._read(candidates))

    def _read(self, segments: list[range]) -> DataFrame:
        segment_dirs = list(map(self._folder, segments))
        return (
            self._table(f"{self.path}/entries").read_files(segment_dirs).drop("writes")
        )

    def _folder(self, writes: range) -> str:
        return f"{self.path}/entries/writes={writes[0]}-{writes[-1]}"

    def _table(self, folder: str) -> AppendTable:
        layout = {"folders_by": "anio", "in_key_order": True}
        return AppendTable(self.spark, folder, self.schema, self.key, **layout)


def _compaction_tier(writes: range) -> int:
    """Return the number of compaction rounds needed to cover this many writes."""
    return (
        0
        if len(writes) < _FAN_IN
        else 1 + _compaction_tier(writes[_FAN_IN - 1 :: _FAN_IN])
    )
