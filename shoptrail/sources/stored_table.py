"""A Parquet table with a commit log for exactly-once batch upserts."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.operators.reshape import conform_schema
from shoptrail.sources.files import Folder

CombineFn = Callable[[DataFrame], DataFrame]

# A merge compacts an existing segment only if its batch count is at most this multiple of the batches being written.
REWRITE_FACTOR = 4
# Superseded segments are retained for this many commits because readers may still be using them.
RETAINED_COMMITS = 10

_NUMBER = re.compile("0|[1-9][0-9]*")
# Entries written by this process and not yet deleted, keyed by table URI. Cleanup never deletes anything else.
_own_entries: dict[str, set[str]] = defaultdict(set)


@dataclass(frozen=True)
class _Commit:
    """A table snapshot: the applied batch ids and the active segments, oldest first, with their batch counts.

    Non-numeric ids are listed in ``batches``. Numeric ids are stored as inclusive ``ranges``, so a stream's
    consecutive ids need only one entry.
    """

    batches: list[str] = field(default_factory=list)
    segments: dict[str, int] = field(default_factory=dict)
    ranges: list[list[int]] = field(default_factory=list)

    @property
    def number(self) -> int:
        return len(self.batches) + sum(last - first + 1 for first, last in self.ranges)

    def includes(self, batch_id: str) -> bool:
        in_range = _NUMBER.fullmatch(batch_id) and any(
            first <= int(batch_id) <= last for first, last in self.ranges
        )
        return bool(in_range) or batch_id in self.batches

    def followed_by(self, batch_id: str, segments: dict[str, int]) -> "_Commit":
        if not _NUMBER.fullmatch(batch_id):
            return _Commit([*self.batches, batch_id], segments, self.ranges)
        ranges = []
        for first, last in sorted([*self.ranges, [int(batch_id)] * 2]):
            is_adjacent = ranges and ranges[-1][1] + 1 == first
            ranges.append([ranges.pop()[0] if is_adjacent else first, last])
        return _Commit(self.batches, segments, ranges)


class StoredTable:
    """A table with one row per key. ``combine`` reduces rows by key and must not depend on how they are batched.

    Each batch is written to a new segment directory and then recorded in a small commit file. Readers therefore never
    see a partial batch, a run that stops before committing has no effect, and replays are detected by batch id.

    While the table has few batches, each merge rewrites it in full. As it grows, merges compact only the recent
    segments, and older ones are compacted progressively less often. Each row is thus rewritten a logarithmic number
    of times, and ``read`` merges the few remaining segments. Concurrent writers are not supported.

    A process deletes only the superseded files that it wrote itself. Files from earlier processes are left in place,
    and ``superseded`` lists them for external cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        combine: CombineFn = lambda df: df,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._combine = combine
        self._folder = Folder(spark, path)
        self._commits = Folder(spark, f"{path}/commits")

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        segments = self._last_commit().segments
        df = self._read_segments(self._spark, segments)
        return (
            conform_schema(self._combine(df), self._schema) if len(segments) > 1 else df
        )

    def batches(self) -> list[str]:
        """Return the applied batch ids: numeric ids in ascending order, then the others in commit order."""
        commit = self._last_commit()
        return [
            str(number)
            for first, last in commit.ranges
            for number in range(first, last + 1)
        ] + commit.batches

    def superseded(self) -> list[str]:
        """Return the paths of superseded segments and commit files that are past the retention window."""
        return [
            f"{self._path}/{entry}"
            for entry in self._superseded(self._commit_names()[:-RETAINED_COMMITS])
        ]

    def merge(self, batch_id: int | str, updates: DataFrame) -> bool:
        """Upsert ``updates`` into the table. Returns False if the batch was already applied."""
        last_commit = self._last_commit()
        if last_commit.includes(str(batch_id)):
            return False
        retained_segments = dict(last_commit.segments)
        segments_to_compact = []
        n_batches = 1
        while (
            retained_segments
            and next(reversed(retained_segments.values())) <= REWRITE_FACTOR * n_batches
        ):
            segment, n_segment_batches = retained_segments.popitem()
            segments_to_compact.append(segment)
            n_batches += n_segment_batches
        existing = self._read_segments(updates.sparkSession, segments_to_compact)
        merged = self._combine(existing.union(conform_schema(updates, self._schema)))
        self._commit(
            last_commit.followed_by(
                str(batch_id), retained_segments | {self._write(merged): n_batches}
            )
        )
        return True

    def replace(self, batch_id: int | str, df: DataFrame) -> bool:
        """Overwrite the table with ``df``. Returns False if the batch was already applied."""
        last_commit = self._last_commit()
        if last_commit.includes(str(batch_id)):
            return False
        self._commit(last_commit.followed_by(str(batch_id), {self._write(df): 1}))
        return True

    def _read_segments(self, spark: SparkSession, segments: Iterable[str]) -> DataFrame:
        return spark.read.schema(self._schema).parquet(
            *(f"{self._path}/segments/{name}" for name in segments)
        )

    def _write(self, df: DataFrame) -> str:
        segment = uuid4().hex
        conform_schema(df, self._schema).write.parquet(
            f"{self._path}/segments/{segment}"
        )
        _own_entries[self._folder.uri()].add(f"segments/{segment}")
        return segment

    def _commit_names(self) -> list[str]:
        return [name for name in self._commits.names() if name.endswith(".json")]

    def _read_commit(self, name: str) -> _Commit:
        return _Commit(**json.loads(self._commits.read_text(name)))

    def _last_commit(self) -> _Commit:
        names = self._commit_names()
        return self._read_commit(names[-1]) if names else _Commit()

    def _superseded(self, expired_commits: list[str]) -> list[str]:
        """List the segments referenced only by expired commits, followed by those commit files.

        A dropped segment is never referenced again, so checking the oldest retained commit is sufficient.
        """
        if not expired_commits:
            return []
        oldest_retained = self._read_commit(self._commit_names()[-RETAINED_COMMITS])
        segments = {
            segment
            for name in expired_commits
            for segment in self._read_commit(name).segments
        }
        unreferenced = sorted(segments - oldest_retained.segments.keys())
        return [f"segments/{segment}" for segment in unreferenced] + [
            f"commits/{name}" for name in expired_commits
        ]

    def _commit(self, commit: _Commit) -> None:
        """Publish the commit, then delete expired files written by this process."""
        owned_entries = _own_entries[self._folder.uri()]
        name = f"{commit.number:012d}.json"
        self._commits.add_text(name, json.dumps(asdict(commit)))
        owned_entries.add(f"commits/{name}")

        for expired_commit in self._commit_names()[:-RETAINED_COMMITS]:
            if f"commits/{expired_commit}" in owned_entries:
                *segments, commit_file = self._superseded([expired_commit])
                # Keep a commit that references another process's segment so that superseded() can still report it.
                removable = (
                    [*segments, commit_file]
                    if owned_entries.issuperset(segments)
                    else owned_entries.intersection(segments)
                )
                for entry in removable:
                    self._folder.remove(entry)
                owned_entries.difference_update([*segments, commit_file])
