"""Tables kept as numbered generation folders.

A rewrite of a table (compaction, or an upserted snapshot) goes to a new
folder ``gNNNNN`` next to the current one.  Spark marks a folder complete
with ``_SUCCESS`` when its write job commits, and readers always resolve the
newest complete generation, so a reader sees either the old files or the new
ones, never a mix, and a failed rewrite leaves the old generation in force.
Old generations are left in place for a retention job to remove.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_GEN = re.compile(r"^g(\d{5,})$")
# Spark writes _SUCCESS when a plain write job commits; writes that replace
# single partitions do not, so those are marked with _COMMITTED afterwards.
MARKERS = ("_SUCCESS", "_COMMITTED")


class Generations:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _numbered(self) -> list[tuple[int, bool]]:
        """Every generation folder as (number, committed), oldest first."""
        fs, p = self._fs_path(self.root)
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            m = _GEN.match(status.getPath().getName())
            if m and status.isDirectory():
                done = any(fs.exists(status.getPath().suffix("/" + marker)) for marker in MARKERS)
                found.append((int(m.group(1)), done))
        return sorted(found)

    def complete(self) -> list[int]:
        """Generation numbers whose write job committed, oldest first."""
        return [n for n, done in self._numbered() if done]

    def path(self, n: int) -> str:
        return f"{self.root}/g{n:05d}"

    def current(self) -> str | None:
        done = self.complete()
        return self.path(done[-1]) if done else None

    def current_or_first(self) -> str:
        return self.current() or self.path(0)

    def next(self) -> str:
        """A number above every existing folder, so a failed attempt is never reused."""
        numbered = self._numbered()
        return self.path(numbered[-1][0] + 1 if numbered else 0)

    def mark_complete(self, path: str) -> None:
        """Mark a generation folder complete after a partition-replacing write."""
        fs, p = self._fs_path(path.rstrip("/") + "/_COMMITTED")
        fs.create(p, True).close()

    def count_files(self, path: str, suffix: str = "") -> int:
        """Data files under ``path`` (recursively), ignoring markers and hidden files."""
        fs, p = self._fs_path(path)
        it = fs.listFiles(p, True)
        n = 0
        while it.hasNext():
            name = it.next().getPath().getName()
            if not name.startswith(("_", ".")) and name.endswith(suffix):
                n += 1
        return n
