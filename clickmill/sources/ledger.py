"""A commit log of small, sequentially numbered JSON files. The latest entry holds the table's current state."""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from clickmill.sources import files


class Ledger:
    """A single-writer commit log. It never lists files, so calls stay cheap as the log grows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._last = {"number": 0}

    def last(self) -> dict:
        """Return the latest entry with its 1-based ``number``, or ``{"number": 0}`` if the log is empty."""
        version, step = self._last["number"], 1
        while self._exists(version + step):
            version, step = version + step, 2 * step
        latest_version = version + bisect_left(
            range(version + 1, version + step), True, key=lambda v: not self._exists(v)
        )
        if latest_version > self._last["number"]:
            self._last = json.loads(
                files.read_text(self.spark, self._path(latest_version))
            )
        return self._last

    def has(self, batch: str) -> bool:
        """Return whether the batch has been committed."""
        return self.last().get("batch") == batch or files.exists(
            self.spark, f"{self.folder}/batch={batch}"
        )

    def add(self, batch: str | None = None, **changes: object) -> int:
        """Atomically commit a copy of the latest entry with ``changes`` applied and return its version number."""
        previous_entry = self.last()
        if previous_entry.get("batch"):
            files.make_folder(
                self.spark, f"{self.folder}/batch={previous_entry['batch']}"
            )
        entry = {
            **previous_entry,
            **changes,
            "batch": batch,
            "number": previous_entry["number"] + 1,
        }
        files.publish_text(self.spark, self._path(entry["number"]), json.dumps(entry))
        self._last = entry
        return entry["number"]

    def _exists(self, version: int) -> bool:
        return files.exists(self.spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
