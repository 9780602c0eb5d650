"""A durable undo log that records table state before a catalog update, so interrupted updates can be rolled back."""

import json
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from waymark.runtime import resolve_hadoop_path


@dataclass(frozen=True)
class Journal:
    """An undo log with at most one open record, published by atomic rename and archived under a new name on close."""

    spark: SparkSession
    folder: str

    def begin(self, paths_by_table: dict[str, list[str]]) -> None:
        """Open a record listing the current batch directories of each table about to change."""
        filesystem, temp_path = self._path(f"draft-{uuid4().hex}")
        stream = filesystem.create(temp_path, False)
        stream.write(json.dumps(paths_by_table).encode())
        stream.close()
        self._rename(temp_path, "open")

    def open_record(self) -> dict[str, list[str]] | None:
        """Return the record of the uncommitted update, or None if there is none."""
        filesystem, path = self._path("open")
        if not filesystem.exists(path):
            return None
        stream = filesystem.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def close(self) -> None:
        self._rename(self._path("open")[1], f"closed-{uuid4().hex}")

    def _rename(self, source_path, target_name: str) -> None:
        filesystem, target_path = self._path(target_name)
        if not filesystem.rename(source_path, target_path):
            raise OSError(f"Cannot write the journal in {self.folder}")

    def _path(self, name: str):
        return resolve_hadoop_path(
            self.spark.sparkContext, f"{self.folder}/{name}.json"
        )
