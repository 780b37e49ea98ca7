"""A commit log of numbered folders, each visible only once its commit metadata is written."""

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from barloom.sources import files


@dataclass(frozen=True)
class CommitLog:
    """The commit log at ``path``. A failed job's folder stays uncommitted and is ignored."""

    spark: SparkSession
    path: str

    def folder(self, number: int) -> str:
        """Return the folder path of a commit."""
        return f"{self.path}/{number:010d}"

    def count(self) -> int:
        """Count all folders, committed or not, using existence checks instead of a listing."""

        def is_unused(number: int) -> bool:
            return not files.exists(self.spark, self.folder(number))

        upper_bound = 8
        while not is_unused(upper_bound):
            upper_bound *= 8
        return bisect_left(range(upper_bound), True, key=is_unused)

    def begin(self) -> int:
        """Create the next commit folder and return its number."""
        number = self.count()
        files.make_folder(self.spark, self.folder(number))
        return number

    def seal(self, number: int, metadata: dict) -> None:
        """Finalize a commit by writing its metadata."""
        files.seal(self.spark, self.folder(number), {**metadata, "number": number})

    def note(self, number: int) -> dict | None:
        """Return a commit's metadata, including its ``number``, or None if uncommitted."""
        return files.read_commit_metadata(self.spark, self.folder(number))

    def latest(self) -> dict | None:
        """Return the metadata of the latest completed commit, if any."""
        return next(filter(None, map(self.note, reversed(range(self.count())))), None)
