"""Which stored files make up a warehouse: a list of commits beside them.

Tables are written to new folders, which nobody reads before a commit names them. A
commit is one small file, so it changes several tables at once or, after a stop at any
point, none. Each commit names all folders of all tables; the last one counts. One job
at a time may write to a warehouse; any number may read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.feeds import read_if_written

SCHEMA = ("number long, run string, load_no int, tables map<string, array<string>>, counts map<string, long>, "
          "committed_at timestamp")


@dataclass(frozen=True)
class Commit:
    """The folders of each table after a commit; `load_no` counts the fact loads so far."""

    number: int = 0
    load_no: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/commits"

    def history(self) -> DataFrame | None:
        """All commits, or None before the first."""
        return read_if_written(self.spark, self.path)

    def last(self) -> Commit:
        commits = self.history()
        row = commits.orderBy(F.desc("number")).first() if commits else None
        return Commit(row.number, row.load_no, dict(row.tables)) if row else Commit()

    def counts_of(self, run: str) -> dict[str, int] | None:
        """What a run counted, if it has committed."""
        commits = self.history()
        row = commits.where(F.col("run") == run).first() if commits else None
        return dict(row.counts) if row else None

    def tables_of(self, run: str) -> dict[str, list[str]]:
        """The folders in force after a run that has committed."""
        return dict(self.history().where(F.col("run") == run).first().tables)

    def commit(self, changes: Mapping[str, Sequence[str]], run: str | None = None, loads: int = 0,
               counts: Mapping[str, int] | None = None) -> Commit:
        """Gives the tables of `changes` new folders and leaves the others as they are."""
        last = self.last()
        new = Commit(last.number + 1, last.load_no + loads, last.tables | {t: list(f) for t, f in changes.items()})
        self._write([(new.number, run, new.load_no, new.tables, dict(counts or {}))])
        return new

    def commit_loads(self, table: str, folders: Mapping[str, str]) -> None:
        """A commit for each run, in order, that adds the run's folder to the table; all in one file."""
        last, rows = self.last(), []
        stored = last.tables.get(table, [])
        for i, (run, folder) in enumerate(folders.items(), start=1):
            stored = [*stored, folder]
            rows.append((last.number + i, run, last.load_no + i, last.tables | {table: stored}, {}))
        self._write(rows)

    def _write(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, SCHEMA.rsplit(",", 1)[0]).withColumn("committed_at", F.current_timestamp()) \
            .coalesce(1).write.mode("append").parquet(self.path)
