"""Tables under one folder that change together.

A log of commits says which folders make up each table.  Data is written first, to folders that no commit
names yet; one more row in the log then makes all of it visible at once.  Readers never see half a change,
and what a broken-off run left behind is never read.  A commit either adds to the tables or replaces them.

One run at a time may write to a store; any number may read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from orderclean.sources.writes import write_many

COMMIT_SCHEMA = "number bigint, source string, replaces boolean, folders map<string,string>"


class CheckFailed(ValueError):
    """Tables were not published because a check found something."""


class TableStore:
    """The tables named in ``schemas`` below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]) -> None:
        self.spark, self.root, self.schemas = spark, root, schemas

    def commits(self) -> list[Row]:
        """All commits, oldest first; one small row for each."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
            return sorted(log.collect(), key=lambda c: c["number"])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def table(self, name: str) -> DataFrame:
        """The table as of the last commit; empty before the first one."""
        return self._table(name, self.commits())

    def _table(self, name: str, commits: list[Row]) -> DataFrame:
        folders: list[str] = []
        for commit in commits:
            if name in commit["folders"]:
                folders = [*([] if commit["replaces"] else folders), commit["folders"][name]]
        return self.spark.read.schema(self.schemas[name]).parquet(*folders) if folders else self.spark.createDataFrame([], self.schemas[name])

    def tables(self) -> dict[str, DataFrame]:
        """All tables as of one commit; the log is read once."""
        commits = self.commits()
        return {name: self._table(name, commits) for name in self.schemas}

    def write(self, tables: dict[str, DataFrame], partition_by: list[str] | None = None) -> dict[str, str]:
        """Write tables to new folders, which stay unread until they are committed."""
        run = f"{self.root}/data/{uuid.uuid4().hex}"
        folders = {name: f"{run}/{name}" for name in tables}
        write_many([(tables[name], folder) for name, folder in folders.items()], partition_by=partition_by)
        return folders

    def commit(self, folders: dict[str, str], source: str, replaces: bool = False) -> None:
        """Make folders part of their tables, or all there is of them; ``source`` says where the rows came from.

        The log grows by one file, which is complete or absent.  Folders may lie outside the store: given
        tables take part without being copied, and are only read.
        """
        self.commit_each([(folders, source)], replaces)

    def commit_each(self, changes: list[tuple[dict[str, str], str]], replaces: bool = False) -> None:
        """One commit for each (folders, source) in their order, all written to the log together."""
        if not changes:
            return
        number = max((c["number"] for c in self.commits()), default=-1) + 1
        rows = [(number + i, source, replaces, folders) for i, (folders, source) in enumerate(changes)]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def publish(self, folders: dict[str, str], source: str, check: Callable[[dict[str, DataFrame]], dict[str, int]]) -> None:
        """Replace all named tables by those in ``folders`` if ``check`` of them finds nothing.

        ``check`` gets the tables as they will be read, and returns a number of faults by name.  Any fault
        raises ``CheckFailed`` and leaves the store as it was.
        """
        written = {name: self.spark.read.schema(self.schemas[name]).parquet(folder) for name, folder in folders.items()}
        if faults := {name: n for name, n in check(written).items() if n}:
            raise CheckFailed(f"{source} was not published: {faults}")
        self.commit(folders, source, replaces=True)
