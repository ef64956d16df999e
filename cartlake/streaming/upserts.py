"""A table for streaming upserts, with a per-batch cost proportional to the batch size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources.stored import Commit, StoredTable, commit, list_commits


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table made up of a base table and batches pending compaction.

    To avoid a full rewrite per batch, batches are written separately and merged with the base table
    at read time. They are compacted into it once ``max_pending`` batches have accumulated.

    Attributes:
        schema: The schema of the table and of each batch.
        merge: Reduces rows to one per key. Must be associative: merging incrementally must give
            the same result as merging all rows at once.
    """

    spark: SparkSession
    root: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    max_pending: int = 16

    def read(self) -> DataFrame:
        pending = self._pending()
        return (
            self.merge(self._rows(pending)) if pending else self._base.read(self.schema)
        )

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently, since a restarted query replays its last batch."""
        pending = self._pending()
        if batch_id <= (pending[-1].number if pending else self._folded_up_to()):
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch.write.format("noop").mode("append").save()
        elif self._base.current() is not None and len(pending) < self.max_pending:
            commit(batch, f"{self.root}/pending/slot-{len(pending)}", batch_id)
        else:
            self._base.replace(
                self.merge(self._rows(pending).unionByName(batch)), str(batch_id)
            )

    @property
    def _base(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/base")

    def _folded_up_to(self) -> int:
        base_commit = self._base.current()
        return -1 if base_commit is None else int(base_commit.note)

    def _pending(self) -> list[Commit]:
        commits = list_commits(self.spark, f"{self.root}/pending")
        compacted_id = self._folded_up_to()
        return [batch for batch in commits if batch.number > compacted_id]

    def _rows(self, pending: list[Commit]) -> DataFrame:
        base_df = self._base.read(self.schema)
        if not pending:
            return base_df
        folders = [batch.folder for batch in pending]
        return base_df.unionByName(
            self.spark.read.schema(self.schema).parquet(*folders)
        )
