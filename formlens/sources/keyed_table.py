"""A merge-on-read table with one row per key, updated incrementally in batches."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import StructType

from formlens.operators.joins import BROADCAST_BYTES, NARROW_ROW_BYTES
from formlens.operators.ranking import latest_per_key
from formlens.runtime import create_small_dataframe
from formlens.sources.folders import Folder

VERSIONS_DIR = "versions"
ROWS_DIR = "rows"
STATE_FILE = "table.json"

# Compaction threshold: the maximum number of parts that a read has to merge.
COMPACT_EVERY = 100


def _sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[F.sum(column).alias(column) for column in rows.columns if column not in keys]
    )


# Strategies for merging rows with the same key. Each gives the same result however the rows were batched.
LATEST, SUM, ANY = "latest", "sum", "any"
MERGE_STRATEGIES = {
    LATEST: latest_per_key,
    SUM: _sum_per_key,
    ANY: lambda rows, keys: rows.dropDuplicates(list(keys)),
}


class KeyedTable:
    """A versioned table. Each version stores its new rows as Parquet and lists the versions in its snapshot.

    A batch writes one pre-merged row per key, and readers merge across batches using one of the ``MERGE_STRATEGIES``.
    A version becomes visible once committed, so an interrupted write leaves the previous snapshot readable.
    Concurrent writers are not supported. The table is compacted into one part every ``compact_every`` batches.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        merge: str,
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self._versions = folder / VERSIONS_DIR
        self._compact_every = compact_every
        self._schema = schema
        self._keys = list(keys)
        self._merge = merge
        state = self._stored_state(folder) or {"batch_no": -1, "parts": {}}
        self._batch_no: int = state["batch_no"]
        self._parts: dict[str, int] = state["parts"]
        # Versions written by this instance, which it may clean up. Versions from earlier runs are never deleted.
        self._own: set[str] = set()

    @staticmethod
    def _stored_state(folder: Folder) -> dict | None:
        """Load the latest committed state, if any. ``parts`` maps active versions, oldest first, to row counts."""
        version = (folder / VERSIONS_DIR).newest_version()
        return version and json.loads(version.read_text(STATE_FILE))

    @classmethod
    def stored_in(cls, folder: Folder) -> DataFrame | None:
        """Read the table in ``folder``, or return None if it has no committed version."""
        state = cls._stored_state(folder)
        return (
            state
            and cls(
                folder,
                StructType.fromJson(state["schema"]),
                state["keys"],
                state["merge"],
            ).read()
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch.

        If the deltas are broadcastable and small relative to the base part, unchanged base rows are not shuffled.
        """
        parts = [part for part, n_rows in self._parts.items() if n_rows]
        if len(parts) <= 1:
            return self._scan(parts)
        n_delta_rows = sum(self._parts[part] for part in parts[1:])
        if (
            n_delta_rows * NARROW_ROW_BYTES > BROADCAST_BYTES
            or 2 * n_delta_rows > self._parts[parts[0]]
        ):
            return self._resolved(self._scan(parts))
        base_df = self._scan(parts[:1])
        delta_df = self._scan(parts[1:])
        key_hash = xxhash64(*self._keys)
        changed_keys_df = broadcast(delta_df.select(key_hash.alias("_changed")))
        matched_df, unmatched_df = (
            base_df.join(changed_keys_df, key_hash == col("_changed"), how)
            for how in ("semi", "anti")
        )
        return unmatched_df.union(self._resolved(matched_df.union(delta_df)))

    def commit(self, rows: DataFrame, batch_no: int | None = None) -> None:
        """Commit a batch, using the next batch number by default. Replaying an earlier number changes nothing."""
        if batch_no is None:
            batch_no = self._batch_no + 1
        if batch_no <= self._batch_no:
            # Force evaluation: a stateful stream only commits its state when the batch is computed.
            rows.write.format("noop").mode("append").save()
            return
        self._add_version(self._resolved(rows), batch_no, self._parts)
        if len(self._parts) > self._compact_every:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as one part. Superseded parts are retained for active readers until the next compaction."""
        for stale_version in self._own - self._parts.keys():
            (self._versions / stale_version).remove()
        self._own &= self._parts.keys()
        self._add_version(self.read(), self._batch_no, {})

    def _add_version(
        self, rows: DataFrame, batch_no: int, existing_parts: dict[str, int]
    ) -> None:
        version = self._versions.next_version()
        parts = {
            **existing_parts,
            version.name: version.write_table(ROWS_DIR, rows).count(),
        }
        metadata = {
            "schema": self._schema.jsonValue(),
            "keys": self._keys,
            "merge": self._merge,
        }
        version.write_text(
            STATE_FILE, json.dumps({**metadata, "batch_no": batch_no, "parts": parts})
        )
        version.mark_complete()
        self._batch_no, self._parts = batch_no, parts
        self._own.add(version.name)

    def _resolved(self, rows: DataFrame) -> DataFrame:
        return MERGE_STRATEGIES[self._merge](rows, self._keys).select(
            *self._schema.names
        )

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        spark = self._versions.spark
        paths = [(self._versions / part / ROWS_DIR).path for part in parts]
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_small_dataframe(spark, [], self._schema)
        )
