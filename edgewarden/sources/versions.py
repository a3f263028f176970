"""Versioned outputs with atomic commits.

Every write goes to a new folder and is committed by creating an empty marker file of the same name.
A failed job leaves the previous state readable, a rerun supersedes instead of duplicating, and
nothing under a caller's location is ever deleted. Each location supports one writer at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from edgewarden.functions.sql import Sql
from edgewarden.plans.ranking import latest_per_key
from edgewarden.plans.sizes import input_bytes
from edgewarden.sources import buckets
from edgewarden.sources.files import create_marker, join_path, list_names

FULL, DELTA, ROLLUP = "full", "delta", "rollup"
DEFAULT_TRANSACTION = "job"
# Commit markers per folder. Paging avoids listing every marker to find the latest ones.
PAGE_MARKERS = 256


class Version(NamedTuple):
    """One commit: a ``FULL`` snapshot, a ``DELTA``, or a ``ROLLUP`` compacting several versions.

    A rollup's ``transaction`` is the number of the last version that it does not replace, or 0.
    """

    number: int
    kind: str
    transaction: str
    folder: str


class VersionLog:
    """The commit log for one location."""

    def __init__(self, spark: SparkSession, location: str):
        if not location:
            raise ValueError("a location is required")
        self.spark = spark
        self.location = location

    def _page_folder(self, page: int) -> str:
        return join_path(self.location, f"_committed-{page}" if page else "_committed")

    def _page(self, page: int) -> list[Version]:
        versions = []
        for name in list_names(self.spark, self._page_folder(page)):
            number, kind, transaction, _ = name.split(".")
            versions.append(
                Version(int(number), kind, transaction, join_path(self.location, name))
            )
        return versions

    def _newest_first(self) -> Iterator[Version]:
        last, step = 0, 1
        while step:
            last, step = (
                (last + step, 2 * step)
                if self._page(last + step)
                else (last, step // 2)
            )
        for page in range(last, -1, -1):
            yield from reversed(self._page(page))

    def history(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return list(self._newest_first())[::-1]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._page(0))

    def current(self) -> list[Version]:
        """Return the versions that make up the current state. All others are safe to expire."""
        active: list[Version] = []
        for version in self._newest_first():
            active.append(version)
            if version.kind != DELTA:
                break
        while (
            active
            and active[-1].kind == ROLLUP
            and (base := int(active[-1].transaction))
        ):
            active.append(
                next(v for v in self._page(base // PAGE_MARKERS) if v.number == base)
            )
        return active[::-1]

    def has_applied(self, transaction: str) -> bool:
        """Return whether ``<writer>_<batch>`` is that writer's last commit, to detect a replay."""
        writer = transaction.partition("_")[0]
        committed = (version.transaction for version in self._newest_first())
        return transaction == next(
            (t for t in committed if t.partition("_")[0] == writer), None
        )

    @contextmanager
    def commit(
        self, kind: str = FULL, transaction: str = DEFAULT_TRANSACTION
    ) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the ``with`` block succeeds."""
        number = next((version.number for version in self._newest_first()), 0) + 1
        name = f"{number:010d}.{kind}.{transaction}.{uuid.uuid4().hex[:12]}"
        yield Version(number, kind, transaction, join_path(self.location, name))
        create_marker(
            self.spark, join_path(self._page_folder(number // PAGE_MARKERS), name)
        )


class _Table(VersionLog):
    def __init__(self, spark: SparkSession, location: str, schema: str):
        super().__init__(spark, location)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def _scan(
        self, versions: Sequence[Version], schema: str, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read ``versions``. If ``keys`` is given, prune buckets and keep only matching rows."""
        folders = [version.folder for version in versions]
        if keys is not None:
            listings = {
                folder: buckets.list_buckets(self.spark, folder) for folder in folders
            }
            hashes = buckets.collect_key_hashes(keys) if any(listings.values()) else []
            pruned = (
                buckets.prune_bucket_folders(*entry, hashes)
                for entry in listings.items()
            )
            folders = list(chain.from_iterable(pruned))
        if not folders:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0"
            )
        rows = self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )
        return (
            rows
            if keys is None
            else rows.join(keys, keys.columns, "semi").select(rows.columns)
        )


class AppendTable(_Table):
    """An append-only versioned table."""

    def append(self, rows: DataFrame, transaction: str = DEFAULT_TRANSACTION) -> None:
        """Append ``rows`` as a new delta."""
        with self.commit(DELTA, transaction) as version:
            rows.selectExpr(*self.columns).write.parquet(version.folder)

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._scan(self.current(), self.schema)

    def compact(self, min_deltas: int = 2) -> None:
        """Compact the appended batches into one folder once there are at least ``min_deltas``.

        Earlier rollups are merged in while they span fewer than twice as many writes as the new
        one, so read and write amplification grow logarithmically with the number of batches.
        """
        current = self.current()
        n_kept = sum(version.kind != DELTA for version in current)
        if len(current) - n_kept < min_deltas:
            return
        bounds = [0, *(version.number for version in current)]
        while n_kept and bounds[n_kept] - bounds[n_kept - 1] < 2 * (
            bounds[-1] - bounds[n_kept]
        ):
            n_kept -= 1
        with self.commit(ROLLUP, str(bounds[n_kept])) as version:
            self._scan(current[n_kept:], self.schema).write.parquet(version.folder)


class KeyedTable(_Table):
    """A merge-on-read table with one row per key. Updates write only the changed rows.

    With ``for_lookups``, large tables are bucketed so that a lookup reads about one bucket per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        for_lookups: bool = False,
    ):
        super().__init__(spark, location, schema)
        self.key = list(key)
        self._for_lookups = for_lookups

    def _write(self, rows: DataFrame, folder: str, rows_per_file: int = 0) -> None:
        n_buckets = (
            buckets.choose_bucket_count(input_bytes(rows)) if self._for_lookups else 1
        )
        if n_buckets > 1:
            buckets.write_buckets(rows, folder, self.key, n_buckets)
        else:
            rows.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)

    def replace(self, rows: DataFrame, rows_per_file: int = 0) -> None:
        """Overwrite the table with ``rows``. A nonzero ``rows_per_file`` caps unbucketed files."""
        with self.commit(FULL) as version:
            self._write(rows.selectExpr(*self.columns), version.folder, rows_per_file)

    def merge(
        self,
        rows: DataFrame,
        delete: Sql = "false",
        transaction: str = DEFAULT_TRANSACTION,
    ) -> DataFrame:
        """Upsert ``rows`` (one per key), deleting those that match the ``delete`` predicate.

        Returns the upserted rows as written.
        """
        # Tombstones keep only the key, so values that a delete should hide are never written.
        values = (
            f"if({delete}, NULL, {c}) AS {c}" for c in self.columns if c not in self.key
        )
        with self.commit(DELTA, transaction) as version:
            metadata = f"{delete} AS _deleted", f"{version.number}L AS _version"
            rows.selectExpr(*metadata, *self.key, *values).write.parquet(version.folder)
        return self._live(self._scan_deltas([version]))

    def _scan_deltas(
        self, deltas: Sequence[Version], keys: DataFrame | None = None
    ) -> DataFrame:
        return self._scan(
            deltas, f"{self.schema}, _deleted BOOLEAN, _version BIGINT", keys
        )

    def _live(self, changed: DataFrame) -> DataFrame:
        return changed.filter("_deleted IS NOT TRUE").selectExpr(*self.columns)

    def _layers(self) -> tuple[list[Version], list[Version]]:
        """Split the current versions into the full snapshot, if any, and the versions after it."""
        current = self.current()
        return [v for v in current if v.kind == FULL], [
            v for v in current if v.kind != FULL
        ]

    def _last_changes(
        self, deltas: Sequence[Version], keys: DataFrame | None = None
    ) -> DataFrame:
        changes = self._scan_deltas(deltas, keys)
        if len(deltas) <= 1:
            return changes
        return latest_per_key(changes, self.key, "coalesce(_version, 0)")

    def read(self) -> DataFrame:
        """Read the current rows. Only the deltas are deduplicated; the snapshot is anti-joined."""
        full, deltas = self._layers()
        base = self._scan(full, self.schema)
        if not deltas:
            return base
        unchanged = base.join(self._scan_deltas(deltas), self.key, "left_anti")
        return self._live(self._last_changes(deltas)).unionByName(unchanged)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``. Each key should occur at most a few times."""
        schema = StructType.fromDDL(self.schema)
        typed_keys = keys.select(
            *(keys[name].cast(schema[name].dataType) for name in self.key)
        )
        return self._live(self._last_changes(self.current(), typed_keys))

    def compact(self, min_deltas: int = 2) -> None:
        """Compact the deltas once there are at least ``min_deltas``.

        The full snapshot is rewritten only when the deltas reach a quarter of its size.
        """
        full, deltas = self._layers()
        if len(deltas) < min_deltas:
            return
        changes = self._last_changes(deltas)
        if 4 * input_bytes(changes) >= input_bytes(self._scan(full, self.schema)):
            self.replace(self.read())
        else:
            with self.commit(ROLLUP, str(full[0].number)) as version:
                self._write(changes, version.folder)


def publish(rows: DataFrame, location: str) -> DataFrame:
    """Write ``rows`` as the next full snapshot at ``location`` and read them back."""
    spark = rows.sparkSession
    with VersionLog(spark, location).commit() as version:
        rows.write.parquet(version.folder)
    return spark.read.schema(rows.schema).parquet(version.folder)


def get_latest_folder(spark: SparkSession, location: str) -> str:
    """Return the folder of the latest version at ``location``."""
    versions = VersionLog(spark, location).current()
    if not versions:
        raise FileNotFoundError(f"nothing has been published at {location}")
    return versions[-1].folder


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest snapshot written to ``location`` by ``publish``."""
    return spark.read.parquet(get_latest_folder(spark, location))
