"""The search index: a document table and an inverted index of its terms."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewarden.plans.sizes import input_bytes, repartition_if_small
from edgewarden.search.postings import build_document_postings
from edgewarden.sources.buckets import choose_bucket_count, write_buckets
from edgewarden.sources.files import create_marker, join_path, list_names
from edgewarden.sources.store import ELEMENT_KEY
from edgewarden.sources.versions import (
    FULL,
    DEFAULT_TRANSACTION,
    KeyedTable,
    Version,
    VersionLog,
)

DOCUMENT_SCHEMA = (
    "kind STRING, row_key STRING, label STRING, out_key STRING, in_key STRING, visibility STRING, "
    "fields ARRAY<STRUCT<name: STRING, value_text: STRING, visibility: STRING>>, "
    "change_id BIGINT, batch_id STRING"
)
_POSTING_SCHEMA = (
    "term STRING, kind STRING, row_key STRING, visibility STRING, "
    "entry_visibilities ARRAY<STRING>, tf BIGINT, change_id BIGINT, _version BIGINT"
)
_MIN_TERM_BUCKETS = 8
_SEARCHABLE, _OWNER = "searchable", "owner."


class IndexMismatchError(ValueError):
    """Raised when an index was built from another graph or with another user's authorizations."""


class SearchIndex(KeyedTable):
    """A table at ``location`` with one document per element; empty until the first write.

    Once the index is searchable, every document write also writes postings, and a single commit
    marker publishes both. A posting is valid until a later version supersedes its element, so every
    sync method can add, replace and remove terms without rewriting existing postings.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, DOCUMENT_SCHEMA, ELEMENT_KEY)
        self._notes = join_path(location, "_notes")

    def claim(self, graph: str, user: str | None) -> "SearchIndex":
        """Record the index owner, or raise ``IndexMismatchError`` if it has a different one."""
        owner = (
            f"{_OWNER}{graph}.{hashlib.sha256(repr(user).encode()).hexdigest()[:32]}"
        )
        owners = [
            name
            for name in list_names(self.spark, self._notes)
            if name.startswith(_OWNER)
        ]
        if not owners:
            create_marker(self.spark, join_path(self._notes, owner))
        elif owners != [owner]:
            raise IndexMismatchError(
                f"{self.location} is not the index of {graph!r} for {user!r}"
            )
        return self

    def is_searchable(self) -> bool:
        """Return whether postings are maintained alongside the documents."""
        return _SEARCHABLE in list_names(self.spark, self._notes)

    def make_searchable(self) -> None:
        """Backfill postings for existing documents and enable them for future writes."""
        if not self.is_searchable():
            for version in self.current():
                self._write_postings(version)
            create_marker(self.spark, join_path(self._notes, _SEARCHABLE))

    @contextmanager
    def commit(
        self, kind: str = FULL, transaction: str = DEFAULT_TRANSACTION
    ) -> Iterator[Version]:
        """Extend ``VersionLog.commit`` to also write postings if the index is searchable."""
        with super().commit(kind, transaction) as version:
            yield version
            if self.is_searchable():
                self._write_postings(version)

    def _terms_of(self, version: Version) -> VersionLog:
        return VersionLog(self.spark, f"{version.folder}.terms")

    def _write_postings(self, version: Version) -> None:
        # A full version has no delta metadata columns, so they are read as null.
        documents = self._scan_deltas([version]).filter("_deleted IS NOT TRUE")
        n_buckets = max(choose_bucket_count(input_bytes(documents)), _MIN_TERM_BUCKETS)
        postings = build_document_postings(
            repartition_if_small(documents, *ELEMENT_KEY), "change_id", "_version"
        )
        with self._terms_of(version).commit() as postings_version:
            write_buckets(postings, postings_version.folder, ["term"], n_buckets)

    def postings(self, terms: DataFrame | None = None) -> DataFrame:
        """Return one current posting per term and element, pruning buckets to any ``terms``."""
        if not self.is_searchable():
            raise FileNotFoundError(
                f"the index at {self.location} has not been made searchable"
            )
        versions = self.current()
        postings_versions = [
            self._terms_of(version).current()[-1] for version in versions
        ]
        postings = self._scan(postings_versions, _POSTING_SCHEMA, terms).alias(
            "posting"
        )
        deltas = [version for version in versions if version.kind != FULL]
        if deltas:
            same_key = " AND ".join(
                f"posting.{column} = later.{column}" for column in ELEMENT_KEY
            )
            supersedes = F.expr(
                f"{same_key} AND later._version > coalesce(posting._version, 0)"
            )
            postings = postings.join(
                self._scan_deltas(deltas).alias("later"), supersedes, "anti"
            )
        return postings.drop("_version")

    def occurrences(self, searches: DataFrame) -> DataFrame:
        """Return every occurrence of the terms in ``searches``, with its visibility labels."""
        postings = self.postings(
            searches.selectExpr("explode(phrase) AS term").distinct()
        )
        return postings.selectExpr(
            "*", "explode(entry_visibilities) AS entry_visibility"
        )
