"""Main text extraction from web pages, using a wrapper (page template) inferred per host."""

import json
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewarden.llm.batches import (
    Columns,
    batch_rows,
    map_slices,
    iter_tuples,
    with_computed_columns,
)
from edgewarden.llm.main_text import extract, infer_wrapper
from edgewarden.llm.wrappers import Term, align
from edgewarden.plans.checkpoints import Checkpoint, ShuffleCleanupCheckpoint
from edgewarden.plans.joins import salted_join

# Approximate number of pages or partial wrappers merged in one alignment step.
_ALIGNMENT_BATCH_SIZE = 64
_PARTIAL_WRAPPER_SCHEMA = "host STRING, place BIGINT, n_pages BIGINT, wrapper STRING"


def _host_column() -> Column:
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)", 1
    )
    return F.nullif(F.lower(host), F.lit("")).alias("host")


def _serialize_wrapper(wrapper: Term) -> tuple[int, str]:
    return wrapper.n_pages, json.dumps(wrapper.to_lists(), separators=(",", ":"))


def _infer_page_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = iter_tuples(batches)
    return batch_rows(
        (host, page_hash, *_serialize_wrapper(infer_wrapper([html])))
        for host, page_hash, html in rows
    )


def _align_wrapper_batches(wrappers: DataFrame, bucket: Column) -> DataFrame:
    """Merge wrappers per host and ``bucket`` (the new ``place``), deduplicating on ``place``."""

    def align_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in groupby(iter_tuples(batches), lambda row: row[:2]):
            distinct = (
                next(duplicates)[3]
                for _, duplicates in groupby(rows, lambda row: row[2])
            )
            terms = (
                Term.from_lists(json.loads(raw), i) for i, raw in enumerate(distinct, 1)
            )
            yield *key, *_serialize_wrapper(reduce(align, terms))

    partitioned = wrappers.select(
        "host", bucket.alias("lot"), "place", "wrapper"
    ).repartition("host", "lot")
    ordered = partitioned.sortWithinPartitions("host", "lot", "place")
    return map_slices(
        ordered,
        lambda batches: batch_rows(align_groups(batches), _ALIGNMENT_BATCH_SIZE),
        _PARTIAL_WRAPPER_SCHEMA,
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return ``(host, n_pages, wrapper)`` per host, with the wrapper as JSON for ``parse_wrapper``.

    All pages are aligned after exact deduplication. A host's pages are hashed into small buckets,
    whose wrappers are merged by tree reduction, so a large host is split into many small tasks and
    row order does not affect the result. Only the structure of a page is shuffled, not its text.
    Pages without ``html`` or a host are skipped.
    """
    keyed = pages.select(
        _host_column(), F.xxhash64("html"), F.make_valid_utf8("html").alias("html")
    )
    wrappers = map_slices(
        keyed.dropna(subset=["host", "html"]),
        _infer_page_wrappers,
        _PARTIAL_WRAPPER_SCHEMA,
    )
    hosts = pages.select(_host_column()).dropna().groupBy("host")
    bucket_counts = hosts.agg(
        F.ceil(F.count("*") / _ALIGNMENT_BATCH_SIZE).alias("n_lots")
    )
    with Checkpoint(bucket_counts, most="coalesce(max(n_lots), 1)") as counts:
        wrappers = salted_join(wrappers, counts.rows, "host", spread=None)
        wrappers, n_buckets = (
            _align_wrapper_batches(wrappers, F.pmod("place", "n_lots")),
            counts.metrics["most"],
        )
        while n_buckets > 1:
            wrappers = _align_wrapper_batches(
                wrappers, F.expr(f"place DIV {_ALIGNMENT_BATCH_SIZE}")
            )
            n_buckets = -(-n_buckets // _ALIGNMENT_BATCH_SIZE)
        return ShuffleCleanupCheckpoint(wrappers.drop("place")).rows


def parse_wrapper(wrapper: str | None) -> Term | None:
    """Deserialize a JSON wrapper into a ``Term``, whose ``str`` is the regular expression."""
    return None if wrapper is None else Term.from_lists(json.loads(wrapper))


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add ``text`` (each full page's article) and ``n_chars`` to ``pages`` (``url``, ``html``).

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are
    removed; the headline is kept. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined with newlines. ``<br>`` ends a block. If the wrappers are too
    large to broadcast, a salted join spreads the pages of a large host across many tasks.

    A page with a null ``url`` or no host wrapper is used as its own wrapper. Null, empty or
    boilerplate-only ``html`` gives empty text. Unclosed and unmatched tags are tolerated, and
    boilerplate is detected at any depth. Each row is processed independently, regardless of length,
    and empty input gives empty output. Existing ``text`` and ``n_chars`` columns are overwritten.
    """

    def make_extractor() -> Callable:
        parse_cached = lru_cache(maxsize=256)(parse_wrapper)

        def extract_batch(sources: pa.Array, serialized_wrappers: pa.Array) -> Columns:
            pairs = zip(sources.to_pylist(), serialized_wrappers.to_pylist())
            texts = [
                extract(source or "", parse_cached(wrapper))
                for source, wrapper in pairs
            ]
            return texts, list(map(len, texts))

        return extract_batch

    keyed = pages.drop("text", "n_chars").select(
        _host_column(), F.struct("*").alias("row")
    )
    host_wrappers = wrappers.select("host", "wrapper")
    joined = salted_join(
        keyed, host_wrappers, "host", "left", spread="row.url, row.html"
    )
    inputs = (F.make_valid_utf8("row.html"), "wrapper")
    extracted = with_computed_columns(
        joined, make_extractor, "text STRING, n_chars BIGINT", *inputs
    )
    return extracted.select("row.*", "text", "n_chars")
