"""Exact Jaccard similarity self-join on text shingles, and near-duplicate clustering.

Pairs are found with the count-vector R-trees in ``count_tree``. A single tree over the whole corpus
would neither fit in a task nor be searchable in linear time, so shingle sets are first partitioned
into blocks without losing any similar pair, and each block is indexed separately:

1. Deduplicate identical sets, keeping one representative.
2. Apply a prefix filter: similar sets must share several of their smallest hashes. This prunes most
   documents cheaply.
3. Block on rare shingles: similar sets must also share one of their rarest shingles. Each such
   shingle assigns a set to the block of the first set containing it, so passages common to many
   documents create no blocks.
4. Split large blocks into tiles, replicate the most typical set (the pivot) to each, and search
   each tile. Sets still outside the block's largest component are then queried against all tiles.

When the pairs themselves are needed, all pairs of tiles in a block are compared instead. Shingles
are compared by their 64-bit hashes.
"""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.algorithms.components import linked_components
from edgewarden.functions.sql import Sql
from edgewarden.llm.arrays import Ragged, lengths_to_offsets
from edgewarden.llm.batches import Columns, with_computed_columns
from edgewarden.llm.count_tree import connect_similar, find_similar_pairs
from edgewarden.llm.ordering import DOC_KEY, doc_key_columns, pack_documents
from edgewarden.llm.sieve import split_by_bloom_filter
from edgewarden.llm.words import rolling_hashes, split_words
from edgewarden.plans.checkpoints import (
    Checkpoint,
    ShuffleCleanupCheckpoint,
    frees_scratch,
)
from edgewarden.plans.joins import join_endpoints, salted_join

# Extend the minimum prefix of smallest hashes by one extra hash per this many shingles.
_SHINGLES_PER_EXTRA = 25
# Shingles per tile. Together with the sets per tile, this bounds a tile's memory usage.
_TILE_SHINGLES = 1_000_000


class _Similarity(NamedTuple):
    shingle_words: int
    threshold: Fraction

    @staticmethod
    def of(shingle_words: int, threshold: float) -> "_Similarity":
        """Validate the options and build an instance with the threshold as an exact fraction."""
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles cannot be empty, and the threshold lies in (0, 1]"
            )
        return _Similarity(
            shingle_words, Fraction(threshold).limit_denominator(1_000_000)
        )

    def least_overlap(self, size: Sql) -> Sql:
        """Return SQL for the minimum overlap between a set of ``size`` and any similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"(({numerator} * bigint({size}) + {denominator - 1}) DIV {denominator})"

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(texts, lower=True)
        hashes = words.hashes()
        shingles = rolling_hashes(hashes, self.shingle_words).view(np.int64)
        sets = []
        for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
            if count >= self.shingle_words:
                doc_shingles = np.sort(
                    shingles[start : start + count - self.shingle_words + 1]
                )
                sets.append(
                    doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
                )
            else:
                sets.append(
                    rolling_hashes(hashes[start : start + count], max(count, 1)).view(
                        np.int64
                    )
                )
        return sets

    def sketch(self, texts: pa.Array) -> Columns:
        """Return each shingle set's size, 128-bit digest and prefix of smallest hashes."""
        sets = self.sets(texts)
        max_distance = 1 - self.threshold
        prefixes = [
            hashes[
                : int(max_distance * len(hashes))
                + 1
                + len(hashes) // _SHINGLES_PER_EXTRA
            ]
            for hashes in sets
        ]
        return (
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            _to_list_array(prefixes),
        )


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    return Ragged(
        np.concatenate(rows), lengths_to_offsets(list(map(len, rows)))
    ).to_lists()


def _find_candidates(sketches: DataFrame, similarity: _Similarity) -> Checkpoint:
    """Return ``(node, doc, twin)`` for sets that share enough prefix hashes to possibly match.

    The threshold bounds how many of a set's shingles can be missing from a similar set. The first
    ``k`` shared hashes therefore lie within a prefix of that bound plus ``k``, in both sets.
    """
    hashes = sketches.selectExpr("node", "explode(least_hashes) AS shingle")
    repeated = hashes.groupBy("shingle").count().filter("count > 1").drop("count")
    with ShuffleCleanupCheckpoint(repeated) as shared_hashes:
        shared_counts = (
            hashes.join(shared_hashes.rows, "shingle").groupBy("node").count()
        )
        min_shared = (
            f"1 + {similarity.least_overlap('n_shingles')} DIV {_SHINGLES_PER_EXTRA}"
        )
        candidates = sketches.join(shared_counts, "node").filter(
            f"count >= {min_shared}"
        )
        return ShuffleCleanupCheckpoint(candidates.select("node", *DOC_KEY))


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Return ``(node, shingles)`` for the candidate documents."""
    prefiltered = split_by_bloom_filter(texts, candidates, DOC_KEY).candidates
    candidate_texts = prefiltered.join(candidates, DOC_KEY).dropDuplicates(DOC_KEY)

    def make_shingler() -> Callable:
        return lambda column: [_to_list_array(similarity.sets(column))]

    return with_computed_columns(
        candidate_texts, make_shingler, "shingles ARRAY<BIGINT>", "text"
    ).select("node", "shingles")


class _Corpus(NamedTuple):
    """Checkpoints of the documents, equivalence classes of identical sets, and candidate sets.

    ``node`` is a unique row id; a class uses the ``node`` of its first document. Documents and
    classes both include the shingle set's ``digest``.
    """

    documents: Checkpoint
    classes: Checkpoint
    sets: Checkpoint


def _read_corpus(docs: DataFrame, similarity: _Similarity) -> _Corpus:
    texts = docs.select("doc_id", *doc_key_columns(), "text")
    schema = "n_shingles BIGINT, digest BINARY, least_hashes ARRAY<BIGINT>"
    sketched = with_computed_columns(
        texts, lambda: similarity.sketch, schema, "text"
    ).drop("text")
    with Checkpoint(
        sketched.withColumn("node", F.monotonically_increasing_id())
    ) as sketches:
        documents = Checkpoint(sketches.rows.drop("least_hashes"))
        by_digest = sketches.rows.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles"
        )
        class_stats = by_digest.agg(
            F.expr("min(struct(doc, twin, node)) AS first"),
            F.expr("min(doc_id) AS class_id"),
            F.expr("count(*) AS class_size"),
            F.expr("any_value(least_hashes) AS least_hashes"),
        )
        distinct_sketches = ShuffleCleanupCheckpoint(
            class_stats.selectExpr("first.*", "* EXCEPT (first)")
        )
    with distinct_sketches:
        classes = Checkpoint(distinct_sketches.rows.drop("least_hashes"))
        candidates = _find_candidates(distinct_sketches.rows, similarity)
    with candidates:
        sets = ShuffleCleanupCheckpoint(
            _build_shingle_sets(texts, candidates.rows, similarity)
        )
    return _Corpus(documents, classes, sets)


def _blocks(sets: DataFrame, similarity: _Similarity) -> Checkpoint:
    """Return ``(block, node, size, typicality)`` such that any two similar sets share a block."""
    exploded = sets.selectExpr("node", "size(shingles) AS size", "shingles").selectExpr(
        "node", "size", "explode(shingles) AS shingle"
    )
    frequencies = exploded.groupBy("shingle").agg(
        F.expr("count(*) AS n"), F.expr("min(node) AS block")
    )
    with ShuffleCleanupCheckpoint(frequencies.filter("n > 1")) as shared_shingles:
        ranked = exploded.join(shared_shingles.rows, "shingle").selectExpr(
            "block",
            "node",
            "size",
            "row_number() OVER (PARTITION BY node ORDER BY n DESC, shingle) AS commonness",
            "sum(ln(n)) OVER (PARTITION BY node) / size AS typicality",
        )
        # A pair's rarest shared shingle ranks after the rest, so its rank is at least the overlap.
        rarest = ranked.filter(f"commonness >= {similarity.least_overlap('size')}")
        return ShuffleCleanupCheckpoint(rarest.drop("commonness").distinct())


def _assign_tiles(members: DataFrame, tile_sets: int) -> Checkpoint:
    """Return ``(block, node, n_tiles, tile, is_pivot)`` for blocks with at least two sets."""
    if tile_sets < 1:
        raise ValueError(f"a tile holds at least one set, not {tile_sets}")
    n_tiles = f"ceil(greatest(count(*) / {tile_sets}, sum(size) / {_TILE_SHINGLES}))"
    blocks = members.groupBy("block").agg(
        F.expr("count(*) AS n_sets"),
        F.expr(f"int(least({n_tiles}, count(*))) AS n_tiles"),
        F.expr("max(struct(typicality, node)).node AS pivot"),
    )
    with Checkpoint(blocks.filter("n_sets > 1")) as block_stats:
        return Checkpoint(
            salted_join(members, block_stats.rows, "block", spread="node").selectExpr(
                "block",
                "node",
                "n_tiles",
                "pmod(hash(node), n_tiles) AS tile",
                "node = `pivot` AS is_pivot",
            )
        )


def _search_per_tree(
    tasks: DataFrame, sets: DataFrame, search: Callable, schema: str
) -> DataFrame:
    """Join ``tasks`` to ``sets`` and apply ``search`` per ``(block, tile, query_tile)`` group."""
    prefiltered = split_by_bloom_filter(sets, tasks, ["node"]).candidates
    by_tree = tasks.join(prefiltered, "node").groupBy("block", "tile", "query_tile")
    return by_tree.applyInArrow(search, schema)


def _find_connecting_links(
    tasks: DataFrame, sets: DataFrame, threshold: Fraction
) -> Checkpoint:
    """Return enough ``(src, dst)`` edges between labels to connect all similar sets."""

    def search(table: pa.Table) -> pa.Table:
        labels = table["label"].to_numpy()
        shingle_sets = Ragged.of_lists(table["shingles"].combine_chunks())
        merged = connect_similar(
            shingle_sets, labels, table["is_query"].to_numpy(), threshold
        )
        return pa.table(
            {"src": labels[labels != merged], "dst": merged[labels != merged]}
        )

    return ShuffleCleanupCheckpoint(
        _search_per_tree(tasks, sets, search, "src BIGINT, dst BIGINT")
    )


def _build_intra_tile_tasks(tiled: DataFrame) -> DataFrame:
    tile_expr = "explode(if(is_pivot, sequence(0, n_tiles - 1), array(tile))) AS tile"
    query_exprs = ("0 AS query_tile", "node AS label", "true AS is_query")
    return tiled.selectExpr("block", "node", tile_expr, *query_exprs)


def _build_cross_tile_tasks(
    labelled: DataFrame, largest_groups: DataFrame
) -> DataFrame:
    """Batch sets outside their block's largest group into query tiles, replicated to every tile."""
    members = labelled.join(largest_groups, "block")
    indexed = members.selectExpr(
        "block",
        "node",
        "tile",
        "explode(sequence(0, n_query_tiles - 1)) AS query_tile",
        "label",
    )
    queries = members.filter("label != largest_label").selectExpr(
        "block",
        "node",
        "explode(array_remove(sequence(0, n_tiles - 1), tile)) AS tile",
        "int(pmod(xxhash64(node), n_query_tiles)) AS query_tile",
        "label",
    )
    return indexed.withColumn("is_query", F.lit(False)).union(
        queries.select("*", F.lit(True))
    )


def _find_largest_groups(labelled: DataFrame) -> DataFrame:
    """Return each multi-group block's largest group and the query tile count for its other sets."""
    groups = (
        labelled.groupBy("block", "n_tiles", "label")
        .count()
        .groupBy("block", "n_tiles")
    )
    blocks = groups.agg(
        F.expr("max(struct(count, label)).label AS largest_label"),
        F.expr("int(ceil(n_tiles * (1 - max(count) / sum(count)))) AS n_query_tiles"),
    )
    return blocks.filter("n_query_tiles > 0").drop("n_tiles")


def _label_components(edges: DataFrame) -> Checkpoint:
    """Return ``(node, label)`` for nodes in ``edges``, with one label per connected component."""
    return Checkpoint(
        linked_components(edges).selectExpr("id AS node", "component AS label")
    )


def _with_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _cluster_similar_sets(
    sets: DataFrame, similarity: _Similarity, tile_sets: int
) -> Checkpoint:
    """Return ``(node, label)`` for sets that are similar to at least one other set."""
    with _blocks(sets, similarity) as members:
        tiled = _assign_tiles(members.rows, tile_sets)
    with tiled:
        with _find_connecting_links(
            _build_intra_tile_tasks(tiled.rows), sets, similarity.threshold
        ) as edges:
            labels = _label_components(edges.rows)
        labelled = _with_labels(tiled.rows.filter("n_tiles > 1"), labels.rows)
        with Checkpoint(_find_largest_groups(labelled)) as largest_groups:
            if not largest_groups.count:
                return labels
            cross_tile_edges = _find_connecting_links(
                _build_cross_tile_tasks(labelled, largest_groups.rows),
                sets,
                similarity.threshold,
            )
    with cross_tile_edges:
        if not cross_tile_edges.count:
            return labels
        with labels:
            return _label_components(cross_tile_edges.rows.union(labels.rows))


def _summarize_components(classes: DataFrame, labels: DataFrame) -> Checkpoint:
    """Return each class's component as ``(digest, least_id, size, first)``, omitting singletons."""
    grouped = classes.join(labels, "node", "left").filter(
        "label IS NOT NULL OR class_size > 1"
    )
    with Checkpoint(
        grouped.withColumn("label", F.coalesce("label", "node"))
    ) as members:
        component_stats = members.rows.groupBy("label").agg(
            F.expr("min(class_id) AS least_id"),
            F.expr("sum(class_size) AS size"),
            F.expr("min(struct(doc, twin)) AS first"),
        )
        joined = salted_join(members.rows, component_stats, "label", spread="node")
        return Checkpoint(joined.select("digest", "least_id", "size", "first"))


@frees_scratch
def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = 200,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size, is_first)`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Shingles are n-grams of
    ``shingle_words`` words; a shorter text becomes a single shingle. Texts match if their Jaccard
    similarity is at least ``threshold``, and matches are clustered into connected components. A
    component's id is its minimum ``doc_id``, and ``is_first`` flags that document. No match is
    missed, regardless of component size; ``tile_sets`` only controls the number of sets per tree.
    ``docs`` is read twice.

    A text that is null or has no words has an empty set and forms a singleton component. Null ids
    sort last, and rows with the same id but different texts are ordered by text hash. Rows with the
    same id and text get the same result. Empty input gives empty output, and other columns are
    ignored. The columns from ``ordering.doc_key_columns`` are appended as a join key to ``docs``.
    """
    similarity = _Similarity.of(shingle_words, threshold)
    documents, classes, sets = _read_corpus(docs, similarity)
    with sets, _cluster_similar_sets(sets.rows, similarity, tile_sets) as labels:
        components = _summarize_components(classes.rows, labels.rows)
    joined = salted_join(
        documents.rows, components.rows, "digest", "left", spread="node"
    )
    columns = (
        "coalesce(least_id, doc_id) AS component_id",
        "coalesce(size, 1) AS component_size",
        "coalesce(struct(doc, twin) = first, true) AS is_first",
    )
    return Checkpoint(
        joined.selectExpr("doc_id", "n_shingles", *columns, *DOC_KEY)
    ).rows


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Deduplicate ``docs``, keeping the first row of each ``near_duplicate_groups`` component."""
    duplicates = near_duplicate_groups(docs, **options).filter("component_size > 1")
    candidates, unique_docs = split_by_bloom_filter(
        pack_documents(docs), duplicates, DOC_KEY
    )
    keep_flags = duplicates.select(*DOC_KEY, "is_first").distinct()
    deduplicated = (
        candidates.join(keep_flags, DOC_KEY, "left")
        .filter("is_first IS NOT FALSE")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY doc, twin ORDER BY doc) AS copy"
        )
        .filter("is_first IS NULL OR copy = 1")
    )
    return unique_docs.select("row.*").union(deduplicated.select("row.*"))


def _find_verified_pairs(
    sets: DataFrame, similarity: _Similarity, tile_sets: int
) -> Checkpoint:
    """Return one ``(src, dst, overlap)`` row per similar pair. A tree holds at most two tiles."""

    def search(table: pa.Table) -> pa.Table:
        shingle_sets = Ragged.of_lists(table["shingles"].combine_chunks())
        masks = table["is_query"].to_numpy(), table["is_target"].to_numpy()
        matches = find_similar_pairs(shingle_sets, *masks, similarity.threshold)
        src, dst = np.sort(table["node"].to_numpy()[matches[:, :2]]).T
        return pa.table({"src": src, "dst": dst, "overlap": matches[:, 2]})

    with _blocks(sets, similarity) as members, _assign_tiles(
        members.rows, tile_sets
    ) as tiled:
        tile_pairs = tiled.rows.selectExpr(
            "*", "explode(sequence(0, n_tiles - 1)) AS other"
        )
        tasks = tile_pairs.selectExpr(
            "block",
            "node",
            "tile <= other AS is_query",
            "tile >= other AS is_target",
            "least(tile, other) AS query_tile",
            "greatest(tile, other) AS tile",
        )
        pairs = _search_per_tree(
            tasks, sets, search, "src BIGINT, dst BIGINT, overlap BIGINT"
        )
        return ShuffleCleanupCheckpoint(pairs.distinct())


class JaccardJoin(NamedTuple):
    """Similarity join result, with identical shingle sets collapsed into equivalence classes.

    ``members`` has ``(doc_id, n_shingles, class_id, n_links)`` for every row. A class contains the
    rows with the same set and is identified by its minimum ``doc_id``; ``n_links`` counts the other
    rows that a row matches, including its duplicates. ``pairs`` has one ``(left_id, right_id,
    overlap, similarity)`` row per pair of matching classes, with the smaller id on the left.
    """

    members: DataFrame
    pairs: DataFrame


def _count_class_links(classes: DataFrame, pairs: DataFrame) -> Checkpoint:
    """Return ``(digest, class_id, n_links)`` for classes whose documents have any match."""
    unpivot_expr = "stack(2, src, dst_class_size, dst, src_class_size) AS (node, n)"
    match_counts = (
        pairs.selectExpr(unpivot_expr).groupBy("node").agg(F.expr("sum(n) AS n"))
    )
    link_counts = classes.join(match_counts, "node", "left").selectExpr(
        "digest", "class_id", "class_size - 1 + coalesce(n, 0) AS n_links"
    )
    return Checkpoint(link_counts.filter("n_links > 0"))


@frees_scratch
def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = 200,
) -> JaccardJoin:
    """Find all similar pairs in ``docs``, shingling and matching as in ``near_duplicate_groups``.

    Exact duplicates add no pairs, but distinct, mutually similar texts produce quadratically many.
    All pairs are listed, in tasks of bounded size; ``near_duplicate_groups`` clusters the texts
    without enumerating them.

    A text that is null or has no words forms a singleton class with no matches. Null ids sort last,
    so a class id is null only if all its members' ids are. Rows that share an id are counted
    separately. Empty input gives two empty results, and other columns are ignored.
    """
    similarity = _Similarity.of(shingle_words, threshold)
    documents, classes, sets = _read_corpus(docs, similarity)
    with sets, _find_verified_pairs(sets.rows, similarity, tile_sets) as edges:
        endpoints = classes.rows.select("node", "class_id", "class_size", "n_shingles")
        class_pairs = Checkpoint(join_endpoints(edges.rows, endpoints, key="node")).rows
    link_counts = _count_class_links(classes.rows, class_pairs)
    members = salted_join(
        documents.rows, link_counts.rows, "digest", "left", spread="node"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )
    pairs = class_pairs.selectExpr(
        "array_sort(array(src_class_id, dst_class_id)) AS ids",
        "overlap",
        "overlap / (src_n_shingles + dst_n_shingles - overlap) AS similarity",
    ).selectExpr("ids[0] AS left_id", "ids[1] AS right_id", "overlap", "similarity")
    return JaccardJoin(Checkpoint(members).rows, pairs)
