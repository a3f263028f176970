"""Run saved searches in bulk, each with its own user's authorizations.

Searches are equi-joined to term occurrences, so visibility labels are evaluated only for
occurrences that match a query term.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.properties import valid_entries
from edgewarden.functions.sql import Sql, quote
from edgewarden.functions.values import TERM_PATTERN, terms
from edgewarden.functions.visibility import RowReader
from edgewarden.operators.audience import Audience, in_mask
from edgewarden.plans.checkpoints import materialize
from edgewarden.plans.joins import salted_join
from edgewarden.plans.ranking import top_per_group
from edgewarden.plans.sizes import with_known_size, repartition_if_small
from edgewarden.search.postings import explode_term_occurrences
from edgewarden.sources.store import ELEMENT_KEY, Store

# BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1, BM25_B = 1.2, 0.75

_SEARCHER = RowReader("tokens")


def prepare_searches(searches: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``(search_id, tokens, phrase)`` per search. Unknown or null users get no tokens."""
    return salted_join(
        searches, users, "user_name", "left", spread="search_id"
    ).selectExpr(
        "search_id",
        "sort_array(coalesce(tokens, array())) AS tokens",
        f"{terms('query_text')} AS phrase",
    )


def _filter_visible_occurrences(
    occurrences: DataFrame, searches: DataFrame, terms_expr: Sql
) -> DataFrame:
    """Return the occurrences of each search's ``terms_expr`` terms that are visible to its user."""
    queries = searches.selectExpr(
        "search_id",
        "tokens",
        f"size({terms_expr}) AS n_terms",
        f"posexplode({terms_expr}) AS (offset, term)",
    )
    matches = salted_join(
        occurrences, queries, "term", spread="row_key", other_spread="search_id"
    )
    return matches.filter(
        f"{_SEARCHER.sees()} AND {_SEARCHER.sees('entry_visibility')}"
    )


def match_all_terms(
    occurrences: DataFrame, searches: DataFrame, key: Sequence[str] = ELEMENT_KEY
) -> DataFrame:
    """Return ``(search_id, *key, n_hits)`` for elements with a visible match for every term."""
    return (
        _filter_visible_occurrences(occurrences, searches, "array_distinct(phrase)")
        .groupBy("search_id", *key, "n_terms")
        .agg(F.expr("count(DISTINCT offset) AS n_found"), F.expr("count(*) AS n_hits"))
        .filter("n_found = n_terms")
        .selectExpr("search_id", *key, "n_hits")
    )


def match_phrases(store: Store, searches: DataFrame) -> DataFrame:
    """Return ``(search_id, kind, row_key, name, n_occurrences)`` for phrases within one entry.

    Matching terms are grouped by the phrase start position they imply. A group is a phrase match
    when its size equals the number of terms in the phrase.
    """
    return (
        _filter_visible_occurrences(
            explode_term_occurrences(store.elements()), searches, "phrase"
        )
        .groupBy(
            "search_id",
            *ELEMENT_KEY,
            "name",
            "entry",
            F.expr("position - offset"),
            "n_terms",
        )
        .count()
        .filter("count = n_terms")
        .groupBy("search_id", *ELEMENT_KEY, "name")
        .agg(F.expr("count(*) AS n_occurrences"))
    )


def _compute_entry_lengths(store: Store) -> DataFrame:
    """Return elements with ``parts``: the visibility and term count of each entry with terms."""
    n_terms = f"regexp_count(e.value_text, {quote(TERM_PATTERN)})"
    entry_length = (
        f"struct(coalesce(e.visibility, '') AS entry_visibility, {n_terms} AS length)"
    )
    lengths = (
        f"filter(transform({valid_entries()}, e -> {entry_length}), p -> p.length > 0)"
    )
    elements = repartition_if_small(store.elements(), *ELEMENT_KEY)
    return elements.selectExpr(*ELEMENT_KEY, "visibility", f"{lengths} AS parts")


def _compute_corpus_statistics(lengths: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``(tokens, n_documents, mean_length)`` for the corpus visible to each token set.

    Elements with the same visibility labels (``shape``) are pre-aggregated before any label is
    evaluated.
    """
    groups = materialize(
        lengths.selectExpr(
            "struct(visibility, sort_array(array_distinct(parts.entry_visibility))) AS shape",
            "posexplode(parts) AS (at, part)",
        )
        .groupBy("shape", "part.entry_visibility")
        .agg(
            F.expr("count_if(at = 0) AS n_elements"),
            F.expr("sum(part.length) AS length"),
        )
    )
    audience = Audience(
        searches.selectExpr("tokens").distinct(),
        groups.selectExpr(
            "explode(array(shape.visibility, entry_visibility)) AS visibility"
        ),
    )
    groups = audience.attach(groups, "shape.visibility", "readers", spread="shape")
    groups = audience.attach(
        groups, "entry_visibility", "entry_readers", spread="shape"
    )
    entry_stats = groups.withColumn("readers", F.expr("readers & entry_readers"))
    document_counts = entry_stats.groupBy("cohort", "shape").agg(
        F.expr("bit_or(readers) AS readers"), F.expr("sum(n_elements) AS n_elements")
    )
    totals_by_mask = (
        document_counts.selectExpr("cohort", "readers", "n_elements", "0L AS length")
        .union(entry_stats.selectExpr("cohort", "readers", "0L", "length"))
        .groupBy("cohort", "readers")
        .agg(F.expr("sum(n_elements) AS n_elements"), F.expr("sum(length) AS length"))
    )
    return audience.totals(
        totals_by_mask,
        spread="readers",
        n_documents=f"if({in_mask('readers')}, n_elements, 0)",
        n_terms=f"if({in_mask('readers')}, length, 0)",
    ).selectExpr(
        "tokens", "n_documents", "try_divide(n_terms, n_documents) AS mean_length"
    )


def rank_documents(store: Store, searches: DataFrame, limit: int = 10) -> DataFrame:
    """Return each search's top elements by BM25 as ``(search_id, place, kind, row_key, score)``.

    Document counts, lengths and frequencies cover only data visible to the user, so scores do not
    leak information about hidden data.
    """
    lengths = materialize(_compute_entry_lengths(store))
    term_freqs = materialize(
        _filter_visible_occurrences(
            explode_term_occurrences(store.elements()),
            searches,
            "array_distinct(phrase)",
        )
        .groupBy("search_id", "offset", *ELEMENT_KEY)
        .agg(F.expr("count(*) AS tf"))
    )
    corpus_stats = salted_join(
        searches,
        _compute_corpus_statistics(lengths, searches),
        "tokens",
        spread="search_id",
    )
    idf_weights = materialize(
        term_freqs.groupBy("search_id", "offset")
        .agg(F.expr("count(*) AS df"))
        .join(corpus_stats, "search_id")
        .selectExpr(
            "search_id",
            "offset",
            "tokens",
            "mean_length",
            "ln(1 + (n_documents - df + 0.5D) / (df + 0.5D)) AS idf",
        )
    )
    matches = salted_join(term_freqs, lengths, ELEMENT_KEY, spread="search_id")
    weighted_matches = salted_join(
        matches,
        idf_weights,
        ["search_id", "offset"],
        spread="row_key",
        profile=term_freqs,
    )
    visible_length = f"if({_SEARCHER.sees('p.entry_visibility')}, p.length, 0)"
    doc_length = f"aggregate(parts, 0L, (total, p) -> total + {visible_length})"
    length_norm = (
        f"{BM25_K1}D * ({1 - BM25_B}D + {BM25_B}D * {doc_length} / mean_length)"
    )
    scores = weighted_matches.groupBy("search_id", *ELEMENT_KEY).agg(
        F.expr(f"sum(idf * {BM25_K1 + 1}D * tf / (tf + {length_norm})) AS score")
    )
    # Round scores so that floating-point summation order does not affect the ranking.
    top_hits = top_per_group(
        scores, "search_id", "round(score, 9) DESC, kind, row_key", limit
    )
    return top_hits.selectExpr("search_id", "place", *ELEMENT_KEY, "score")


def expand_hits(store: Store, searches: DataFrame) -> DataFrame:
    """Return the visible out-neighbors of each search's matching vertices, via visible edges.

    The result has one row per ``(search_id, row_key)`` with ``n_edges``, ``n_sources`` and
    ``is_hit``.
    """
    matches = match_all_terms(
        explode_term_occurrences(store.vertices, ["row_key"]), searches, ["row_key"]
    )
    hits = materialize(matches.selectExpr("search_id", "row_key"))
    tokens = searches.selectExpr("search_id", "tokens")

    def filter_visible(df: DataFrame) -> DataFrame:
        with_tokens = salted_join(
            df, tokens, "search_id", spread="row_key", profile=hits
        )
        return with_tokens.filter(_SEARCHER.sees())

    sources = hits.withColumnRenamed("row_key", "out_key")
    neighbors = with_known_size(
        filter_visible(salted_join(store.edges, sources, "out_key", spread="row_key"))
        .groupBy("search_id", F.expr("in_key AS row_key"))
        .agg(
            F.expr("count(*) AS n_edges"),
            F.expr("count(DISTINCT out_key) AS n_sources"),
        )
    )
    vertex_visibility = store.vertices.selectExpr("row_key", "visibility")
    return (
        filter_visible(
            salted_join(neighbors, vertex_visibility, "row_key", spread="search_id")
        )
        .join(hits.selectExpr("*", "true AS hit"), ["search_id", "row_key"], "left")
        .selectExpr(
            "search_id", "row_key", "n_edges", "n_sources", "hit IS NOT NULL AS is_hit"
        )
    )
