"""Build inverted index postings, with visibility labels for each term occurrence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.sql import Sql, let
from edgewarden.functions.values import words
from edgewarden.plans.joins import salted_join
from edgewarden.plans.sizes import with_known_size, repartition_if_small
from edgewarden.sources.store import ELEMENT_KEY


def explode_term_occurrences(
    elements: DataFrame, key: Sequence[str] = ELEMENT_KEY
) -> DataFrame:
    """Return one row per term occurrence, with the element and entry visibility labels.

    ``entry`` is the entry's index in the element and ``position`` is the term's index in the entry.
    """
    return (
        repartition_if_small(elements, *key)
        .selectExpr(*key, "visibility", "posexplode(properties) AS (entry, e)")
        .filter("e.name IS NOT NULL")
        .selectExpr(
            *key,
            "visibility",
            "e.visibility AS entry_visibility",
            "entry",
            "e.name",
            "e.value_text",
        )
        .selectExpr("*", f"posexplode({words('value_text')}) AS (position, word)")
        .selectExpr("* EXCEPT (value_text, word)", "lower(word) AS term")
    )


def _element_postings(entries: Sql) -> Sql:
    """Build SQL listing each distinct term in ``entries`` with the visibility of every occurrence.

    Sorting the occurrences within the row avoids the shuffle that a ``groupBy`` would require.
    """
    occurrence = "struct(lower(word) AS term, coalesce(e.visibility, '') AS label)"
    entry_occurrences = f"transform({words('e.value_text')}, word -> {occurrence})"
    is_boundary = "NOT get(found, i).term <=> get(found, i - 1).term"
    boundaries = f"filter(sequence(0, size(found)), i -> {is_boundary})"
    postings = """transform(slice(borders, 2, size(borders)), (stop, i) -> struct(
        found[borders[i]].term AS term,
        slice(found, borders[i] + 1, stop - borders[i]).label AS entry_visibilities))"""
    sorted_occurrences = (
        f"sort_array(flatten(transform({entries}, e -> {entry_occurrences})))"
    )
    return let("found", sorted_occurrences, let("borders", boundaries, postings))


def build_document_postings(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one posting per document and term, keeping visibility labels for query-time checks."""
    postings_expr = f"inline({_element_postings('fields')})"
    postings = documents.selectExpr(
        *ELEMENT_KEY, "visibility", *extra_columns, postings_expr
    )
    return postings.selectExpr("*", "bigint(size(entry_visibilities)) AS tf")


def compute_term_statistics(postings: DataFrame) -> DataFrame:
    """Return term and document frequencies as ``(term, kind, row_key, tf, df)``."""
    term_freqs = postings.selectExpr("term", *ELEMENT_KEY, "tf")
    doc_freqs = term_freqs.groupBy("term").agg(F.expr("count(*) AS df"))
    return salted_join(term_freqs, with_known_size(doc_freqs), "term", spread="row_key")
