"""Detect drift between an index and its expected documents, and plan repairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.plans.checkpoints import materialize
from edgewarden.plans.joins import salted_join
from edgewarden.sources.store import ELEMENT_KEY

_NORMALIZED_FIELDS = """transform(
    filter(coalesce(fields, array()), f -> f.name IS NOT NULL AND f.value_text IS NOT NULL),
    f -> array(f.name, f.value_text, coalesce(f.visibility, '')))"""
# Serialize to JSON first, because Spark's hash functions ignore nulls and array boundaries.
_DIGEST = f"""xxhash64(to_json(
    concat(array(array(label, out_key, in_key, coalesce(visibility, ''))), {_NORMALIZED_FIELDS})))"""
_DRIFT_TYPE = """CASE
    WHEN n_documents = 0 THEN 'missing'
    WHEN n_fields IS NULL THEN 'orphaned'
    WHEN differs THEN 'stale'
    WHEN n_documents > 1 THEN 'duplicate' END"""


def find_drift(expected: DataFrame, indexed: DataFrame) -> DataFrame:
    """Return ``(kind, row_key, drift, n_documents, n_fields)`` for each out-of-sync element.

    Null and empty visibilities compare equal, and fields without a name or value are ignored.
    Documents are hashed to 64-bit digests during the scan and compared in a single aggregation, so
    no text is shuffled and an element may have any number of indexed documents.
    """
    digests = expected.selectExpr(
        *ELEMENT_KEY, f"{_DIGEST} AS digest", "size(fields) AS n_fields"
    )
    return (
        digests.union(indexed.selectExpr(*ELEMENT_KEY, _DIGEST, "NULL"))
        .groupBy(*ELEMENT_KEY)
        .agg(
            F.expr("min(digest) != max(digest) AS differs"),
            F.expr("count_if(n_fields IS NULL) AS n_documents"),
            F.expr("max(n_fields) AS n_fields"),
        )
        .selectExpr(*ELEMENT_KEY, f"{_DRIFT_TYPE} AS drift", "n_documents", "n_fields")
        .filter("drift IS NOT NULL")
    )


def plan_repairs(expected: DataFrame, indexed: DataFrame) -> DataFrame:
    """Return the minimal set of writes that resolves all drift, each with its ``action``.

    For each element, the correct document with the lowest ``document_id`` is kept. Every other
    document gets a ``delete`` with its id, and an element left without one gets a ``put`` with the
    columns of ``expected``. Only digests are compared; document text is fetched only for puts.
    """
    expected_digests = expected.selectExpr(*ELEMENT_KEY, f"{_DIGEST} AS digest")
    actual = materialize(
        indexed.selectExpr(*ELEMENT_KEY, f"{_DIGEST} AS digest", "document_id")
    )
    mismatches = materialize(
        actual.selectExpr("*", "false AS is_wanted")
        .union(expected_digests.selectExpr("*", "NULL", "true"))
        .groupBy(*ELEMENT_KEY, "digest")
        .agg(
            F.expr("count_if(NOT is_wanted) AS n_documents"),
            F.expr("if(bool_or(is_wanted), min(document_id), NULL) AS kept_id"),
        )
        .filter("n_documents != 1 OR kept_id IS NULL")
    )
    deletes = (
        salted_join(actual, mismatches, [*ELEMENT_KEY, "digest"], spread="document_id")
        .filter("NOT document_id <=> kept_id")
        .selectExpr("'delete' AS action", *ELEMENT_KEY, "document_id")
    )
    puts = expected.join(mismatches.filter("n_documents = 0"), ELEMENT_KEY, "semi")
    return deletes.unionByName(
        puts.selectExpr("'put' AS action", "*"), allowMissingColumns=True
    )
