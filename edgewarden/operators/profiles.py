"""Property and degree statistics for index planning and skew detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.properties import (
    valid_entries,
    mark_duplicates,
    visible_entries,
)
from edgewarden.functions.values import as_numeric
from edgewarden.functions.visibility import Reader
from edgewarden.sources.store import Store


def profile_property_schema(store: Store) -> DataFrame:
    """Compute property counts and value ranges by element kind, property name and declared type.

    Duplicates are flagged within each element's row, so counting elements needs no extra shuffle.
    """
    flagged_entries = mark_duplicates(valid_entries(), by=("name", "value_type"))
    return (
        store.elements()
        .selectExpr("kind", f"inline({flagged_entries})")
        .selectExpr("*", f"{as_numeric('entry.value_text')} AS number")
        .groupBy("kind", "entry.name", "entry.value_type")
        .agg(
            F.expr("count(*) AS n_entries"),
            F.expr("count_if(is_first) AS n_elements"),
            F.expr("count_if(is_first AND NOT is_last) AS n_multi"),
            F.expr("count_if(entry.value_text IS NULL) AS n_null"),
            F.expr("count(number) AS n_numeric"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
            F.expr("max(length(entry.value_text)) AS max_length"),
        )
    )


def estimate_property_cardinalities(
    store: Store, reader: Reader, sketch_bits: int = 14
) -> DataFrame:
    """Count visible values and estimate their cardinality by element kind and property name.

    The HyperLogLog sketch has a standard error of about ``2 ** (-sketch_bits / 2)``, 0.8% by
    default, and stays small and exact for the many low-cardinality properties.
    """
    # Hash the values first: the sketch ignores empty strings, which are valid values here.
    sketch = f"hll_sketch_agg(xxhash64(value_text), {sketch_bits})"
    return (
        store.visible_to(reader)
        .elements()
        .selectExpr("kind", f"inline({visible_entries(reader)})")
        .filter("value_text IS NOT NULL")
        .groupBy("kind", "name")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr(
                f"least(hll_sketch_estimate({sketch}), count(*)) AS approx_distinct"
            ),
        )
    )


def estimate_degree_quantiles(
    edges: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate degree percentiles by label and direction, with rank error at most ``1 / accuracy``."""
    levels = ", ".join(str(int(percentile)) for percentile in percentiles)
    fractions = ", ".join(f"{int(percentile) / 100}D" for percentile in percentiles)
    return (
        edges.selectExpr("label", "stack(2, 'out', src, 'in', dst) AS (direction, id)")
        .groupBy("label", "direction", "id")
        .count()
        .groupBy("label", "direction")
        .agg(
            F.expr("count(*) AS n_vertices"),
            F.expr("max(count) AS max_degree"),
            F.expr(
                f"percentile_approx(count, array({fractions}), {accuracy}) AS degrees"
            ),
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays(array({levels}), degrees)) AS (percent, degree)",
        )
        .selectExpr(
            "label", "direction", "percent", "n_vertices", "max_degree", "degree"
        )
    )
