"""Validate and normalize a store's visibility labels, and rename their tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.properties import entry_labels, with_visibility
from edgewarden.functions.visibility import (
    minimal_token_sets,
    is_well_formed,
    rename_token,
)
from edgewarden.sources.store import ELEMENT_KEY, Store


def label_normal_forms(store: Store) -> DataFrame:
    """Return each distinct label with its usage count and the minimal token sets granting access.

    Equivalent labels share a ``normal_form``, which is null for malformed labels.
    """
    normal_form = "array_join(sort_array(transform(sets, tokens -> array_join(tokens, '&'))), '|')"
    return (
        store.elements()
        .selectExpr(f"explode(concat(array(visibility), {entry_labels()})) AS label")
        .groupBy(F.expr("coalesce(label, '') AS visibility"))
        .agg(F.expr("count(*) AS n_uses"))
        .selectExpr(
            "*",
            f"if({is_well_formed()}, {minimal_token_sets('visibility')}, NULL) AS sets",
        )
        .selectExpr(
            "visibility",
            "n_uses",
            "sets IS NOT NULL AS is_valid",
            "array_size(sets) AS n_sets",
            f"{normal_form} AS normal_form",
        )
    )


def with_token_renamed(store: Store, old: str, new: str) -> Store:
    """Return the full store with token ``old`` replaced by ``new`` in every well-formed label."""
    renamed_entry = with_visibility("e", rename_token("e.visibility", old, new))
    updates = {
        "visibility": F.expr(rename_token("visibility", old, new)),
        "properties": F.expr(
            f"transform(properties, e -> if(e.name IS NULL, e, {renamed_entry}))"
        ),
    }
    return store.transform(lambda df: df.withColumns(updates))


def find_token_rename_effects(store: Store, old: str, new: str) -> DataFrame:
    """Return the elements ``with_token_renamed`` would modify, with a summary of the changes."""
    changed_labels = (
        f"filter({entry_labels()}, own -> {rename_token('own', old, new)} != own)"
    )
    effect = f"struct({rename_token('visibility', old, new)} AS renamed, size({changed_labels}) AS n)"
    # The inline generator evaluates both values once, so the filter does not recompute them.
    return (
        store.elements()
        .selectExpr(*ELEMENT_KEY, "visibility AS stored", f"inline(array({effect}))")
        .selectExpr(
            *ELEMENT_KEY,
            "coalesce(renamed, '') AS visibility",
            "NOT renamed <=> stored AS element_changed",
            "n AS n_entries_changed",
        )
        .filter("element_changed OR n_entries_changed > 0")
    )
