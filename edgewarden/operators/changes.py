"""Apply element-level change logs (puts and deletes) and property upserts to a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.properties import (
    ENTRY_FIELDS,
    EMPTY_ENTRIES,
    make_entry,
    entry_names,
)
from edgewarden.plans.checkpoints import materialize
from edgewarden.plans.joins import salted_join
from edgewarden.plans.ranking import latest_per_key
from edgewarden.plans.sizes import broadcast_if_small, with_known_size
from edgewarden.sources.store import ELEMENT_KEY, IS_KNOWN_KIND, Store

CHANGE_STATUS_EXPR = f"""CASE
    WHEN NOT {IS_KNOWN_KIND} THEN 'bad_kind'
    WHEN NOT coalesce(op IN ('put', 'delete'), false) THEN 'bad_op'
    WHEN row_key IS NULL THEN 'no_key'
    WHEN kind = 'edge' AND op = 'put' AND (label IS NULL OR out_key IS NULL OR in_key IS NULL)
        THEN 'bad_edge'
    ELSE 'accepted' END"""
IS_VALID_CHANGE = f"{CHANGE_STATUS_EXPR} = 'accepted'"
IS_VALID_UPDATE = f"{IS_KNOWN_KIND} AND row_key IS NOT NULL AND name IS NOT NULL"


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return invalid changes, deduplicated by ``change_id``, with the reason in ``status``."""
    rejected = changes.selectExpr("*", f"{CHANGE_STATUS_EXPR} AS status").filter(
        "status != 'accepted'"
    )
    return rejected.dropDuplicates(["change_id"])


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per element, ordered by ``changed_at``, then ``change_id``.

    Out-of-order and duplicate deliveries do not affect the result. On a streaming DataFrame this
    is a stateful aggregation.
    """
    return latest_per_key(
        changes.filter(IS_VALID_CHANGE), ELEMENT_KEY, "struct(changed_at, change_id)"
    )


def apply_changes(store: Store, latest_changes: DataFrame) -> Store:
    """Return the store with ``latest_changes`` applied. Vertex deletes do not cascade to edges."""
    unchanged = store.elements().join(
        latest_changes.selectExpr(*ELEMENT_KEY), ELEMENT_KEY, "left_anti"
    )
    puts = latest_changes.filter("op = 'put'").withColumnRenamed(
        "changed_at", "written_at"
    )
    return Store.from_elements(unchanged.union(puts.selectExpr(*unchanged.columns)))


def classify_element_origins(
    before: Store, after: Store, latest_changes: DataFrame
) -> DataFrame:
    """Tag each element of ``after`` with an ``origin``: ``kept``, ``updated`` or ``inserted``."""
    put_keys = latest_changes.filter("op = 'put'").selectExpr(*ELEMENT_KEY)
    replaced = before.elements().join(put_keys, ELEMENT_KEY, "left_semi")
    put_origins = put_keys.join(
        replaced.selectExpr(*ELEMENT_KEY, "'updated' AS origin"), ELEMENT_KEY, "left"
    ).fillna({"origin": "inserted"})
    origins = after.elements().join(
        broadcast_if_small(put_origins), ELEMENT_KEY, "left"
    )
    return origins.fillna({"origin": "kept"})


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates with an invalid kind, null row key or null property name."""
    return updates.filter(f"NOT ({IS_VALID_UPDATE})").distinct()


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update per element and name, by ``updated_at``, then ``update_id``."""
    valid_updates = updates.filter(IS_VALID_UPDATE).fillna({"visibility": ""})
    return latest_per_key(
        valid_updates, [*ELEMENT_KEY, "name"], "struct(updated_at, update_id)"
    )


def upsert_properties(store: Store, latest_updates: DataFrame) -> Store:
    """Upsert properties, replacing all entries with the same name. Missing elements are skipped."""
    # There is one update per name, so a collected list never exceeds the final property list in size.
    new_entries = materialize(
        salted_join(
            latest_updates,
            store.elements().selectExpr(*ELEMENT_KEY),
            ELEMENT_KEY,
            spread="update_id",
        )
        .groupBy(*ELEMENT_KEY)
        .agg(F.expr(f"sort_array(collect_list({make_entry(*ENTRY_FIELDS)})) AS added"))
        .selectExpr("*", "added.name AS names")
    )
    unchanged_entries = (
        f"filter(coalesce(properties, {EMPTY_ENTRIES}), "
        "e -> array_contains(names, e.name) IS NOT TRUE)"
    )
    merged_entries = F.expr(
        f"if(added IS NULL, properties, concat({unchanged_entries}, added))"
    )
    return Store.from_elements(
        store.elements()
        .join(new_entries, ELEMENT_KEY, "left")
        .withColumn("properties", merged_entries)
    )


def get_update_outcomes(
    before: Store, after: Store, latest_updates: DataFrame
) -> DataFrame:
    """Return each update with its ``action`` and the element's resulting entry count."""
    updated_keys = latest_updates.selectExpr(*ELEMENT_KEY).distinct()

    def select_updated_elements(store: Store, *columns: str) -> DataFrame:
        elements = store.elements().join(updated_keys, ELEMENT_KEY, "left_semi")
        return elements.selectExpr(*ELEMENT_KEY, *columns)

    existing_names = select_updated_elements(
        before, f"explode(array_distinct({entry_names()})) AS name", "true AS had"
    )
    entry_counts = select_updated_elements(after, f"size({entry_names()}) AS n_entries")
    updates_with_counts = salted_join(
        latest_updates,
        with_known_size(entry_counts),
        ELEMENT_KEY,
        "left",
        spread="update_id",
    )
    return updates_with_counts.join(
        existing_names, [*ELEMENT_KEY, "name"], "left"
    ).selectExpr(
        *ELEMENT_KEY,
        "name",
        "update_id",
        "prop_key",
        "value_text",
        "visibility",
        "CASE WHEN n_entries IS NULL THEN 'no_element' WHEN had THEN 'replaced' ELSE 'added' END "
        "AS action",
        "n_entries",
    )
