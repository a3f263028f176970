"""SQL expressions for dynamic properties in their stored (array) and loaded (map) forms.

Each element stores an array of property *entries*. Names may repeat, and each entry has its own
visibility label. Loading deduplicates them into a map from name to the last visible entry.
All operations are row-local, so none requires a shuffle.
"""

from collections.abc import Sequence

from edgewarden.functions.sql import Sql, let, quote
from edgewarden.functions.visibility import Reader, RowReader

ENTRY_FIELDS = ("name", "prop_key", "value_type", "value_text", "visibility")
ENTRY_TYPE = f"STRUCT<{', '.join(f'{field}: STRING' for field in ENTRY_FIELDS)}>"
EMPTY_ENTRIES = f"CAST(array() AS ARRAY<{ENTRY_TYPE}>)"
EMPTY_PROPERTIES = f"CAST(map() AS MAP<STRING, {ENTRY_TYPE}>)"


def make_entry(
    name: Sql, prop_key: Sql, value_type: Sql, value_text: Sql, visibility: Sql
) -> Sql:
    """Build a property entry struct from its five fields."""
    fields = zip(ENTRY_FIELDS, (name, prop_key, value_type, value_text, visibility))
    return f"named_struct({', '.join(f'{quote(field)}, {value}' for field, value in fields)})"


def with_visibility(entry: Sql, visibility: Sql) -> Sql:
    """Return ``entry`` with its visibility label replaced."""
    return make_entry(*(f"{entry}.{field}" for field in ENTRY_FIELDS[:-1]), visibility)


def valid_entries(entries: Sql = "properties") -> Sql:
    """Filter out null entries and entries with a null name."""
    return f"filter(coalesce({entries}, {EMPTY_ENTRIES}), _entry -> _entry.name IS NOT NULL)"


def entry_names(entries: Sql = "properties") -> Sql:
    """Return the entry names. Unlike ``valid_entries``, this lets the scan prune value fields."""
    return f"array_compact(coalesce({entries}.name, array()))"


def entry_labels(entries: Sql = "properties") -> Sql:
    """Return each entry's visibility label (``''`` if null), scanning only names and labels."""
    label_lambda = "(_name, _label) -> if(_name IS NULL, NULL, coalesce(_label, ''))"
    labels = f"zip_with({entries}.name, {entries}.visibility, {label_lambda})"
    return f"array_compact(coalesce({labels}, array()))"


def visible_entries(
    reader: Reader | RowReader,
    entries: Sql = "properties",
    names: Sequence[str] | None = None,
) -> Sql:
    """Return the entries visible to ``reader``, in order, optionally filtered to ``names``."""
    if names is None:
        name_filter = "_entry.name IS NOT NULL"
    elif names:
        name_filter = (
            f"coalesce(_entry.name IN ({', '.join(map(quote, names))}), false)"
        )
    else:
        return EMPTY_ENTRIES
    is_visible = reader.sees("_entry.visibility")
    return f"filter(coalesce({entries}, {EMPTY_ENTRIES}), _entry -> {name_filter} AND {is_visible})"


def mark_duplicates(entries: Sql, by: Sequence[str] = ("name",)) -> Sql:
    """Flag the first and last entry per ``by`` key, as ``(place, entry, is_first, is_last)``.

    ``place`` is the 1-based input position. Sorting keeps the cost near linear for large arrays.
    """
    key = ", ".join(f"_entry.{field}" for field in by)
    keyed = f"named_struct('key', struct({key}), 'place', _at + 1, 'entry', _entry)"
    flagged = """transform(_runs, (_item, _at) -> named_struct(
        'place', _item.place,
        'entry', _item.entry,
        'is_first', NOT _item.key <=> get(_runs, _at - 1).key,
        'is_last', NOT _item.key <=> get(_runs, _at + 1).key))"""
    return let(
        "_runs", f"sort_array(transform({entries}, (_entry, _at) -> {keyed}))", flagged
    )


def resolve_properties(entries: Sql) -> Sql:
    """Deduplicate the visible ``entries`` into a map from each name to its last entry."""
    last_per_name = (
        f"filter({mark_duplicates('_all')}, _marked -> _marked.is_last).entry"
    )
    has_unique_names = "size(_all) < 2 OR size(array_distinct(_all.name)) = size(_all)"
    deduplicated = let(
        "_all", entries, f"if({has_unique_names}, _all, {last_per_name})"
    )
    return let("_winners", deduplicated, "map_from_arrays(_winners.name, _winners)")


def property_value(name: str, properties: Sql = "properties") -> Sql:
    """Return the string value of a loaded property, or null if it is missing."""
    return f"{properties}[{quote(name)}].value_text"


def property_values(properties: Sql = "properties") -> Sql:
    """Convert loaded properties to a map from name to string value."""
    return f"transform_values({properties}, (_name, _entry) -> _entry.value_text)"


def with_property(
    name: str,
    value: Sql,
    value_type: str = "string",
    visibility: str = "",
    properties: Sql = "properties",
) -> Sql:
    """Upsert ``name`` into the property map, setting it to the expression ``value``."""
    key = quote(name)
    entry = make_entry(
        key, key, quote(value_type), f"CAST({value} AS STRING)", quote(visibility)
    )
    existing = f"coalesce({properties}, {EMPTY_PROPERTIES})"
    other_properties = f"map_filter({existing}, (_name, _entry) -> _name != {key})"
    return f"map_concat({other_properties}, map({key}, {entry}))"


def overlay_properties(primary: Sql, fallback: Sql) -> Sql:
    """Merge two property maps, preferring ``primary`` on conflicts. ``fallback`` may be null."""
    is_new = f"(_name, _entry) -> NOT map_contains_key({primary}, _name)"
    return f"map_concat({primary}, map_filter(coalesce({fallback}, {EMPTY_PROPERTIES}), {is_new}))"
