"""Small helpers for composing SQL expressions."""

Sql = str


def quote(text: str | None) -> Sql:
    """Return a SQL string literal. ``$`` is escaped to prevent Spark's ``${...}`` substitution."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def deterministic_uniform(*keys: Sql) -> Sql:
    """Hash ``keys`` to a pseudorandom number in the open interval (0, 1).

    Unlike ``rand()``, the result is stable across repartitioning and task retries.
    """
    return f"((shiftrightunsigned(xxhash64({', '.join(keys)}), 12) + 0.5D) / {2**52}D)"
