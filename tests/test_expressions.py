from edgewarden import Reader
from edgewarden.functions.properties import (
    ENTRY_TYPE,
    property_values,
    visible_entries,
    resolve_properties,
    with_property,
)
from edgewarden.functions.sql import quote
from edgewarden.functions.values import as_long_id, as_numeric, as_whole, terms
from tests.support.compare import make_df


def evaluate_expression(spark, build_expr, texts):
    df = make_df(spark, [(text,) for text in texts], "text STRING")
    return dict(df.selectExpr("text", build_expr("text")).collect())


def test_quote_escapes_quotes_backslashes_and_variables(spark):
    # Synthetic SQL injection attempts that try to break out of a string literal.
    texts = [
        "' OR true --",
        "\\",
        "\\'",
        "${spark.app.name}",
        "a\nb",
        "ü🌱",
        "\\u0041",
        "",
        None,
    ]
    assert list(spark.sql(f"SELECT {', '.join(map(quote, texts))}").first()) == texts


def test_numeric_parsing_is_strict(spark):
    invalid = dict.fromkeys([" 1", "1\n", "1e3", "NaN", "４２", "", ".5", "1.", None])
    decimals = {"-1.25": -1.25, "007": 7.0, "+1": None, "1234567890": None, **invalid}
    integers = {"-12": -12, "999999999": 999999999, "1.0": None, **invalid}
    long_ids = {
        "+7": 7,
        "0" * 30 + "7": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        **invalid,
    }
    assert evaluate_expression(spark, as_numeric, decimals) == decimals
    assert evaluate_expression(spark, as_whole, integers) == integers
    assert evaluate_expression(spark, as_long_id, long_ids) == long_ids


def test_terms_tokenizes_before_lowercasing(spark):
    expected = {
        "Ärger, a_b\t４２🌱橡木": ["ärger", "a", "b", "４２", "橡木"],
        "İz": ["i̇z"],
        "word " * 30_000: ["word"] * 30_000,
        "?!": [],
        None: [],
    }
    assert evaluate_expression(spark, terms, expected) == expected


def test_property_resolves_to_last_visible_entry_even_if_value_is_null(spark):
    entries = [
        {"name": "a", "value_text": "first"},
        None,
        {"name": "b", "value_text": "shown"},
        {"name": None, "value_text": "unnamed"},
        {"name": "a", "value_text": None, "visibility": "staff"},
        {"name": "b", "value_text": "hidden", "visibility": "sealed"},
    ]
    many_entries = [
        {"name": f"n{n % 5000}", "value_text": str(n)} for n in range(10_000)
    ]
    df = make_df(
        spark, [(entries,), (None,), (many_entries,)], f"properties ARRAY<{ENTRY_TYPE}>"
    )
    resolved_df = df.selectExpr(
        property_values(resolve_properties(visible_entries(Reader("staff"))))
    )
    assert [row[0] for row in resolved_df.collect()] == [
        {"a": None, "b": "shown"},
        {},
        {f"n{n}": str(n + 5000) for n in range(5000)},
    ]


def test_with_property_overwrites_value_and_handles_null_map(spark):
    properties = [("age", {"value_text": "1"}), ("Age", {"value_text": "2"})]
    df = make_df(
        spark, [(properties,), (None,)], f"properties MAP<STRING, {ENTRY_TYPE}>"
    )
    update_expr = with_property("age", "9", properties=with_property("age", "8"))
    assert [
        row[0] for row in df.selectExpr(property_values(update_expr)).collect()
    ] == [
        {"age": "9", "Age": "2"},
        {"age": "9"},
    ]
