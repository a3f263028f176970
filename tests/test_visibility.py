import random
from itertools import combinations, product

import pytest

from edgewarden import Reader
from edgewarden.functions.visibility import RowReader, is_well_formed, rename_token
from edgewarden.jobs.access import visibility_normal_form
from edgewarden.operators.audience import Audience, in_mask
from tests.support.brute_force import evaluate_label
from tests.support.compare import assert_same_rows, make_df
from tests.support.odd_tables import MALFORMED_LABELS, write_parquet_tables


def generate_random_label(rng, depth, tokens=("a", "b", "ab", "a.b")):
    operands = [
        (
            f"({generate_random_label(rng, depth - 1, tokens)})"
            if depth and rng.random() < 0.55
            else rng.choice(tokens)
        )
        for _ in range(rng.randint(1, 3))
    ]
    return rng.choice("&|").join(operands)


def corrupt_label(rng, label):
    index = rng.randrange(len(label))
    return (
        label[:index]
        + rng.choice(["&", "|", "(", ")", "", " ", "~"])
        + label[index + 1 :]
    )


def test_label_evaluation_matches_reference_parser(spark):
    rng = random.Random(1)
    labels = [
        "".join(chars)
        for length in range(7)
        for chars in product("ab&|()", repeat=length)
    ]
    labels += [generate_random_label(rng, depth % 9) for depth in range(3000)]
    labels += [
        corrupt_label(rng, generate_random_label(rng, depth % 7))
        for depth in range(3000)
    ]
    labels += [
        None,
        "aXb",
        "a\n",
        "#",
        "~",
        "(" * 150 + "a" + ")" * 150,
        *MALFORMED_LABELS,
    ]
    labels += ["|".join(["b"] * n + ["a"]) for n in (250, 20_000)] + [
        "&".join(["(a)"] * 20_000)
    ]
    labels_df = make_df(spark, [(label,) for label in labels], "visibility STRING")
    evaluated_df = labels_df.repartition(8).selectExpr(
        "visibility",
        is_well_formed(),
        Reader("a", "a.b", " b", "").sees(),
        RowReader("array('a', 'a.b', ' b', '#')").sees(),
        Reader().sees(),
        RowReader("CAST(NULL AS ARRAY<STRING>)").sees(),
    )
    for label, *actual in evaluated_df.collect():
        expected = evaluate_label(label, {"a", "a.b"})
        assert actual == [
            expected is not None,
            *[bool(expected)] * 2,
            *[not label] * 2,
        ], label


def test_multi_cohort_audience_matches_per_reader_visibility(spark):
    rng, tokens = random.Random(2), list("abcdefg")
    readers = [(n, rng.sample(tokens, n % 7)) for n in range(150)]
    labels = {generate_random_label(rng, 3, tokens) for _ in range(60)} | {
        "",
        None,
        "a&b|c",
        "z",
    }
    labels_df = make_df(spark, [(label,) for label in labels], "visibility STRING")
    audience = Audience(
        make_df(spark, readers, "n INT, tokens ARRAY<STRING>").coalesce(1), labels_df
    )
    masks = audience.attach(labels_df, "visibility", "readers", spread="visibility")
    assert_same_rows(
        audience.unpack(masks, spread="visibility")
        .filter(in_mask("readers"))
        .select("n", "visibility"),
        [
            (n, label)
            for n, auths in readers
            for label in labels
            if evaluate_label(label, auths)
        ],
    )


def test_normal_forms_are_minimal_satisfying_token_sets(spark, tmp_path):
    rng = random.Random(3)
    tokens = ["A", "a", "a-b", "ab", "b"]
    labels = [generate_random_label(rng, 4, tokens) for _ in range(150)] + [
        "",
        "a|(a&b)",
        *MALFORMED_LABELS,
    ]
    invalid_properties = [None, {"name": None, "visibility": "unnamed"}]
    vertices = [
        {
            "visibility": label,
            "properties": [{"name": "x", "visibility": None}, *invalid_properties],
        }
        for label in labels
    ]
    folder = write_parquet_tables(
        tmp_path, {"store_vertices": vertices, "store_edges": []}
    )

    def build_expected_row(label):
        n_uses = labels.count(label) + (0 if label else len(labels))
        if evaluate_label(label, ()) is None:
            return label, n_uses, False, None, None
        satisfying_sets = [
            s
            for n in range(6)
            for s in combinations(tokens, n)
            if evaluate_label(label, s)
        ]
        minimal_sets = [
            s
            for s in satisfying_sets
            if not any(set(other) < set(s) for other in satisfying_sets)
        ]
        return (
            label,
            n_uses,
            True,
            len(minimal_sets),
            "|".join(sorted("&".join(s) for s in minimal_sets)),
        )

    assert_same_rows(
        visibility_normal_form(spark, folder), map(build_expected_row, set(labels))
    )


def test_rename_token_replaces_only_whole_tokens_in_well_formed_labels(spark):
    cases = [("a.b|(a.b&x)", "new|(new&x)"), ("aXb", "aXb"), ("a.b1&xa.b", "a.b1&xa.b")]
    cases += [("a.b&", "a.b&"), ("", ""), (None, None)]
    labels_df = make_df(spark, cases, "before STRING, after STRING")
    assert_same_rows(
        labels_df.selectExpr("before", rename_token("before", "a.b", "new")), cases
    )


@pytest.mark.parametrize("token", ["", "a b", "a|b", "$1", None])
def test_rename_token_rejects_invalid_tokens(token):
    with pytest.raises(ValueError):
        rename_token("visibility", "vis1", token)
    with pytest.raises(ValueError):
        rename_token("visibility", token, "vis1")
