import random
from itertools import combinations

import pytest

from edgewarden.algorithms import similarity
from edgewarden.algorithms.similarity import similar_items, top_partners
from tests.support import brute_force
from tests.support.compare import assert_same_rows, make_df

MEMBERSHIP_SCHEMA = "item BIGINT, grp BIGINT"


def generate_skewed_memberships():
    rng = random.Random(5)
    sizes = [110, 80, 60, 30, 12] + [rng.randint(1, 5) for _ in range(70)]
    return [
        (item, group)
        for group, n in enumerate(sizes)
        for item in rng.sample(range(120), n)
    ]


def test_top_partners_are_exact_with_skewed_groups(spark, as_if_large):
    memberships = generate_skewed_memberships()
    top_k = top_partners(make_df(spark, memberships, MEMBERSHIP_SCHEMA), 5)
    assert_same_rows(top_k, brute_force.top_partners(memberships, 5))


def test_top_partners_are_exact_when_exclusions_exhaust_candidate_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_ROWS", 20)
    monkeypatch.setattr(similarity, "SHORTLIST_SPARES", 6)
    rng = random.Random(6)
    memberships = generate_skewed_memberships()
    excluded = {
        (a, b) for a in range(120) for b in range(120) if rng.random() < a / 125
    }
    top_k = top_partners(
        make_df(spark, memberships, MEMBERSHIP_SCHEMA),
        4,
        weight="1000 DIV size",
        excluded=make_df(spark, excluded, "item BIGINT, partner BIGINT"),
    )
    assert_same_rows(
        top_k, brute_force.top_partners(memberships, 4, lambda n: 1000 // n, excluded)
    )


def test_avoids_self_join_on_groups_containing_all_items(spark):
    # Self-joining either of the two large groups would produce ten billion rows.
    large_groups = spark.range(100_000).selectExpr(
        "id AS item", "explode(array(-1L, -2L)) AS grp"
    )
    pair_groups = spark.range(100_000).selectExpr(
        "id", "explode(array(id DIV 2, id DIV 2 + 50000))"
    )
    memberships = large_groups.union(pair_groups)
    top_k = top_partners(memberships, 2).filter("item = 501")
    assert_same_rows(top_k, [(501, 500, 4, 1), (501, 0, 2, 2)])
    assert similar_items(memberships, 0.4, 2).filter("jaccard = 1").count() == 50_000


@pytest.mark.parametrize(("min_jaccard", "min_shared"), [(0.4, 2), (0.25, 1), (1, 1)])
def test_similar_items_match_brute_force(spark, min_jaccard, min_shared):
    memberships = generate_skewed_memberships()
    groups = brute_force.successors(memberships)
    pairs = [
        (
            a,
            b,
            len(groups[a] & groups[b]),
            len(groups[a] & groups[b]) / len(groups[a] | groups[b]),
        )
        for a, b in combinations(sorted(groups), 2)
    ]
    assert_same_rows(
        similar_items(
            make_df(spark, memberships, MEMBERSHIP_SCHEMA), min_jaccard, min_shared
        ),
        [pair for pair in pairs if pair[2] >= min_shared and pair[3] >= min_jaccard],
    )


def test_prunes_most_candidate_pairs_from_overlapping_hubs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_ROWS", 20)
    rng = random.Random(7)
    clusters = [range(start, start + 6) for start in range(0, 3000, 6)]
    hubs = [
        [item for cluster in rng.sample(clusters, 15) for item in cluster]
        for _ in range(200)
    ]
    hubs = [[*hub, 3000 + i % 40] for i, hub in enumerate(hubs)]
    memberships = [
        (item, group) for group, items in enumerate(clusters + hubs) for item in items
    ]
    pair_counts = []

    def spy_on_pairs(*args, original_pairs=similarity._pairs):
        pair_counts.append(original_pairs(*args).count())
        return original_pairs(*args)

    monkeypatch.setattr(similarity, "_pairs", spy_on_pairs)
    top_k = top_partners(make_df(spark, memberships, MEMBERSHIP_SCHEMA), 5)
    assert_same_rows(top_k, brute_force.top_partners(memberships, 5))
    assert sum(pair_counts) < sum(len(hub) ** 2 for hub in hubs) / 20
