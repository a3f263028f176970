"""Item similarity based on shared groups, such as products by buyers or vertices by neighbours.

The input is ``memberships``: distinct ``(item, grp)`` rows of bigints. A self-join within a group is
quadratic in the group's size, so both operators avoid it for the largest groups while still
returning exact results.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from edgewarden.functions.sql import Sql
from edgewarden.plans.checkpoints import Checkpoint, frees_scratch, materialize
from edgewarden.plans.joins import TILE_ROWS, join_endpoints, salted_join, tiled_join
from edgewarden.plans.ranking import MAX_PER_GROUP, top_per_group
from edgewarden.plans.sizes import with_known_size

# Hot-group membership is stored as a bitmask in a single bigint.
MAX_HOT_GROUPS = 63
# Extra candidates kept in each shortlist to allow for excluded partners.
SHORTLIST_SPARES = 100
_PAIR_KEYS = ["item", "partner"]


def _with_group_sizes(memberships: DataFrame) -> DataFrame:
    sizes = memberships.groupBy("grp").agg(F.expr("count(*) AS size"))
    return salted_join(memberships, sizes, "grp", spread="item")


def _pairs(members: DataFrame, partners: DataFrame) -> DataFrame:
    """Return one ``(item, partner, score, shared)`` row per common group, including self-pairs.

    ``score`` is the group's weight and ``shared`` is the bitmask of hot groups containing both items.
    """
    partner_rows = partners.selectExpr(
        "item AS partner", "class AS partner_class", "grp", "size"
    )
    joined = tiled_join(members, partner_rows, "grp", size="size", spread="partner")
    return joined.selectExpr(
        *_PAIR_KEYS, "weight AS score", "class & partner_class AS shared"
    )


def _select_hot_groups(members: DataFrame) -> list[Row]:
    """Return the ``n_hot`` largest groups, choosing ``n_hot`` to minimise the estimated pair count.

    The items of each hot group fall into at most ``2 ** (n_hot - 1)`` classes.
    """
    large_groups = (
        members.filter(f"size > {TILE_ROWS}")
        .selectExpr("grp", "size", "weight")
        .distinct()
    )
    groups = large_groups.orderBy(F.desc("size"), "grp").take(MAX_HOT_GROUPS)

    def estimate_pair_count(n_hot: int) -> int:
        n_class_pairs = sum(
            min(group.size, 2 ** (n_hot - 1)) ** 2 for group in groups[:n_hot]
        )
        return n_class_pairs + sum(group.size**2 for group in groups[n_hot:])

    return groups[: min(range(len(groups) + 1), key=estimate_pair_count)]


class _HotGroupScorer:
    """Computes hot-group scores per ``class``, a set of items that belong to the same hot groups."""

    def __init__(self, members: DataFrame, hot_groups: list[Row]):
        ids = ", ".join(f"{group.grp}L" for group in hot_groups)
        is_hot = f"grp IN ({ids})"
        mask = F.expr(
            f"bit_or(shiftleft(1L, int(array_position(array({ids}), grp)) - 1)) AS class"
        )
        self._classes = materialize(members.filter(is_hot).groupBy("item").agg(mask))
        members_with_class = materialize(
            salted_join(members, self._classes, "item", "left", spread="grp").fillna(0)
        )
        self._members = members_with_class.filter(is_hot)
        self.other_members = members_with_class.filter(f"NOT {is_hot}")
        self.score: Sql = " + ".join(
            f"getbit(shared, {bit}) * {group.weight}L"
            for bit, group in enumerate(hot_groups)
        )

    def _shortlists(self, top_k: int) -> DataFrame:
        """Return ``(class, place, partner, shared)`` for each class's ``top_k`` by hot-group score."""
        top_items = materialize(top_per_group(self._classes, "class", "item", top_k))
        # Represent each class by its smallest item, which also breaks ties between classes.
        representatives = top_items.filter("place = 1").selectExpr("item", "class")
        representative_members = self._members.join(
            representatives, "item", "left_semi"
        ).drop("size")
        representative_members = materialize(_with_group_sizes(representative_members))
        order_by = f"{self.score} DESC, partner"
        class_pairs = (
            _pairs(representative_members, representative_members)
            .drop("score")
            .distinct()
        )
        class_pairs = materialize(top_per_group(class_pairs, "item", order_by, top_k))
        class_pairs = join_endpoints(
            class_pairs, representatives, key="item", ends=("item", "partner")
        )
        candidates = salted_join(
            class_pairs.selectExpr("src_class AS class", "dst_class", "shared"),
            top_items.selectExpr("class AS dst_class", "item AS partner"),
            "dst_class",
            spread="class",
        )
        return materialize(top_per_group(candidates, "class", order_by, top_k))

    def candidates(self, limit: int, excluded: DataFrame | None) -> DataFrame:
        """Return pairs covering each item's top ``limit`` non-excluded partners by hot-group score.

        Each item reads one extra entry of its class's shortlist per excluded partner. The rare item
        whose exclusions exhaust the spare entries falls back to a direct join on its hot groups.
        """
        output_columns = *_PAIR_KEYS, "0L AS score", "shared"
        if excluded is None:
            shortlists = self._shortlists(limit + 1)
            pairs = salted_join(self._classes, shortlists, "class", spread="item")
            return pairs.selectExpr(*output_columns)
        top_k = limit + 1 + SHORTLIST_SPARES
        max_rank = f"int(least({limit + 1} + coalesce(count, 0), {top_k}))"
        lookup_keys = self._classes.join(
            excluded.groupBy("item").count(), "item", "left"
        ).selectExpr("item", "class", f"explode(sequence(1, {max_rank})) AS place")
        pairs = salted_join(
            lookup_keys, self._shortlists(top_k), ["class", "place"], spread="item"
        )
        pairs = materialize(pairs.selectExpr(*output_columns))
        excluded_counts = (
            pairs.join(excluded, _PAIR_KEYS, "left_semi").groupBy("item").count()
        )
        fallback_items = Checkpoint(
            excluded_counts.filter(f"count > {SHORTLIST_SPARES}")
        )
        if not fallback_items.count:
            return pairs
        fallback_members = self._members.join(fallback_items.rows, "item", "left_semi")
        return pairs.union(
            _pairs(fallback_members, self._members).selectExpr(*output_columns)
        )


def _sum_pair_scores(*pair_dfs: DataFrame) -> DataFrame:
    """Sum scores per pair, dropping self-pairs. A null score marks an excluded pair and propagates."""
    score = F.expr("if(count(score) = count(*), sum(score), NULL) AS score")
    pairs = reduce(
        DataFrame.union, (df.select(*_PAIR_KEYS, "score", "shared") for df in pair_dfs)
    )
    by_pair = pairs.filter("item != partner").groupBy(*_PAIR_KEYS)
    return by_pair.agg(score, F.expr("max(shared) AS shared"))


def _score_candidate_pairs(
    pairs: DataFrame, item_groups: DataFrame, members: DataFrame
) -> DataFrame:
    """Score ``pairs`` over ``item_groups`` by looking up each partner's membership in ``members``."""
    groups = item_groups.select("item", "grp", "weight")
    probes = salted_join(
        pairs.select(*_PAIR_KEYS), groups, "item", spread="partner", other_spread="grp"
    )
    partner_groups = members.selectExpr("item AS partner", "grp")
    matches = salted_join(probes, partner_groups, ["partner", "grp"], spread="item")
    return matches.selectExpr(*_PAIR_KEYS, "weight AS score", "0L AS shared")


def _add_large_group_scores(
    known_pairs: DataFrame, large_groups: DataFrame, limit: int, hot_score: Sql
) -> DataFrame:
    """Add scores from ``large_groups`` to ``known_pairs`` where they can affect the top ``limit``.

    The exact scores of an item's best known partners set a threshold. Its largest groups are pruned
    while their weight, plus that of its hot groups, is too low for an unseen partner to reach it.
    Only the remaining groups generate pairs; pruned groups are probed for the partners that can
    still reach the threshold.
    """
    total_score = f"score + {hot_score}"
    allowed_pairs = known_pairs.filter("score IS NOT NULL")
    top_pairs = materialize(
        top_per_group(allowed_pairs, "item", f"{total_score} DESC, partner", limit)
    )
    threshold = F.expr(f"if(count(*) = {limit}, min({total_score}), 0) AS bar")
    thresholds = materialize(
        _sum_pair_scores(
            top_pairs, _score_candidate_pairs(top_pairs, large_groups, large_groups)
        )
        .groupBy("item")
        .agg(threshold)
    )
    cumulative_weight = (
        "sum(weight) OVER (PARTITION BY item ORDER BY size DESC, grp) AS lift"
    )
    item_groups = materialize(
        salted_join(large_groups, thresholds, "item", "left", spread="grp")
        .selectExpr("*", cumulative_weight, "class AS shared")
        .selectExpr("*", f"(lift + {hot_score} < bar) IS TRUE AS is_skipped")
    )
    pruned_groups = item_groups.filter("is_skipped")
    pairs = materialize(
        _sum_pair_scores(
            known_pairs, _pairs(item_groups.filter("NOT is_skipped"), large_groups)
        )
    )
    min_scores = materialize(
        pruned_groups.groupBy("item").agg(F.expr("min(bar - lift) AS needed"))
    )
    candidates = salted_join(pairs, min_scores, "item", spread="partner").filter(
        f"{total_score} >= needed"
    )
    return _sum_pair_scores(
        pairs,
        _score_candidate_pairs(materialize(candidates), pruned_groups, large_groups),
    )


@frees_scratch
def top_partners(
    memberships: DataFrame,
    limit: int,
    weight: Sql = "1",
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return ``(item, partner, score, place)`` for each item's top ``limit`` partners.

    The score is the sum, over shared groups, of a positive integer ``weight`` that may depend on the
    group's ``size``. Ties go to the smaller partner id. Pairs listed in ``excluded`` as
    ``(item, partner)`` are omitted.

    The result is exact without a self-join on hot groups. A partner that shares only hot groups with
    an item can qualify only if it ranks near the top by hot-group score alone, and that ranking is
    the same for all items in the same hot groups. Other large groups generate pairs only for items
    whose results could still include a partner not already found through a small group.
    """
    max_limit = MAX_PER_GROUP - 1 - (0 if excluded is None else SHORTLIST_SPARES)
    if not 1 <= limit <= max_limit:
        raise ValueError(f"the limit must lie between 1 and {max_limit}, not {limit}")
    members = materialize(
        _with_group_sizes(memberships)
        .filter("size > 1")
        .selectExpr("*", f"bigint({weight}) AS weight")
    )
    pair_dfs = []
    if hot_groups := _select_hot_groups(members):
        scorer = _HotGroupScorer(members, hot_groups)
        members = scorer.other_members
        hot_score = scorer.score
        pair_dfs.append(scorer.candidates(limit, excluded))
    else:
        members = members.selectExpr("*", "0L AS class")
        hot_score = "0"
    if excluded is not None:
        pair_dfs.append(
            excluded.selectExpr(*_PAIR_KEYS, "NULL AS score", "0L AS shared")
        )
    small_groups = members.filter(f"size <= {TILE_ROWS}")
    large_groups = members.filter(f"size > {TILE_ROWS}")
    pairs = _sum_pair_scores(_pairs(small_groups, small_groups), *pair_dfs)
    if not large_groups.isEmpty():
        pairs = _add_large_group_scores(
            materialize(pairs), large_groups, limit, hot_score
        )
    scored = pairs.filter("score IS NOT NULL").selectExpr(
        *_PAIR_KEYS, f"score + {hot_score} AS score"
    )
    return top_per_group(scored, "item", "score DESC, partner", limit)


def _with_prefix_positions(members: DataFrame) -> DataFrame:
    """Add the item's group count (``n_groups``) and count of preceding groups (``before``) to each row.

    Groups are ordered only by their log2 size bucket. That is enough to put the large ones last,
    and it limits each item's window partition to 64 rows however many groups the item has.
    """
    members = members.selectExpr("item", "grp", "int(log2(size)) AS band")
    size_buckets = (
        members.groupBy("item", "band")
        .count()
        .selectExpr(
            "item",
            "band",
            "sum(count) OVER (PARTITION BY item) AS n_groups",
            "sum(count) OVER (PARTITION BY item ORDER BY band) - count AS before",
        )
    )
    return salted_join(members, size_buckets, ["item", "band"], spread="grp")


@frees_scratch
def similar_items(
    memberships: DataFrame, min_jaccard: float, min_shared: int = 1
) -> DataFrame:
    """Return ``(low_id, high_id, n_shared, jaccard)`` for all pairs that meet both thresholds.

    Uses prefix filtering: with groups ordered globally, smallest first, two similar items must share
    a group in the prefixes of both their lists (Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", 2008). Only prefix groups generate candidate pairs, and each candidate is
    then verified by counting its full overlap.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"the Jaccard threshold lies above 0 and at most at 1, not {min_jaccard}"
        )
    numerator, denominator = (
        Fraction(min_jaccard).limit_denominator(10**6).as_integer_ratio()
    )
    members = materialize(
        _with_prefix_positions(materialize(_with_group_sizes(memberships)))
    )

    # A pair's overlap is bounded by the number of groups from its first shared group onwards. For a
    # Jaccard threshold t, the smaller item must share 2t / (1 + t) of its groups, and the larger t.
    n_remaining = "(n_groups - before)"
    larger_prefixes = members.filter(
        f"band > 0 AND {n_remaining} >= {int(min_shared)} AND {n_remaining} * {denominator} >= n_groups * {numerator}"
    )
    larger_prefixes = materialize(_with_group_sizes(larger_prefixes))
    smaller_prefixes = larger_prefixes.filter(
        f"{n_remaining} * {numerator + denominator} >= n_groups * {2 * numerator}"
    )
    candidates = (
        tiled_join(
            smaller_prefixes.selectExpr("grp", "size", "item", "n_groups"),
            larger_prefixes.selectExpr(
                "grp", "size", "item AS partner", "n_groups AS partner_groups"
            ),
            "grp",
            size="size",
            spread="partner",
        )
        .filter(
            "n_groups < partner_groups OR (n_groups = partner_groups AND item < partner)"
        )
        .filter(f"n_groups * {denominator} >= partner_groups * {numerator}")
        .selectExpr(*_PAIR_KEYS, "n_groups + partner_groups AS n_both")
        .distinct()
    )
    item_groups = members.selectExpr("item", "grp")
    probes = salted_join(
        with_known_size(candidates),
        item_groups,
        "item",
        spread="partner",
        other_spread="grp",
    )
    partner_groups = members.selectExpr("item AS partner", "grp")
    return (
        salted_join(probes, partner_groups, ["partner", "grp"], spread="item")
        .groupBy(*_PAIR_KEYS, "n_both")
        .count()
        .filter(
            f"count >= {int(min_shared)} AND count * {denominator} >= (n_both - count) * {numerator}"
        )
        .selectExpr(
            "least(item, partner) AS low_id",
            "greatest(item, partner) AS high_id",
            "count AS n_shared",
            "count / (n_both - count) AS jaccard",
        )
    )
