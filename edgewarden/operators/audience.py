"""Evaluate visibility labels for many readers in a single pass using bitmasks.

Readers are grouped into *cohorts* of 64 and assigned one bit position (*lane*) each. Each distinct
label is evaluated once per cohort, producing a bitmask of authorized readers. Elements then carry
a bitmask instead of one row per reader, and masks are only expanded after aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.sql import Sql
from edgewarden.functions.visibility import is_well_formed, label_tokens, reader_mask
from edgewarden.plans.checkpoints import materialize
from edgewarden.plans.joins import salted_join


def in_mask(mask: Sql) -> Sql:
    """Return a predicate testing the reader's bit in ``mask``. Use after ``Audience.unpack``."""
    return f"coalesce(getbit({mask}, lane) = 1, false)"


class Audience:
    """A set of readers with precomputed access bitmasks for each visibility label.

    ``readers`` must have a ``tokens`` array column. ``labels`` must have a ``visibility`` column
    containing every label that will be looked up.
    """

    def __init__(self, readers: DataFrame, labels: DataFrame):
        indexed_readers = readers.selectExpr(
            "*", "monotonically_increasing_id() AS _seat"
        ).selectExpr(
            "* EXCEPT (_seat)", "_seat DIV 64 AS cohort", "int(_seat % 64) AS lane"
        )
        self.members = materialize(indexed_readers)
        self.grants = materialize(self._evaluate(labels))

    def _evaluate(self, labels: DataFrame) -> DataFrame:
        # Every reader gets the empty token, which represents the public label. A label that
        # references none of a cohort's tokens is always false for it, so an inner join is safe.
        token_masks = (
            self.members.selectExpr(
                "cohort", "lane", "explode(array_append(tokens, '')) AS token"
            )
            .groupBy("cohort", "token")
            .agg(F.expr("bit_or(shiftleft(1L, lane)) AS holders"))
        )
        label_token_pairs = (
            labels.selectExpr("coalesce(visibility, '') AS visibility")
            .distinct()
            .selectExpr(
                "*",
                f"explode(if(visibility = '', array(''), {label_tokens()})) AS token",
            )
        )
        mask_expr = (
            f"CASE WHEN visibility = '' THEN held[''] "
            f"WHEN {is_well_formed()} THEN {reader_mask('visibility', 'held')} ELSE 0L END"
        )
        return (
            salted_join(label_token_pairs, token_masks, "token", spread="visibility")
            .groupBy("visibility", "cohort")
            .agg(
                F.expr("map_from_entries(collect_list(struct(token, holders))) AS held")
            )
            .selectExpr("visibility", "cohort", f"{mask_expr} AS readers")
        )

    def attach(
        self, df: DataFrame, label: Sql, mask_col: str, *, spread: Sql
    ) -> DataFrame:
        """Add ``mask_col``, the bitmask of readers authorized for ``label``.

        The first call emits one copy of each row per ``cohort`` with access; later calls join
        within the row's cohort. ``spread`` names the columns used to salt the join, which should
        vary among rows with the same label.
        """
        grants = self.grants.selectExpr(
            "visibility AS _label", "cohort", "readers AS _readers"
        )
        labelled = df.selectExpr("*", f"coalesce({label}, '') AS _label")
        if "cohort" in df.columns:
            joined = salted_join(
                labelled, grants, ["_label", "cohort"], "left", spread=spread
            )
        else:
            joined = salted_join(
                labelled, grants.filter("_readers != 0"), "_label", spread=spread
            )
        return joined.selectExpr(
            "* EXCEPT (_label, _readers)", f"coalesce(_readers, 0L) AS {mask_col}"
        )

    def unpack(self, masks: DataFrame, *, spread: Sql) -> DataFrame:
        """Expand each aggregated row of ``masks`` to one row per cohort member; see ``in_mask``."""
        return salted_join(masks, self.members, "cohort", spread=spread)

    def totals(self, masks: DataFrame, *, spread: Sql, **metrics: Sql) -> DataFrame:
        """Sum ``metrics`` over the unpacked ``masks`` for every member, defaulting to 0."""
        agg_exprs = [F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items()]
        member_totals = (
            self.unpack(masks, spread=spread).groupBy("cohort", "lane").agg(*agg_exprs)
        )
        return self.members.join(member_totals, ["cohort", "lane"], "left").fillna(
            0, list(metrics)
        )
