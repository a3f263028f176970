"""Predict members' positions from their incoming and outgoing link types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.sql import Sql, quote
from edgewarden.graph import PropertyGraph
from edgewarden.plans.checkpoints import Checkpoint, materialize
from edgewarden.plans.joins import salted_join

# Valid member positions.
POSITIONS = ("professor", "postdoc", "doctoral", "engineer", "visitor")


def known_positions(members: DataFrame) -> DataFrame:
    """Return ``(id, actual)`` for members with exactly one distinct valid position."""
    return (
        members.filter(f"pos IN ({', '.join(map(quote, POSITIONS))})")
        .groupBy(F.expr("member_id AS id"))
        .agg(F.expr("if(min(pos) = max(pos), min(pos), NULL) AS actual"))
        .filter("actual IS NOT NULL")
    )


def _smoothed_log_probability(count: Sql, total: int) -> Sql:
    """Build a smoothed log-probability in integer millionths, so sums are order-independent."""
    return f"bigint(1e6 * ln(({count} + 1D) / {total + 1}))"


def predict_positions(graph: PropertyGraph, training: DataFrame) -> DataFrame:
    """Fit on the ``(id, actual)`` rows of ``training`` and return ``(id, predicted)`` per vertex.

    Uses multinomial naive Bayes with link relation and direction as features: mentors, for example,
    are usually senior and mentees usually are not. Isolated vertices get the most common position.
    """
    features = materialize(
        graph.edges.selectExpr(
            "coalesce(relation, '') AS relation",
            "stack(2, src, true, dst, false) AS (id, outgoing)",
        )
        .groupBy("id", "relation", "outgoing")
        .count()
    )
    labels = Checkpoint(training, **{p: f"count_if(actual = '{p}')" for p in POSITIONS})
    feature_counts = Checkpoint(
        salted_join(features, labels.rows, "id", spread="relation")
        .groupBy("relation", "outgoing")
        .agg(*(F.expr(f"sum(if(actual = '{p}', count, 0)) AS {p}") for p in POSITIONS)),
        **{p: f"coalesce(sum({p} + 1), 0)" for p in POSITIONS},
    )
    log_likelihoods = salted_join(
        features, feature_counts.rows, ["relation", "outgoing"], spread="id"
    ).selectExpr(
        "id",
        *(
            f"count * {_smoothed_log_probability(p, feature_counts.metrics[p])} AS {p}"
            for p in POSITIONS
        ),
    )
    log_priors = graph.vertices.selectExpr(
        "id",
        *(
            _smoothed_log_probability(str(labels.metrics[p]), labels.count)
            for p in POSITIONS
        ),
    )
    class_scores = ", ".join(
        f"struct(sum({p}) AS score, '{p}' AS position)" for p in POSITIONS
    )
    predicted = F.expr(f"greatest({class_scores}).position AS predicted")
    return log_likelihoods.union(log_priors).groupBy("id").agg(predicted)
