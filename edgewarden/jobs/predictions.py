"""Jobs that train models on the graph and log evaluation metrics on held-out data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from edgewarden.functions.sql import Sql, quote
from edgewarden.jobs.inputs import JOB_USER, MAIN_GRAPH, open_members, open_store
from edgewarden.learning.embeddings import embed_vertices
from edgewarden.learning.links import link_recall, suggest_links
from edgewarden.learning.positions import known_positions, predict_positions
from edgewarden.learning.ratings import fit_ratings, valid_ratings
from edgewarden.operators.loading import load_edges, load_graph
from edgewarden.plans.checkpoints import Checkpoint, materialize
from edgewarden.sources.tables import read_table

log = logging.getLogger(__name__)

# Train/test split date: models are trained on earlier data and evaluated on the rest.
CUTOFF = "2024-11-01"


def _timestamp_literal(text: str) -> Sql:
    return f"CAST({quote(text)} AS TIMESTAMP_NTZ)"


def predict_member_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every member's position from their links to impute missing positions.

    Labelled ids divisible by 5 are held out as a test set to measure accuracy.
    """
    graph = open_members(spark, data_dir)
    labels = known_positions(read_table(spark, data_dir, "members")).selectExpr(
        "*", "if(id % 5 = 0, 'test', 'train') AS split"
    )
    predictions = Checkpoint(
        predict_positions(graph, labels.filter("split = 'train'"))
        .join(labels, "id", "left")
        .selectExpr(
            "id", "coalesce(split, 'unlabelled') AS split", "actual", "predicted"
        ),
        accuracy="avg(if(split = 'test', int(predicted = actual), NULL))",
    )
    log.info("accuracy on the held-out members: %s", predictions.metrics["accuracy"])
    return predictions.rows


def predict_links(
    spark: SparkSession, data_dir: str, *, cutoff: str = CUTOFF, limit: int = 10
) -> DataFrame:
    """Suggest new links for each member based on links created before ``cutoff``."""
    links = read_table(spark, data_dir, "member_links")
    train_links = links.filter(f"linked_at < {_timestamp_literal(cutoff)}")
    test_links = links.filter(f"linked_at >= {_timestamp_literal(cutoff)}")
    suggestions = materialize(suggest_links(train_links, limit))
    log.info(
        "share of the new pairs found: %s",
        link_recall(suggestions, train_links, test_links),
    )
    return suggestions


def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    cutoff: str = CUTOFF,
    shrinkage: float = 1.0,
    passes: int = 2,
) -> DataFrame:
    """Train on ratings written before ``cutoff`` and predict those written on or after it."""
    rating_edges = load_edges(
        *open_store(spark, data_dir, graph, user), ["rating"], label="rated"
    )
    ratings = materialize(valid_ratings(rating_edges))
    model = fit_ratings(
        ratings.filter(f"written_at < {_timestamp_literal(cutoff)}"), shrinkage, passes
    )
    test_ratings = ratings.filter(f"written_at >= {_timestamp_literal(cutoff)}").drop(
        "written_at"
    )
    predictions = Checkpoint(
        model.predict(test_ratings), error="sqrt(avg(pow(predicted - actual, 2)))"
    )
    log.info(
        "root mean squared error on the later ratings: %s", predictions.metrics["error"]
    )
    return predictions.rows


def vertex_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    graph: str = MAIN_GRAPH,
    user: str = JOB_USER,
    dimensions: int = 32,
) -> DataFrame:
    """Compute a unit-length embedding per vertex; similar neighbourhoods yield similar vectors."""
    loaded_graph = load_graph(
        *open_store(spark, data_dir, graph, user), (), dangling="keep"
    )
    return embed_vertices(loaded_graph, dimensions)
