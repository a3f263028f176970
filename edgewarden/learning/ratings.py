"""Baseline rating prediction from user and product biases."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewarden.functions.properties import property_value
from edgewarden.functions.values import as_whole
from edgewarden.plans.checkpoints import Checkpoint, frees_scratch, materialize
from edgewarden.plans.joins import salted_join

LOWEST, HIGHEST = 1, 5


def valid_ratings(edges: DataFrame) -> DataFrame:
    """Keep edges whose ``rating`` property is an in-range integer, exposing it as ``actual``."""
    actual = f"{as_whole(property_value('rating'))} AS actual"
    return edges.selectExpr("row_key", "src", "dst", "written_at", actual).filter(
        f"actual BETWEEN {LOWEST} AND {HIGHEST}"
    )


class RatingModel(NamedTuple):
    """Models a rating as the global ``mean`` plus a user bias and a product bias."""

    mean: float
    users: DataFrame
    products: DataFrame

    def predict(self, edges: DataFrame) -> DataFrame:
        """Add ``predicted``, clipped to the rating range; unseen users or products have no bias."""
        joined = salted_join(edges, self.users, "src", "left", spread="row_key")
        joined = salted_join(
            joined, self.products, "dst", "left", spread="row_key", profile=edges
        )
        estimate = f"{self.mean}D + coalesce(src_offset, 0) + coalesce(dst_offset, 0)"
        return joined.selectExpr(
            *edges.columns,
            f"least(greatest({estimate}, {LOWEST}), {HIGHEST}) AS predicted",
        )


@frees_scratch
def fit_ratings(
    ratings: DataFrame, shrinkage: float = 1.0, passes: int = 2
) -> RatingModel:
    """Fit the biases by alternating least squares (Koren's baseline predictor, 2009).

    ``shrinkage`` acts as a pseudo-count of average ratings, regularizing the biases of users and
    products with few ratings towards zero.
    """
    if passes < 1:
        raise ValueError(f"at least one pass is needed, not {passes}")
    pairs = Checkpoint(
        ratings.groupBy("src", "dst").agg(
            F.expr("count(*) AS n"), F.expr("sum(actual) AS total")
        ),
        mean=f"coalesce(try_divide(sum(total), sum(n)), {(LOWEST + HIGHEST) / 2}D)",
    )
    mean = pairs.metrics["mean"]

    def fit_biases(
        key: str, other_key: str, other_biases: DataFrame | None
    ) -> DataFrame:
        df, baseline = pairs.rows, f"{mean}D"
        if other_biases is not None:
            df = salted_join(df, other_biases, other_key, spread=key)
            baseline += f" + {other_key}_offset"
        # Sum residuals as decimals so that the bias does not depend on row order.
        residual = f"double(sum(CAST(total - n * ({baseline}) AS DECIMAL(24, 9))))"
        bias = F.expr(f"{residual} / (sum(n) + {float(shrinkage)}D) AS {key}_offset")
        return materialize(df.groupBy(key).agg(bias))

    user_biases = None
    for _ in range(passes):
        product_biases = fit_biases("dst", "src", user_biases)
        user_biases = fit_biases("src", "dst", product_biases)
    pairs.discard()
    return RatingModel(mean, user_biases, product_biases)
