"""Cluster facilities by rating distribution into segments such as highly rated, polarized or poorly rated."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from placemart.functions.rules import nested_literal
from placemart.operators.marts import STARS, star_counts, star_rating
from placemart.parameters import require_positive
from placemart.session import materialize


def cluster_by_rating_distribution(
    reviews: DataFrame, segments: int = 5, min_ratings: int = 5, seed: int = 1
) -> DataFrame:
    """Run k-means on the facilities' 1-5 star distributions. Segments are numbered by ascending mean rating."""
    require_positive(segments=segments, min_ratings=min_ratings)
    rating_counts = reviews.groupBy("facility_id").agg(
        star_counts().alias("star_counts"), count(star_rating()).alias("rated")
    )
    proportions = array_to_vector(
        expr("transform(star_counts, count -> count / rated)")
    )
    profiles = materialize(
        rating_counts.filter(col("rated") >= min_ratings).withColumn(
            "features", proportions
        )
    )
    # Most facilities have few ratings and many share a profile, so fit on distinct profiles weighted by count.
    distinct_profiles = materialize(profiles.groupBy("features").count())
    k = distinct_profiles.limit(segments).count()
    if k < 2:
        return profiles.selectExpr("facility_id", "star_counts", "0L AS segment")

    # k-means fails if initialization samples fewer than k points; initSteps=k makes that very unlikely.
    model = KMeans(
        k=k, weightCol="count", initSteps=k, seed=seed, maxIter=50, tol=1e-3
    ).fit(distinct_profiles)
    mean_ratings = np.array(model.clusterCenters()) @ np.array(STARS)
    labels = nested_literal(mean_ratings.argsort().argsort().tolist(), "array<bigint>")
    return model.transform(profiles).select(
        "facility_id", "star_counts", labels[col("prediction")].alias("segment")
    )
