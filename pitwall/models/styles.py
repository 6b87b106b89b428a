"""Cluster driving styles by sector performance relative to the field."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.models.features import feature_vector
from pitwall.operators.joins import null_safe_join
from pitwall.plans.quality import has_valid_sectors
from pitwall.schemas import SECTOR_COLUMNS, SESSION, SESSION_DRIVER_KEY
from pitwall.scratch import stage

_INDEXES = ("sector1_index", "sector2_index", "sector3_index")


def sector_indexes(laps: DataFrame, min_laps: int = 10) -> DataFrame:
    """Compute each driver's mean lap time share per sector, relative to the session mean (above 1 is slower).

    The session mean is the same for all of a driver's laps in that session, so shares are pre-aggregated.
    """
    shares = stage(
        laps.filter(has_valid_sectors())
        .groupBy(*SESSION_DRIVER_KEY)
        .agg(
            F.count("*").alias("laps"),
            *(
                F.sum(F.col(name) / F.col("lap_time_ms")).alias(name)
                for name in SECTOR_COLUMNS
            ),
        )
    )
    session_means = shares.groupBy(*SESSION).agg(
        *(
            (F.sum(name) / F.sum("laps")).alias(f"field_{name}")
            for name in SECTOR_COLUMNS
        )
    )
    index_aggs = (
        (F.sum(F.col(name) / F.col(f"field_{name}")) / F.sum("laps")).alias(index_col)
        for name, index_col in zip(SECTOR_COLUMNS, _INDEXES)
    )
    drivers = (
        null_safe_join(shares, session_means, SESSION)
        .groupBy("driver")
        .agg(F.sum("laps").alias("laps"), *index_aggs)
    )
    return drivers.filter(F.col("laps") >= min_laps)


def style_clusters(laps: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return `sector_indexes` with a k-means `cluster_id` for each driver."""
    features_df = stage(
        sector_indexes(laps).select("*", feature_vector(*map(F.col, _INDEXES)))
    )
    if features_df.isEmpty():
        return features_df.drop("features").withColumn("cluster_id", F.lit(0))
    # Indexes differ by only about 0.01, so the default convergence tolerance is too loose.
    model = KMeans(
        k=num_clusters, maxIter=100, tol=1e-5, predictionCol="cluster_id", seed=0
    ).fit(features_df)
    return model.transform(features_df).drop("features")
