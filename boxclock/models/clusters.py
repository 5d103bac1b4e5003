"""Cluster customers by how quickly they collect and return containers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from boxclock.layers.charges import DEMURRAGE, DETENTION
from boxclock.schema import UNKNOWN
from boxclock.sources.folders import materialize

FEATURES = ["avg_demurrage_days", "avg_detention_days", "share_billable"]


def build_customer_features(charges: DataFrame, min_charges: int = 10) -> DataFrame:
    """Compute features for each known customer with at least ``min_charges`` closed charges of each type."""
    return (
        charges.filter(f"NOT is_open AND customer_id <> '{UNKNOWN}'")
        .selectExpr(
            "customer_id",
            f"IF(charge_type = '{DEMURRAGE}', charge_days, NULL) AS demurrage_days",
            f"IF(charge_type = '{DETENTION}', charge_days, NULL) AS detention_days",
            "double(charge_usd > 0) AS billable",
        )
        .groupBy("customer_id")
        .agg(
            expr("avg(demurrage_days) AS avg_demurrage_days"),
            expr("avg(detention_days) AS avg_detention_days"),
            expr("avg(billable) AS share_billable"),
            expr(
                "least(count(demurrage_days), count(detention_days)) AS fewest_charges"
            ),
        )
        .filter(col("fewest_charges") >= min_charges)
        .drop("fewest_charges")
    )


def cluster_customers(
    features: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add ``cluster_no`` by running k-means on the standardised features."""
    features = materialize(features)
    if features.isEmpty():
        return features.withColumn("cluster_no", lit(0))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="unscaled").transform(
        features
    )
    scaled = (
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    # The block solver fails if there are fewer distinct customers than clusters.
    model = KMeans(
        k=n_clusters, seed=seed, tol=0.01, solver="row", predictionCol="cluster_no"
    ).fit(scaled)
    return model.transform(scaled).select(*features.columns, "cluster_no")
