"""K-means clustering of sites by climate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, lit

from roadlens.session import materialize

CLIMATE_FEATURES = ("mean_high_f", "mean_precip", "wet_share")
MAX_SEEDS = 20


def compute_site_climates(site_days: DataFrame) -> DataFrame:
    """Compute each site's mean daily high, mean precipitation and fraction of wet days."""
    valid_days = site_days.filter(
        col("temp_max_f").isNotNull() & (col("precip_sum") >= 0)
    )
    return valid_days.groupBy("site_id").agg(
        avg("temp_max_f").alias("mean_high_f"),
        avg("precip_sum").alias("mean_precip"),
        avg((col("precip_sum") > 0).cast("int")).alias("wet_share"),
    )


def cluster_sites_by_climate(
    site_days: DataFrame, num_clusters: int = 5, num_partitions: int = 8
) -> DataFrame:
    """Return each site's climate features and k-means ``cluster``, capping k at the number of distinct climates.

    Spark ML seeds k-means per partition, so sites are hash-partitioned by id into a fixed ``num_partitions``.
    This makes the assignments reproducible on any Spark cluster.
    """
    climates = materialize(compute_site_climates(site_days))
    # Round the means so that standardising doesn't amplify floating-point noise caused by summation order.
    rounded_exprs = {name: f"rint({name} * 1e9)" for name in CLIMATE_FEATURES}
    stats = climates.selectExpr(
        f"count(DISTINCT {', '.join(rounded_exprs.values())}) AS climates",
        *(
            f"struct(avg({expr}) AS mean, stddev_pop({expr}) AS spread) AS {name}"
            for name, expr in rounded_exprs.items()
        ),
    ).first()
    k = min(num_clusters, stats.climates)
    if k <= 1:
        return climates.withColumn("cluster", lit(0))

    standardised = (
        (
            (F.expr(expr) - stats[name].mean) / stats[name].spread
            if stats[name].spread
            else lit(0.0)
        )
        for name, expr in rounded_exprs.items()
    )
    features_df = (
        climates.withColumn("features", array_to_vector(array(*standardised)))
        .repartition(num_partitions, "site_id")
        .sortWithinPartitions("site_id")
    )
    # An initialisation occasionally leaves a cluster empty; if so, retry with the next seed.
    for seed in range(MAX_SEEDS):
        model = KMeans(
            k=k, seed=seed, initSteps=k, maxIter=300, predictionCol="cluster"
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"k-means found no {k} non-empty clusters in {MAX_SEEDS} starts."
    )


def compare_with_peers(site_clusters: DataFrame, site_days: DataFrame) -> DataFrame:
    """Compare each site's crashes per day and wet-to-dry rate ratio with the other sites in its cluster.

    ``site_days`` must include crash totals. The peer ratio is stratified by site (Mantel-Haenszel), so
    that high-volume sites don't distort it. Cluster totals are one row per cluster and are broadcast.
    """
    site_totals = (
        site_days.filter(col("precip_sum") >= 0)
        .groupBy("site_id")
        .agg(
            count("*").alias("days"),
            F.sum("crash_count").alias("crashes"),
            F.expr(
                "sum(if(precip_sum > 0, crash_count, 0)) * avg(int(precip_sum = 0))"
            ).alias("wet_weight"),
            F.expr(
                "sum(if(precip_sum = 0, crash_count, 0)) * avg(int(precip_sum > 0))"
            ).alias("dry_weight"),
        )
    )
    sites = materialize(
        site_clusters.select("site_id", "cluster").join(site_totals, "site_id")
    )
    cluster_totals = sites.groupBy("cluster").agg(
        *(F.sum(name).alias(f"all_{name}") for name in site_totals.columns[1:])
    )
    return sites.join(broadcast(cluster_totals), "cluster").selectExpr(
        "site_id",
        "cluster",
        "crashes / days AS crashes_per_day",
        "try_divide(all_crashes - crashes, all_days - days) AS peer_crashes_per_day",
        "try_divide(wet_weight, dry_weight) AS wet_rate_ratio",
        "try_divide(all_wet_weight - wet_weight, all_dry_weight - dry_weight) AS peer_wet_rate_ratio",
    )
