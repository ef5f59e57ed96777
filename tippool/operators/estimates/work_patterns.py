"""Cluster employees by when and how long they work."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    median,
    stddev_pop,
    struct,
)

from tippool.functions.numbers import exact_sum
from tippool.operators.pay.hours import read_staged_shifts
from tippool.operators.skew.balance import spreads_evenly, choose_partition_count
from tippool.operators.skew.medians import exact_median
from tippool.schemas import EMPLOYEE_KEY
from tippool.storage.scratch import materialize

FEATURE_COLUMNS = ("start_hour", "median_hours", "weekend_share")

# Centroids are fitted on a grid of z-scores from -5 to 5 in steps of 0.25: at most 41**3 cells.
_CELLS_PER_STDDEV = 4
_GRID_RADIUS = 5


def build_worker_features(staged_shifts: DataFrame, min_shifts: int = 5) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for each employee with at least ``min_shifts`` staged shifts."""
    agg_exprs = [
        count("*").alias("shifts"),
        expr("avg(hour(clock_in)) AS start_hour"),
        expr("avg(int(weekday(shift_date) >= 5)) AS weekend_share"),
    ]
    num_partitions = choose_partition_count(
        staged_shifts.sparkSession, staged_shifts.count()
    )
    if spreads_evenly(staged_shifts, EMPLOYEE_KEY, num_partitions):
        by_employee = staged_shifts.repartition(num_partitions, *EMPLOYEE_KEY).groupBy(
            *EMPLOYEE_KEY
        )
        workers = by_employee.agg(
            *agg_exprs, median("hours_worked").alias("median_hours")
        )
    else:
        medians = exact_median(
            staged_shifts, EMPLOYEE_KEY, "hours_worked", "median_hours"
        )
        workers = (
            staged_shifts.groupBy(*EMPLOYEE_KEY)
            .agg(*agg_exprs)
            .join(medians, list(EMPLOYEE_KEY))
        )
    return workers.filter(col("shifts") >= min_shifts).select(
        *EMPLOYEE_KEY, *FEATURE_COLUMNS
    )


def cluster_workers(
    workers: DataFrame, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Assign each employee a ``pattern`` cluster using k-means on standardised features.

    Employees are binned into a fixed grid, and k-means runs on the cells, weighted by count. This
    bounds the cost per iteration regardless of the number of employees. The cells are sorted so
    that the initial centroids do not depend on input partitioning.
    """
    workers = materialize(workers, "workers")
    scaled_features = _standardise_features(workers)
    centroid = array(*[exact_sum(x, 6) / count("*") for x in scaled_features])
    cells = workers.groupBy(*map(_grid_index, scaled_features)).agg(
        centroid.alias("centre"), count("*").alias("people")
    )
    cells = (
        cells.select("centre", "people").repartition(1).sortWithinPartitions("centre")
    )
    cells = materialize(cells, "cells")
    num_clusters = min(num_clusters, cells.count())
    if num_clusters < 2:
        return workers.withColumn("pattern", lit(0))
    kmeans = KMeans(
        k=num_clusters, seed=seed, weightCol="people", predictionCol="pattern", tol=0.01
    )
    model = kmeans.fit(cells.withColumn("features", array_to_vector("centre")))
    worker_vectors = workers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    return model.transform(worker_vectors).drop("features")


def _standardise_features(workers: DataFrame) -> list[Column]:
    """Scale features to zero mean and unit variance.

    The statistics are rounded to remove floating-point differences caused by row order.
    """
    feature_stats = workers.agg(
        *[struct(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS]
    ).first()
    scaled_features = []
    for name, stats in zip(FEATURE_COLUMNS, feature_stats):
        mean, stddev = (round(stat or 0.0, 7) for stat in stats)
        scaled_features.append((col(name) - mean) * (1 / stddev if stddev else 0.0))
    return scaled_features


def _grid_index(value: Column) -> Column:
    clamped = least(greatest(value, lit(-_GRID_RADIUS)), lit(_GRID_RADIUS))
    return floor(clamped * _CELLS_PER_STDDEV)


def work_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees into four work patterns by start time, shift length and weekend share."""
    return cluster_workers(build_worker_features(read_staged_shifts(spark, data_dir)))
