"""k-means with custom initial centres and distance functions, neither of which MLlib supports in Python.

Each iteration is a single aggregation; only the k centres are collected to the driver.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, col, from_json, lit, struct, transform

Centre = tuple[float, ...]
Distance = Callable[[Sequence[Column], Sequence[Column]], Column]


def squared_distance(point: Sequence[Column], centre: Sequence[Column]) -> Column:
    """Return the squared Euclidean distance."""
    return sum((p - c) * (p - c) for p, c in zip(point, centre))


def centre_array(centres: Sequence[Centre]) -> Column:
    """Encode the centres as a single literal, so that updating them does not change the generated code."""
    return from_json(lit(json.dumps(centres)), "array<array<double>>")


def with_nearest_centre(
    points: DataFrame,
    features: Sequence[str],
    centres: Sequence[Centre],
    distance: Distance = squared_distance,
) -> DataFrame:
    """Add the nearest centre's index (``centre_no``) and ``distance``. Ties are broken by the lowest index."""

    def score_centre(centre: Column, index: Column) -> Column:
        centre_distance = distance(
            [col(name) for name in features],
            [centre[axis] for axis in range(len(features))],
        )
        return struct(centre_distance.alias("distance"), index.alias("centre_no"))

    nearest = points.withColumn(
        "_nearest", array_min(transform(centre_array(centres), score_centre))
    )
    return nearest.select(*points.columns, "_nearest.*")


def fit_centres(
    points: DataFrame,
    features: Sequence[str],
    centres: Sequence[Centre],
    iterations: int,
    distance: Distance = squared_distance,
) -> list[Centre]:
    """Update each centre to the mean of its assigned points, up to ``iterations`` times.

    Empty clusters keep their previous centre. Stops early on convergence, when no centre changes.
    """
    centres = list(centres)
    for _ in range(iterations):
        assigned = with_nearest_centre(points, features, centres, distance)
        means = {
            index: tuple(mean)
            for index, *mean in assigned.groupBy("centre_no").avg(*features).collect()
        }
        new_centres = [means.get(index, centre) for index, centre in enumerate(centres)]
        if new_centres == centres:
            break
        centres = new_centres
    return centres
