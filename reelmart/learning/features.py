"""What the models share: the hold-out split, word features and the two linear learners."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.rows import spread

TRAIN, TEST = "train", "test"
KEY = ("content_type", "content_id", "role")

# Each step of a solver is a job, so its tasks need this many rows to be worth their start.
_ROWS_PER_TASK = 50_000


def with_train_test_split(
    titles: DataFrame, labelled: Column, otherwise: str
) -> DataFrame:
    """Add ``role``: ``test`` for labelled titles with an id divisible by five, else ``train``.

    Every title gets a prediction. Test titles are only kept out of training, to measure the model.
    """
    split = F.when(F.col("id") % 5 == 0, TEST).otherwise(TRAIN)
    role = F.when(labelled, split).otherwise(otherwise)
    return spread(titles, "id").withColumns({"role": role, "content_id": F.col("id")})


def train_label(value: Column) -> Column:
    """The ``label`` of a title: null unless it may be learned from."""
    return F.when(F.col("role") == TRAIN, value).alias("label")


def collect_matrix(cells: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """A model's table of a known ``shape``, from the ``row``, ``column`` and ``value`` of cells."""
    matrix = np.zeros(shape)
    rows = cells.groupBy("row").agg(
        F.collect_list(F.struct("column", "value")).alias("filled")
    )
    for row, columns, values in rows.select(
        "row", "filled.column", "filled.value"
    ).collect():
        matrix[row, columns] = values
    return matrix


def with_hashed_features(
    rows: DataFrame, tokens: str, name: str, width: int
) -> DataFrame:
    """Add a sparse vector of a fixed ``width`` in which each of a row's ``tokens`` sets a place."""
    hasher = HashingTF(inputCol=tokens, outputCol=name, numFeatures=width, binary=True)
    return hasher.transform(rows)


def with_ridge_prediction(
    rows: DataFrame,
    n_labelled: int,
    shrinkage: float,
    default: float,
    solver: str = "normal",
) -> DataFrame:
    """Add ``estimate``: a ridge regression of ``label`` on ``features``.

    ``shrinkage`` is about the number of rows that it takes to trust a feature halfway. Without
    labelled rows the estimate is ``default``. The ``normal`` solver needs one pass but suits few
    features only; ``l-bfgs`` takes any number and runs until it has converged.
    """
    if n_labelled == 0:
        return rows.withColumn("estimate", F.lit(default))
    learner = LinearRegression(
        predictionCol="estimate",
        solver=solver,
        maxIter=2**31 - 1,
        tol=1e-6,
        regParam=shrinkage / n_labelled,
        standardization=False,
    )
    return learner.fit(_get_training_rows(rows, n_labelled)).transform(rows)


def with_logistic_probability(
    rows: DataFrame, n_labelled: int, penalty: float
) -> DataFrame:
    """Add ``chance``: a logistic regression of the 0 or 1 ``label`` on ``features``.

    Without labelled rows the chance is one half.
    """
    if n_labelled == 0:
        return rows.withColumn("chance", F.lit(0.5))
    learner = GeneralizedLinearRegression(
        predictionCol="chance",
        family="binomial",
        regParam=penalty,
        maxIter=10,
        tol=0.01,
    )
    return learner.fit(_get_training_rows(rows, n_labelled)).transform(rows)


def _get_training_rows(rows: DataFrame, n_labelled: int) -> DataFrame:
    return rows.filter(F.col("label").isNotNull()).coalesce(
        n_labelled // _ROWS_PER_TASK + 1
    )
