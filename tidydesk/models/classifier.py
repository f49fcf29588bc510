"""A logistic regression classifier persisted in a warehouse between training and scoring."""

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidydesk.sources.filesystem import read_latest_record, write_record
from tidydesk.sources.scratch import checkpoint_table
from tidydesk.sources.warehouse import Warehouse

# Floating-point sums across tasks vary slightly between runs, so round probabilities well above that noise.
_PROBABILITY_DECIMALS = 6


class StoredClassifier:
    """A versioned model stored as ``name``. Training adds a version, and scoring uses the latest complete one."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        self._folder = f"{warehouse.root}/models/{name}"

    def train(self, train_df: DataFrame, regularization: float) -> None:
        """Fit and save a model from rows with ``features``, a boolean ``outcome`` and a ``weight``.

        Falls back to a constant, Laplace-smoothed positive rate unless both classes are present.
        """
        train_df = checkpoint_table(
            train_df.select(
                "features", F.col("outcome").cast("int").alias("label"), "weight"
            )
        )
        class_weights = dict(train_df.groupBy("label").sum("weight").collect())
        version = (read_latest_record(self._spark, self._folder) or {"number": 0})[
            "number"
        ] + 1
        record = {"number": version, "folder": uuid.uuid4().hex, "constant": None}
        if len(class_weights) == 2:
            estimator = LogisticRegression(
                weightCol="weight",
                regParam=regularization,
                tol=1e-5,
                aggregationDepth=3,
            )
            estimator.fit(train_df).save(f"{self._folder}/{record['folder']}")
        else:
            record["constant"] = (class_weights.get(1, 0) + 1) / (
                sum(class_weights.values()) + 2
            )
        write_record(self._spark, self._folder, record)

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add the positive-class probability as column ``name`` and drop ``features``."""
        record = read_latest_record(self._spark, self._folder)
        if record is None:
            raise FileNotFoundError(f"No model has been trained in {self._folder}")
        if record["constant"] is not None:
            return df.withColumn(name, F.lit(record["constant"])).drop("features")
        scored_df = LogisticRegressionModel.load(
            f"{self._folder}/{record['folder']}"
        ).transform(df)
        probability = F.round(vector_to_array("probability")[1], _PROBABILITY_DECIMALS)
        return scored_df.select(*df.columns, probability.alias(name)).drop("features")
