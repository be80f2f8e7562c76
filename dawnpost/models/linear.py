"""Fitted linear or logistic regression coefficients, keyed by feature name."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dawnpost.sources.folders import HadoopDirectory

# Task completion order is nondeterministic, so the solver's floating-point sums vary slightly
# between runs. Rounding makes refits reproducible.
_DECIMALS = 4
_WEIGHTS_FILE = "weights.json"


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, estimator: Estimator, examples: DataFrame, features: list[str]
    ) -> "LinearModel":
        """Fit one of MLlib's linear estimators on the named numeric columns."""
        assembler = VectorAssembler(inputCols=features, outputCol="features")
        model = estimator.fit(assembler.transform(examples))
        weights = (round(float(weight), _DECIMALS) for weight in model.coefficients)
        return cls(
            round(model.intercept, _DECIMALS), dict(zip(features, weights, strict=True))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        model_json = HadoopDirectory(spark, path).read_last(_WEIGHTS_FILE)
        if model_json is None:
            raise FileNotFoundError(f"no model has been saved in {path}")
        return cls(**json.loads(model_json))

    def save(self, spark: SparkSession, path: str) -> None:
        HadoopDirectory(spark, path).create(
            _WEIGHTS_FILE, json.dumps(asdict(self), indent=1)
        )

    def output(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))
