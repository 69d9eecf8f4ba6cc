"""Linear models: fitted by Spark ML, saved as named weights, and scored as plain column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.models.saving import save_parameters, load_model_metadata

# A small ridge penalty keeps the weights finite when features are collinear or perfectly separate the labels.
RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column. All are 0 if there are no training examples."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit_logistic(
        cls, train_df: DataFrame, feature_cols: Sequence[str], label: Column
    ) -> "LinearModel":
        """Fit a logistic regression on a 0/1 label, ignoring rows where the label is null."""
        return cls._fit(
            LogisticRegression(family="binomial", regParam=RIDGE_PENALTY, tol=1e-4),
            train_df,
            feature_cols,
            label,
        )

    @classmethod
    def fit_least_squares(
        cls, train_df: DataFrame, feature_cols: Sequence[str], label: Column
    ) -> "LinearModel":
        """Fit a linear regression in a single pass, ignoring rows where the label is null."""
        return cls._fit(
            LinearRegression(solver="normal", regParam=RIDGE_PENALTY),
            train_df,
            feature_cols,
            label,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, kind: str) -> "LinearModel":
        """Load a model of the given ``kind`` from ``path``. Raises ``ModelNotFittedError`` if there is none."""
        _, parameters = load_model_metadata(spark, path, kind)
        return cls(**parameters)

    def save(self, spark: SparkSession, path: str, kind: str) -> None:
        """Save this model as the current version at ``path``. ``kind`` identifies what it predicts."""
        save_parameters(spark, path, kind, asdict(self))

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the feature columns."""
        return sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert :meth:`value` from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.value()))

    @classmethod
    def _fit(
        cls,
        estimator: Estimator,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label: Column,
    ) -> "LinearModel":
        labelled_df = train_df.select(
            *feature_cols, label.cast("double").alias("label")
        ).dropna(subset="label")
        if labelled_df.isEmpty():
            return cls()
        model = estimator.fit(
            VectorAssembler(
                inputCols=list(feature_cols), outputCol="features"
            ).transform(labelled_df)
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )
