"""Predict a binary upload outcome from the district's historical rate and per-upload features."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, isnotnull, lit, log, when, zeroifnull

from filedocket.operators.keyed import lookup
from filedocket.schemas import create_literal_df
from filedocket.session import checkpoint
from filedocket.sinks.table import Table

# Smoothing pseudo-count: shrinks the rates of districts with little history toward the overall rate.
PRIOR_CASES = 10

_DISTRICT_HISTORY_COLUMN = "district_record"


@dataclass(frozen=True)
class DistrictOdds:
    """Logistic regression on binary features and a target-encoded district.

    Attributes:
        records: The number of examples (``cases``) and positive examples (``hits``) per ``district``.
        overall_rate: The overall positive rate, used as the prior for unseen districts.
        intercept: The regression intercept.
        weights: The coefficient of each feature column and of the district encoding.
    """

    records: DataFrame
    overall_rate: float
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: list[str], label_col: str
    ) -> "DistrictOdds":
        """Fit the model on rows with a ``district``, 0/1 ``feature_cols``, and a boolean ``label_col``.

        Identical examples are first aggregated into weighted rows, so the cost of a solver iteration
        does not depend on the number of examples.
        """
        example_counts = checkpoint(
            examples.groupBy(
                "district", *feature_cols, col(label_col).cast("int").alias("label")
            ).count()
        )
        count_aggs = [
            F.sum("count").alias("cases"),
            F.sum(col("count") * col("label")).alias("hits"),
        ]
        total_count, positive_count = example_counts.agg(*count_aggs).fillna(0).first()
        overall_rate = (positive_count + 1) / (total_count + 2)
        district_counts = checkpoint(
            example_counts.filter(isnotnull("district"))
            .groupBy("district")
            .agg(*count_aggs)
        )

        # Use leave-one-out encoding, since a new upload is not part of its district's history either.
        district_log_odds = F.round(
            _log_odds(col("hits") - col("label"), col("cases") - 1, overall_rate), 2
        )
        encoded_df = (
            lookup(example_counts, district_counts, ["district"])
            .groupBy("label", array(district_log_odds, *feature_cols).alias("values"))
            .agg(F.sum("count").alias("count"))
        )
        # Add one all-zero example per class so the fit is well defined even with little or no data.
        pseudo_examples = [
            (label, [0.0] * (len(feature_cols) + 1), 1) for label in (0, 1)
        ]
        training_df = checkpoint(
            encoded_df.union(
                create_literal_df(
                    examples.sparkSession, pseudo_examples, encoded_df.schema
                )
            )
        )
        regression = LogisticRegression(regParam=0.001, weightCol="count")
        model = regression.fit(
            training_df.withColumn("features", array_to_vector("values"))
        )
        weights = dict(
            zip(
                [_DISTRICT_HISTORY_COLUMN, *feature_cols],
                model.coefficients.toArray().tolist(),
                strict=True,
            )
        )
        return cls(district_counts, overall_rate, model.intercept, weights)

    @classmethod
    def load(cls, table: Table) -> "DistrictOdds":
        """Load the model most recently written to ``table`` by :meth:`save`."""
        return cls(table.read(), **table.contents().notes)

    def save(self, table: Table) -> None:
        """Save the district counts and model parameters as a single version of ``table``."""
        metadata = {
            "overall_rate": self.overall_rate,
            "intercept": self.intercept,
            "weights": dict(self.weights),
        }
        table.replace(self.records, notes=metadata)

    def score(self, uploads: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col`` to rows with a district and the feature columns."""
        district_log_odds = _log_odds(col("hits"), col("cases"), self.overall_rate)
        log_odds = sum(
            (col(feature) * weight for feature, weight in self.weights.items()),
            lit(self.intercept),
        )
        return (
            lookup(uploads, self.records, ["district"])
            .withColumn(_DISTRICT_HISTORY_COLUMN, district_log_odds)
            .select(*uploads.columns, (1 / (1 + exp(-log_odds))).alias(output_col))
        )


def indicator(condition: Column) -> Column:
    """Convert a condition to a binary feature: 1 if true, 0 if false or null."""
    return when(condition, 1.0).otherwise(0.0)


def _log_odds(
    positive_count: Column, total_count: Column, overall_rate: float
) -> Column:
    smoothed_rate = (zeroifnull(positive_count) + PRIOR_CASES * overall_rate) / (
        zeroifnull(total_count) + PRIOR_CASES
    )
    return log(smoothed_rate / (1 - smoothed_rate))
