"""Behavioural account segmentation using k-means clustering."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from txflow.functions.money import sum_usd_volume

# Log-transform counts and amounts because they span orders of magnitude.
_LOG_TRANSFORM_SQL = "SELECT *, ln(tx_count) AS log_count, ln(avg_amount_usd) AS log_amount FROM __THIS__"
_FEATURE_COLUMNS = ["log_count", "log_amount", "purchase_share", "flagged_share"]


def build_account_features(transactions: DataFrame) -> DataFrame:
    """Compute transaction count, mean USD amount, and purchase and flagged shares per account."""
    count = F.count("*")
    return transactions.groupBy("account_id").agg(
        count.alias("tx_count"),
        (sum_usd_volume() / count).cast("double").alias("avg_amount_usd"),
        (count_if(col("transaction_type") == "PURCHASE") / count).alias(
            "purchase_share"
        ),
        (count_if("is_flagged") / count).alias("flagged_share"),
    )


@dataclass(frozen=True)
class SegmentModel:
    """A fitted feature scaling and k-means pipeline that assigns accounts to segments."""

    pipeline: PipelineModel

    @classmethod
    def fit(cls, features: DataFrame, segments: int = 5, seed: int = 0) -> SegmentModel:
        """Fit on non-empty ``build_account_features`` output, which is scanned several times."""
        stages = [
            SQLTransformer(statement=_LOG_TRANSFORM_SQL),
            VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="point"),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
            KMeans(
                k=segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
            ),
        ]
        return cls(Pipeline(stages=stages).fit(features))

    @classmethod
    def load(cls, path: str) -> SegmentModel:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.pipeline.save(path)

    def assign(self, features: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest centroid."""
        return self.pipeline.transform(features).select(*features.columns, "segment")
