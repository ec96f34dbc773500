"""A fraud classifier trained on analyst-labelled transactions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when

from txflow.operators.ordered import OrderedGroups
from txflow.sources.files import Location
from txflow.sources.scratch import Scratch, materialize

# Features depend only on these fields of a single record, so the model can score a stream.
_INPUT_COLUMNS = (
    "merchant",
    "amount",
    "currency",
    "transaction_type",
    "region",
    "is_flagged",
    "amount_usd",
    "processing_hour",
)

# Cross region with UTC hour and currency, as night hours and the usual currency vary by region.
_FEATURE_EXPRESSIONS = {
    "x_size": "ln(amount_usd / 100)",
    "x_size_band": "string(floor(ln(amount_usd)))",
    "x_round_amount": "amount = round(amount, -1)",
    "x_flagged": "coalesce(is_flagged, false)",
    "x_type": "transaction_type",
    "x_merchant": "lower(trim(merchant))",
    "x_region": "region",
    "x_local_time": "concat_ws('/', region, string(processing_hour div 4))",
    "x_local_currency": "concat_ws('/', region, currency)",
}

# Size of the hashed feature vector. It should be several times the number of merchants.
NUM_HASH_BUCKETS = 2**16

# Training converges when the relative loss improvement falls below this tolerance. Reaching the
# iteration limit raises an error.
_TOLERANCE = 1e-6
_LAST_STEP = 10_000

# Variance of the Gaussian prior on each weight. Regularization weakens as the training set grows.
_PRIOR_VARIANCE = 0.5


@dataclass(frozen=True)
class FraudModel:
    """Logistic regression on hashed features, with support for null and unseen values."""

    pipeline: PipelineModel

    @classmethod
    def train(
        cls, labelled: DataFrame, path: str, buckets: int = NUM_HASH_BUCKETS
    ) -> FraudModel:
        """Train on enriched transactions with ``is_fraud`` labels and save to a new folder.

        Adds one example with null inputs per class (Laplace smoothing), so training works with few
        labels, a single class or no labels. The model is saved only if training converges.
        """
        examples = labelled.select(
            *_INPUT_COLUMNS, col("is_fraud").cast("double").alias("label")
        )
        pseudo_examples = labelled.sparkSession.range(2, numPartitions=1).toDF("label")
        with Scratch(labelled.sparkSession) as scratch:
            examples = scratch.store(
                examples.unionByName(pseudo_examples, allowMissingColumns=True)
            )
            model = _build_pipeline(
                1 / (_PRIOR_VARIANCE * examples.count()), buckets
            ).fit(examples)
        if model.stages[-1].summary.totalIterations >= _LAST_STEP:
            raise ArithmeticError(
                f"the fraud model did not converge in {_LAST_STEP} steps"
            )
        model.save(path)
        # Reload: a newly fitted model references its session, which can break task serialization.
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> FraudModel:
        """Load a saved model, including its feature transformers."""
        return cls(PipelineModel.load(path))

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add the ``fraud_score`` probability to a batch or stream of enriched transactions."""
        score = vector_to_array(col("probability"))[1].alias("fraud_score")
        return self.pipeline.transform(transactions).select(
            *transactions.columns, score
        )


class EvaluationResult(NamedTuple):
    """Labelled transactions with their scores, and the test-set ROC AUC of each score column."""

    scored: DataFrame
    quality: dict[str, float | None]


def train_and_evaluate(
    labelled: DataFrame, train_before: datetime, path: str
) -> EvaluationResult:
    """Train on a time-based split and compare the model with the rule-based score on the test set.

    Saves the model to the new folder ``path``, with the metrics in ``test_quality.json``.
    """
    data_split = when(col("event_ts") < train_before, "train").otherwise("test")
    output_columns = ["transaction_id", "data_split", "is_fraud", "risk_score"]
    dataset = materialize(
        labelled.withColumn("data_split", data_split).select(
            *output_columns, *_INPUT_COLUMNS
        )
    )
    model = FraudModel.train(dataset.filter(col("data_split") == "train"), path)

    scored = model.score(dataset).select(*output_columns, "fraud_score")
    test_set = scored.filter(col("data_split") == "test")
    auc_by_score = dict(
        sorted(ranking_quality(test_set, "fraud_score", "risk_score").collect())
    )
    Location(labelled.sparkSession, f"{path}/test_quality.json").write_json(
        auc_by_score
    )
    return EvaluationResult(scored, auc_by_score)


def ranking_quality(labelled: DataFrame, *score_columns: str) -> DataFrame:
    """Compute the exact ROC AUC of each score column, or null unless both classes are present.

    This is the probability that a fraud scores higher than a non-fraud, with ties counting as half.
    """
    class_counts = (
        labelled.unpivot("is_fraud", list(score_columns), "score", "value")
        .groupBy("score", "value")
        .agg(
            count_if("is_fraud").alias("frauds"),
            count_if(~col("is_fraud")).alias("others"),
        )
    )
    ranked = OrderedGroups(class_counts, ["score"], ["value"]).running(
        sums={"up_to": col("others")}
    )
    u_statistic = F.sum(col("frauds") * (col("up_to") - col("others") / 2))
    num_pairs = F.sum("frauds").cast("double") * F.sum("others")
    return ranked.groupBy("score").agg(
        try_divide(u_statistic, num_pairs).alias("ranking_quality")
    )


def _build_pipeline(reg_param: float, buckets: int) -> Pipeline:
    features = ", ".join(
        f"{sql} AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items()
    )
    regression = LogisticRegression(
        regParam=reg_param, standardization=False, tol=_TOLERANCE, maxIter=_LAST_STEP
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {features} FROM __THIS__"),
            FeatureHasher(
                inputCols=[*_FEATURE_EXPRESSIONS],
                outputCol="features",
                numFeatures=buckets,
            ),
            regression,
        ]
    )
