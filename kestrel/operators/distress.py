"""A classifier of six-month distress learned from the rating history.

Training rows are the rated company-versions whose outcome is already
observed. Inputs are the published score, the sector and the seven
evidence counters. A fifth of the companies (by a hash of the id, so the
split is the same on every run and every cluster) is held out to measure
the area under the ROC curve; the model fitted on the other four fifths
scores the newest version.

Fitting is MLlib's distributed logistic regression; only the fitted
pipeline and one metric reach the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ratings import COUNTERS, newest_versions

NUMERIC_INPUTS = ["risk_index", *COUNTERS]
CATEGORICAL_INPUTS = ["sector"]
HOLDOUT_BUCKETS = 5


@dataclass
class DistressModel:
    model: PipelineModel
    inputs: list[str]
    holdout_auc: float | None
    train_rows: int
    holdout_rows: int

    def metadata(self) -> str:
        return json.dumps({"inputs": self.inputs, "holdout_auc": self.holdout_auc,
                           "train_rows": self.train_rows, "holdout_rows": self.holdout_rows})

    def save(self, spark: SparkSession, path: str) -> None:
        """The fitted pipeline, plus its input list and held-out AUC as JSON."""
        self.model.write().overwrite().save(f"{path}/pipeline")
        (spark.createDataFrame([(self.metadata(),)], "value string").coalesce(1)
         .write.mode("overwrite").text(f"{path}/metadata"))


def _prepared(rated: DataFrame) -> DataFrame:
    return rated.select("company_id", "data_version",
                        F.coalesce("sector", F.lit("")).alias("sector"),
                        *[F.col(c).cast("double").alias(c) for c in NUMERIC_INPUTS],
                        F.col("distress_within_6m").cast("double").alias("label"))


def _pipeline(seed: int) -> Pipeline:
    index = StringIndexer(inputCol="sector", outputCol="sector_idx", handleInvalid="keep",
                          stringOrderType="alphabetAsc")
    onehot = OneHotEncoder(inputCols=["sector_idx"], outputCols=["sector_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[*NUMERIC_INPUTS, "sector_vec"], outputCol="features",
                               handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                            standardization=True)
    return Pipeline(stages=[index, onehot, assemble, lr])


def fit_distress_model(rated: DataFrame, seed: int = 17) -> DistressModel:
    """Fit on four fifths of the labelled companies; measure AUC on the fifth held out."""
    rows = _prepared(rated).where(F.col("label").isNotNull())
    bucket = F.pmod(F.xxhash64("company_id", F.lit(seed)), F.lit(HOLDOUT_BUCKETS))
    train = rows.where(bucket != 0).persist(StorageLevel.MEMORY_AND_DISK)
    holdout = rows.where(bucket == 0)
    try:
        model = _pipeline(seed).fit(train)
        n_train = train.count()
    finally:
        train.unpersist()
    auc = None
    n_hold = holdout.count()
    if n_hold and holdout.select(F.countDistinct("label")).first()[0] == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                            metricName="areaUnderROC").evaluate(model.transform(holdout))
    return DistressModel(model=model, inputs=[*NUMERIC_INPUTS, *CATEGORICAL_INPUTS],
                         holdout_auc=auc, train_rows=n_train, holdout_rows=n_hold)


def score_newest(model: DistressModel, rated: DataFrame) -> DataFrame:
    """``company_id, probability`` of distress for every company of the newest version."""
    new_v, _ = newest_versions(rated)
    newest = _prepared(rated.where(F.col("data_version") == new_v))
    scored = model.model.transform(newest)
    return scored.select("company_id",
                         vector_to_array(F.col("probability")).getItem(1).alias("probability"))
