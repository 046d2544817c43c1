"""Predicting a missing dependency quintile from census age-sex structure.

Dependency is about how many young and old people each working-age person
supports, so the features are the census age-sex counts turned into shares
of the area's population, plus the young, old and working-age totals and
their ratio. A random forest from Spark ML learns the quintile from index
areas that have one; training and prediction run on executors, and the
areas to predict never leave the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smallarea.functions.ids import id_text
from smallarea.functions.values import ratio
from smallarea.operators.census import age_sex_variables, band_of_range

LABEL = "dependency_q"
# Bands counted as dependent (young or old) and as working age.
DEPENDENT_BANDS = ("0-17", "65-84", "85+")
WORKING_BANDS = ("18-44", "45-64")


def _total(columns: list[str]) -> Column:
    expr = F.lit(0.0)
    for c in columns:
        expr = expr + F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return expr


def census_features(census: DataFrame, catalog: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per area: each age-sex count as a share of the age-sex total, dependent and working totals and their ratio."""
    variables = age_sex_variables(catalog.where(F.col("variable").isin(*census.columns)), census)
    dependent = [v.variable for v in variables if band_of_range(v.age_lo, v.age_hi) in DEPENDENT_BANDS]
    working = [v.variable for v in variables if band_of_range(v.age_lo, v.age_hi) in WORKING_BANDS]
    total = _total([v.variable for v in variables])
    features = census.select(
        "area_id",
        *[F.coalesce(ratio(F.coalesce(F.col(v.variable), F.lit(0)), total), F.lit(0.0)).alias(f"share_{v.variable}") for v in variables],
        _total(dependent).alias("dependent"),
        _total(working).alias("working"),
        F.coalesce(ratio(_total(dependent), _total(working)), F.lit(0.0)).alias("dependency_ratio"),
        F.coalesce(ratio(_total(dependent), total), F.lit(0.0)).alias("dependent_share"),
    )
    names = [c for c in features.columns if c != "area_id"]
    return features, names


@dataclass
class Imputation:
    predictions: DataFrame
    accuracy: float
    baseline: float
    model: PipelineModel


def impute_dependency(
    index: DataFrame, census: DataFrame, catalog: DataFrame, seed: int = 7, holdout: float = 0.2
) -> Imputation:
    """Learn the dependency quintile from census features and predict it where the index lacks it.

    A random ``holdout`` share of the labelled areas is kept out of training;
    ``accuracy`` is the share of it predicted exactly and ``baseline`` the
    share of its most frequent quintile.
    """
    features, names = census_features(census, catalog)
    keyed = index.select(id_text("area_id", index.schema["area_id"].dataType).alias("area_text"), "area_id", LABEL)
    rows = keyed.join(features.withColumnRenamed("area_id", "area_text"), "area_text")
    labelled = rows.where(F.col(LABEL).isNotNull()).withColumn("label", (F.col(LABEL) - 1).cast("double"))
    train, test = labelled.randomSplit([1.0 - holdout, holdout], seed=seed)
    forest = RandomForestClassifier(numTrees=60, maxDepth=6, seed=seed, featuresCol="features", labelCol="label")
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), forest]).fit(train)
    scored = model.transform(test).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n"),
    )
    top = test.groupBy("label").count().agg(F.max("count").alias("top"))
    stats = scored.first()
    top_count = top.first().top or 0
    baseline = top_count / stats.n if stats.n else 0.0
    missing = rows.where(F.col(LABEL).isNull())
    predictions = model.transform(missing).select(
        "area_id", (F.col("prediction") + 1).cast("int").alias("predicted_q")
    )
    return Imputation(predictions, stats.accuracy or 0.0, baseline, model)
