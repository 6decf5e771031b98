"""Price models and feature selection on Spark ML.

Fitting is distributed by Spark ML (tree aggregation of statistics on the
executors); nothing is collected but the fitted coefficients.  Missing
numeric values are imputed with medians learnt from the fitting rows only.  Text
features become numbers by the mean label of their value, drawn towards the overall
mean for rare values, so a column may have any number of values; missing and
unseen values get the overall mean.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (Imputer, SQLTransformer, StandardScaler, StringIndexer, TargetEncoder,
                                VectorAssembler, VectorSlicer)
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUMERIC = ["year", "mileage", "tax", "mpg", "engine_size", "paint_quality",
           "previous_owners", "has_damage"]
CATEGORICAL = ["brand", "model", "transmission", "fuel_type"]

#: A model is fitted on about so many rows at most, those whose ids hash lowest.
FIT_ROWS = 1_000_000
#: A text value with so many rows stands half for itself and half for the overall mean.
SMOOTHING = 20.0


def fitting_rows(df: DataFrame, key: str = "car_id", at_most: int = FIT_ROWS) -> DataFrame:
    """All rows of ``df``, or a repeatable sample of about ``at_most`` of them by hash of ``key``."""
    share = at_most / max(df.count(), 1)
    return df if share >= 1 else df.where(F.pmod(F.xxhash64(F.lit("fit"), key), F.lit(1 << 30)) < int(share * (1 << 30)))


def _numbers(features: list[str], label: str) -> list:
    """Stages that turn ``features`` into the vector ``numbers`` without gaps."""
    numeric = [c for c in features if c not in CATEGORICAL]
    text = [c for c in features if c in CATEGORICAL]
    stages = []
    if numeric:
        stages.append(Imputer(inputCols=numeric, outputCols=[f"{c}__n" for c in numeric], strategy="median"))
    if text:
        indexed = [f"{c}__i" for c in text]
        stages += [StringIndexer(inputCols=text, outputCols=indexed, handleInvalid="keep"),
                   TargetEncoder(inputCols=indexed, outputCols=[f"{c}__mean" for c in text], labelCol=label,
                                 targetType="continuous", smoothing=SMOOTHING, handleInvalid="keep"),
                   # the sum sheds the mark of a category index, which the means still carry
                   SQLTransformer(statement="SELECT *, " + ", ".join(f"{c}__mean + 0D AS {c}__n" for c in text)
                                  + " FROM __THIS__")]
    return [*stages, VectorAssembler(inputCols=[f"{c}__n" for c in features], outputCol="numbers")]


def price_pipeline(features: list[str] | None = None, seed: int = 42) -> Pipeline:
    """Gradient-boosted trees on the listing features.

    Absolute-error loss keeps the few ten-times-too-high prices from steering
    the fit.
    """
    trees = GBTRegressor(featuresCol="numbers", labelCol="price", predictionCol="prediction",
                         lossType="absolute", maxIter=30, maxDepth=5, stepSize=0.3,
                         subsamplingRate=0.8, maxBins=128, seed=seed)
    return Pipeline(stages=[*_numbers(features or NUMERIC + CATEGORICAL, "price"), trees])


def fit_price_model(train: DataFrame, features: list[str] | None = None, seed: int = 42):
    """Fit :func:`price_pipeline` on rows with a price, FIT_ROWS at most.

    The fitting rows are persisted while the pipeline's stages read them
    (median imputation, label means, then the boosting passes).
    """
    rows = fitting_rows(train.where(F.col("price").isNotNull())).persist()
    try:
        return price_pipeline(features, seed).fit(rows)
    finally:
        rows.unpersist()


def regression_errors(predictions: DataFrame, label: str = "price",
                      prediction: str = "prediction") -> DataFrame:
    """One row: n, mean absolute error and root mean squared error."""
    err = F.col(prediction) - F.col(label)
    return predictions.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                           F.sqrt(F.avg(err * err)).alias("rmse"))


def _standardised(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """The ``label`` and the standardised vector of ``features``."""
    rows = fitting_rows(df.where(F.col(label).isNotNull())).persist()
    try:
        scaler = StandardScaler(inputCol="numbers", outputCol="features", withMean=True, withStd=True)
        return Pipeline(stages=[*_numbers(features, label), scaler]).fit(rows).transform(rows).select("features", label)
    finally:
        rows.unpersist()


def eliminate_features(df: DataFrame, features: list[str], label: str,
                       spark: SparkSession, k: int = 5) -> DataFrame:
    """Recursive feature elimination around logistic regression.

    Standardise once, then repeatedly fit on the remaining features (a slice of
    the standardised vector) and drop the one with the smallest absolute
    weight.  Returns (feature, rank, abs_weight, selected): rank 1 survives longest;
    abs_weight is the feature's weight in the last fit it took part in; the last ``k``
    to survive are selected.  The prepared vectors are persisted for the loop only.
    """
    prepared = _standardised(df, features, label).persist()
    try:
        remaining = list(range(len(features)))
        eliminated = []
        while remaining:
            sliced = VectorSlicer(inputCol="features", outputCol="subset", indices=remaining)
            lr = LogisticRegression(featuresCol="subset", labelCol=label, maxIter=50, regParam=0.01,
                                    standardization=False)
            model = lr.fit(sliced.transform(prepared))
            weights = [abs(w) for w in model.coefficients.toArray()]
            weakest = min(range(len(remaining)), key=lambda i: weights[i])
            eliminated.append((features[remaining[weakest]], float(weights[weakest])))
            remaining.pop(weakest)
    finally:
        prepared.unpersist()
    total = len(eliminated)
    rows = [(name, total - i, w, total - i <= k) for i, (name, w) in enumerate(eliminated)]
    return spark.createDataFrame(rows, "feature string, rank int, abs_weight double, selected boolean")


def lasso_select(df: DataFrame, features: list[str], label: str, spark: SparkSession,
                 reg_params=(0.001, 0.01, 0.03, 0.1, 0.3), folds: int = 3,
                 seed: int = 42, k: int | None = None) -> DataFrame:
    """Cross-validated L1 regression of ``label``; (feature, weight, selected, reg_param).

    Features are imputed and standardised, so weights compare across features.
    Selected are those with a weight, at most the ``k`` heaviest if ``k`` is given.
    """
    prepared = _standardised(df, features, label).persist()
    try:
        scale = prepared.agg(F.stddev_samp(label).alias("s")).first()["s"] or 1.0
        data = prepared.withColumn("__label", F.col(label) / F.lit(scale))
        lr = LinearRegression(featuresCol="features", labelCol="__label", elasticNetParam=1.0,
                              standardization=False, maxIter=100)
        grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).build()
        cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, numFolds=folds, seed=seed,
                            parallelism=len(grid),
                            evaluator=RegressionEvaluator(labelCol="__label", metricName="mae"))
        best = cv.fit(data).bestModel
    finally:
        prepared.unpersist()
    weights = [float(w) for w in best.coefficients.toArray()]
    heaviest = set(sorted(range(len(weights)), key=lambda i: -abs(weights[i]))[:k])
    reg = float(best.getRegParam())
    rows = [(f, w * scale, bool(abs(w) > 0 and i in heaviest), reg)
            for i, (f, w) in enumerate(zip(features, weights))]
    return spark.createDataFrame(rows, "feature string, weight double, selected boolean, reg_param double")
