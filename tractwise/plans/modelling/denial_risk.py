"""Denial risk model that uses financial features and excludes applicant demographics.

Denials with a low predicted probability are those that financial features do not explain.
"""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.errors import ConvergenceError
from tractwise.functions.lending import FILING_YEARS, is_denied
from tractwise.sources.scratch import materialize_with_metrics, new_folder
from tractwise.sources.warehouse import Warehouse

MODEL_NAME = "denial_risk_model"

# All predictors are categorical. Numeric values are bucketed so that outliers cannot
# dominate, and null is treated as its own category.
PREDICTORS = {
    "debt_band": "debt_to_income_ratio",
    "leverage_band": "-width_bucket(-loan_to_value_ratio, -100, -80, 4)",
    "income_band": "width_bucket(ln(income), ln(30), ln(240), 3)",
    "loan_multiple_band": "width_bucket(try_divide(loan_amount / 1000, income), 2, 6, 2)",
    "product": "loan_type",
    "occupancy": "occupancy_type",
    "market": "msa_md",
}
# Precision of the Gaussian prior on each coefficient (L2 penalty). Regularizes rare categories.
PRIOR_PRECISION = 10.0
# Maximum gap between the mean prediction and the training denial rate under covariate shift.
MAX_DRIFT = 0.03

_HASH_BUCKETS = 2**16
_MAX_ITERATIONS = 500
# For calibration, log odds are clipped to this bound and rounded to three decimal places, which
# changes the mean probability by less than _DRIFT_MARGIN.
_LOG_ODDS_BOUND = 30.0
_DRIFT_MARGIN = 0.0005
_OUTPUT_COLUMNS = (
    "lei",
    "census_tract",
    "msa_md",
    "race_group",
    "debt_to_income_ratio",
)


def train_denial_model(
    warehouse: Warehouse, train_df: DataFrame, scoring_df: DataFrame | None = None
) -> PipelineModel | None:
    """Fit and save a logistic regression on typed applications. Return None if there are none.

    Applications are pre-aggregated by features and label, so the optimizer iterates over weighted
    combinations instead of individual rows. The model includes the smallest intercept offset that
    keeps its mean prediction on ``scoring_df`` within ``MAX_DRIFT`` of the training denial rate.
    Labels in ``scoring_df`` are not used, and the offset preserves the ranking of predictions.
    """
    feature_exprs = [
        f"nvl(string({sql}), 'null') AS {name}" for name, sql in PREDICTORS.items()
    ]
    bucketizer = SQLTransformer(
        statement=f"SELECT *, {', '.join(feature_exprs)} FROM __THIS__"
    )
    hasher = FeatureHasher(
        inputCols=list(PREDICTORS), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    label = is_denied().cast("double").alias("label")
    train_counts, metrics = materialize_with_metrics(
        bucketizer.transform(train_df).groupBy(*PREDICTORS, label).count(),
        rows=F.sum("count"),
        denials=F.sum(F.col("count") * F.col("label")),
    )
    if not metrics["rows"]:
        return None
    regression = LogisticRegression(
        weightCol="count",
        family="binomial",
        regParam=PRIOR_PRECISION / metrics["rows"],
        standardization=False,
        tol=1e-4,
        maxIter=_MAX_ITERATIONS,
    ).fit(hasher.transform(train_counts))
    if regression.summary.totalIterations >= _MAX_ITERATIONS:
        raise ConvergenceError(
            f"the denial model has not settled after {_MAX_ITERATIONS} steps"
        )
    # Save and reload the model to drop its reference to the training SparkSession, which cannot
    # be serialized to tasks.
    temp_path = new_folder(train_df.sparkSession)
    regression.save(temp_path)
    regression = LogisticRegressionModel.load(temp_path)
    offset = 0.0
    if scoring_df is not None:
        scoring_counts = hasher.transform(
            bucketizer.transform(scoring_df).groupBy(*PREDICTORS).count()
        )
        offset = _find_calibration_offset(
            regression.transform(scoring_counts), metrics["denials"] / metrics["rows"]
        )
    offset_stage = SQLTransformer(
        statement=f"SELECT *, double({offset}) AS offset FROM __THIS__"
    )
    model = PipelineModel([bucketizer, hasher, regression, offset_stage])
    model_path = warehouse.new_folder(MODEL_NAME)
    model.save(model_path)
    warehouse.releases(MODEL_NAME).publish({"folder": model_path})
    return model


def load_denial_model(warehouse: Warehouse) -> PipelineModel:
    """Load the most recently trained model."""
    return PipelineModel.load(warehouse.releases(MODEL_NAME).current()["folder"])


def score_applications(
    model: PipelineModel | None, applications: DataFrame
) -> DataFrame:
    """Return each application's outcome and ``denial_probability`` (null if there is no model)."""
    probability = F.lit(None).cast("double")
    if model is not None:
        applications = model.transform(applications)
        probability = 1 / (1 + F.exp(-_log_odds() - F.col("offset")))
    return applications.select(
        *_OUTPUT_COLUMNS,
        is_denied().alias("is_denied"),
        probability.alias("denial_probability"),
    )


def denial_risk(
    warehouse: Warehouse, purchases: DataFrame, year: int = FILING_YEARS[-1]
) -> DataFrame:
    """Train and save a model on the years before ``year``, then score that year's applications."""
    scoring_df = purchases.filter(F.col("activity_year") == year)
    model = train_denial_model(
        warehouse, purchases.filter(F.col("activity_year") < year), scoring_df
    )
    return score_applications(model, scoring_df)


def _log_odds() -> Column:
    return vector_to_array(F.col("rawPrediction"))[1]


def _find_calibration_offset(predictions: DataFrame, base_rate: float) -> float:
    """Find the smallest log-odds offset that brings the mean probability near ``base_rate``."""
    clipped = F.greatest(
        F.least(_log_odds(), F.lit(_LOG_ODDS_BOUND)), F.lit(-_LOG_ODDS_BOUND)
    )
    histogram = predictions.groupBy(F.round(clipped, 3)).agg(F.sum("count")).collect()
    if not histogram:
        return 0.0
    log_odds, counts = np.transpose(histogram)

    def mean_probability(offset: float) -> float:
        return np.average(1 / (1 + np.exp(-log_odds - offset)), weights=counts)

    tolerance = MAX_DRIFT - _DRIFT_MARGIN
    if abs(mean_probability(0) - base_rate) <= tolerance:
        return 0.0
    target = np.clip(mean_probability(0), base_rate - tolerance, base_rate + tolerance)
    low = -2 * _LOG_ODDS_BOUND
    high = 2 * _LOG_ODDS_BOUND
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if mean_probability(mid) < target else (low, mid)
    return low
