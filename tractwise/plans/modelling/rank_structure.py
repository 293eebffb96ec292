"""K-means clustering and principal component analysis (PCA) of the four score ranks."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.errors import ConvergenceError
from tractwise.operators.joins import checkpoint_lookup
from tractwise.plans.marts.denials import TRACT_KEYS
from tractwise.plans.marts.scoring import RANK_COLUMNS
from tractwise.session import run_concurrently
from tractwise.sources.scratch import materialize, materialize_with_metrics

NUM_SEGMENTS = 6
# A single k-means run can converge to a poor local optimum, so keep the best of several.
NUM_STARTS = 3
_MAX_STARTS = 20
_MAX_ITERATIONS = 300
# Once no centroid moves farther than this, at most about 1% of tracts would still change cluster.
_CONVERGENCE_TOLERANCE = 5e-3


def tract_segments(
    scores: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each tract's k-means segment on the four ranks and its distance to the centroid."""
    tracts = materialize(scores.select(*TRACT_KEYS, *RANK_COLUMNS))
    weighted_points, metrics = materialize_with_metrics(
        tracts.groupBy(*RANK_COLUMNS).count(), profiles=F.count("*")
    )
    features = {"features": array_to_vector(F.array(*RANK_COLUMNS))}
    num_segments = min(num_segments, metrics["profiles"])
    if num_segments > 1:
        model = _fit_best_kmeans(
            weighted_points.withColumns(features), num_segments, seed
        )
        clustered = model.transform(tracts.withColumns(features))
    else:
        clustered = tracts.withColumn("prediction", F.lit(0))
    clustered = clustered.select(
        *tracts.columns, (F.col("prediction") + 1).alias("segment")
    )

    centroids = clustered.groupBy("segment").agg(
        F.array(*map(F.avg, RANK_COLUMNS)).alias("centre")
    )
    squared_diffs = [
        F.pow(F.col(name) - F.col("centre")[i], 2)
        for i, name in enumerate(RANK_COLUMNS)
    ]
    distance = F.sqrt(sum(squared_diffs)).alias("centre_distance")
    return clustered.join(checkpoint_lookup(centroids), "segment").select(
        *clustered.columns, distance
    )


def score_principal_components(scores: DataFrame) -> DataFrame:
    """Return the principal components of the four ranks, or no rows if the ranks are constant.

    The first component's loadings are the weights that maximize variance across tracts.
    """
    covariance_exprs = [F.covar_samp(a, b) for a in RANK_COLUMNS for b in RANK_COLUMNS]
    covariances = [value or 0.0 for value in scores.agg(*covariance_exprs).first()]
    variances, eigenvectors = np.linalg.eigh(
        np.reshape(covariances, (len(RANK_COLUMNS), -1))
    )
    variances = np.maximum(variances[::-1], 0)
    eigenvectors = eigenvectors[:, ::-1]
    dominant_loadings = np.take_along_axis(
        eigenvectors, np.abs(eigenvectors).argmax(axis=0, keepdims=True), axis=0
    )
    loading_columns = [name.replace("_rank", "_loading") for name in RANK_COLUMNS]
    total_variance = variances.sum()
    components = pa.table(
        {
            "component_number": np.arange(1, len(variances) + 1, dtype="int32"),
            "component_variance": variances,
            "variance_share": variances / (total_variance or 1),
            **dict(zip(loading_columns, eigenvectors * np.sign(dominant_loadings))),
        }
    )
    return scores.sparkSession.createDataFrame(components).filter(
        F.lit(bool(total_variance))
    )


def _fit_best_kmeans(
    weighted_points: DataFrame, num_segments: int, seed: int
) -> KMeansModel:
    """Return the lowest-cost of at least ``NUM_STARTS`` converged fits with no empty cluster."""

    def fit(attempt: int) -> KMeansModel:
        # Initialization can find too few centroids on tiny inputs, so retries use more init steps.
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
        )
        return (
            kmeans.setSeed(seed + attempt)
            .setInitSteps(max(attempt, 2))
            .fit(weighted_points)
        )

    valid_models = []
    for batch_start in range(0, _MAX_STARTS, NUM_STARTS):
        models = run_concurrently(
            weighted_points.sparkSession,
            fit,
            range(batch_start, batch_start + NUM_STARTS),
        )
        converged = [
            model for model in models if model.summary.numIter < _MAX_ITERATIONS
        ]
        valid_models += [
            m
            for m in converged
            if np.count_nonzero(m.summary.clusterSizes) == num_segments
        ]
        if len(valid_models) >= NUM_STARTS:
            return min(valid_models, key=lambda model: model.summary.trainingCost)
    raise ConvergenceError(f"k-means does not settle on {num_segments} filled segments")
