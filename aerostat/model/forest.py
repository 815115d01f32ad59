"""The air-quality model: feature packing plus a random-forest regression.

One MLlib ``Pipeline`` of a ``VectorAssembler`` (the ten features in their
fixed order; a null or NaN feature is an error, not a dropped row) and a
``RandomForestRegressor``. Fitting bins the features and grows all trees of
a level in one distributed pass; scoring is a native expression evaluated on
every row of a DataFrame, batch or streaming. The prediction is the mean of
the trees.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.config import work_dir
from aerostat.schemas import FEATURES, LABEL

# Forest settings of the trained model.
NUM_TREES = 100
MAX_DEPTH = 7
SEED = 42
# Training rows are dealt into one partition per so many rows, and into this many at least.
# A row takes about 1.5 KB while 100 trees grow, so a task holds some 180 MB.
FIT_ROWS, FIT_PARTITIONS = 125_000, 16
# Settings of the prototype's small starter forest.
STARTER_TREES = 20
STARTER_DEPTH = 5

FEATURES_COL = "features"
# Memory for split statistics per executor: more nodes of a level are grown
# per pass over the data.
NODE_STATS_MB = 1024
# Prefix of the model-input copies of the features.
MODEL_INPUT_PREFIX = "_mi_"


def assembler(input_cols: list[str] | None = None) -> VectorAssembler:
    """Packs the features in model order; a null or NaN value fails the job."""
    return VectorAssembler(inputCols=input_cols or FEATURES, outputCol=FEATURES_COL, handleInvalid="error")


def finite_inputs(features: list[str] = FEATURES) -> SQLTransformer:
    """Model inputs with infinities moved to the largest finite doubles.

    Spark's tree models refuse infinite feature values, yet stored readings
    include a few. Trees only compare a value with split thresholds, and
    +/-infinity and +/-Double.MAX_VALUE fall on the same side of every
    threshold taken from finite data, so this keeps every decision while
    letting those rows be trained on and scored. The stage is part of the
    saved pipeline, so a loaded model applies it too.
    """
    cols = ", ".join(
        f"CASE WHEN {c} = double('inf') THEN 1.7976931348623157E308 "
        f"WHEN {c} = double('-inf') THEN -1.7976931348623157E308 ELSE CAST({c} AS DOUBLE) END "
        f"AS {MODEL_INPUT_PREFIX}{c}" for c in features)
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def forest(num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED) -> RandomForestRegressor:
    """The random-forest regressor of the index: variance impurity, 32 bins, full bootstrap."""
    return RandomForestRegressor(
        featuresCol=FEATURES_COL, labelCol=LABEL, predictionCol="prediction",
        numTrees=num_trees, maxDepth=max_depth, seed=seed,
        impurity="variance", maxBins=32, subsamplingRate=1.0, bootstrap=True,
        featureSubsetStrategy="onethird", minInstancesPerNode=1,
        maxMemoryInMB=NODE_STATS_MB,
        # Keep each row's node id between levels instead of re-routing it
        # down the growing trees; with a checkpoint folder set, the cached
        # ids are checkpointed every 10 levels to cut their lineage.
        cacheNodeIds=True, checkpointInterval=10,
    )


def pipeline(num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED,
             features: list[str] = FEATURES) -> Pipeline:
    """Finite model inputs, feature packing and the forest, saved and loaded as one model."""
    return Pipeline(stages=[finite_inputs(features), assembler([MODEL_INPUT_PREFIX + c for c in features]), forest(num_trees, max_depth, seed)])


def fit_partitions(rows: int) -> int:
    """How many partitions so many training rows are dealt into."""
    return max(FIT_PARTITIONS, -(-rows // FIT_ROWS))


def fit(observations: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
        seed: int = SEED, features: list[str] = FEATURES) -> PipelineModel:
    """Fit the pipeline on every given row (no holdout).

    Rows are drawn for each tree by partition, so they are first dealt by
    their content into sorted partitions, whose number follows the number of
    rows: the same rows and seed give the same forest on any cluster.
    """
    train = observations.select(*features, F.col(LABEL).cast("double").alias(LABEL))
    dealt = train.repartition(fit_partitions(train.count()), *train.columns).sortWithinPartitions(*train.columns)
    return pipeline(num_trees, max_depth, seed, features).fit(dealt)


def assembled_features(observations: DataFrame) -> Column:
    """The packed feature vector as an array of doubles, for inspection."""
    return vector_to_array(F.col(FEATURES_COL))


def save(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline, replacing any earlier model at ``path``."""
    model.write().overwrite().save(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def load(spark: SparkSession, path: str) -> PipelineModel | None:
    """The saved pipeline, or None when nothing was saved at ``path``.

    A folder that exists but lacks part of the model (for example the tree
    data) raises: scoring with half a model must not pass silently.
    """
    if not _exists(spark, path):
        return None
    return PipelineModel.load(path)


def predict(model: PipelineModel | None, df: DataFrame, out: str = "pred_aqi") -> DataFrame:
    """Add the model's prediction as ``out``; null when there is no model yet."""
    if model is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    scored = model.transform(df)
    inputs = [c for c in scored.columns if c.startswith(MODEL_INPUT_PREFIX)]
    return scored.withColumnRenamed("prediction", out).drop(FEATURES_COL, *inputs)


# Layout of the saved pipeline; part of the default model location, so a
# model saved with other stages is never loaded by mistake.
PIPELINE_LAYOUT = 2


def _store_fingerprint(spark: SparkSession, store_path: str) -> str:
    """The store's path, modification time, total size and file count.

    Taken from the file system's content summary, which a distributed file
    system answers without listing every file to the driver.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(store_path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return store_path
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return f"{store_path}|{status.getModificationTime()}|{summary.getLength()}|{summary.getFileCount()}"


def default_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the trainer keeps the model of the store in ``data_dir``.

    The location is derived from the store's files, so a changed store gets
    a new model instead of an outdated one.
    """
    store_path = f"{data_dir.rstrip('/')}/observations.parquet"
    digest = hashlib.sha1(_store_fingerprint(spark, store_path).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/aerostat/models/aqi_rf-v{PIPELINE_LAYOUT}-{digest}"
