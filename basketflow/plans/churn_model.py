"""Churn models: boosted-tree classifier and logistic baseline with pyspark.ml.

Preprocessing: numeric features get missing values replaced by the training
median and are standardised; country and traffic source are mapped through
the training-time rare-category map (values seen < 50 times become
``__infrequent__``, unseen values become no category) and one-hot encoded,
unseen values encoding as all-zero indicators.

Fitting 400 boosted trees is the expensive step, so a fitted set of models is
kept for the Spark application and the state of the input files, and shared by every score-based
query (scores, AUC, precision, deciles, importance, experiment audience).
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.columns import ratio
from basketflow.operators.classification import average_precision, roc_auc, score_deciles, top_k
from basketflow.operators.sampling import SingleClassSplitError, assert_two_classes
from basketflow.plans import churn
from basketflow.plans.warehouse import Warehouse
from basketflow.session import materialise, run_root
from basketflow.sources.raw import input_version
from basketflow.sources import write_record, write_table

NULL_TOKEN = "__null__"
MAX_BROADCAST_VALUES = 100_000


@dataclass(frozen=True)
class GbtParams:
    trees: int = 400
    max_depth: int = 5
    learning_rate: float = 0.05
    row_subsample: float = 0.9
    feature_subsample: float = 0.9
    seed: int = churn.SEED
    # Rows are subsampled within partitions, so their number is part of the model:
    # this many for every million rows begun, whatever the cluster.
    partitions: int = 8


@dataclass
class ChurnModels:
    features: DataFrame
    split: DataFrame
    category_map: DataFrame
    gbt: PipelineModel
    logreg: PipelineModel
    feature_names: list[str]


def encode_categories(features: DataFrame, category_map: DataFrame) -> DataFrame:
    """Add ``<feature>_code``: the training encoding, null for values unseen in training."""
    out = features
    small = category_map.limit(MAX_BROADCAST_VALUES + 1).count() <= MAX_BROADCAST_VALUES
    for c in churn.CATEGORICAL_FEATURES:
        m = category_map.filter(F.col("feature") == c).select(
            F.col("value").alias(f"_{c}_value"), F.col("encoded_as").alias(f"_{c}_enc"),
            F.lit(True).alias(f"_{c}_seen"),
        )
        m = F.broadcast(m) if small else m  # few values hold most customers: do not shuffle on them
        out = (
            out.join(m, out[c].eqNullSafe(m[f"_{c}_value"]), "left")
            .withColumn(
                f"{c}_code",
                F.when(F.col(f"_{c}_seen"), F.coalesce(F.col(f"_{c}_enc"), F.lit(NULL_TOKEN))),
            )
            .drop(f"_{c}_value", f"_{c}_enc", f"_{c}_seen")
        )
    return out


def _stages(*classifier) -> list:
    num = list(churn.NUMERIC_FEATURES)
    imputed = [f"{c}_imp" for c in num]
    codes = [f"{c}_code" for c in churn.CATEGORICAL_FEATURES]
    idx = [f"{c}_idx" for c in churn.CATEGORICAL_FEATURES]
    vec = [f"{c}_vec" for c in churn.CATEGORICAL_FEATURES]
    return [
        Imputer(inputCols=num, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="numeric_raw"),
        StandardScaler(inputCol="numeric_raw", outputCol="numeric", withMean=True, withStd=True),
        StringIndexer(inputCols=codes, outputCols=idx, handleInvalid="keep", stringOrderType="alphabetAsc"),
        # The indexer puts unseen values last, and the last index has no indicator.
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=["numeric", *vec], outputCol="features"),
        *classifier,
    ]


def _model_input(features: DataFrame, category_map: DataFrame) -> DataFrame:
    casted = features.select(
        "user_id",
        "churned",
        *[F.col(c).cast("double").alias(c) for c in churn.NUMERIC_FEATURES],
        *churn.CATEGORICAL_FEATURES,
    ).withColumn("label", F.col("churned").cast("double"))
    return encode_categories(casted, category_map)


def _feature_names(model: PipelineModel) -> list[str]:
    indexer = model.stages[3]
    names = list(churn.NUMERIC_FEATURES)
    for c, labels in zip(churn.CATEGORICAL_FEATURES, indexer.labelsArray):
        for label in labels:
            shown = {churn.INFREQUENT: "infrequent", NULL_TOKEN: "null"}.get(label, label)
            names.append(f"{c}_{shown}")
    return names


def _trees(params: GbtParams) -> GBTClassifier:
    return GBTClassifier(
        maxIter=params.trees,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        subsamplingRate=params.row_subsample,
        featureSubsetStrategy=str(params.feature_subsample),
        seed=params.seed,
    )


def training_partitions(rows: int, params: GbtParams) -> int:
    return params.partitions * max(1, -(-rows // 1_000_000))


def _training_rows(data: DataFrame, rows: int, params: GbtParams) -> DataFrame:
    """The rows in fixed partitions and order, which row subsampling follows: the same seed gives the same model."""
    n = training_partitions(rows, params)
    return data.repartition(n, "user_id").sortWithinPartitions("user_id").cache()


def _fit(train: DataFrame, *classifiers) -> list[PipelineModel]:
    """Each classifier with its preprocessing, which is fitted once; the classifiers are fitted at the same time.

    The prepared rows are written once: each tree takes several short jobs, and every one of them
    would otherwise carry along the plan of the features.
    """
    prepared = Pipeline(stages=_stages()).fit(train)
    rows = materialise(prepared.transform(train).select("features", "label"))
    with ThreadPoolExecutor(len(classifiers)) as pool:
        fitted = list(pool.map(lambda c: c.fit(rows), classifiers))
    return [PipelineModel([*prepared.stages, model]) for model in fitted]


def fit_trees(features: DataFrame, params: GbtParams = GbtParams()) -> tuple[PipelineModel, DataFrame]:
    """The boosted trees fitted on all of ``features``, and the encoding map that comes with them.

    Raises ``SingleClassSplitError`` when the rows hold fewer than two classes.
    """
    sizes = {r["churned"]: r["count"] for r in features.groupBy("churned").count().collect()}
    if len(sizes) < 2:
        raise SingleClassSplitError(f"a model needs two values of 'churned'; training has {sorted(sizes)}")
    category_map = materialise(churn.rare_category_map(features))
    train = _training_rows(_model_input(features, category_map), sum(sizes.values()), params)
    [model] = _fit(train, _trees(params))
    train.unpersist()
    return model, category_map


def predict_churn(features: DataFrame, model: PipelineModel, category_map: DataFrame) -> DataFrame:
    """Columns ``user_id``, ``churn_risk``, ``actual_churn``."""
    return model.transform(_model_input(features, category_map)).select(
        "user_id",
        vector_to_array("probability").getItem(1).alias("churn_risk"),
        F.col("churned").alias("actual_churn"),
    )


def fit_churn_models(wh: Warehouse, params: GbtParams = GbtParams()) -> ChurnModels:
    """Features, split, encoding map and both fitted pipelines.

    Raises ``SingleClassSplitError`` when the labels or a split side hold one class.
    """
    features = materialise(churn.features_for(wh))
    split = materialise(churn.churn_split(features, params.seed))
    assert_two_classes(split, "churned")
    train_ids = split.filter(F.col("split") == "train").select("user_id")
    category_map = materialise(churn.rare_category_map(features.join(train_ids, "user_id")))
    data = _model_input(features, category_map)
    n_train = train_ids.count()
    train = _training_rows(data.join(train_ids, "user_id"), n_train, params)
    logreg = LogisticRegression(
        maxIter=1000, regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False
    )
    gbt_model, logreg_model = _fit(train, _trees(params), logreg)
    train.unpersist()
    return ChurnModels(features, split, category_map, gbt_model, logreg_model, _feature_names(gbt_model))


_FITS: dict[tuple, ChurnModels] = {}
_FITS_LOCK = threading.Lock()


def churn_models_for(spark: SparkSession, raw_dir: str, params: GbtParams = GbtParams()) -> ChurnModels:
    """Fitted models for ``raw_dir``, fitted anew when its files change."""
    key = (spark.sparkContext.applicationId, input_version(spark, raw_dir), params)
    with _FITS_LOCK:
        if key not in _FITS:
            _FITS[key] = fit_churn_models(Warehouse.from_raw_dir(spark, raw_dir), params)
        return _FITS[key]


_SCORED: dict[tuple, DataFrame] = {}


def _scored(spark: SparkSession, raw_dir: str, what: str, build) -> DataFrame:
    key = (spark.sparkContext.applicationId, input_version(spark, raw_dir), what)
    with _FITS_LOCK:
        cached = _SCORED.get(key)
    if cached is None:
        cached = materialise(build())
        with _FITS_LOCK:
            _SCORED[key] = cached
    return cached


def scores_for(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All customers scored once per application and input (shared by every score-based query)."""
    return _scored(spark, raw_dir, "scores", lambda: churn_scores(churn_models_for(spark, raw_dir)))


def audience_for(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The experiment audience, selected once per application and input."""
    return _scored(spark, raw_dir, "audience", lambda: experiment_audience(scores_for(spark, raw_dir)))


def churn_scores(models: ChurnModels) -> DataFrame:
    """Every feature row scored by the boosted trees, with label, key features and decile."""
    # Ranking reads the scores twice: keep them, so that every row passes the trees once.
    scored = materialise(predict_churn(models.features, models.gbt, models.category_map))
    carried = models.features.select("user_id", "recency_days", "frequency", "monetary", "country")
    deciles = score_deciles(scored, "churn_risk", "user_id")
    return deciles.join(carried, "user_id").select(
        "user_id",
        "churn_risk",
        "actual_churn",
        "recency_days",
        "frequency",
        "monetary",
        "country",
        "risk_decile",
    )


def churn_logreg_scores(models: ChurnModels) -> DataFrame:
    """Test rows scored by the logistic baseline."""
    test_ids = models.split.filter(F.col("split") == "test").select("user_id")
    data = _model_input(models.features, models.category_map).join(test_ids, "user_id")
    return models.logreg.transform(data).select(
        "user_id",
        F.col("churned").alias("actual_churn"),
        vector_to_array("probability").getItem(1).alias("churn_risk_logreg"),
    )


def churn_importance(models: ChurnModels, top: int = 20) -> DataFrame:
    """The ``top`` encoded features by boosted-tree importance (model metadata, at most ~30 rows)."""
    spark = models.features.sparkSession
    weights = models.gbt.stages[-1].featureImportances.toArray().tolist()
    rows = list(zip(models.feature_names, weights, strict=True))
    frame = spark.createDataFrame(rows, "feature string, importance double")
    return frame.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(top)


def held_out_scores(models: ChurnModels, scores: DataFrame) -> DataFrame:
    test_ids = models.split.filter(F.col("split") == "test").select("user_id")
    return scores.join(test_ids, "user_id")


def risk_deciles(scores: DataFrame) -> DataFrame:
    return score_deciles(scores.select("user_id", "churn_risk"), "churn_risk", "user_id").select(
        "user_id", "churn_risk", "risk_rank", "risk_decile"
    )


def churn_calibration(models: ChurnModels, scores: DataFrame) -> DataFrame:
    """Predicted and actual churn per risk decile of the test rows, and the share of churners at or above it."""
    tested = held_out_scores(models, scores).select("user_id", "churn_risk", "actual_churn")
    sums = score_deciles(tested, "churn_risk", "user_id").groupBy("risk_decile").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("churn_risk").alias("mean_risk"),
        F.sum("actual_churn").cast("long").alias("churners"),
    )
    from_here = F.sum("churners").over(Window.orderBy(F.desc("risk_decile")))  # ten rows
    return sums.select(
        "*",
        ratio("churners", "users").alias("churn_rate"),
        ratio(from_here, F.sum("churners").over(Window.partitionBy())).alias("captured"),
    )


def experiment_audience(scores: DataFrame, share: float = 0.3, minimum: int = 500) -> DataFrame:
    """Highest-risk shoppers: k = max(floor(share n), minimum), ties to smaller user_id."""
    ranked = scores.select("user_id", "churn_risk")
    return top_k(ranked, "churn_risk", "user_id", share=share, min_k=minimum)


def churn_metrics(wh: Warehouse, models: ChurnModels, scores: DataFrame | None = None) -> DataFrame:
    """One row: snapshot, split sizes, churn rate, test ROC-AUC and precision of both models."""
    scores = scores if scores is not None else churn_scores(models)
    tested = held_out_scores(models, scores)
    auc = roc_auc(tested, "actual_churn", "churn_risk", "user_id").select(
        F.col("roc_auc").alias("roc_auc_gbt")
    )
    ap = average_precision(tested, "actual_churn", "churn_risk", "user_id").select(
        F.col("average_precision").alias("average_precision_gbt")
    )
    auc_lr = roc_auc(
        churn_logreg_scores(models), "actual_churn", "churn_risk_logreg", "user_id"
    ).select(F.col("roc_auc").alias("roc_auc_logreg"))
    sizes = models.split.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
        F.avg("churned").alias("churn_rate"),
    )
    return (
        churn.snapshot_bounds(wh)
        .select("snapshot")
        .crossJoin(sizes)
        .crossJoin(auc)
        .crossJoin(ap)
        .crossJoin(auc_lr)
        .select(
            "snapshot", "train_rows", "test_rows", "churn_rate", "roc_auc_gbt",
            "average_precision_gbt", "roc_auc_logreg",
            F.lit(False).alias("skipped"), F.lit(None).cast("string").alias("reason"),
        )
    )


def skipped_churn_record(wh: Warehouse, reason: str) -> DataFrame:
    """The metrics record of a churn run that trained nothing."""
    return churn.snapshot_bounds(wh).select(
        "snapshot",
        F.lit(None).cast("bigint").alias("train_rows"),
        F.lit(None).cast("bigint").alias("test_rows"),
        F.lit(None).cast("double").alias("churn_rate"),
        F.lit(None).cast("double").alias("roc_auc_gbt"),
        F.lit(None).cast("double").alias("average_precision_gbt"),
        F.lit(None).cast("double").alias("roc_auc_logreg"),
        F.lit(True).alias("skipped"),
        F.lit(reason).alias("reason"),
    )


def churn_report(
    wh: Warehouse, fit: Callable[[], ChurnModels], out_dir: str | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Write scores, cohort retention, importance and the metrics record.

    Returns (metrics record, written scores or None).  With one label class,
    or a split side of one class, nothing is trained and the record says
    ``skipped`` with the reason.
    """
    try:
        models = fit()
    except SingleClassSplitError as exc:
        return write_record(skipped_churn_record(wh, str(exc)), "churn_metrics", out_dir), None
    scores = write_table(churn_scores(models), "churn_scores", out_dir)
    write_table(churn.cohort_retention(wh.fct_orders), "cohort_retention", out_dir)
    write_table(churn_importance(models), "churn_importance", out_dir)
    record = churn_metrics(wh, models, scores)
    return write_record(record, "churn_metrics", out_dir), scores


# Query entry points: each takes a session and the folder of raw tables.
def churn_scores_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return scores_for(spark, raw_dir)


def churn_logreg_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn_logreg_scores(churn_models_for(spark, raw_dir))


def churn_importance_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn_importance(churn_models_for(spark, raw_dir))


def roc_auc_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    models = churn_models_for(spark, raw_dir)
    return roc_auc(held_out_scores(models, scores_for(spark, raw_dir)), "actual_churn", "churn_risk", "user_id")


def average_precision_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    models = churn_models_for(spark, raw_dir)
    return average_precision(
        held_out_scores(models, scores_for(spark, raw_dir)), "actual_churn", "churn_risk", "user_id"
    )


def risk_deciles_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return risk_deciles(scores_for(spark, raw_dir))


def experiment_audience_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audience_for(spark, raw_dir)


def churn_metrics_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = Warehouse.from_raw_dir(spark, raw_dir)
    try:
        models = churn_models_for(spark, raw_dir)
    except SingleClassSplitError as exc:
        return skipped_churn_record(wh, str(exc))
    return churn_metrics(wh, models, scores_for(spark, raw_dir))


def churn_report_job(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = run_root(spark, "churn", raw_dir, out_dir)
    wh = Warehouse.from_raw_dir(spark, raw_dir)
    record, _ = churn_report(wh, lambda: churn_models_for(spark, raw_dir), out_dir)
    return record


def churn_calibration_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn_calibration(churn_models_for(spark, raw_dir), scores_for(spark, raw_dir))
