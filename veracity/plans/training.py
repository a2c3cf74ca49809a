"""Training jobs: cleaned articles to deduplicated, split and featurised rows, fitted models and reports.

Feature transformers are fitted on the training split only and applied to every split; the
assembled features are persisted once and reused by every model fit. Models are saved by name
under a models folder in the cluster's shared root, with a ``best_model`` alias.
"""

from __future__ import annotations

import hashlib
import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veracity.operators import features as feat
from veracity.operators import models as m
from veracity.operators.evaluate import roc_auc, split_metrics
from veracity.operators.clean import SILVER_SQL, dedup_counts
from veracity.operators.split import split_summary as summarize_splits
from veracity.operators.split import split_summary_sql, stratified_split_sql, training_rows_sql
from veracity.operators.split import stratified_split as split_rows
from veracity.operators.split import training_rows as dedup_training_rows
from veracity.operators.stages import AssembleArrays, DropColumns, Handcrafted, SentenceEmbedding
from veracity.plans.dashboards import articles
from veracity.session import run_dir, shared_root
from veracity.sources.tables import table_path

log = logging.getLogger("veracity")

OUT = ["content", "label", "split"]

# Reference SQL (DuckDB) of the queries whose results are fixed once the seeded split is.
_SPLIT_SQL = stratified_split_sql(SILVER_SQL)
TRAINING_ROWS_SQL = f"SELECT content, label FROM ({training_rows_sql(SILVER_SQL)})"
STRATIFIED_SPLIT_SQL = f"SELECT content, label, split FROM ({_SPLIT_SQL})"
SPLIT_SUMMARY_SQL = split_summary_sql(_SPLIT_SQL)
HANDCRAFTED_FEATURES_SQL = feat.handcrafted_sql(_SPLIT_SQL)
READABILITY_SCORES_SQL = feat.readability_sql(_SPLIT_SQL)
FIT_VOCABULARY_SQL = feat.vocabulary_sql(_SPLIT_SQL)
STANDARDIZE_FEATURES_SQL = feat.standardize_sql(_SPLIT_SQL)


def models_root(spark: SparkSession, root: str) -> str:
    """Where models trained on the tables under ``root`` are saved (stable across runs)."""
    tag = hashlib.md5(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/veracity/models/{tag}"


# ---------------------------------------------------------------- rows and splits


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Text and label of the training rows; logs how many articles there were before and after the dedup."""
    silver = articles(spark, root)
    log.info("dedup: %s", dedup_counts(silver).first().asDict())
    return dedup_training_rows(silver).select("content", "label")


def split(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with ``row_id`` and ``split``.

    Exact ranking reads its input twice (bucket counts, then numbering), so the deduplicated
    training rows are persisted once instead of being rebuilt from the feeds for each pass.
    """
    rows = dedup_training_rows(articles(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    return split_rows(rows)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return split(spark, root).select(*OUT)


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarize_splits(split(spark, root))


# ---------------------------------------------------------------- features


def handcrafted_features(spark: SparkSession, root: str) -> DataFrame:
    from veracity.functions.text import surface_features

    s = split(spark, root)
    return s.select(*OUT, *surface_features("content"))


def readability_scores(spark: SparkSession, root: str) -> DataFrame:
    from veracity.functions.text import readability, readability_words

    staged = split(spark, root).withColumn("_rwords", readability_words("content"))
    return staged.select(*OUT, readability("content", F.col("_rwords")))


#: Fits that run side by side; each is a chain of small jobs, so one alone leaves most of a cluster idle.
PARALLEL_FITS = 12


def _train(s: DataFrame) -> DataFrame:
    return s.where(F.col("split") == "train")


def fit_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return feat.fit_vocabulary(_train(split(spark, root).persist(StorageLevel.MEMORY_AND_DISK)))


def _tfidf(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    s = split(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    model = feat.fit_tfidf(_train(s))
    return s, model.transform(s)


def tfidf_vectors(spark: SparkSession, root: str) -> DataFrame:
    _, t = _tfidf(spark, root)
    return t.select(*OUT, vector_to_array("tfidf").alias("tfidf"))


def svd_features(spark: SparkSession, root: str) -> DataFrame:
    _, t = _tfidf(spark, root)
    t = t.persist(StorageLevel.MEMORY_AND_DISK)
    proj = feat.fit_svd(_train(t))
    return proj.transform(t).select(*OUT, "svd")


def sentence_encoder(spark: SparkSession, root: str) -> SentenceEmbedding:
    """The pretrained encoder whose two files are the rows of the table ``encoder_files``."""
    files = {r.file: bytes(r.content) for r in spark.read.parquet(table_path(root, "encoder_files")).collect()}
    return SentenceEmbedding.from_files(files, inputCol="content", outputCol="embedding")


def text_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return sentence_encoder(spark, root).transform(split(spark, root)).select(*OUT, "embedding")


def fit_feature_model(train: DataFrame, encoder: SentenceEmbedding | None = None) -> PipelineModel:
    """Handcrafted, TF-IDF, SVD and embedding features, fitted on ``train``, assembled into ``features``."""
    tfidf = feat.fit_tfidf(train)
    with_tfidf = tfidf.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    proj = feat.fit_svd(with_tfidf)
    with_tfidf.unpersist()
    encoder = encoder or SentenceEmbedding(inputCol="content", outputCol="embedding")
    stages = [
        Handcrafted(inputCol="content", outputCol="handcrafted"),
        tfidf,
        proj,
        encoder,
        AssembleArrays(inputCols=["embedding", "svd", "handcrafted"], outputCol="features"),
        DropColumns(inputCols=["tfidf"]),
    ]
    return PipelineModel(stages=stages)


def featurised(spark: SparkSession, root: str, encoder: SentenceEmbedding | None = None) -> tuple[DataFrame, PipelineModel]:
    """All split rows with assembled features, and the fitted feature model.

    The rows are written to the shared folder once, in files of the usual partition size, and every fit reads them there.
    The arrays that ``features`` is made of are not written beside it.
    """
    path = run_dir(spark, "features")
    s = split(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_feature_model(_train(s), encoder or sentence_encoder(spark, root))
    model.transform(s).select(*s.columns, "features").hint("rebalance").write.parquet(path)
    s.unpersist()
    return spark.read.parquet(path), model


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    f, _ = featurised(spark, root)
    return f.select(*OUT, vector_to_array("features").alias("features"))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    s = feat.handcrafted_vector(split(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    out = feat.standardize_arrays(s, _train(s), "handcrafted", "scaled")
    return out.select(*OUT, "scaled")


def _standardize_pca(train: DataFrame, k: int | None) -> PipelineModel:
    scaler = StandardScaler(inputCol="features", outputCol="_std", withMean=True, withStd=True).fit(train)
    stages = [scaler]
    if k is not None:
        width = train.select("features").first()[0].size
        stages.append(PCA(k=min(k, width), inputCol="_std", outputCol="_pca").fit(scaler.transform(train)))
    return PipelineModel(stages=stages)


def pca_features(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    f, _ = featurised(spark, root)
    model = _standardize_pca(_train(f), k)
    return model.transform(f).select(*OUT, vector_to_array("_pca").alias("pca"))


# ---------------------------------------------------------------- models


def _evaluate(model: PipelineModel, data: DataFrame, name: str) -> DataFrame:
    return split_metrics(model.transform(data), name)


def _save(spark: SparkSession, root: str, features: PipelineModel, models: dict[str, PipelineModel]) -> None:
    """Save the feature model once, and each classifier with its path, so that none ever meets other features."""
    folder = models_root(spark, root)
    path = m.save_model(features, folder, "features")
    for name, model in models.items():
        m.save_model(model, folder, name, path)


def _train_one(spark: SparkSession, root: str, name: str, trainer) -> DataFrame:
    f, feature_model = featurised(spark, root)
    model = trainer(_train(f), out="probability_real", name=name)
    _save(spark, root, feature_model, {name: model})
    metrics = _evaluate(model, f, name)
    if name == "gradient_boosting":
        val = metrics.where(F.col("split") == "validation").select("auc").first()
        log.info("gradient_boosting validation AUC: %s", None if val is None else val[0])
    return metrics


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    return _train_one(spark, root, "logistic_regression", m.fit_logistic)


def train_calibrated_svm(spark: SparkSession, root: str) -> DataFrame:
    return _train_one(spark, root, "svm", m.fit_calibrated_svm)


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    return _train_one(spark, root, "gradient_boosting", m.fit_boosted_trees)


def out_of_fold_scores(spark: SparkSession, root: str) -> DataFrame:
    f, _ = featurised(spark, root)
    oof = m.out_of_fold_scores(_train(f), m.BASE_TRAINERS, keep=("content",), parallelism=PARALLEL_FITS)
    return oof.select("content", "label", "fold", "model", "probability_real")


def train_stacking_ensemble(spark: SparkSession, root: str) -> DataFrame:
    f, feature_model = featurised(spark, root)
    model, _, _ = m.fit_stack(_train(f), m.BASE_TRAINERS, parallelism=PARALLEL_FITS)
    _save(spark, root, feature_model, {"stacking_ensemble": model})
    m.set_best_model(spark, models_root(spark, root), "stacking_ensemble")
    return _evaluate(model, f, "stacking_ensemble")


def train_notebook_models(spark: SparkSession, root: str) -> DataFrame:
    f, _ = featurised(spark, root)
    train = _train(f)
    trainers = m.notebook_trainers()
    stack, _, bases = m.fit_stack(train, trainers, name="notebook_stack", parallelism=PARALLEL_FITS)
    results = [_evaluate(model, f, name) for name, model in bases.items()]
    results.append(_evaluate(stack, f, "notebook_stack"))
    return reduce(DataFrame.unionByName, results)


# Grid of the exploratory logistic-regression search: PCA size (None = no PCA), C and penalty.
GRID_PCA = [100, 200, None]
GRID_C = [0.01, 0.1, 1.0, 10.0]
GRID_PENALTY = ["l1", "l2"]


def grid_search_logistic(spark: SparkSession, root: str, folds: int = 3, parallelism: int = PARALLEL_FITS) -> DataFrame:
    """Mean held-out AUC over stratified folds for every grid point; the best point is flagged.

    Per fold and PCA size the standardised (and projected) rows are persisted once and shared by
    the eight logistic fits, which run side by side.
    """
    from pyspark.ml.classification import LogisticRegression

    from veracity.operators.split import keep_folds

    f, _ = featurised(spark, root)
    data = keep_folds(_train(f), folds)
    rows = []
    for fold in range(folds):
        fit_rows = data.where(F.col("fold") != fold)
        held = data.where(F.col("fold") == fold)
        n = fit_rows.count()
        for k in GRID_PCA:
            prep = _standardize_pca(fit_rows, k)
            col = "_pca" if k is not None else "_std"
            fit_x = prep.transform(fit_rows).select(col, "label").persist(StorageLevel.MEMORY_AND_DISK)
            held_x = prep.transform(held).select(col, "label").persist(StorageLevel.MEMORY_AND_DISK)

            def point(c: float, pen: str, col=col, fit_x=fit_x, held_x=held_x, k=k, fold=fold) -> tuple:
                lr = LogisticRegression(
                    featuresCol=col,
                    labelCol="label",
                    regParam=1.0 / (c * n),
                    elasticNetParam=1.0 if pen == "l1" else 0.0,
                    standardization=False,
                    maxIter=5000,
                    tol=1e-4,
                ).fit(fit_x)
                scored = lr.transform(held_x).select(
                    F.lit("g").alias("model"),
                    F.lit("held").alias("split"),
                    "label",
                    vector_to_array("probability")[1].alias("probability_real"),
                )
                return (k, float(c), pen, fold, roc_auc(scored).first()["auc"])

            jobs = [lambda c=c, pen=pen: point(c, pen) for c in GRID_C for pen in GRID_PENALTY]
            rows += m.run_parallel(jobs, parallelism)
            fit_x.unpersist()
            held_x.unpersist()
    data.unpersist()
    res = spark.createDataFrame(rows, "pca_k int, c double, penalty string, fold int, auc double")
    agg = res.groupBy("pca_k", "c", "penalty").agg(F.avg("auc").alias("mean_auc"))
    order = [F.col("mean_auc").desc(), F.col("c").asc(), F.when(F.col("penalty") == "l2", 0).otherwise(1), F.col("pca_k").asc_nulls_last()]
    rank = F.row_number().over(Window.orderBy(*order))  # over the grid's points only
    return agg.select("pca_k", "c", "penalty", "mean_auc", (rank == 1).alias("best"))


def train_credibility_models(spark: SparkSession, root: str) -> DataFrame:
    """The whole training run: four fitted models, their scorecard, and saved models with the best alias."""
    silver = articles(spark, root)
    log.info("dedup: %s", dedup_counts(silver).first().asDict())
    f, feature_model = featurised(spark, root)
    log.info("splits: %s", [r.asDict() for r in summarize_splits(f).collect()])
    train = _train(f)
    stack, _, bases = m.fit_stack(train, m.BASE_TRAINERS, parallelism=PARALLEL_FITS)
    fitted = {**bases, "stacking_ensemble": stack}
    _save(spark, root, feature_model, fitted)
    results = [_evaluate(model, f, name) for name, model in fitted.items()]
    m.set_best_model(spark, models_root(spark, root), "stacking_ensemble")
    return reduce(DataFrame.unionByName, results)


# ---------------------------------------------------------------- scoring


def best_model(spark: SparkSession, root: str) -> PipelineModel:
    """The saved best model for the tables under ``root``; the whole training run comes first if none was ever saved."""
    try:
        return m.load_best_model(spark, models_root(spark, root))
    except FileNotFoundError:
        train_credibility_models(spark, root)
        return m.load_best_model(spark, models_root(spark, root))


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    from veracity.operators.scoring import score_requests
    from veracity.sources.tables import SCORE_REQUESTS, read_table

    best = best_model(spark, root)
    requests = read_table(spark, root, SCORE_REQUESTS)
    return score_requests(requests.select("request_id", "text").distinct(), best)


def score_request_stream(spark: SparkSession, root: str) -> DataFrame:
    from veracity.sources.tables import SCORE_REQUESTS
    from veracity.streaming.scoring import score_request_stream as stream

    best = best_model(spark, root)
    run = run_dir(spark, "score-stream")
    source = f"{root.rstrip('/')}/{{{SCORE_REQUESTS}.parquet}}"
    return stream(spark, source, f"{run}/scored", f"{run}/checkpoint", best)
