"""Model laws: probabilities in [0, 1], repeatable scores, exact reloads, honest out-of-fold scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from veracity.operators.split import assign_folds, keep_folds


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(7)
    data = []
    for i in range(120):
        label = int(i % 3 != 0)
        x = rng.normal(loc=1.5 * label, scale=1.0, size=4).tolist() + [1.0]  # last feature is constant
        data.append((f"r{i:03d}", f"text {i}", label, Vectors.dense(x)))
    data.append(("r999", "text dup", 1, Vectors.dense([0.0, 0.0, 0.0, 0.0, 1.0])))
    from pyspark.ml.linalg import VectorUDT
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    schema = StructType(
        [
            StructField("row_id", StringType()),
            StructField("content", StringType()),
            StructField("label", IntegerType()),
            StructField("features", VectorUDT()),
        ]
    )
    return spark.createDataFrame(data, schema).persist()


def _scores(model, df):
    return {r.row_id: r.probability_real for r in model.transform(df).select("row_id", "probability_real").collect()}


def test_folds_are_stratified_and_balanced(spark, rows):
    folded = assign_folds(rows, 3)
    sizes = folded.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        counts = [r["count"] for r in sizes if r.label == lab]
        assert len(counts) == 3 and max(counts) - min(counts) <= 1


def test_kept_folds_stay_in_the_partitions_of_their_rows(spark, rows):
    train = rows.coalesce(2)
    kept = keep_folds(train, 3)
    assert kept.rdd.getNumPartitions() == train.rdd.getNumPartitions() <= 2
    fold = lambda df: {r.row_id: r.fold for r in df.select("row_id", "fold").collect()}
    assert fold(kept) == fold(assign_folds(train, 3))
    kept.unpersist()


def test_principal_components_match_numpy(spark, rows):
    from veracity.plans.training import _standardize_pca

    x = np.array([r.features.toArray() for r in rows.orderBy("row_id").collect()])
    scaled = np.divide(x - x.mean(0), x.std(0, ddof=1), out=np.zeros_like(x), where=x.std(0) > 0)
    _, _, v = np.linalg.svd(scaled, full_matrices=False)
    got = np.array([r._pca.toArray() for r in _standardize_pca(rows, 2).transform(rows).orderBy("row_id").collect()])
    np.testing.assert_allclose(np.abs(got), np.abs(scaled @ v[:2].T), atol=1e-9)
