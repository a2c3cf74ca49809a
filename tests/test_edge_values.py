"""Values at the edges: long fields, odd line ends, exact bin bounds, unusual names."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import Vectors
from veracity.operators.explore import length_histogram
from veracity.operators.features import gram, truncated_svd
from veracity.sources.landing import parse_article_csv
from veracity.sources.sinks import export_csv, read_csv_export


def test_long_fields_and_lone_carriage_returns():
    long = "x" * 200_000
    content = f"title,text,subject,date\r\na\rb,{long},s,d\r\n\"q\rr\",t,s,d\n".encode()
    assert list(parse_article_csv(content)) == [(1, "a\rb", long, "s", "d"), (2, "q\rr", "t", "s", "d")]


def test_a_value_on_a_bin_edge_belongs_to_the_upper_bin(spark):
    rows = spark.createDataFrame([(0, 0), (0, 7), (0, 14)], "label int, text_length int")
    bins = {r.bin for r in length_histogram(rows, ["text_length"]).collect() if r["count"]}
    assert bins == {0, 25, 49}


def test_csv_export_keeps_control_characters(spark, tmp_path):
    rows = [("\0", None), ("", "a\0"), (None, "")]
    frame = spark.createDataFrame(rows, "a string, b string")
    export_csv(frame, f"{tmp_path}/out")
    assert sorted(map(tuple, read_csv_export(spark, f"{tmp_path}/out", frame.schema).collect()), key=str) == sorted(rows, key=str)


def test_svd_is_exact_with_more_rows_than_the_sketch(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1200, 60)) * np.linspace(1, 3, 60)
    rows = spark.createDataFrame([(Vectors.dense(r),) for r in x], ["x"])
    v, s = truncated_svd(rows, "x", 60, 10)
    _, true_s, true_v = np.linalg.svd(x, full_matrices=False)
    assert np.allclose(s, true_s[:10], rtol=1e-9)
    assert np.allclose(np.abs((v * true_v[:10].T).sum(axis=0)), 1, atol=1e-12)
    assert np.linalg.norm(x @ v - (x @ true_v[:10].T) * np.sign((v * true_v[:10].T).sum(axis=0)), axis=1).max() < 1e-6 * np.linalg.norm(x, axis=1).min()


def test_products_of_many_sparse_rows_add_up(spark):
    import numpy as np
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql.types import StructField, StructType

    x = np.random.default_rng(3).random((1100, 1200))
    x[x < 0.98] = 0
    vectors = [(Vectors.dense(row) if i % 9 == 0 else Vectors.sparse(1200, np.flatnonzero(row).tolist(), row[row > 0].tolist()),) for i, row in enumerate(x)]
    rows = spark.createDataFrame([*vectors, (None,)], StructType([StructField("x", VectorUDT())]))
    assert np.allclose(gram(rows, "x", 1200, 1101), x.T @ x, rtol=1e-12, atol=1e-12)
