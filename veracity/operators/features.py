"""Text features for the credibility models, fitted on the training split only.

- handcrafted: 25 exact surface counts and ratios plus Flesch readability, as one native projection;
- vocabulary: the most frequent unigrams and bigrams, counted with map-side partial aggregation;
- TF-IDF: standard MLlib stages (term counts, smoothed IDF weights, L2 normalisation);
- SVD: an uncentred truncated SVD of the training TF-IDF matrix X: one distributed pass adds up
  X^T X, and only that matrix (vocabulary x vocabulary, never the rows) reaches the driver.
  Projection multiplies each sparse TF-IDF row by the components;
- embeddings: a sentence encoder loaded once per Python worker and applied in batches;
- assembly and scaling: VectorAssembler, standardisation and PCA.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veracity.functions.text import readability, readability_words, surface_features
from veracity.operators.stages import DropColumns, SvdProjection, Terms, vector_items

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
MAX_FEATURES = 5000
SVD_COMPONENTS = 300


def handcrafted(df: DataFrame, col: str = "content") -> DataFrame:
    """Adds the 26 handcrafted features (25 surface features, then readability) as columns."""
    staged = df.withColumn("_rwords", readability_words(col))
    return staged.select(*df.columns, *surface_features(col), readability(col, F.col("_rwords")))


def handcrafted_vector(df: DataFrame, col: str = "content", out: str = "handcrafted") -> DataFrame:
    """The 26 handcrafted features as one array column (no intermediate columns kept)."""
    staged = df.withColumn("_rwords", readability_words(col))
    feats = surface_features(col) + [readability(col, F.col("_rwords"))]
    return staged.withColumn(out, F.array(*[f.cast("double") for f in feats])).drop("_rwords")


# ---------------------------------------------------------------- vocabulary and TF-IDF


def tokens(col: Column | str) -> Column:
    """Lower-cased maximal runs of 2+ letters, digits or underscores, in order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def terms_of_tokens(tok: Column) -> Column:
    """The tokens followed by each adjacent pair joined by one space."""
    n = F.size(tok)
    pairs = F.when(
        n >= 2, F.zip_with(F.slice(tok, 1, n - 1), F.slice(tok, 2, n - 1), lambda a, b: F.concat(a, F.lit(" "), b))
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(tok, pairs)


def with_terms(df: DataFrame, col: str = "content", out: str = "terms") -> DataFrame:
    """Adds the unigram-and-bigram terms of ``col``.

    The token array is its own column first: the pair-building lambdas run outside generated
    code, where a repeated expression would be evaluated once per use.
    """
    return df.withColumn("_tokens", tokens(col)).withColumn(out, terms_of_tokens(F.col("_tokens"))).drop("_tokens")


def terms(col: Column | str) -> Column:
    """Unigram-and-bigram terms as one expression (for small inputs; prefer :func:`with_terms`)."""
    return terms_of_tokens(tokens(col))


def fit_vocabulary(train: DataFrame, col: str = "content", max_features: int = MAX_FEATURES) -> DataFrame:
    """The ``max_features`` most frequent terms (ties by term), indexed alphabetically, with document frequency.

    Each row contributes every term occurrence to the total and each distinct term once to the
    document frequency; both come from one split of the text and combine map-side in one aggregation.
    """
    t = with_terms(train.select(col), col, "t").select("t")

    def counting(terms: Column, total: int, documents: int) -> Column:
        return F.transform(terms, lambda term: F.struct(term.alias("term"), F.lit(total).alias("tc"), F.lit(documents).alias("dc")))

    counts = t.select(F.inline(F.concat(counting(F.col("t"), 1, 0), counting(F.array_distinct("t"), 0, 1)))).groupBy("term").agg(
        F.sum("tc").cast("long").alias("total_count"), F.sum("dc").cast("long").alias("doc_freq")
    )
    top = counts.orderBy(F.col("total_count").desc(), F.col("term")).limit(max_features)
    # At most max_features rows: ordering them by term is a bounded window.
    return top.select(
        "term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_index"), "total_count", "doc_freq"
    )


def tfidf_model(vocabulary: DataFrame, n_train: int, col: str = "content", out: str = "tfidf") -> PipelineModel:
    """A fitted TF-IDF PipelineModel from standard stages: term counts times ``ln((1+n)/(1+df)) + 1``, L2-normalised.

    The vocabulary (at most ``max_features`` rows) is collected once to build the stages.
    """
    rows = vocabulary.orderBy("term_index").select("term", "doc_freq").collect()
    vocab = [r.term for r in rows]
    idf = [math.log((1.0 + n_train) / (1.0 + r.doc_freq)) + 1.0 for r in rows]
    tokens = Terms(inputCol=col, outputCol="_terms")
    tf = CountVectorizerModel.from_vocabulary(vocab, inputCol="_terms", outputCol="_tf")
    weight = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_weighted")
    norm = Normalizer(p=2.0, inputCol="_weighted", outputCol=out)
    drop = DropColumns(inputCols=["_terms", "_tf", "_weighted"])
    return PipelineModel(stages=[tokens, tf, weight, norm, drop])


def fit_tfidf(train: DataFrame, col: str = "content", max_features: int = MAX_FEATURES) -> PipelineModel:
    vocab = fit_vocabulary(train, col, max_features)
    return tfidf_model(vocab, train.count(), col)


# ---------------------------------------------------------------- SVD


def _sparse_entries(item, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(indices, values) of a vector received from Arrow (sparse or dense form)."""
    if item.get("type") == 0:
        return np.asarray(item["indices"], dtype=np.int64), np.asarray(item["values"], dtype=np.float64)
    vals = np.asarray(item["values"], dtype=np.float64)[:width]
    idx = np.flatnonzero(vals)
    return idx, vals[idx]


#: Rows of the width x width matrix that are added up together, and texts whose products one task adds up.
GRAM_BLOCK_ROWS = 64
GRAM_TEXTS = 1 << 14
#: Texts that are multiplied at once, and columns of theirs, which must be whole blocks.
GRAM_PRODUCT_TEXTS, GRAM_PRODUCT_COLUMNS = 512, 8 * GRAM_BLOCK_ROWS


def gram(vectors: DataFrame, col: str, width: int, n: int) -> np.ndarray:
    """X^T X of the ``n`` rows of a vector column, in one pass.

    Each task adds up the products of its rows and sends the width x width result in blocks, which Spark adds
    up one by one. A result is as large as the sparse rows of some ten thousand texts, so a task gets that many.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            items = [item for item in vector_items(batch["v"]) if item is not None]
            for at in range(0, len(items), GRAM_PRODUCT_TEXTS):
                part = items[at : at + GRAM_PRODUCT_TEXTS]
                x = np.zeros((len(part), width))
                for row, item in zip(x, part):
                    places, values = _sparse_entries(item, width)
                    row[places] = values
                for start in range(0, width, GRAM_PRODUCT_COLUMNS):  # the upper triangle is enough
                    total[start : start + GRAM_PRODUCT_COLUMNS, start:] += x[:, start : start + GRAM_PRODUCT_COLUMNS].T @ x[:, start:]
        for start in range(0, width, GRAM_BLOCK_ROWS):
            block = total[start : start + GRAM_BLOCK_ROWS, start:]  # the rest is the same mirrored
            if block.any():
                yield pd.DataFrame({"start": [start], "total": [block.ravel()]})

    parts = vectors.select(F.col(col).alias("v")).repartition(math.ceil(n / GRAM_TEXTS) or 1).mapInPandas(add, "start int, total array<double>")
    sums = parts.groupBy("start").agg(vector_to_array(Summarizer.sum(array_to_vector("total"))).alias("total"))
    out = np.zeros((width, width))
    for start, block in zip(*sums.toArrow().columns):
        start = start.as_py()
        block = block.values.to_numpy().reshape(-1, width - start)
        out[start : start + len(block), start:] = block
        out[start:, start : start + len(block)] = block.T
    return out


def top_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, descending, and their vectors.

    The whole matrix is decomposed: the eigenvalues of texts lie too close to each other around the k-th for
    methods that approach only the largest ones.
    """
    values, vectors = np.linalg.eigh(matrix)
    return values[::-1][:k], vectors[:, ::-1][:, :k]


def truncated_svd(vectors: DataFrame, col: str, width: int, k: int, rel_tol: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (width x k') and singular values of the uncentred row matrix.

    They come from the matrix X^T X, which is as large as the vocabulary squared, however many rows there are. k' is k
    capped at the numerical rank. Each component's sign makes its largest-magnitude entry positive.
    """
    n = vectors.count()
    values, v = top_eigenvectors(gram(vectors, col, width, n), min(k, width))
    k = int(np.sum(values > rel_tol * max(values[0], 0))) if n else 0
    values, v = values[:k], v[:, :k]
    signs = np.sign(v[np.argmax(np.abs(v), axis=0), np.arange(k)])
    return v * signs, np.sqrt(values)


def fit_svd(train: DataFrame, col: str = "tfidf", k: int = SVD_COMPONENTS, out: str = "svd") -> SvdProjection:
    width = train.select(F.col(col)).first()[0].size
    v, _ = truncated_svd(train, col, width, k)
    return SvdProjection.from_matrix(v, inputCol=col, outputCol=out)


# ---------------------------------------------------------------- standardisation and assembly


def standardize_arrays(df: DataFrame, train: DataFrame, col: str, out: str = "scaled") -> DataFrame:
    """(x - mean) / population sd per position, fitted on ``train``; x - mean where sd is 0."""
    width = len(train.select(col).first()[0])
    stats = train.agg(
        *[F.avg(F.col(col)[i]).alias(f"m{i}") for i in range(width)],
        *[F.stddev_pop(F.col(col)[i]).alias(f"s{i}") for i in range(width)],
    ).first()
    means = [float(stats[f"m{i}"]) for i in range(width)]
    sds = [float(stats[f"s{i}"] or 0.0) for i in range(width)]
    scaled = [
        ((F.col(col)[i] - F.lit(means[i])) / F.lit(sds[i])) if sds[i] > 0 else (F.col(col)[i] - F.lit(means[i]))
        for i in range(width)
    ]
    return df.withColumn(out, F.array(*scaled))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _sql_quote(ch: str) -> str:
    return ch.replace("'", "''")


def _readability_expr() -> str:
    groups = "len(regexp_extract_all(lower(w), '[aeiouy]+'))"
    syl = f"greatest({groups} - CASE WHEN lower(w) LIKE '%e' AND {groups} > 1 THEN 1 ELSE 0 END, 1)"
    return (
        "CASE WHEN len(ws) = 0 THEN 0.0 ELSE 206.835 - 1.015 * (len(ws) / "
        "greatest(len(regexp_extract_all(content, '[.!?]+')), 1)) "
        f"- 84.6 * (list_sum(list_transform(ws, lambda w: {syl})) / len(ws)) END"
    )


def handcrafted_sql(split_sql: str, with_readability: bool = False) -> str:
    """Reference SQL of the 25 surface features (and optionally readability) over a split table."""
    from veracity.functions.text import RATIO_CHARACTERS, SPLIT_WORD_PATTERN, WORD_BREAK_CLASS

    ratios = ",\n  ".join(
        f"(length(content) - length(replace(content, '{_sql_quote(ch)}', ''))) / (length(content) + 1.0) AS {name}"
        for ch, name in RATIO_CHARACTERS
    )
    extra = f",\n  {_readability_expr()} AS readability" if with_readability else ""
    return f"""
SELECT content, label, split, CAST(length(content) AS INTEGER) AS len_text, CAST(nw AS INTEGER) AS num_words,
  CASE WHEN nw > 0 THEN length(regexp_replace(content, '[{WORD_BREAK_CLASS}]', '', 'g')) / nw ELSE 0.0 END
    AS avg_word_length,
  CAST(length(content) - length(replace(content, '.', '')) AS INTEGER) AS num_sentences,
  CAST(len(regexp_extract_all(content, '\\p{{Lu}}')) AS INTEGER) AS num_uppercase,
  {ratios}{extra}
FROM (SELECT *, len(regexp_extract_all(content, '{SPLIT_WORD_PATTERN}')) AS nw,
        regexp_extract_all(content, '[\\p{{L}}''-]+') AS ws FROM ({split_sql}))
"""


def readability_sql(split_sql: str) -> str:
    """Reference SQL of the Flesch reading ease with vowel-group syllables."""
    return f"""
SELECT content, label, split, {_readability_expr()} AS readability
FROM (SELECT *, regexp_extract_all(content, '[\\p{{L}}''-]+') AS ws FROM ({split_sql}))
"""


def vocabulary_sql(split_sql: str, max_features: int = MAX_FEATURES) -> str:
    """Reference SQL of the fitted vocabulary over the train rows of a split table."""
    return f"""
WITH tk AS (SELECT regexp_extract_all(lower(content), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS tok FROM ({split_sql}) WHERE split = 'train'),
t AS (SELECT list_concat(tok, list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1])) AS terms FROM tk),
c AS (SELECT term, count(*) AS total_count FROM (SELECT unnest(terms) AS term FROM t) GROUP BY term),
d AS (SELECT term, count(*) AS doc_freq FROM (SELECT unnest(list_distinct(terms)) AS term FROM t) GROUP BY term),
k AS (SELECT c.term, total_count, doc_freq FROM c JOIN d USING (term) ORDER BY total_count DESC, term LIMIT {max_features})
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, total_count, doc_freq FROM k
"""


def standardize_sql(split_sql: str) -> str:
    """Reference SQL of the handcrafted features standardised with train means and population deviations."""
    from veracity.functions.text import HANDCRAFTED_FEATURES

    feats = handcrafted_sql(split_sql, with_readability=True)
    stats = ", ".join(
        f"avg({c}) FILTER (WHERE split = 'train') OVER () AS m_{c}, stddev_pop({c}) FILTER (WHERE split = 'train') OVER () AS s_{c}"
        for c in HANDCRAFTED_FEATURES
    )
    scaled = ", ".join(
        f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE {c} - m_{c} END" for c in HANDCRAFTED_FEATURES
    )
    return f"SELECT content, label, split, [{scaled}] AS scaled FROM (SELECT *, {stats} FROM ({feats}))"
