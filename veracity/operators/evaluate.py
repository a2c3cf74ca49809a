"""Evaluation of logged classifier scores: accuracy, exact ROC AUC, ROC curves, reports, thresholds.

Input is a scores table ``(score_id, model, split, item_id, label, probability_real, ...)``.
Every metric is an aggregate over ``(model, split)`` groups, so it does not depend on which
trainer produced the scores.

Exact AUC and ROC points need, for every distinct score, how many rows of each class score
below it. A global running sum would put a whole ``(model, split)`` group in one task, so the
score range [0, 1] is cut into fixed-width buckets: per-bucket class totals (a table of at most
``buckets`` rows per group) give each bucket's offset, and running sums only run inside a bucket
over its distinct scores. Ties are grouped first, so a score shared by a third of the rows is a
single row of the ladder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


EVAL_SPLITS = ["train", "validation", "test"]
GROUP = ["model", "split"]
LADDER_BUCKETS = 1 << 16


def valid_probability(col: str = "probability_real") -> Column:
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def scored_rows(scores: DataFrame) -> DataFrame:
    """Rows of the train, validation and test splits with a 0/1 label and a usable score.

    Identical re-logged rows (same ``score_id``) count once.
    """
    cols = ["score_id", "model", "split", "item_id", "label", "probability_real"]
    kept = scores.select(*cols).where(
        F.col("split").isin(EVAL_SPLITS) & F.col("label").isin(0, 1) & valid_probability()
    )
    return kept.distinct()


def with_prediction(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Predicted label: 1 when P(real) is strictly above ``threshold`` (so exactly 0.5 predicts 0)."""
    return df.withColumn("predicted", (F.col("probability_real") > threshold).cast("int"))


SCORED_SQL = """
SELECT DISTINCT score_id, model, split, item_id, label, probability_real FROM model_scores
WHERE split IN ('train', 'validation', 'test') AND label IN (0, 1)
  AND probability_real IS NOT NULL AND NOT isnan(probability_real)
"""


def _scored_sql(body: str) -> str:
    return f"WITH s AS ({SCORED_SQL}), p AS (SELECT *, CAST(probability_real > 0.5 AS INTEGER) AS predicted FROM s)\n{body}"


def accuracy(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows and share of correct predictions per group."""
    by = by or GROUP
    p = with_prediction(scored)
    return p.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
    )


ACCURACY_BY_MODEL_SQL = _scored_sql(
    """
SELECT model, split, count(*) AS rows, avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p GROUP BY model, split
"""
)


def score_ladder(scored: DataFrame, by: list[str] | None = None, buckets: int = LADDER_BUCKETS) -> DataFrame:
    """Per group and distinct score: rows of each class at the score and strictly below it.

    Columns: ``by``, score, pos, neg, pos_below, neg_below, positives, negatives.
    """
    by = by or GROUP
    p = F.col("probability_real")
    b = F.least(F.greatest(F.floor(p * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")
    at = scored.groupBy(*by, p.alias("score"), b.alias("bucket")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    per_bucket = at.groupBy(*by, "bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    across = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = per_bucket.select(
        *by,
        "bucket",
        F.coalesce(F.sum("bpos").over(across), F.lit(0)).alias("opos"),
        F.coalesce(F.sum("bneg").over(across), F.lit(0)).alias("oneg"),
        F.sum("bpos").over(whole).alias("positives"),
        F.sum("bneg").over(whole).alias("negatives"),
    )
    inside = Window.partitionBy(*by, "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ladder = at.join(offsets, [*by, "bucket"])
    return ladder.select(
        *by,
        "score",
        "pos",
        "neg",
        (F.col("opos") + F.coalesce(F.sum("pos").over(inside), F.lit(0))).alias("pos_below"),
        (F.col("oneg") + F.coalesce(F.sum("neg").over(inside), F.lit(0))).alias("neg_below"),
        "positives",
        "negatives",
    )


def roc_auc(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve per group; tied positive-negative pairs count half."""
    by = by or GROUP
    ladder = score_ladder(scored, by)
    pairs = F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg"))
    a = ladder.groupBy(*by).agg(
        F.sum(pairs).alias("_won"), F.max("positives").alias("positives"), F.max("negatives").alias("negatives")
    )
    denom = F.col("positives").cast("double") * F.col("negatives")  # as integers, large tables would overflow
    return a.select(*by, "positives", "negatives", F.when(denom > 0, F.col("_won") / denom).alias("auc"))


ROC_AUC_BY_MODEL_SQL = _scored_sql(
    """
, c AS (SELECT model, split, probability_real AS score, count_if(label = 1) AS pos, count_if(label = 0) AS neg
        FROM s GROUP BY ALL),
l AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model, split ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM c)
SELECT model, split, sum(pos) AS positives, sum(neg) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM l GROUP BY model, split
"""
)


def confusion_cells(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """tn, fp, fn, tp per group (label against prediction)."""
    by = by or GROUP
    p = with_prediction(scored)
    lab, pred = F.col("label"), F.col("predicted")
    return p.groupBy(*by).agg(
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Four rows per group, one per (label, predicted), empty cells as 0."""
    by = by or GROUP
    cells = confusion_cells(scored, by)
    structs = [
        F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("predicted"), F.col(name).alias("count"))
        for lab, pred, name in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    ]
    return cells.select(*by, F.explode(F.array(*structs)).alias("s")).select(*by, "s.label", "s.predicted", "s.count")


CONFUSION_MATRIX_SQL = _scored_sql(
    """
, g AS (SELECT DISTINCT model, split FROM p),
cells AS (SELECT g.model, g.split, l.label, q.predicted FROM g, (VALUES (0), (1)) l(label), (VALUES (0), (1)) q(predicted))
SELECT cells.model, cells.split, cells.label, cells.predicted,
  (SELECT count(*) FROM p WHERE p.model = cells.model AND p.split = cells.split AND p.label = cells.label
     AND p.predicted = cells.predicted) AS count
FROM cells
"""
)


def _safe_ratio(a: Column, b: Column) -> Column:
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted averages (undefined is 0)."""
    by = by or GROUP
    c = confusion_cells(scored, by)
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))
    p0, r0 = _safe_ratio(tn, tn + fn), _safe_ratio(tn, tn + fp)
    p1, r1 = _safe_ratio(tp, tp + fp), _safe_ratio(tp, tp + fn)
    s0, s1 = F.col("tn") + F.col("fp"), F.col("fn") + F.col("tp")
    m = c.select(*by, p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"), s0.alias("s0"), s1.alias("s1"))
    m = m.withColumn("f0", _f1(F.col("p0"), F.col("r0"))).withColumn("f1", _f1(F.col("p1"), F.col("r1")))
    n = F.col("s0") + F.col("s1")

    def wavg(a: str, b: str) -> Column:
        return _safe_ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n.cast("double"))

    structs = [
        F.struct(F.lit("0").alias("class"), F.col("p0").alias("precision"), F.col("r0").alias("recall"), F.col("f0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit("1").alias("class"), F.col("p1").alias("precision"), F.col("r1").alias("recall"), F.col("f1").alias("f1"), F.col("s1").alias("support")),
        F.struct(
            F.lit("macro avg").alias("class"),
            ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
            ((F.col("r0") + F.col("r1")) / 2).alias("recall"),
            ((F.col("f0") + F.col("f1")) / 2).alias("f1"),
            n.alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("class"),
            wavg("p0", "p1").alias("precision"),
            wavg("r0", "r1").alias("recall"),
            wavg("f0", "f1").alias("f1"),
            n.alias("support"),
        ),
    ]
    return m.select(*by, F.explode(F.array(*structs)).alias("s")).select(*by, "s.*")


CLASSIFICATION_REPORT_SQL = _scored_sql(
    """
, c AS (SELECT model, split, count_if(label = 0 AND predicted = 0) AS tn, count_if(label = 0 AND predicted = 1) AS fp,
          count_if(label = 1 AND predicted = 0) AS fn, count_if(label = 1 AND predicted = 1) AS tp FROM p GROUP BY ALL),
m AS (SELECT model, split,
  CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
  tn + fp AS s0, fn + tp AS s1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
        CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1 FROM m)
SELECT model, split, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model, split, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL SELECT model, split, 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
  (f0 * s0 + f1 * s1) / (s0 + s1), s0 + s1 FROM f
"""
)


def roc_curve(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """ROC points per group: (+inf, 0, 0), then one point per distinct score, descending."""
    by = by or GROUP
    ladder = score_ladder(scored, by)
    fpr = F.when(F.col("negatives") > 0, (F.col("negatives") - F.col("neg_below")) / F.col("negatives"))
    tpr = F.when(F.col("positives") > 0, (F.col("positives") - F.col("pos_below")) / F.col("positives"))
    points = ladder.select(*by, F.col("score").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))
    start = ladder.groupBy(*by).agg(F.max("positives").alias("P"), F.max("negatives").alias("N")).select(
        *by,
        F.lit(float("inf")).alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return start.unionByName(points)


ROC_CURVE_SQL = _scored_sql(
    """
, c AS (SELECT model, split, probability_real AS score, count_if(label = 1) AS pos, count_if(label = 0) AS neg
        FROM s GROUP BY ALL),
l AS (SELECT *, sum(pos) OVER (PARTITION BY model, split ORDER BY score DESC) AS pos_ge,
        sum(neg) OVER (PARTITION BY model, split ORDER BY score DESC) AS neg_ge,
        sum(pos) OVER (PARTITION BY model, split) AS pp, sum(neg) OVER (PARTITION BY model, split) AS nn FROM c)
SELECT model, split, 'Infinity'::DOUBLE AS threshold, CASE WHEN max(nn) > 0 THEN 0.0 END AS fpr,
  CASE WHEN max(pp) > 0 THEN 0.0 END AS tpr FROM l GROUP BY model, split
UNION ALL
SELECT model, split, score, CASE WHEN nn > 0 THEN neg_ge / nn END, CASE WHEN pp > 0 THEN pos_ge / pp END FROM l
"""
)


def scorecard(scored: DataFrame, models: DataFrame) -> DataFrame:
    """One row per model: accuracy and AUC on train, validation and test (null when absent)."""
    acc = accuracy(scored)
    auc = roc_auc(scored).select("model", "split", "auc")
    both = acc.join(auc, GROUP)
    aggs = []
    for s in EVAL_SPLITS:
        aggs += [
            F.max(F.when(F.col("split") == s, F.col("accuracy"))).alias(f"{s}_accuracy"),
            F.max(F.when(F.col("split") == s, F.col("auc"))).alias(f"{s}_auc"),
        ]
    per = both.groupBy("model").agg(*aggs)
    return models.select("model").distinct().join(per, "model", "left")


SCORECARD_SQL = f"""
WITH a AS ({ACCURACY_BY_MODEL_SQL}), u AS ({ROC_AUC_BY_MODEL_SQL}),
b AS (SELECT a.model, a.split, accuracy, auc FROM a JOIN u USING (model, split))
SELECT m.model,
  max(accuracy) FILTER (WHERE split = 'train') AS train_accuracy, max(auc) FILTER (WHERE split = 'train') AS train_auc,
  max(accuracy) FILTER (WHERE split = 'validation') AS validation_accuracy,
  max(auc) FILTER (WHERE split = 'validation') AS validation_auc,
  max(accuracy) FILTER (WHERE split = 'test') AS test_accuracy, max(auc) FILTER (WHERE split = 'test') AS test_auc
FROM (SELECT DISTINCT model FROM model_scores) m LEFT JOIN b ON b.model = m.model GROUP BY m.model
"""


def score_diagnostics(scored: DataFrame) -> DataFrame:
    """Mean probability, predicted class counts, and the gap between train AUC and this split's AUC."""
    p = with_prediction(scored)
    per = p.groupBy(*GROUP).agg(
        F.avg("probability_real").alias("mean_probability"),
        F.count_if(F.col("predicted") == 0).alias("predicted_fake"),
        F.count_if(F.col("predicted") == 1).alias("predicted_real"),
    )
    auc = roc_auc(scored).select("model", "split", "auc")
    train = F.max(F.when(F.col("split") == "train", F.col("auc"))).over(Window.partitionBy("model"))
    out = per.join(auc, GROUP).withColumn("auc_gap", train - F.col("auc"))
    return out.select("model", "split", "mean_probability", "predicted_fake", "predicted_real", "auc_gap")


SCORE_DIAGNOSTICS_SQL = f"""
WITH u AS ({ROC_AUC_BY_MODEL_SQL}), d AS ({_scored_sql(
    "SELECT model, split, avg(probability_real) AS mean_probability, count_if(predicted = 0) AS predicted_fake,"
    " count_if(predicted = 1) AS predicted_real FROM p GROUP BY model, split")})
SELECT d.model, d.split, mean_probability, predicted_fake, predicted_real,
  max(u.auc) FILTER (WHERE u.split = 'train') OVER (PARTITION BY d.model) - u.auc AS auc_gap
FROM d JOIN u USING (model, split)
"""


def best_threshold(scored: DataFrame, split: str = "validation") -> DataFrame:
    """Per model, the score cut-off (predict real when strictly above) with the best F1 of class 1."""
    ladder = score_ladder(scored.where(F.col("split") == split), ["model"])
    tp = F.col("positives") - F.col("pos_below") - F.col("pos")
    fp = F.col("negatives") - F.col("neg_below") - F.col("neg")
    precision = _safe_ratio(tp.cast("double"), (tp + fp).cast("double"))
    recall = _safe_ratio(tp.cast("double"), F.col("positives").cast("double"))
    cand = ladder.select("model", F.col("score").alias("threshold"), precision.alias("precision"), recall.alias("recall"))
    cand = cand.withColumn("f1", _f1(F.col("precision"), F.col("recall")))
    best = F.max_by(F.struct("threshold", "precision", "recall", "f1"), F.struct(F.col("f1"), -F.col("threshold")))
    return cand.groupBy("model").agg(best.alias("b")).select("model", "b.*")


BEST_THRESHOLD_SQL = f"""
WITH s AS ({SCORED_SQL}),
c AS (SELECT model, probability_real AS score, count_if(label = 1) AS pos, count_if(label = 0) AS neg
      FROM s WHERE split = 'validation' GROUP BY ALL),
l AS (SELECT *, coalesce(sum(pos) OVER w, 0) AS pos_above, coalesce(sum(neg) OVER w, 0) AS neg_above,
        sum(pos) OVER (PARTITION BY model) AS pp FROM c
      WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
m AS (SELECT model, score AS threshold,
        CASE WHEN pos_above + neg_above > 0 THEN pos_above / (pos_above + neg_above) ELSE 0.0 END AS precision,
        CASE WHEN pp > 0 THEN pos_above / pp ELSE 0.0 END AS recall FROM l),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
      FROM m)
SELECT model, threshold, precision, recall, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold ASC) AS rk FROM f) WHERE rk = 1
"""

# ---------------------------------------------------------------- training-run reports


def split_metrics(predictions: DataFrame, model_name: str) -> DataFrame:
    """Rows, accuracy and exact AUC per split of freshly scored rows ``(split, label, probability_real)``."""
    s = predictions.select("split", "label", "probability_real").withColumn("model", F.lit(model_name))
    acc = accuracy(s, ["model", "split"])
    auc = roc_auc(s, ["model", "split"]).select("model", "split", "auc")
    return acc.join(auc, ["model", "split"], "left").select("model", "split", "rows", "accuracy", "auc")

