"""Jobs that score with stored heads: checkpoint evaluation, folder prediction, stores.

The stored heads are the ``model_heads`` table: per model and class a weight
vector, a bias and the class label, which together form the model's own
label index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.functions.paths import clean_path, manifest_split, starts_with, strip_ws
from visionframe.operators import metrics as M
from visionframe.operators import scoring as ops
from visionframe.plans.scoring import FEATURE_DIM, SCORED_CTE
from visionframe.session import fresh_work_dir
from visionframe.sources import evaluation_files as ef
from visionframe.sources.class_names import compare_class_index, require_agreement
from visionframe.sources.tables import read_table


def _features(spark, data_dir):
    return read_table(spark, data_dir, "image_features")


def _heads(spark, data_dir):
    return read_table(spark, data_dir, "model_heads")


def _names(heads: DataFrame) -> DataFrame:
    return heads.select("model", F.col("class_idx").alias("label_idx"), "label").distinct()


def evaluate_checkpoint(
    spark: SparkSession, features: DataFrame, heads: DataFrame, model: str, out_dir: str
) -> DataFrame:
    """Score one model's test rows; write class report, confusion matrix and rejected rows.

    Returns one row: ``model, n, loss, accuracy, n_rejected``.
    """
    test = features.where((F.col("model") == model) & (F.col("split") == "test"))
    model_heads = heads.where(F.col("model") == model)
    scored = ops.score_samples(test, model_heads, dim=FEATURE_DIM).withColumn(
        "reason", ops.rejection_reason(FEATURE_DIM)
    )
    scored = scored.checkpoint(eager=True)
    good = scored.where(F.col("reason").isNull())
    counts = M.outcome_counts(good, ["model"])
    ef.write_report(M.classification_report(counts, ["model"], _names(model_heads)), out_dir)
    ef.write_confusion(M.confusion_matrix(counts, ["model"]), out_dir)
    ef.write_rejected(scored.where(F.col("reason").isNotNull()), out_dir)
    stats = scored.agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n"),
        F.coalesce(F.avg(F.when(F.col("reason").isNull(), F.col("loss"))), F.lit(0.0)).alias("loss"),
        F.coalesce(
            F.avg(F.when(F.col("reason").isNull(), F.col("correct").cast("double"))), F.lit(0.0)
        ).alias("accuracy"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
    )
    return stats.select(F.lit(model).alias("model"), "n", "loss", "accuracy", "n_rejected")


def run_evaluate_checkpoint(spark: SparkSession, data_dir: str, model: str = "cnn_small") -> DataFrame:
    """Mean loss and accuracy of one stored head on the test split, with its report files written."""
    out = fresh_work_dir(spark, "evaluate_checkpoint")
    return evaluate_checkpoint(spark, _features(spark, data_dir), _heads(spark, data_dir), model, out)


EVALUATE_CHECKPOINT_SQL = f"""
WITH {SCORED_CTE},
t AS (SELECT * FROM f WHERE model = 'cnn_small' AND split = 'test')
SELECT 'cnn_small' AS model, count(s.sample_id) AS n, coalesce(avg(s.loss), 0.0) AS loss,
       coalesce(avg(CASE WHEN s.pred_idx = s.label_idx THEN 1.0 ELSE 0.0 END) FILTER (WHERE s.sample_id IS NOT NULL), 0.0)
         AS accuracy,
       count(*) - count(s.sample_id) AS n_rejected
FROM t LEFT JOIN scored s USING (sample_id)
"""


def latest_per_path(samples: DataFrame) -> DataFrame:
    """One sample per (model, path): latest ``extracted_at``, then largest ``sample_id``."""
    cols = samples.columns
    pick = F.max_by(F.struct(*cols), F.struct("extracted_at", "sample_id"))
    return samples.groupBy("model", "path").agg(pick.alias("_s")).select(*[F.col(f"_s.{c}").alias(c) for c in cols])


def run_evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test manifest with each stored head; count missing and unknown rows.

    The class report and confusion matrix of the scored rows are written.
    """
    rows = read_table(spark, data_dir, "manifest_rows")
    heads = _heads(spark, data_dir)
    packed = ops.pack_heads(heads)
    models = [r[0] for r in packed.select("model").collect()]
    manifest = rows.where(
        (manifest_split("manifest") == "test") & F.col("path").isNotNull() & F.col("label").isNotNull()
    ).select("manifest", "line_no", clean_path("path").alias("path"), strip_ws("label").alias("label"))
    per_model = manifest.withColumn("model", F.explode(F.array(*[F.lit(m) for m in models])))
    samples = latest_per_path(ops.prepare_samples(_features(spark, data_dir), FEATURE_DIM).drop("label"))
    joined = per_model.join(samples, ["model", "path"], "left").withColumn(
        "has_feature", F.col("sample_id").isNotNull()
    )
    joined = joined.withColumn("valid", F.coalesce("valid", F.lit(False)))
    scored = ops.with_outcomes(ops.linear_head_scores(joined, packed, salt_key="line_no"))
    scored = scored.select("model", "valid", "has_feature", "label_idx", "pred_idx", "loss", "correct").checkpoint(eager=True)
    ok = F.col("valid") & F.col("label_idx").isNotNull()
    out = fresh_work_dir(spark, "evaluate_saved_model")
    counts = M.outcome_counts(scored.where(ok), ["model"])
    ef.write_report(M.classification_report(counts, ["model"], _names(heads)), out)
    ef.write_confusion(M.confusion_matrix(counts, ["model"]), out)
    stats = scored.groupBy("model").agg(
        F.count(F.when(ok, 1)).alias("n"),
        F.count(F.when(~F.col("has_feature"), 1)).alias("n_missing"),
        F.count(F.when(F.col("label_idx").isNull(), 1)).alias("n_unknown"),
        F.coalesce(F.avg(F.when(ok, F.col("loss"))), F.lit(0.0)).alias("loss"),
        F.coalesce(F.avg(F.when(ok, F.col("correct").cast("double"))), F.lit(0.0)).alias("accuracy"),
    )
    return packed.select("model").join(stats, "model", "left").select(
        "model",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n", "n_missing", "n_unknown")],
        F.coalesce("loss", F.lit(0.0)).alias("loss"),
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
    )


_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_SPLIT = r"regexp_extract(manifest, '([^/\\]*?)(\.[^./\\]*)?$', 1)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


EVALUATE_SAVED_MODEL_SQL = f"""
WITH {SCORED_CTE},
lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, path ORDER BY extracted_at DESC, sample_id DESC)
                                AS rk FROM v) WHERE rk = 1),
mr AS (SELECT {_strip("replace(path, '\\', '/')")} AS path, {_strip('label')} AS label FROM manifest_rows
       WHERE {_SPLIT} = 'test' AND path IS NOT NULL AND label IS NOT NULL),
mm AS (SELECT DISTINCT model FROM model_heads),
j AS (SELECT mm.model, mr.label, lp.sample_id, lp.vec, zz.logits, zz.m, zz.se, h.class_idx AS label_idx
      FROM mr CROSS JOIN mm
      LEFT JOIN lp ON lp.model = mm.model AND lp.path = mr.path
      LEFT JOIN zz ON zz.sample_id = lp.sample_id
      LEFT JOIN model_heads h ON h.model = mm.model AND h.label = mr.label),
s AS (SELECT *, logits IS NOT NULL AND label_idx IS NOT NULL AS ok,
             m + ln(se) - logits[label_idx + 1] AS loss,
             list_position(logits, m) - 1 = label_idx AS correct FROM j)
SELECT model, count(*) FILTER (WHERE ok) AS n, count(*) FILTER (WHERE sample_id IS NULL) AS n_missing,
       count(*) FILTER (WHERE label_idx IS NULL) AS n_unknown,
       coalesce(avg(loss) FILTER (WHERE ok), 0.0) AS loss,
       coalesce(avg(CASE WHEN correct THEN 1.0 ELSE 0.0 END) FILTER (WHERE ok), 0.0) AS accuracy
FROM s GROUP BY model
"""


def predict_records(
    features: DataFrame, heads: DataFrame, model: str, prefix: str, k: int = 3, class_list: DataFrame | None = None
) -> DataFrame:
    """Top-k ``(label, prob)`` records per distinct image path under ``prefix`` for one model.

    A ``class_list`` (``label_idx, label``) that disagrees with the head's label index is an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if class_list is not None:
        require_agreement(compare_class_index(class_list, heads.where(F.col("model") == model)), model)
    picked = features.where((F.col("model") == model) & starts_with("path", prefix))
    samples = ops.prepare_samples(picked, FEATURE_DIM).where("valid")
    latest = latest_per_path(samples)
    scored = ops.with_outcomes(ops.linear_head_scores(latest, ops.pack_heads(heads)))
    return ops.top_k_records(scored, k).select(F.col("path").alias("image"), "preds")


def run_predict_folder(
    spark: SparkSession, data_dir: str, model: str = "cnn_small", prefix: str = "set_a/val/", k: int = 3
) -> DataFrame:
    """Top-3 labels and probabilities for every image under the val folder, written as JSON lines."""
    from visionframe.sources.prediction_files import write_predictions

    records = predict_records(_features(spark, data_dir), _heads(spark, data_dir), model, prefix, k)
    write_predictions(records, fresh_work_dir(spark, "predict_folder"))
    return records


def run_write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction records written as JSON lines in path order and read back."""
    from visionframe.sources.prediction_files import read_predictions, write_predictions

    records = predict_records(_features(spark, data_dir), _heads(spark, data_dir), "cnn_small", "set_a/val/", 3)
    out = fresh_work_dir(spark, "write_predictions")
    write_predictions(records, out)
    return read_predictions(spark, out)


PREDICT_FOLDER_SQL = f"""
WITH {SCORED_CTE},
lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY extracted_at DESC, sample_id DESC) AS rk
                      FROM ok WHERE model = 'cnn_small' AND starts_with(path, 'set_a/val/')) WHERE rk = 1),
p AS (SELECT lp.path, lg.class_label, exp(lg.z - zz.m) / zz.se AS prob,
             row_number() OVER (PARTITION BY lp.path ORDER BY exp(lg.z - zz.m) / zz.se DESC, lg.class_idx) AS r
      FROM lp JOIN lg USING (sample_id) JOIN zz USING (sample_id))
SELECT path AS image, list({{'label': class_label, 'prob': prob}} ORDER BY r) AS preds FROM p WHERE r <= 3 GROUP BY path
"""
WRITE_PREDICTIONS_SQL = PREDICT_FOLDER_SQL


def run_write_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model comparison, class report and confusion matrix written as CSV; the matrix read back."""
    from visionframe.plans.evaluation import compare_heads, held_out_counts

    out = fresh_work_dir(spark, "write_evaluation")
    comparison, _failed = compare_heads(spark, data_dir)
    counts = held_out_counts(spark, data_dir).checkpoint(eager=True)
    ef.write_comparison(comparison, out)
    ef.write_report(M.classification_report(counts, ["model"], _names(_heads(spark, data_dir))), out)
    ef.write_confusion(M.confusion_matrix(counts, ["model"]), out)
    return ef.read_confusion(spark, out)


def run_batch_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with its model's head into a predictions table partitioned by model."""
    from visionframe.sources.prediction_files import read_scores, score_into_table

    out = fresh_work_dir(spark, "batch_score_features")
    score_into_table(spark, _features(spark, data_dir), _heads(spark, data_dir), out)
    return read_scores(spark, out)


BATCH_SCORE_FEATURES_SQL = f"""
WITH {SCORED_CTE}
SELECT sc.sample_id, sc.model, sc.pred_idx, h.label AS pred_label, sc.top_prob, sc.loss FROM sc
JOIN model_heads h ON h.model = sc.model AND h.class_idx = sc.pred_idx
"""


def run_save_load_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored head saved as weights, labels and meta tables and loaded back."""
    from visionframe.sources.model_tables import load_model_tables, save_model_tables

    out = fresh_work_dir(spark, "model_tables")
    save_model_tables(_heads(spark, data_dir), out)
    return load_model_tables(spark, out).drop("normalised")


SAVE_LOAD_MODEL_TABLES_SQL = """
SELECT model, class_idx, label, weights, bias, img_size,
       CAST(count(*) OVER (PARTITION BY model) AS INTEGER) AS num_classes FROM model_heads
"""


def run_upsert_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature exports merged twice into a store keyed by (path, model); the newest export wins."""
    from visionframe.sources.keyed_store import merge_into, read_current

    cols = ["path", "model", "sample_id", "split", "label", "features", "tokens", "extracted_at"]
    exports = _features(spark, data_dir).select(*cols)
    store = fresh_work_dir(spark, "feature_store")
    merge_into(spark, store, exports, ["path", "model"], order_cols=["extracted_at", "sample_id"])
    merge_into(spark, store, exports, ["path", "model"], order_cols=["extracted_at", "sample_id"])
    return read_current(spark, store)


UPSERT_FEATURE_STORE_SQL = """
SELECT path, model, sample_id, split, label, features, tokens, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY path, model ORDER BY extracted_at DESC, sample_id DESC) AS rk
  FROM image_features) WHERE rk = 1
"""

