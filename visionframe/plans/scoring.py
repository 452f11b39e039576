"""Scoring jobs: per-sample logits, probabilities, predictions and losses from stored heads.

Samples are the distinct ``sample_id`` rows of the feature export.  A sample
is scored when its vector (the pooled vector, or token 0 of the token
matrix) has exactly 32 values and none is NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visionframe.functions import vectors as V
from visionframe.operators import scoring as ops
from visionframe.operators.ordering import rank_in_order
from visionframe.sources.tables import read_table

FEATURE_DIM = 32


def load_scored(
    spark: SparkSession, data_dir: str, normalize: bool = False, model: str | None = None, split: str | None = None
) -> DataFrame:
    """Every distinct sample with its model's head attached, logits and outcomes.

    ``model`` and ``split`` restrict the samples before de-duplication (rows
    sharing a ``sample_id`` are copies, so they agree on both), which lets
    the filters reach the Parquet scan.
    """
    features = read_table(spark, data_dir, "image_features")
    heads = read_table(spark, data_dir, "model_heads")
    if model is not None:
        features = features.where(F.col("model") == model)
        heads = heads.where(F.col("model") == model)
    if split is not None:
        features = features.where(F.col("split") == split)
    return ops.score_samples(features, heads, normalize=normalize, dim=FEATURE_DIM)


# DuckDB statement of the scored samples, shared by the statements below.
SCORED_CTE = """
f AS (SELECT * EXCLUDE (_r) FROM (SELECT *, row_number() OVER (PARTITION BY sample_id) AS _r FROM image_features)
      WHERE _r = 1),
v AS (SELECT sample_id, path, model, split, label, extracted_at,
             CAST(CASE WHEN features IS NOT NULL THEN features ELSE tokens[1] END AS DOUBLE[]) AS vec FROM f),
ok AS (SELECT * FROM v WHERE vec IS NOT NULL AND len(vec) = 32
         AND NOT list_bool_or(list_transform(vec, lambda x: x IS NULL OR (NOT isfinite(x) AND NOT isinf(x))))),
lg AS (SELECT ok.sample_id, h.class_idx, h.label AS class_label, list_dot_product(ok.vec, h.weights) + h.bias AS z
       FROM ok JOIN model_heads h ON h.model = ok.model),
mx AS (SELECT sample_id, max(z) AS m FROM lg GROUP BY sample_id),
zz AS (SELECT lg.sample_id, list(z ORDER BY class_idx) AS logits, any_value(m) AS m, sum(exp(z - m)) AS se
       FROM lg JOIN mx USING (sample_id) GROUP BY lg.sample_id),
sc AS (SELECT ok.*, zz.logits, zz.m, zz.se,
              CAST(list_position(zz.logits, zz.m) - 1 AS INTEGER) AS pred_idx,
              h.class_idx AS label_idx,
              zz.m + ln(zz.se) - zz.logits[h.class_idx + 1] AS loss,
              1.0 / zz.se AS top_prob
       FROM ok JOIN zz USING (sample_id)
       LEFT JOIN model_heads h ON h.model = ok.model AND h.label = ok.label),
scored AS (SELECT * FROM sc WHERE label_idx IS NOT NULL)
"""


def run_pool_first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector per distinct sample: the pooled vector, else token 0."""
    vector = V.first_token_vector("features", "tokens").alias("vector")
    return read_table(spark, data_dir, "image_features").select("sample_id", "model", vector).dropDuplicates(["sample_id"])


POOL_FIRST_TOKEN_SQL = f"""
WITH {SCORED_CTE}
SELECT sample_id, model, CASE WHEN features IS NOT NULL THEN features ELSE tokens[1] END AS vector FROM f
"""


def run_linear_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits of every valid sample under its model's linear head."""
    return load_scored(spark, data_dir).where("valid").select("sample_id", "model", "logits")


LINEAR_HEAD_SQL = f"WITH {SCORED_CTE} SELECT sample_id, model, logits FROM sc"


def run_layer_norm_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits after normalising each vector across its values (evaluation mode)."""
    return load_scored(spark, data_dir, normalize=True).where("valid").select("sample_id", "model", "logits")


LAYER_NORM_HEAD_SQL = f"""
WITH {SCORED_CTE},
st AS (SELECT sample_id, model, vec, list_avg(vec) AS mu FROM ok),
nv AS (SELECT sample_id, model, mu, vec,
              list_avg(list_transform(vec, lambda x: (x - mu) * (x - mu))) AS var FROM st),
nn AS (SELECT sample_id, model, list_transform(vec, lambda x: (x - mu) / sqrt(var + 1e-5)) AS xv FROM nv)
SELECT nn.sample_id, nn.model, list(list_dot_product(nn.xv, h.weights) + h.bias ORDER BY h.class_idx) AS logits
FROM nn JOIN model_heads h ON h.model = nn.model GROUP BY nn.sample_id, nn.model
"""


def run_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of every valid sample."""
    return load_scored(spark, data_dir).where("valid").select("sample_id", "probs")


SOFTMAX_SQL = f"""
WITH {SCORED_CTE} SELECT sample_id, list_transform(logits, lambda x: exp(x - m) / se) AS probs FROM sc
"""


def run_predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of the largest logit of every valid sample."""
    return load_scored(spark, data_dir).where("valid").select("sample_id", "pred_idx")


PREDICT_CLASS_SQL = f"WITH {SCORED_CTE} SELECT sample_id, pred_idx FROM sc"


def run_top_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most probable labels of every valid sample."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return ops.top_k_rows(load_scored(spark, data_dir).where("valid"), k)


TOP_K_SQL = f"""
WITH {SCORED_CTE},
p AS (SELECT lg.sample_id, lg.class_idx, lg.class_label, exp(lg.z - zz.m) / zz.se AS prob,
             row_number() OVER (PARTITION BY lg.sample_id ORDER BY exp(lg.z - zz.m) / zz.se DESC, lg.class_idx) AS rk
      FROM lg JOIN zz USING (sample_id))
SELECT sample_id, CAST(rk AS INTEGER) AS rank, class_idx AS label_idx, class_label AS label, prob FROM p WHERE rk <= 3
"""


def run_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss of every valid sample whose label is in its model's head."""
    return ops.scored_only(load_scored(spark, data_dir)).select("sample_id", "label_idx", "loss")


CROSS_ENTROPY_SQL = f"WITH {SCORED_CTE} SELECT sample_id, label_idx, loss FROM scored"


def run_decode_labels(spark: SparkSession, data_dir: str, model: str = "cnn_small") -> DataFrame:
    """Predicted class index and its name from the head's label index, for one model."""
    scored = load_scored(spark, data_dir, model=model).where(F.col("valid"))
    return scored.select("sample_id", "pred_idx", "pred_label")


DECODE_LABELS_SQL = f"""
WITH {SCORED_CTE}
SELECT sc.sample_id, sc.pred_idx, h.label AS pred_label FROM sc
JOIN model_heads h ON h.model = sc.model AND h.class_idx = sc.pred_idx WHERE sc.model = 'cnn_small'
"""


def run_mixup_loss(spark: SparkSession, data_dir: str, model: str = "cnn_small", lam: float = 0.7) -> DataFrame:
    """Mixup loss of each scored sample against its own label and its partner's.

    The partner is the scored sample with the next larger ``sample_id``,
    the largest pairing with the smallest.  Positions come from a
    range-partitioned ranking, and the partner's label is attached by an
    equi-join on position; the last sample takes the label of the smallest
    ``sample_id``, a scalar aggregate with map-side combining.
    """
    scored = ops.scored_only(load_scored(spark, data_dir, model=model))
    ranked = rank_in_order(scored.select("sample_id", "label_idx", "logits"), ["sample_id"], out_col="pos")
    first_label = scored.select(F.min_by("label_idx", "sample_id")).scalar()
    partners = ranked.select((F.col("pos") - 1).alias("pos"), F.col("label_idx").alias("label_b"))
    paired = ranked.join(partners, "pos", "left").withColumn("label_b", F.coalesce("label_b", first_label))
    loss = F.lit(lam) * V.cross_entropy("logits", "label_idx") + F.lit(1.0 - lam) * V.cross_entropy(
        "logits", "label_b"
    )
    return paired.select("sample_id", "label_idx", "label_b", loss.alias("loss"))


MIXUP_LOSS_SQL = f"""
WITH {SCORED_CTE},
s AS (SELECT sample_id, label_idx, logits, m, se,
             coalesce(lead(label_idx) OVER (ORDER BY sample_id),
                      first_value(label_idx) OVER (ORDER BY sample_id)) AS label_b
      FROM scored WHERE model = 'cnn_small')
SELECT sample_id, label_idx, label_b,
       0.7 * (m + ln(se) - logits[label_idx + 1]) + 0.3 * (m + ln(se) - logits[label_b + 1]) AS loss
FROM s
"""
