"""A learned lead score: how likely a merchant with this profile becomes a top performer.

The model is a Spark ML pipeline, so it is fitted where the profiles lie, can be
saved and scores later rosters as it is.  Money and counts enter as
logarithms, a missing value as the median with a flag of its own, and text
without case or surrounding blanks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.text import strip_ws

LARGE = ["gmv_avg_monthly", "gmv_last_30d", "gmv_last_90d", "gmv_last_180d", "avg_monthly_txn_count", "avg_txn_size", "active_listings"]
PLAIN = [
    "months_on_platform", "gmv_trend_coefficient", "refund_rate", "sales_consistency_score", "zero_sales_days_last_90d", "customer_rating",
]
TEXT = ["segment", "country", "city", "business_type"]
MONTHS = range(1, 13)
HASHED = 256  # places for the text values, whatever their number


def with_features(profiles: DataFrame) -> DataFrame:
    """``profiles`` with the model's inputs: ``x_`` numbers, ``no_`` flags of missing ones, ``t_`` text and ``m_`` peak months."""
    values = {c: F.signum(F.col(c)) * F.log1p(F.abs(F.col(c).cast("double"))) for c in LARGE} | {c: F.col(c).cast("double") for c in PLAIN}
    known = {c: F.when(F.isnan(v), None).otherwise(v) for c, v in values.items()}
    peak = F.coalesce("peak_season_months", F.array().cast("array<int>"))
    return profiles.withColumns(
        {f"x_{c}": v for c, v in known.items()}
        | {f"no_{c}": v.isNull().cast("double") for c, v in known.items()}
        | {f"t_{c}": F.coalesce(F.lower(strip_ws(F.col(c))), F.lit("")) for c in TEXT}
        | {f"m_{m}": F.coalesce(F.array_contains(peak, F.lit(m)), F.lit(False)).cast("double") for m in MONTHS}
    )


def fit(profiles: DataFrame, label: str, regularisation: float = 0.02) -> PipelineModel:
    """The model of ``label``, a boolean column; rows where it is null teach nothing."""
    numbers = [f"x_{c}" for c in LARGE + PLAIN]
    filled = [f"filled_{c}" for c in LARGE + PLAIN]
    flags = [f"no_{c}" for c in LARGE + PLAIN] + [f"m_{m}" for m in MONTHS]
    stages = [
        Imputer(inputCols=numbers, outputCols=filled, strategy="median"),
        FeatureHasher(inputCols=[f"t_{c}" for c in TEXT], outputCol="texts", numFeatures=HASHED),
        VectorAssembler(inputCols=[*filled, *flags, "texts"], outputCol="features"),
        LogisticRegression(labelCol="label", regParam=regularisation, maxIter=60),
    ]
    known = with_features(profiles.filter(F.col(label).isNotNull())).withColumn("label", F.col(label).cast("double"))
    return Pipeline(stages=stages).fit(known)


def score(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """``profiles`` with ``score``, the learned probability from 0 to 1."""
    scored = model.transform(with_features(profiles))
    return scored.select(*profiles.columns, vector_to_array("probability")[1].alias("score"))
