"""The learned lead score: better than the overall share, on merchants it did not learn from too."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lendscope.operators import lead_model
from lendscope.plans import cohorts


def test_scores_beat_the_overall_share(spark, sf001):
    rows = cohorts.learned_lead_scores(spark, sf001).toPandas()
    assert not rows.duplicated(["partner_id", "merchant_id"]).any()
    assert rows["score"].between(0, 1).all()
    known = rows.dropna(subset=["was_top"])
    label = known["was_top"].astype(float)
    assert ((known["score"] - label) ** 2).mean() <= ((label.mean() - label) ** 2).mean()
    assert rows.loc[~rows["never_applied"], "lead_rank"].isna().all()
    for _, new in rows[rows["never_applied"]].groupby("partner_id"):
        order = new.sort_values(["score", "merchant_id"], ascending=[False, True])
        assert list(order["lead_rank"]) == list(range(1, len(new) + 1))


def test_saved_model_scores_a_later_roster(spark, sf0001, tmp_path):
    """Made-up outcomes: good ratings succeed, so held-out merchants can be told apart."""
    profiles = spark.read.parquet(f"{sf0001}/merchant_profiles.parquet").drop("customer_rating")
    rng = np.random.default_rng(1)
    ratings = spark.createDataFrame([(i, float(r)) for i, r in enumerate(rng.uniform(1, 5, 400))], "i int, customer_rating double")
    rows = ratings.join(profiles.limit(1)).withColumn("won", F.col("customer_rating") > 3)
    lead_model.fit(rows.filter("i < 300"), "won").save(str(tmp_path / "model"))
    later = rows.filter("i >= 300").withColumn("segment", F.concat(F.lit(" "), F.upper("segment"), F.lit("\t")))
    model = PipelineModel.load(str(tmp_path / "model"))
    got = lead_model.score(model, later).toPandas()
    assert ((got["score"] > 0.5) == got["won"]).mean() > 0.9
    plain = lead_model.score(model, rows.filter("i >= 300")).toPandas()
    assert sorted(got["score"]) == sorted(plain["score"])
    nothing = later.limit(1).select("i", *(F.lit(None).cast(t).alias(c) for c, t in later.dtypes if c not in ("i", "won")))
    assert 0 <= lead_model.score(model, nothing).first()["score"] <= 1
