"""Column profile and delivery quantiles within their promised error; ratings beat the majority
guess on held-out reviews."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from orderclean.operators import profile, ratings
from orderclean.sources.tables import read_table, read_tables


def test_column_profile_counts(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"), ["customers", "shipping"])
    got = {(r["table_name"], r["column_name"]): r for r in profile.column_profile(t).collect()}
    for name, df in t.items():
        exact = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count(c).alias(f"nn_{c}") for c in df.columns],
            *[F.count_distinct(c).alias(f"d_{c}") for c in df.columns],
        ).collect()[0]
        for c in df.columns:
            r = got[(name, c)]
            assert r["row_count"] == exact["rows"]
            assert r["null_count"] == exact["rows"] - exact[f"nn_{c}"]
            d = exact[f"d_{c}"]
            assert (r["approx_distinct"] == 0) if d == 0 else abs(r["approx_distinct"] - d) <= 0.05 * d


def test_delivery_quantiles_within_rank_tolerance(spark, data_dir):
    ship = read_table(spark, os.path.join(data_dir, "sf0.01"), "shipping")
    got = profile.delivery_time_quantiles(ship).collect()
    hours = (
        ship.filter(F.col("ship_date").isNotNull() & F.col("delivery_date").isNotNull())
        .select("carrier", (F.timestamp_diff("SECOND", "ship_date", "delivery_date") / 3600.0).alias("h"))
        .collect()
    )
    by_carrier = {}
    for r in hours:
        by_carrier.setdefault(r["carrier"], []).append(r["h"])
    for r in got:
        values = sorted(by_carrier[r["carrier"]])
        n = len(values)
        assert r["shipments"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_ratings_beat_majority_on_held_out(spark, data_dir):
    reviews = read_table(spark, os.path.join(data_dir, "sf0.01"), "reviews")
    train, held = ratings.holdout_split(ratings.labelled(reviews))
    model = ratings.train(train)
    predicted = ratings.predict(model, reviews)
    scored = held.join(predicted, "review_id")
    n = scored.count()
    exact = scored.filter(F.col("predicted_rating") == F.col("label") + 1).count() / n
    majority = held.groupBy("label").count().agg(F.max("count")).collect()[0][0] / held.count()
    assert exact >= majority + 0.15
    assert predicted.filter(~F.col("predicted_rating").between(1, 5)).count() == 0
