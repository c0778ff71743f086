"""Duplicate audits and first-row de-duplication on small hand-built rows, against brute force."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from orderclean.operators.duplicates import find_duplicates, keep_first, keep_first_window


def test_find_duplicates_counts_null_group_and_copies(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (3, None), (4, "b")]
    df = spark.createDataFrame(rows, "id bigint, phone string")
    got = {r["phone"]: r["num_of_duplicates"] for r in find_duplicates(df, ["phone"]).collect()}
    assert got == {"a": 2, None: 2}


def test_text_keys_ignore_case_and_accents_but_not_spaces(spark):
    names = ["Photo & Video", "Phóto & Video", "Kitchen ", "kitchen", "KITCHEN", "Straße", "STRASSE"]
    df = spark.createDataFrame([(n,) for n in names], "category_name string")
    got = {r["category_name"]: r["num_of_duplicates"] for r in find_duplicates(df, ["category_name"], ["category_name"]).collect()}
    assert got == {"Photo & Video": 2, "KITCHEN": 2, "STRASSE": 2}


def test_keep_first_matches_brute_force_and_window_form(spark):
    rows = [
        (5, 1, 3, 2),
        (2, 1, 3, 1),
        (2, 1, 3, 1),
        (7, 1, 4, 9),
        (9, 2, 3, None),
        (8, 2, 3, 4),
        (10, None, 3, 1),
        (11, None, 3, 2),
    ]
    df = spark.createDataFrame(rows, "order_item_id bigint, order_id bigint, product_id bigint, quantity int")
    expected = {}
    for r in rows:
        key = (r[1], r[2])
        if key not in expected or r[0] < expected[key][0]:
            expected[key] = r
    got = sorted(tuple(r) for r in keep_first(df, ["order_id", "product_id"], "order_item_id").collect())
    assert got == sorted(expected.values(), key=lambda r: r[0]) or Counter(got) == Counter(expected.values())
    windowed = sorted(tuple(r) for r in keep_first_window(df, ["order_id", "product_id"], "order_item_id").collect())
    assert Counter(windowed) == Counter(got)


def test_keep_first_is_idempotent_and_partition_independent(spark):
    df = spark.range(0, 2000).select(
        (F.col("id") * 7 % 1999).alias("order_item_id"), (F.col("id") % 50).alias("order_id"), (F.col("id") % 3).alias("product_id")
    )
    once = keep_first(df, ["order_id", "product_id"], "order_item_id")
    twice = keep_first(once, ["order_id", "product_id"], "order_item_id")
    split = keep_first(df.repartition(17), ["order_id", "product_id"], "order_item_id")
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in split.collect())
    assert len(a) == 150


def test_literal_forms_of_the_two_keyed_audits(spark):
    from orderclean.operators.duplicates import review_content_duplicates, shipping_order_duplicates

    reviews = spark.createDataFrame(
        [(1, 5, 9, None), (2, 5, 9, None), (2, 5, 9, None)], "review_id bigint, customer_id bigint, product_id bigint, review_date timestamp_ntz"
    )
    assert review_content_duplicates(reviews).collect()[0]["num_of_duplicates"] == 3
    assert [tuple(r) for r in review_content_duplicates(reviews, literal=True).collect()] == [(2, 5, 9, None, 2)]
    shipping = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (3, 8)], "shipping_id bigint, order_id bigint")
    assert sorted(tuple(r) for r in shipping_order_duplicates(shipping).collect()) == [(7, 2), (8, 2)]
    assert [tuple(r) for r in shipping_order_duplicates(shipping, literal=True).collect()] == [(8, 2)]
