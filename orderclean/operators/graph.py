"""Hierarchy and identity resolution on parent pointers and shared contact data.

Both jobs are iterative joins.  Each round is one distributed join and aggregation; the state is
written to the checkpoint folder every round, so the plan stays short and a lost executor recomputes
from the last round instead of from the start.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderclean.functions.text import db_text_key
from orderclean.session import cut_lineage


def category_ancestry(categories: DataFrame) -> DataFrame:
    """Top-level ancestor and depth of every category, by pointer jumping.

    Each round replaces a node's pointer by its pointer's pointer and adds the two step counts, so
    after r rounds a pointer has walked up to 2^r steps.  Roots point at themselves with 0 steps, and
    a parent id with no row becomes a terminal "missing" node.  After enough rounds to cover the
    longest possible chain, a node whose pointer is a root is 'ok'; one whose pointer is a missing
    node is 'missing_parent'; any other node never terminates and lies on or leads into a 'cycle'.
    """
    nodes = categories.groupBy("category_id").agg(F.min("parent_category_id").alias("parent"))
    nodes = nodes.filter(F.col("category_id").isNotNull())
    missing = (
        nodes.select(F.col("parent").alias("category_id"))
        .filter(F.col("category_id").isNotNull())
        .distinct()
        .join(nodes.select("category_id"), "category_id", "left_anti")
    )
    state = nodes.select(
        F.col("category_id").alias("id"),
        F.coalesce(F.col("parent"), F.col("category_id")).alias("ptr"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("steps"),
        F.lit("node").alias("kind"),
        F.col("parent").isNull().alias("is_root"),
    ).unionByName(
        missing.select(
            F.col("category_id").alias("id"),
            F.col("category_id").alias("ptr"),
            F.lit(0).cast("bigint").alias("steps"),
            F.lit("missing").alias("kind"),
            F.lit(False).alias("is_root"),
        )
    )
    state = cut_lineage(state)
    n = state.count()
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    for _ in range(rounds):
        hop = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("steps").alias("steps2"))
        state = cut_lineage(
            state.join(hop, "ptr", "left").select(
                "id",
                F.coalesce("ptr2", "ptr").alias("ptr"),
                (F.col("steps") + F.coalesce("steps2", F.lit(0))).alias("steps"),
                "kind",
                "is_root",
            )
        )
    terminal = state.select(
        F.col("id").alias("ptr"), F.col("kind").alias("t_kind"), F.col("is_root").alias("t_root")
    )
    resolved = state.filter(F.col("kind") == "node").join(terminal, "ptr", "left")
    status = (
        F.when(F.col("t_root"), F.lit("ok")).when(F.col("t_kind") == "missing", F.lit("missing_parent")).otherwise(F.lit("cycle"))
    )
    ok = status == "ok"
    return resolved.select(
        F.col("id").alias("category_id"),
        F.when(ok, F.col("ptr")).alias("root_category_id"),
        F.when(ok, F.col("steps")).cast("int").alias("depth"),
        status.alias("status"),
    )


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step over (node, other) links with node > other.

    ``larger`` points the larger neighbours of every node at the least node around it; otherwise the
    smaller ones, and the node itself, are pointed there.  The least neighbours are checkpointed
    first: a join of two plain inputs is one that Spark can split when a node has very many links.
    """
    seen = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other"))) if larger else edges
    least = cut_lineage(seen.groupBy("node").agg(F.min("other").alias("least")))
    if larger:
        around = least.select("node", F.least("node", "least").alias("least"))
        links = seen.join(around, "node").filter(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        links = edges.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        links = links.unionByName(least.withColumnRenamed("least", "other"))
    return cut_lineage(links.filter(F.col("node") != F.col("other")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the undirected (node, other) links; label is its component's least node.

    Alternates star steps that pull each node towards the least node it can see.  The number of
    rounds grows with the logarithm of the longest chain, and the loop ends when nothing changes.
    Links with a null end are ignored.
    """
    ends = links.select("node", "other").dropna()
    nodes = ends.select("node").unionByName(ends.select(F.col("other").alias("node"))).distinct()
    edges = cut_lineage(ends.filter("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())
    state = None
    while True:
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if digest == state:
            break
        state = digest
        edges = _star(_star(edges, larger=True), larger=False)
    return nodes.join(edges, "node", "left").select("node", F.coalesce("other", "node").alias("label"))


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Customer ids linked by a shared email (compared as the database does) or phone, transitively.

    Returns (customer_id, cluster_id = least id of the cluster, cluster_size) for clusters of two or
    more distinct ids.
    """
    email_rows = customers.filter(F.col("email").isNotNull()).select(
        "customer_id", db_text_key("email").alias("__k"), "email"
    )
    canonical = email_rows.groupBy("__k").agg(F.min("email").alias("__canon"))
    email_edges = email_rows.join(canonical, "__k").select(
        F.col("customer_id").alias("node"), F.concat(F.lit("email:"), F.col("__canon")).alias("key")
    )
    phone_edges = customers.filter(F.col("phone_number").isNotNull()).select(
        F.col("customer_id").alias("node"), F.concat(F.lit("phone:"), F.col("phone_number")).alias("key")
    )
    members = cut_lineage(email_edges.unionByName(phone_edges).filter(F.col("node").isNotNull()).distinct())
    first = cut_lineage(members.groupBy("key").agg(F.min("node").alias("other")))
    labels = cut_lineage(connected_components(members.join(first, "key").select("node", "other")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes, "label")
        .filter(F.col("cluster_size") > 1)
        .select(F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"), "cluster_size")
    )
