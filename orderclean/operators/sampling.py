"""A small but complete copy of the shop: some customers, all that belongs to them, and all that this refers to."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderclean.functions.draws import DEFAULT_SEED, uniform
from orderclean.schema import SPECS
from orderclean.session import cut_lineage

DRAW_STEPS = 1_000_000_000

# Parents in an order in which every table's own references are settled after all references to it.
PARENTS = ("shop_orders", "customers", "products", "categories")


def _ids(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(F.col(column).alias("id")).filter("id is not null").distinct()


def _rows(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows whose ``column`` is among ``ids``."""
    return rows.join(ids.select(F.col("id").alias("_id")), F.col(column) == F.col("_id"), "left_semi")


def draw_sample(
    t: dict[str, DataFrame], save: Callable[[dict[str, DataFrame]], dict[str, DataFrame]], share: float = 0.05, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """(id, reason) of every id the sample keeps, by table; an id stands for all its rows, copies included.

    Each customer is 'drawn' with probability ``share`` by a hash of seed and id.  'owned' are their orders
    and reviews and what belongs to these orders, 'referenced' are all other existing rows that a kept row
    refers to, followed until none is missing.  Null ids and references count for nothing.

    ``save`` writes the sample's tables and returns them as written; each is saved once, when its ids are
    settled, and references are then followed from the few saved rows.
    """

    def drawn_by(column: str) -> Column:
        return uniform(seed, "sample.customer", column, n=DRAW_STEPS) < share * DRAW_STEPS

    def of_customers(name: str) -> DataFrame:
        # The draw itself leaves out most rows before they meet the customers.
        return _ids(_rows(t[name].filter(drawn_by("customer_id")), "customer_id", drawn), SPECS[name].key)

    drawn = cut_lineage(_ids(t["customers"], "customer_id").filter(drawn_by("id")))
    orders = cut_lineage(of_customers("shop_orders"))
    owned = {"reviews": of_customers("reviews")}
    owned |= {name: _ids(_rows(t[name], "order_id", orders), SPECS[name].key) for name in ("order_items", "payments", "shipping")}
    kept = {name: cut_lineage(ids.withColumn("reason", F.lit("owned"))) for name, ids in owned.items()}
    saved = save({name: _rows(t[name], SPECS[name].key, ids) for name, ids in kept.items()})
    kept |= {"customers": drawn.withColumn("reason", F.lit("drawn")), "shop_orders": orders.withColumn("reason", F.lit("owned"))}
    nothing = drawn.limit(0).withColumn("reason", F.lit("referenced"))
    for parent in PARENTS:
        kept.setdefault(parent, nothing)
        while True:
            # Only categories refer to their own table; each step there climbs one level.
            rows = saved | {parent: _rows(t[parent], SPECS[parent].key, kept[parent])}
            references = [_ids(df, key.column) for child, df in rows.items() for key in SPECS[child].foreign_keys if key.parent == parent]
            missing = reduce(DataFrame.unionByName, references).distinct().join(kept[parent].select("id"), "id", "left_anti")
            found = cut_lineage(missing.join(_ids(t[parent], SPECS[parent].key), "id", "left_semi").withColumn("reason", F.lit("referenced")))
            if found.isEmpty():
                break
            kept[parent] = kept[parent].unionByName(found)
            if all(key.parent != parent for key in SPECS[parent].foreign_keys):
                break
        saved |= save({parent: _rows(t[parent], SPECS[parent].key, kept[parent])})
    return kept
