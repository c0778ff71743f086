"""Sales reports against plain counting over the same rows."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from orderclean.operators import sales
from orderclean.plans import reports
from orderclean.plans.analysis import category_ancestry
from orderclean.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def rows(spark, folder, name):
    return read_table(spark, folder, name).collect()


def plain_monthly_sales(items, orders, products, categories) -> dict:
    """``categories`` maps category ids to their top-level ones."""
    dates = {}
    for o in orders:
        if o["order_date"]:
            dates[o["order_id"]] = min(o["order_date"], dates.get(o["order_id"], o["order_date"]))
    category = {p["product_id"]: p["category_id"] for p in products}
    lines = {}
    for line in items:
        key = line["order_id"], line["product_id"]
        if key not in lines or line["order_item_id"] < lines[key]["order_item_id"]:
            lines[key] = line
    report = defaultdict(lambda: [set(), 0, 0, 0])
    for (order, product), line in lines.items():
        if line["quantity"] is not None and order in dates:
            figures = report[dates[order].strftime("%Y-%m"), categories.get(category.get(product))]
            figures[0].add(order)
            figures[1] += line["quantity"]
            figures[2] += line["quantity"] * line["unit_price"]
            figures[3] += line["discount"] or 0
    return {key: (len(orders), *sums) for key, (orders, *sums) in report.items()}


def test_monthly_category_sales(spark, odd):
    roots = {r["category_id"]: r["root_category_id"] for r in category_ancestry(spark, odd).collect()}
    expected = plain_monthly_sales(*(rows(spark, odd, name) for name in ("order_items", "shop_orders", "products")), roots)
    found = reports.monthly_category_sales(spark, odd)
    assert [t for _, t in found.dtypes] == ["string", "bigint", "bigint", "bigint", "decimal(18,2)", "decimal(18,2)"]
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == expected and len(expected) > 20


def test_changed_sales_lead_from_the_old_report_to_the_new_one(spark, odd, scratch_dir):
    before = {tuple(r)[:2]: tuple(r)[2:] for r in reports.monthly_category_sales(spark, odd).collect()}
    changes = reports.refresh_sales_after_dump(spark, odd, scratch_dir).collect()
    assert changes
    for r in changes:
        key, old, new = tuple(r)[:2], tuple(r)[2::2], tuple(r)[3::2]
        assert old == before.pop(key, (None,) * 4) != new
        if new[0] is not None:
            before[key] = new
    store = reports.dump_store_of(spark, odd, scratch_dir)
    now = sales.monthly_category_sales(*(store.table(t) for t in ("order_items", "shop_orders", "products")), read_table(spark, odd, "categories"))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in now.collect()} == before
    assert reports.refresh_sales_after_dump(spark, odd, scratch_dir).isEmpty()


def test_customer_retention(spark, odd):
    months = defaultdict(set)
    for o in rows(spark, odd, "shop_orders"):
        if o["order_date"]:
            months[o["customer_id"]].add(o["order_date"].year * 12 + o["order_date"].month - 1)
    sizes, visits = Counter(min(m) for m in months.values()), Counter((min(m), later - min(m)) for m in months.values() for later in m)
    expected = {(f"{first // 12}-{first % 12 + 1:02}", since, sizes[first], n, n / sizes[first]) for (first, since), n in visits.items()}
    found = reports.customer_retention(spark, odd)
    assert dict(found.dtypes)["months_since"] == "int"
    assert set(map(tuple, found.collect())) == expected and all(r[2] == r[3] for r in expected if r[1] == 0)


@pytest.mark.parametrize("block", [500, 2])
def test_products_bought_together(spark, odd, monkeypatch, block):
    monkeypatch.setattr(sales, "BLOCK_PRODUCTS", block)
    contents = defaultdict(set)
    for line in rows(spark, odd, "order_items"):
        contents[line["order_id"]].add(line["product_id"])
    single = Counter(p for products in contents.values() for p in products)
    pairs = Counter(pair for products in contents.values() for pair in combinations(sorted(products), 2))
    found = {tuple(r)[:3]: r["lift"] for r in reports.products_bought_together(spark, odd).collect()}
    assert found == {(a, b, n): pytest.approx(n * len(contents) / (single[a] * single[b]), rel=1e-12) for (a, b), n in pairs.items()}


def newest_orders(spark, odd) -> dict:
    lowest_null = lambda *values: [(v is not None, v) if v is not None else (False,) for v in values]
    newest = {}
    for o in sorted(rows(spark, odd, "shop_orders"), key=lambda o: lowest_null(o["updated_at"], o["order_date"], o["status"], o["customer_id"])):
        newest[o["order_id"]] = o
    return newest


def test_customer_value_scores(spark, odd):
    lines, found = {}, defaultdict(list)
    for line in sorted(rows(spark, odd, "order_items"), key=lambda r: -r["order_item_id"]):
        lines[line["order_id"], line["product_id"]] = line
    value = Counter()
    for (order, _), line in lines.items():
        value[order] += line["unit_price"] * (line["quantity"] or 0)
    for order, o in newest_orders(spark, odd).items():
        if o["order_date"]:
            found[o["customer_id"]].append((o["order_date"], value[order]))
    figures = {c: (max(d for d, _ in of), len(of), sum(v for _, v in of)) for c, of in found.items()}
    ranked = [sorted(column) for column in zip(*figures.values())]
    expected = {c: (*f, *(1 + 5 * bisect_left(column, v) // len(figures) for v, column in zip(f, ranked))) for c, f in figures.items()}
    scores = reports.customer_value_scores(spark, odd)
    assert [t for _, t in scores.dtypes] == ["bigint", "timestamp_ntz", "bigint", "decimal(18,2)", "int", "int", "int"]
    assert {r[0]: tuple(r)[1:] for r in scores.collect()} == expected
    nothing = sales.customer_value_scores(*(read_table(spark, odd, name).limit(0) for name in ("shop_orders", "order_items")))
    assert nothing.count() == 0 and nothing.schema.names == scores.schema.names


def test_order_documents(spark, odd):
    newest = newest_orders(spark, odd)
    children = {"lines": "order_items", "payments": "payments", "shipments": "shipping", "reviews": "reviews"}
    expected = {name: defaultdict(set) for name in children}
    for name, table in children.items():
        for r in rows(spark, odd, table):
            expected[name][r["order_id"]].add(tuple(v for c, v in r.asDict().items() if c != "order_id"))
    documents = reports.order_documents(spark, odd).collect()
    assert {d["order_id"] for d in documents} == {k for of in (newest, *expected.values()) for k in of if k is not None}
    assert len(documents) == len({d["order_id"] for d in documents})
    for d in documents:
        o = newest.get(d["order_id"])
        assert tuple(d)[1:5] == ((o["customer_id"], o["order_date"], o["status"], o["updated_at"]) if o else (None,) * 4)
        for name in children:
            assert [tuple(r) for r in d[name]] == sorted(expected[name][d["order_id"]], key=lambda r: r[0])
