"""Every job with reference SQL returns the same multiset of rows as the SQL, on the small tables
and on the table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from orderclean.plans import analysis, audits, loading, streams, timeline
from orderclean.plans import reference_sql as sql
from tests.helpers import as_multiset, duckdb_over

CASES = {
    "dup_customer_id": (audits.dup_customer_id, sql.CUSTOMER_ID_DUPLICATES),
    "dup_customer_email": (audits.dup_customer_email, sql.CUSTOMER_EMAIL_DUPLICATES),
    "dup_customer_phone": (audits.dup_customer_phone, sql.CUSTOMER_PHONE_DUPLICATES),
    "dup_review_content": (audits.dup_review_content, sql.REVIEW_CONTENT_DUPLICATES),
    "dup_product_identity": (audits.dup_product_identity, sql.PRODUCT_IDENTITY_DUPLICATES),
    "dup_category_name": (audits.dup_category_name, sql.CATEGORY_NAME_DUPLICATES),
    "dup_order_customer_date": (audits.dup_order_customer_date, sql.ORDER_CUSTOMER_DATE_DUPLICATES),
    "dup_order_item_product": (audits.dup_order_item_product, sql.ORDER_ITEM_PRODUCT_DUPLICATES),
    "dup_shipping_order": (audits.dup_shipping_order, sql.SHIPPING_ORDER_DUPLICATES),
    "dup_tracking_number": (audits.dup_tracking_number, sql.SHARED_TRACKING_NUMBERS),
    "duplicate_audit_report": (audits.duplicate_audit_report, sql.DUPLICATE_AUDIT_REPORT),
    "check_constraints": (audits.check_constraints, sql.ALL_CONSTRAINT_VIOLATIONS),
    "delete_category_set_null": (audits.delete_category_set_null, sql.CATEGORIES_WITHOUT_2),
    "delete_restrict": (audits.delete_restrict, sql.BLOCKED_OUT_OF_STOCK_PRODUCTS),
    "order_totals": (audits.order_totals, sql.ORDER_TOTALS),
    "overpayments": (audits.overpayments, sql.OVERPAYMENTS),
    "payment_mismatches": (audits.payment_mismatches, sql.PAYMENT_MISMATCHES),
    "incomplete_orders": (audits.incomplete_orders, sql.INCOMPLETE_ORDERS),
    "reviews_without_purchase": (audits.reviews_without_purchase, sql.REVIEWS_WITHOUT_PURCHASE),
    "fix_order_dates": (timeline.fix_order_dates, sql.FIXED_ORDER_DATES),
    "fix_order_updated_at": (timeline.fix_order_updated_at, sql.FIXED_ORDER_UPDATES),
    "fix_signup_dates": (timeline.fix_signup_dates, sql.FIXED_SIGNUP_DATES),
    "fix_product_created_at": (timeline.fix_product_created_at, sql.FIXED_PRODUCT_CREATION),
    "fix_product_updated_at": (timeline.fix_product_updated_at, sql.FIXED_PRODUCT_UPDATES),
    "fix_payment_dates": (timeline.fix_payment_dates, sql.FIXED_PAYMENT_DATES),
    "fix_ship_date_from_payment": (timeline.fix_ship_date_from_payment, sql.SHIP_DATES_FROM_PAYMENTS),
    "fix_ship_date_from_order": (timeline.fix_ship_date_from_order, sql.SHIP_DATES_FROM_ORDERS),
    "fix_delivery_dates": (timeline.fix_delivery_dates, sql.FIXED_DELIVERY_DATES),
    "fix_review_dates": (timeline.fix_review_dates, sql.FIXED_REVIEW_DATES),
    "dedupe_order_items": (loading.dedupe_order_items, sql.DEDUPLICATED_ORDER_ITEMS),
    "fix_payment_amounts": (loading.fix_payment_amounts, sql.FIXED_PAYMENTS),
    "clean_orders": (loading.clean_orders, sql.CHANGED_PAYMENTS_AFTER_CLEANING),
    "brand_spelling_variants": (analysis.brand_spelling_variants, sql.BRAND_SPELLING_VARIANTS),
    "category_ancestry": (analysis.category_ancestry, sql.CATEGORY_ANCESTRY),
    "stream_payment_reconciliation": (streams.stream_payment_reconciliation, sql.PAYMENT_RECONCILIATION),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    """The smallest tables, and their copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, query = CASES[name]
    got = job(spark, folder)
    con = duckdb_over(folder)
    ref = con.execute(query)
    assert got.columns == [d[0] for d in ref.description]
    assert as_multiset(got.collect()) == as_multiset(ref.fetchall())
