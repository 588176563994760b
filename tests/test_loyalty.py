"""Retention cohorts and complaint words on made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import Counter
from decimal import Decimal

from mercantile.operators import loyalty
from mercantile.plans import jobs


def test_cohorts_by_hand(spark):
    orders = spark.sql("""select * from values
        ('o1', 'a1', timestamp_ntz'2022-01-31 23:59:59'), ('o2', 'a2', timestamp_ntz'2022-03-01 00:00:00'),
        ('o3', 'b1', timestamp_ntz'2022-01-05 10:00:00'), ('o4', 'b1', timestamp_ntz'2022-01-06 10:00:00'),
        ('o5', 'gone', timestamp_ntz'2022-01-06 10:00:00'), ('o6', 'c1', timestamp_ntz'2023-02-01 10:00:00')
        as t(order_id, customer_id, order_purchase_ts)""")
    items = spark.sql("""select order_id, cast(price as decimal(12,2)) price from values
        ('o1', 10.5), ('o1', 10.5), ('o2', 3), ('o4', 1), ('o5', 99), ('none', 7) as t(order_id, price)""")
    # Accounts a1 and a2 are one person.
    people = spark.sql("select * from values ('a1', 'A'), ('a2', 'A'), ('b1', 'B'), ('c1', 'C') as t(customer_id, customer_unique_id)")
    got = {tuple(r) for r in loyalty.customer_retention_cohorts(orders, items, people).collect()}
    assert got == {
        (dt.date(2022, 1, 1), 0, 2, 2, 1.0, Decimal("22.00")),
        (dt.date(2022, 1, 1), 2, 2, 1, 0.5, Decimal("3.00")),
        (dt.date(2023, 2, 1), 0, 1, 1, 1.0, Decimal("0.00")),
    }


def test_complaint_words_by_hand(spark):
    rows = [
        ("o1", "r1", 1, "NÃO", "não chegou, nao² chegou"), ("o1", "r1", 1, "NÃO", "não chegou, nao² chegou"),
        ("o2", "r2", 5, None, "não\nchegou😀bem"), ("o3", "r3", None, "chegou", None), ("o4", "r4", 2, None, None), ("o5", "r5", 2, "", "12 _ !"),
    ]
    schema = "order_id string, review_id string, review_score long, review_comment_title string, review_comment_message string"
    got = {tuple(r) for r in loyalty.review_complaint_words(spark.createDataFrame(rows, schema)).collect()}
    assert got == {("nao", 2, 1, 0.5), ("chegou", 2, 1, 0.5), ("bem", 1, 0, 0.0)}


def test_complaint_words_equal_plain_python(spark, data_dir):
    folder = str(data_dir / "odd")
    reviews = {(r["order_id"], r["review_id"]): r for r in spark.read.parquet(f"{folder}/raw_reviews.parquet").collect() if r["review_score"] is not None}
    every, bad = Counter(), Counter()
    for r in reviews.values():
        words = set()
        for text in (r["review_comment_title"], r["review_comment_message"]):
            plain = "".join(c for c in unicodedata.normalize("NFD", text or "") if unicodedata.category(c) != "Mn")
            words |= set(re.findall(r"[^\W\d_]+", "".join(c if c.isalpha() else " " for c in plain).lower()))
        every.update(words)
        if r["review_score"] <= 2:
            bad.update(words)
    got = {r["word"]: (r["reviews"], r["bad_reviews"]) for r in jobs.review_complaint_words(spark, folder).collect()}
    assert got == {w: (n, bad[w]) for w, n in every.items()}
