"""Verdicts, payers and month closing compared with reference SQL and with plain Python on small odd rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from helpers import assert_same_rows, duck, rows_of, table_sets
from twinledger.operators import month_close, payers, reviews, settlement
from twinledger.plans import layer_jobs, payer_jobs

CASES = {
    "recon_with_reviews": (payer_jobs.recon_with_reviews, payer_jobs.RECON_WITH_REVIEWS_SQL),
    "recon_month_close": (payer_jobs.recon_month_close, payer_jobs.MONTH_CLOSE_SQL),
    "third_party_payments": (payer_jobs.third_party_payments, payer_jobs.THIRD_PARTY_SQL),
    "linked_payer_groups": (payer_jobs.linked_payer_groups, payer_jobs.LINKED_PAYERS_SQL),
    "settle_open_orders": (payer_jobs.settle_open_orders, payer_jobs.SETTLED_ORDERS_SQL),
}


@pytest.mark.parametrize("which", table_sets("odd", "sf0.01"))
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, which, name):
    job, sql = CASES[name]
    names, expected = duck(str(data_root / which), sql)
    got = job(spark, str(data_root / which))
    assert [c for c in got.columns if c != "ingestion_date"] == names
    assert expected
    assert_same_rows(rows_of(got, names), expected)


TX = "transaction_id string, order_id string, transaction_date timestamp, paid_amount decimal(10,2), currency string, payment_method string, transaction_status string, file_name string, landed_at timestamp"
REVIEWS = "review_id long, transaction_id string, order_id string, verdict string, reviewed_at timestamp"


def _tx(spark, rows, day=datetime(2026, 1, 5)):
    """Rows of (transaction, order, status, days after ``day``)."""
    return spark.createDataFrame(
        [(t, o, day, None, "BRL", "PIX", s, f"f{late}", day + timedelta(days=late)) for t, o, s, late in rows], TX
    )


def test_no_reviews_leave_the_gold_result(spark, sf001):
    orders, transactions = layer_jobs.gold_frames(spark, sf001)
    corrected = reviews.apply_verdicts(transactions, spark.createDataFrame([], REVIEWS))
    assert corrected.where("reviewed").count() == 0
    result = layer_jobs.layers.gold_result(orders, corrected)
    gold = layer_jobs.gold_result_frame(spark, sf001)
    names = [c for c in gold.columns if c != "ingestion_date"]
    assert_same_rows(rows_of(result, names), rows_of(gold, names))


def test_the_latest_verdict_on_each_pair_stands(spark):
    at = [datetime(2026, 3, day) for day in (1, 2, 3)]
    given = [
        (1, "T1", " o2 ", "MATCH", at[0]), (2, "T1", "O3", "MATCH", at[1]), (3, "T1", "O3", "NO_MATCH", at[2]),  # O3 was taken back
        (4, "T2", "O1", "NO_MATCH", at[0]), (5, "T3", "O1", "match", at[0]), (6, "T3", " ", "MATCH", at[0]),
        (7, "T4", "O1", "MATCH", at[0]), (8, "T4", "O5", "MATCH", at[0]), (9, "T5", "O1", "MATCH", at[0]), (10, "T6", "O1", "NO_MATCH", at[0]),
    ]
    rows = [("T1", "O1", "PAID", 0), ("T1", None, "PAID", 1), ("T2", "O1", "PAID", 0), ("T2", "O1", "PAID", 0), ("T2", "O9", "PAID", 0),
            ("T3", "O1", "PAID", 0), ("T4", "O1", "PAID", 0), ("T5", "O1", "PAID", 0), (None, "O1", "PAID", 0), ("T6", None, "PAID", 0)]
    got = reviews.apply_verdicts(_tx(spark, rows), spark.createDataFrame(given, REVIEWS))
    assert sorted(map(tuple, got.select("transaction_id", "order_id", "reviewed").collect()), key=repr) == sorted([
        ("T1", "O2", True), ("T1", "O2", True), ("T2", None, True), ("T2", None, True), ("T2", "O9", False),
        ("T3", "O1", False), ("T4", "O5", True), ("T5", "O1", False), (None, "O1", False), ("T6", None, False),
    ], key=repr)


def test_guests_padding_and_case_of_payers(spark):
    orders = [("O1", " c1"), ("O1", "C1 "), ("O2", "C2"), ("O2", "c00000000"), ("O3", None), ("O3", ""), ("O4", "C4"), ("O4", "C5"), ("", "C6")]
    orders = spark.createDataFrame(orders, "order_id string, customer_id string")
    paid = [("T1", "O1", "PAID", 0), ("T1", "O4", "PAID", 3), ("T2", "O2", "PAID", 0), ("T3", "O3", "PAID", 0), ("T4", "O4", "PAID", 0),
            ("T5", "O1", "REFUNDED", 0), ("T6", "", "PAID", 0), ("T7", "O1", "PAID", 0)]
    records = [(1, "T1", "C1"), (2, "T1", " c9 "), (3, "T2", "C9"), (4, "T3", "C9"), (5, "T4", "c5"), (6, "T4", "C7"), (7, "T5", "C9"),
               (8, "T6", "C9"), (9, "T7", "C00000000"), (10, "T7", " "), (11, "T8", "C9")]
    records = spark.createDataFrame([(*r, None) for r in records], "payment_id long, transaction_id string, customer_id string, paid_amount decimal(10,2)")
    got = payers.third_party_payments(records, _tx(spark, paid), orders).orderBy("payment_id").collect()
    assert [tuple(r)[:5] for r in got] == [(2, "T1", "O1", "C9", ["C1"]), (6, "T4", "O4", "C7", ["C4", "C5"])]


def test_groups_join_over_long_chains(spark):
    pairs = [(f"C{i:03d}", [f"C{i + 1:03d}"], Decimal(i)) for i in range(40)] + [("D1", ["D2", "D3"], None), ("D3", ["D1"], None)]
    made = spark.createDataFrame(pairs, "payer_id string, order_customers array<string>, paid_amount decimal(10,2)")
    rows = {r.customer_id: tuple(r)[1:] for r in payers.linked_payer_groups(made).collect()}
    assert len(rows) == 44 and rows["C040"] == rows["C000"] == ("C000", 41, 40, sum(range(40)))
    assert rows["D2"] == ("D1", 3, 2, None)
    assert payers.linked_payer_groups(made.where("payer_id = ''")).count() == 0


def test_months_without_events_carry_the_balance_on(spark):
    draw = random.Random(4)
    start = datetime(2025, 11, 1, 2, tzinfo=timezone.utc)  # still October in Sao Paulo
    moment = [start + timedelta(days=days) for days in (0, 20, 160, 161, 170)]
    orders = [(f"O{draw.randrange(60)}", draw.choice([None, Decimal(5), Decimal(7)]), draw.choice(moment)) for _ in range(90)] + [("", Decimal(1), start), (None, Decimal(1), start)]
    paid = [(f"O{draw.randrange(80)}", draw.choice(["PAID", "PENDING"]), draw.choice(moment)) for _ in range(50)] + [("", "PAID", start)]
    first, settled, amounts = {}, {}, defaultdict(int)
    for key, amount, at in orders:
        if key:
            first[key], amounts[key] = min(first.get(key, at), at), max(amounts[key], amount or 0)
    for key, status, at in paid:
        if status == "PAID":
            settled[key] = min(settled.get(key, at), at)

    def month(at):
        return (at - timedelta(hours=3)).date().replace(day=1)

    open_keys = {k: (month(at), month(settled[k]) if k in settled else date.max) for k, at in first.items() if settled.get(k, at + timedelta(1)) > at}
    frames = (spark.createDataFrame(orders, "order_id string, expected_amount decimal(10,2), landed_at timestamp"),
              spark.createDataFrame(paid, "order_id string, transaction_status string, landed_at timestamp"))
    got = month_close.month_close(*frames).orderBy("month").collect()
    assert [r.month for r in got] == [date(2025, 10, 1), date(2025, 11, 1), date(2025, 12, 1), *(date(2026, m, 1) for m in (1, 2, 3, 4))]
    for r in got:
        expected = []
        for test in (lambda o, p: o < r.month <= p, lambda o, p: o == r.month, lambda o, p: p == r.month, lambda o, p: o <= r.month < p):
            keys = [k for k, (o, p) in open_keys.items() if test(o, p)]
            expected += [len(keys), sum(amounts[k] for k in keys)]
        assert list(r)[1:] == expected
    assert month_close.month_close(*(frame.where("order_id = 'none'") for frame in frames)).count() == 0


def test_payments_settle_the_oldest_orders_first(spark):
    draw = random.Random(8)
    day = datetime(2026, 1, 1)
    payments = [(f"C{draw.randrange(9)}", i, day + timedelta(days=draw.randrange(5)), Decimal(draw.randint(1, 9))) for i in range(60)]
    orders = [(f"C{draw.randrange(9)}", f"O{i:02d}", (day + timedelta(days=draw.randrange(5))).date(), Decimal(draw.randint(1, 20))) for i in range(40)]
    expected = []
    for customer in {p[0] for p in payments}:
        owed = [[o[1], o[3]] for o in sorted(orders, key=lambda o: (o[2], o[1])) if o[0] == customer]
        for _, payment, _, left in sorted((p for p in payments if p[0] == customer), key=lambda p: (p[2], p[1])):
            while left and owed:
                moved = min(left, owed[0][1])
                left, owed[0][1] = left - moved, owed[0][1] - moved
                expected.append((payment, owed[0][0], customer, moved, owed[0][1], left))
                if not owed[0][1]:
                    owed.pop(0)
    made = spark.createDataFrame(payments, "customer_id string, payment_id long, paid_at timestamp, paid_amount decimal(10,2)")
    placed = spark.createDataFrame(orders, "customer_id string, order_id string, order_date date, amount decimal(10,2)")
    assert sorted(map(tuple, settlement.settle(made, placed).collect())) == sorted(expected)
    assert settlement.settle(made, placed.where("amount < 0")).count() == 0
