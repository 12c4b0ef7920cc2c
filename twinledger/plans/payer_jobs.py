"""Jobs on who paid, what analysts decided and what is still open, as functions of (spark, folder)."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinledger.operators import month_close, payers, reviews, settlement
from twinledger.operators.reconcile import ORDERS_VS_PAYMENTS
from twinledger.plans import feeds, layers
from twinledger.plans.layer_jobs import CLEAN_ORDERS_SQL, CLEAN_TRANSACTIONS_SQL, RECON_ORDER_RESULT_SQL, gold_frames
from twinledger.plans.report_jobs import GATEWAY_DEDUP_SQL, orders_lineage, transactions_lineage

#: The gold result with the gateway row's transaction and whether a verdict changed its order.
REVIEWED = replace(
    ORDERS_VS_PAYMENTS,
    columns=(*ORDERS_VS_PAYMENTS.columns, ("transaction_id", "right:transaction_id"), ("reviewed", "right:reviewed")),
)


def recon_with_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile again after the analysts' verdicts have corrected which order each payment names."""
    orders, transactions = gold_frames(spark, folder, datetime.now(timezone.utc))
    corrected = reviews.apply_verdicts(transactions, feeds.read_table(spark, folder, feeds.REVIEWS))
    result = layers.gold_result(orders, corrected, REVIEWED)
    return result.withColumn("reviewed", F.coalesce("reviewed", F.lit(False)))


def recon_month_close(spark: SparkSession, folder: str) -> DataFrame:
    """Roll unpaid orders forward: open at each month's start, newly opened, resolved, open at its end."""
    return month_close.month_close(orders_lineage(spark, folder), transactions_lineage(spark, folder))


def third_party_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments for an order made by somebody other than its customers, for risk review."""
    return payers.third_party_payments(
        feeds.read_table(spark, folder, feeds.PAYERS), transactions_lineage(spark, folder), orders_lineage(spark, folder)
    )


def linked_payer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of customers who are connected by paying for each other's orders."""
    return payers.linked_payer_groups(third_party_payments(spark, folder))


def settle_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Apply payments that name no order to the payer's open orders, oldest order first."""
    orders, transactions = orders_lineage(spark, folder), transactions_lineage(spark, folder)
    payments = settlement.unassigned_payments(feeds.read_table(spark, folder, feeds.PAYERS), transactions)
    return settlement.settle(payments, settlement.customers_open_orders(orders, transactions))


# Reference SQL (DuckDB dialect) over the raw tables registered under their own names.
REVIEWED_TRANSACTIONS_SQL = f"""
WITH usable AS (
    SELECT transaction_id, upper(trim(order_id, ' ')) AS order_id, verdict, reviewed_at, review_id
    FROM match_reviews WHERE verdict IN ('MATCH', 'NO_MATCH') AND upper(trim(order_id, ' ')) <> ''),
standing AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY transaction_id, order_id ORDER BY reviewed_at DESC, review_id DESC) = 1),
confirmed AS (
    SELECT * FROM standing WHERE verdict = 'MATCH'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC) = 1)
SELECT g.* REPLACE (CASE WHEN c.order_id IS NOT NULL THEN c.order_id WHEN n.order_id IS NULL THEN g.order_id END AS order_id),
       coalesce(c.order_id, CASE WHEN n.order_id IS NULL THEN g.order_id END) IS DISTINCT FROM g.order_id AS reviewed
FROM ({CLEAN_TRANSACTIONS_SQL}) g
LEFT JOIN confirmed c ON c.transaction_id = g.transaction_id
LEFT JOIN (SELECT * FROM standing WHERE verdict = 'NO_MATCH') n ON n.transaction_id = g.transaction_id AND n.order_id = g.order_id
"""

#: All columns but ingestion_date, which is the time of the run.
RECON_WITH_REVIEWS_SQL = RECON_ORDER_RESULT_SQL.replace(CLEAN_TRANSACTIONS_SQL, REVIEWED_TRANSACTIONS_SQL).replace(
    "AS reconciliation_status\n", "AS reconciliation_status, g.transaction_id, coalesce(g.reviewed, false) AS reviewed\n"
)

MONTH_CLOSE_SQL = f"""
WITH opened AS (
    SELECT order_id, min(landed_at) AS opened_at, coalesce(max(expected_amount), 0) AS amount
    FROM ({CLEAN_ORDERS_SQL}) WHERE order_id <> '' GROUP BY ALL),
paid AS (SELECT order_id, min(landed_at) AS paid_at FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE transaction_status = 'PAID' GROUP BY ALL),
unpaid AS (
    SELECT date_trunc('month', timezone('America/Sao_Paulo', opened_at))::DATE AS opened,
           date_trunc('month', timezone('America/Sao_Paulo', paid_at))::DATE AS resolved, amount
    FROM opened LEFT JOIN paid USING (order_id) WHERE paid_at IS NULL OR paid_at > opened_at),
months AS (
    SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT opened AS m FROM unpaid UNION ALL SELECT resolved FROM unpaid))
SELECT month,
       {", ".join(f'''count(*) FILTER ({test})::BIGINT AS {name}_count,
       coalesce(sum(amount) FILTER ({test}), 0)::DECIMAL(20,2) AS {name}_amount''' for name, test in {
           "opening": "opened < month AND (resolved IS NULL OR resolved >= month)",
           "opened": "opened = month",
           "resolved": "resolved = month",
           "closing": "opened <= month AND (resolved IS NULL OR resolved > month)",
       }.items())}
FROM months, unpaid GROUP BY month
"""

THIRD_PARTY_SQL = f"""
WITH customers AS (
    SELECT order_id, list_sort(list(DISTINCT nullif(upper(trim(customer_id, ' ')), ''))) AS order_customers
    FROM ({CLEAN_ORDERS_SQL}) WHERE nullif(upper(trim(customer_id, ' ')), '') IS NOT NULL GROUP BY order_id)
SELECT p.payment_id, p.transaction_id, t.order_id, upper(trim(p.customer_id, ' ')) AS payer_id, order_customers, p.paid_amount
FROM payer_records p JOIN ({GATEWAY_DEDUP_SQL}) t USING (transaction_id) JOIN customers c ON c.order_id = t.order_id
WHERE t.transaction_status = 'PAID' AND t.order_id <> '' AND upper(trim(p.customer_id, ' ')) NOT IN ('', 'C00000000')
  AND NOT list_contains(order_customers, 'C00000000') AND NOT list_contains(order_customers, upper(trim(p.customer_id, ' ')))
"""

LINKED_PAYERS_SQL = f"""
WITH RECURSIVE payments AS ({THIRD_PARTY_SQL}),
links AS (
    SELECT payer_id AS a, unnest(order_customers) AS b FROM payments UNION SELECT unnest(order_customers), payer_id FROM payments),
reached(a, b) AS (SELECT a, a FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
groups AS (SELECT a AS customer_id, min(b) AS group_id FROM reached GROUP BY a)
SELECT customer_id, group_id, customers::BIGINT AS customers, payments::BIGINT AS payments, paid_total::DECIMAL(20,2) AS paid_total
FROM groups
JOIN (SELECT group_id, count(*) AS customers FROM groups GROUP BY ALL) USING (group_id)
JOIN (SELECT group_id, count(*) AS payments, sum(paid_amount) AS paid_total
      FROM payments JOIN groups ON payer_id = customer_id GROUP BY ALL) USING (group_id)
"""

SETTLED_ORDERS_SQL = f"""
WITH e AS ({CLEAN_ORDERS_SQL}), g AS ({CLEAN_TRANSACTIONS_SQL}),
owed AS (
    SELECT order_id, min(nullif(upper(trim(customer_id, ' ')), '')) AS customer_id, min(order_date) AS order_date, min(expected_amount) AS amount
    FROM e WHERE order_id <> '' AND order_id NOT IN (SELECT order_id FROM g WHERE order_id IS NOT NULL) GROUP BY order_id
    HAVING count(DISTINCT nullif(upper(trim(customer_id, ' ')), '')) = 1 AND count(DISTINCT order_date) = 1 AND count(DISTINCT expected_amount) = 1
       AND count(order_date) = count(*) AND count(expected_amount) = count(*)
       AND count(*) FILTER (order_status IN ('CANCELLED', 'REFUNDED')) = 0),
o AS (
    SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS upto
    FROM owed WHERE amount > 0 AND customer_id <> 'C00000000'),
p AS (
    SELECT payment_id, upper(trim(customer_id, ' ')) AS customer_id, paid_amount,
           sum(paid_amount) OVER (PARTITION BY upper(trim(customer_id, ' ')) ORDER BY paid_at, payment_id) AS upto
    FROM payer_records WHERE paid_amount > 0 AND paid_at IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM g)
                         AND upper(trim(customer_id, ' ')) NOT IN ('', 'C00000000'))
SELECT payment_id, order_id, customer_id,
       CAST(least(p.upto, o.upto) - greatest(p.upto - paid_amount, o.upto - amount) AS DECIMAL(10,2)) AS amount_settled,
       CAST(greatest(o.upto - p.upto, 0) AS DECIMAL(10,2)) AS order_open, CAST(greatest(p.upto - o.upto, 0) AS DECIMAL(10,2)) AS payment_left
FROM p JOIN o USING (customer_id) WHERE least(p.upto, o.upto) > greatest(p.upto - paid_amount, o.upto - amount)
"""
