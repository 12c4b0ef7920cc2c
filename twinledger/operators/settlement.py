"""Payments that name no order, applied to the payer's open orders: oldest debt first.

Laid end to end, a customer's payments and orders are two rulers over the same money. Where a
mark of one lies between two marks of the other, money moved between that payment and that
order. Running totals give the marks, so nobody's payments are paired with all of their orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinledger.operators.matching import unpaid_orders
from twinledger.operators.payers import GUEST, clean_customer

MONEY = "decimal(20,2)"


def unassigned_payments(payers: DataFrame, transactions: DataFrame) -> DataFrame:
    """(customer_id, payment_id, transaction_id, paid_at, paid_amount) of payments that the gateway's exports lack.

    These carry no order key. Payments without a known payer, time or positive amount are left out.
    """
    known = clean_customer("customer_id").alias("customer_id")
    usable = payers.select(known, "payment_id", "transaction_id", "paid_at", "paid_amount")
    usable = usable.where((F.col("customer_id") != GUEST) & F.col("paid_at").isNotNull() & (F.col("paid_amount") > 0))
    return usable.join(transactions.select("transaction_id"), "transaction_id", "left_anti")


def customers_open_orders(orders: DataFrame, transactions: DataFrame) -> DataFrame:
    """(customer_id, order_id, order_date, amount) of unpaid orders that one known customer placed.

    An order is open if the gateway has no row of its key and its own rows agree on date and a
    positive amount. Orders that were ever cancelled or refunded are not open.
    """
    customer = clean_customer("customer_id")
    by_order = orders.groupBy("order_id").agg(
        F.min(customer).alias("customer_id"),
        F.max(customer).alias("_other"),
        F.bool_or(F.coalesce(F.col("order_status").isin("CANCELLED", "REFUNDED"), F.lit(False))).alias("_closed"),
    )
    owned = by_order.where((F.col("customer_id") == F.col("_other")) & (F.col("customer_id") != GUEST) & ~F.col("_closed"))
    return unpaid_orders(orders, transactions).where("amount > 0").join(owned, "order_id").select("customer_id", "order_id", "order_date", "amount")


def settle(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per payment and order between which money moved.

    Each customer's payments, by time and id, settle that customer's orders, by date and id. A
    payment goes to the first order that still lacks money, what is left of it to the next.
    ``order_open`` and ``payment_left`` are what remains of both afterwards.
    """

    def marks(side: DataFrame, amount: str, order: list[str], name: str, values: list[str]) -> DataFrame:
        so_far = Window.partitionBy("customer_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        total = F.sum(F.col(amount).cast(MONEY)).over(so_far).cast(MONEY).alias("mark")
        return side.select("customer_id", total, *values).select("customer_id", "mark", F.struct("mark", *values).alias(name))

    paid = marks(payments, "paid_amount", ["paid_at", "payment_id"], "payment", ["payment_id"])
    owed = marks(orders, "amount", ["order_date", "order_id"], "order", ["order_id"])
    both = paid.unionByName(owed, allowMissingColumns=True).groupBy("customer_id", "mark")
    both = both.agg(F.max("payment").alias("payment"), F.max("order").alias("order"))
    by_mark = Window.partitionBy("customer_id").orderBy(F.desc("mark"))
    # Going down from the last mark, the latest one seen of each side is the one that money up to here belongs to.
    moved = both.select(
        "customer_id",
        "mark",
        F.last("payment", ignorenulls=True).over(by_mark).alias("payment"),
        F.last("order", ignorenulls=True).over(by_mark).alias("order"),
        F.coalesce(F.lead("mark").over(by_mark), F.lit(0)).alias("_before"),
    )
    return moved.where("payment IS NOT NULL AND order IS NOT NULL").select(
        "payment.payment_id",
        "order.order_id",
        "customer_id",
        (F.col("mark") - F.col("_before")).cast("decimal(10,2)").alias("amount_settled"),
        (F.col("order.mark") - F.col("mark")).cast("decimal(10,2)").alias("order_open"),
        (F.col("payment.mark") - F.col("mark")).cast("decimal(10,2)").alias("payment_left"),
    )
