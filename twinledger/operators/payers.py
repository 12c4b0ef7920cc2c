"""Who paid for whose order: payments by third parties and the groups of customers they connect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.operators.components import connected_components
from twinledger.operators.versions import dedup_transactions, keyed

#: Stands for everybody who ordered or paid without an account, so it is nobody in particular.
GUEST = "C00000000"


def clean_customer(customer: str | Column) -> Column:
    """A customer number without surrounding spaces, in upper case; an empty one is missing."""
    return F.nullif(F.upper(F.trim(customer)), F.lit(""))


def third_party_payments(payers: DataFrame, transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments for an order by somebody who is none of the order's customers.

    ``payers`` names who made a payment; ``transactions`` (silver with lineage) ties it to an
    order, ``orders`` has that order's customers. A payment counts if it was approved and its
    order has a known customer. Nothing is said where the payer or one of the order's
    customers is the guest, who may be anybody. Repeated order and gateway rows change nothing.
    """
    named = payers.select("payment_id", "transaction_id", clean_customer("customer_id").alias("payer_id"), "paid_amount")
    named = named.where(F.col("payer_id") != GUEST)
    # Only transactions with a known payer are deduplicated, and only their orders' customers collected.
    known = transactions.join(named.select("transaction_id"), "transaction_id", "left_semi")
    paid = dedup_transactions(known).where((F.col("transaction_status") == "PAID") & keyed()).select("transaction_id", "order_id")
    made = named.join(paid, "transaction_id")
    customers = orders.select("order_id", clean_customer("customer_id").alias("customer")).where("customer IS NOT NULL")
    customers = customers.join(made.select("order_id"), "order_id", "left_semi").distinct()
    customers = customers.groupBy("order_id").agg(F.array_sort(F.collect_list("customer")).alias("order_customers"))
    strangers = ~F.array_contains("order_customers", F.col("payer_id")) & ~F.array_contains("order_customers", F.lit(GUEST))
    return made.join(customers, "order_id").where(strangers).select(
        "payment_id", "transaction_id", "order_id", "payer_id", "order_customers", "paid_amount"
    )


def linked_payer_groups(third_party: DataFrame) -> DataFrame:
    """Customers connected by paying for each other's orders, directly or through others.

    One row per customer with such a link: the group's smallest customer number, its size, the
    number of third-party payments inside it and their total (NULL if no amount is known).
    """
    payments = third_party.checkpoint()
    links = payments.select(F.col("payer_id").alias("a"), F.explode("order_customers").alias("b"))
    roots = connected_components(links)
    members = links.select("a").union(links.select("b")).distinct().toDF("customer_id")
    grouped = members.join(roots, F.col("customer_id") == F.col("node"), "left")
    grouped = grouped.select("customer_id", F.coalesce("root", "customer_id").alias("group_id")).checkpoint()
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("customers"))
    paid = payments.join(grouped, F.col("payer_id") == F.col("customer_id")).groupBy("group_id")
    paid = paid.agg(F.count("*").alias("payments"), F.sum("paid_amount").cast("decimal(20,2)").alias("paid_total"))
    return grouped.join(sizes.join(paid, "group_id"), "group_id").select(
        "customer_id", "group_id", "customers", "payments", "paid_total"
    )
