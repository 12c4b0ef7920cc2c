"""Pair two cleaned tables on a business key and label every row with an outcome.

``reconcile(left, right, spec)`` full-outer-joins the sides on the key (NULL pairs
with nothing, '' pairs with ''), lays out each side's columns under its own
names, and gives every pair or unpaired row the first outcome whose rule holds:

1. the left key is NULL (no left row, or a left row with a NULL key): missing on the left;
2. the right key is NULL: missing on the right;
3. each comparison rule in ``spec.rules``, in order;
4. otherwise matched.

By default a rule only fires when both values are present, so an unreadable
amount or a NULL status does not count as a difference. ``strict_nulls=True``
uses true presence flags instead and treats one missing value as a difference.
m left rows and n right rows on one key give m x n result rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinledger.operators.joins import SkewPolicy, full_outer_join


@dataclass(frozen=True)
class Rule:
    """One comparison between a left and a right column.

    kind 'amount': values more than ``tolerance`` apart (decimal arithmetic, so
    exactly the tolerance is still equal). kind 'differs': values not equal.
    """

    outcome: str
    kind: str
    left: str
    right: str


@dataclass(frozen=True)
class ReconSpec:
    """How two tables are reconciled; the defaults reconcile ERP orders with gateway transactions."""

    key: str = "order_id"
    # Output columns in order. Each is (name, source): source 'key' is the merged key,
    # 'left:<col>' and 'right:<col>' take one side's value, 'coalesce:<lcol>,<rcol>' the
    # left value else the right, and the names of the derived columns stand for themselves.
    columns: tuple[tuple[str, str], ...] = (
        ("order_id", "key"),
        ("erp_order_date", "left:order_date"),
        ("gateway_transaction_date", "right:transaction_date"),
        ("customer_id", "left:customer_id"),
        ("erp_amount", "left:expected_amount"),
        ("gateway_amount", "right:paid_amount"),
        ("amount_difference", "difference"),
        ("erp_currency", "left:currency"),
        ("gateway_currency", "right:currency"),
        ("erp_status", "left:order_status"),
        ("gateway_status", "right:transaction_status"),
        ("exists_in_erp", "left_present"),
        ("exists_in_gateway", "right_present"),
        ("erp_payment_method", "left:payment_method"),
        ("gateway_payment_method", "right:payment_method"),
        ("reconciliation_status", "outcome"),
        ("ingestion_date", "coalesce:ingestion_date,ingestion_date"),
    )
    amount: tuple[str, str] = ("expected_amount", "paid_amount")
    difference_type: str = "decimal(10,2)"
    tolerance: Decimal = Decimal("0.01")
    rules: tuple[Rule, ...] = (
        Rule("AMOUNT_MISMATCH", "amount", "expected_amount", "paid_amount"),
        Rule("STATUS_MISMATCH", "differs", "order_status", "transaction_status"),
    )
    missing_left: str = "MISSING_IN_ERP"
    missing_right: str = "MISSING_IN_GATEWAY"
    matched: str = "MATCHED"
    strict_nulls: bool = False
    skew: SkewPolicy | None = field(default_factory=SkewPolicy)

    def with_rules(self, *extra: Rule) -> ReconSpec:
        """The same spec with more rules checked after the existing ones."""
        return replace(self, rules=self.rules + tuple(extra))


ORDERS_VS_PAYMENTS = ReconSpec()

# Two more rules after the status rule: payment method, then currency.
ORDERS_VS_PAYMENTS_EXTRA = ORDERS_VS_PAYMENTS.with_rules(
    Rule("PAYMENT_METHOD_MISMATCH", "differs", "payment_method", "payment_method"),
    Rule("CURRENCY_MISMATCH", "differs", "currency", "currency"),
)

ORDERS_VS_PAYMENTS_STRICT = replace(ORDERS_VS_PAYMENTS, strict_nulls=True)

_L = "l__"
_R = "r__"


def _lc(name: str) -> Column:
    return F.col(f"`{_L}{name}`")


def _rc(name: str) -> Column:
    return F.col(f"`{_R}{name}`")


def _rule_fires(rule: Rule, spec: ReconSpec) -> Column:
    a, b = _lc(rule.left), _rc(rule.right)
    if rule.kind == "amount":
        apart = F.abs(a - b) > F.lit(spec.tolerance)
        if spec.strict_nulls:
            return (a.isNull() != b.isNull()) | apart
        return a.isNotNull() & b.isNotNull() & apart
    if rule.kind == "differs":
        if spec.strict_nulls:
            return ~a.eqNullSafe(b)
        return a.isNotNull() & b.isNotNull() & (a != b)
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def outcome_column(spec: ReconSpec, left_present: Column, right_present: Column) -> Column:
    expr = F.when(~left_present, F.lit(spec.missing_left)).when(~right_present, F.lit(spec.missing_right))
    for rule in spec.rules:
        expr = expr.when(_rule_fires(rule, spec), F.lit(rule.outcome))
    return expr.otherwise(F.lit(spec.matched))


def prefixed(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with their columns renamed apart and a marker column saying the side is present."""
    lp = left.select(*[F.col(f"`{c}`").alias(_L + c) for c in left.columns], F.lit(True).alias("_lside"))
    rp = right.select(*[F.col(f"`{c}`").alias(_R + c) for c in right.columns], F.lit(True).alias("_rside"))
    return lp, rp


def key_columns(spec: ReconSpec) -> tuple[str, str]:
    """Names of the join key on the prefixed left and right sides."""
    return _L + spec.key, _R + spec.key


def reconcile(left: DataFrame, right: DataFrame, spec: ReconSpec = ORDERS_VS_PAYMENTS) -> DataFrame:
    """Full outer join of ``left`` and ``right`` on ``spec.key``, laid out and labelled as ``spec`` says."""
    lp, rp = prefixed(left, right)
    # Rows are spread over salt buckets by a hash of the key and the compared
    # columns, which the outcome reads anyway, so unused columns stay unread.
    compared_l = [spec.key, *[r.left for r in spec.rules]]
    compared_r = [spec.key, *[r.right for r in spec.rules]]
    pairs = full_outer_join(
        lp,
        rp,
        _L + spec.key,
        _R + spec.key,
        spec.skew,
        [_L + c for c in dict.fromkeys(compared_l)],
        [_R + c for c in dict.fromkeys(compared_r)],
    )
    return layout(pairs, spec)


def layout(pairs: DataFrame, spec: ReconSpec = ORDERS_VS_PAYMENTS) -> DataFrame:
    """Lay out joined prefixed rows (see ``prefixed``) as ``spec`` says, with presence flags and outcome."""
    if spec.strict_nulls:
        left_present = F.col("_lside").isNotNull()
        right_present = F.col("_rside").isNotNull()
    else:
        left_present = _lc(spec.key).isNotNull()
        right_present = _rc(spec.key).isNotNull()

    a, b = spec.amount
    derived = {
        "key": F.coalesce(_lc(spec.key), _rc(spec.key)),
        "difference": (_lc(a) - _rc(b)).try_cast(spec.difference_type),
        "left_present": left_present,
        "right_present": right_present,
        "outcome": outcome_column(spec, left_present, right_present),
    }
    out = []
    for name, source in spec.columns:
        if source in derived:
            c = derived[source]
        elif source.startswith("left:"):
            c = _lc(source[5:])
        elif source.startswith("right:"):
            c = _rc(source[6:])
        elif source.startswith("coalesce:"):
            lname, rname = source[9:].split(",")
            c = F.coalesce(_lc(lname), _rc(rname))
        else:
            raise ValueError(f"unknown column source {source!r}")
        out.append(c.alias(name))
    return pairs.select(*out)
