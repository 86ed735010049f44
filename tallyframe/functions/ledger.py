"""Ledger column rules: which rows are deposits and the signed amount."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The transaction type that credits an account; every other value debits it.
CREDIT_TYPE = "deposit"
# The transaction types a clean ledger row may carry.
KNOWN_TYPES = ("deposit", "purchase", "withdrawal")


def normalized_type(t: Column | str = "txn_type") -> Column:
    """Transaction type compared without case (``Deposit`` is ``deposit``); spacing is kept."""
    t = F.col(t) if isinstance(t, str) else t
    return F.lower(t)


def is_deposit(t: Column | str = "txn_type") -> Column:
    """True for a deposit in any letter case, False for anything else, NULL included."""
    return F.coalesce(normalized_type(t) == F.lit(CREDIT_TYPE), F.lit(False))


def signed_amount(
    t: Column | str = "txn_type", amount: Column | str = "txn_amount"
) -> Column:
    """+amount for deposits, -amount otherwise; a NULL amount counts as 0."""
    a = F.col(amount) if isinstance(amount, str) else amount
    a = F.coalesce(a, F.lit(0).cast("bigint"))
    return F.when(is_deposit(t), a).otherwise(-a)
