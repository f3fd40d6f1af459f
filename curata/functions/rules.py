"""Quality rules for the order contract.

A rule is a name and a *failure* predicate.  A predicate that evaluates to
NULL counts as "did not fail"; NULL values are caught only by the explicit
not-null rules.  One ordered rule list drives the quality report, the
clean/quarantine split, the reasons column and the gate, so the three can
never disagree.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country codes an order may carry, compared byte for byte (case and spaces count).
ALLOWED_COUNTRIES = ("US", "IN", "UK", "CA")


@dataclass(frozen=True)
class Rule:
    """A named failure predicate over one row."""

    name: str
    fails: Callable[[], Column]

    def column(self) -> Column:
        return self.fails()


def not_null(column: str, name: str | None = None) -> Rule:
    return Rule(name or f"null_{column}", lambda: F.col(column).isNull())


def non_negative(column: str, name: str | None = None) -> Rule:
    # NaN < 0 is false and NULL < 0 is NULL, so neither fails this rule.
    return Rule(name or f"negative_{column}", lambda: F.col(column) < F.lit(0))


def allowed(column: str, values: Sequence[str], name: str | None = None) -> Rule:
    # NULL is left to a not-null rule: ~isin(NULL) is NULL, which never fails.
    vals = list(values)
    return Rule(name or f"invalid_{column}",
                lambda: F.col(column).isNotNull() & ~F.col(column).isin(vals))


# Row checks of the order quality report, in report order.
ORDER_CHECK_RULES: tuple[Rule, ...] = (
    not_null("order_id"),
    not_null("customer_id"),
    not_null("product_id"),
    not_null("amount"),
    non_negative("amount"),
    allowed("country", ALLOWED_COUNTRIES),
)

# Rules that decide the clean/quarantine split, in reason order.  The split
# adds null_country so that a row with no country is quarantined instead of
# slipping through both filters.
ORDER_SPLIT_RULES: tuple[Rule, ...] = ORDER_CHECK_RULES + (not_null("country"),)

DUPLICATE_REASON = "duplicate_order_id"


def reasons_column(rules: Sequence[Rule] = ORDER_SPLIT_RULES) -> Column:
    """array<string> of the names of the rules a row breaks, in rule order."""
    return F.array_compact(F.array(*[F.when(r.column(), F.lit(r.name)) for r in rules]))


def breaks_any(rules: Sequence[Rule] = ORDER_SPLIT_RULES) -> Column:
    """True when the row breaks at least one rule (never NULL)."""
    out = F.lit(False)
    for r in rules:
        out = out | F.coalesce(r.column(), F.lit(False))
    return out
