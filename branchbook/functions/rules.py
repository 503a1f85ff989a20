"""Ordered rule lists compiled to one ``CASE WHEN`` expression.

The first matching rule wins.  The list becomes a single native expression
(generated once as SQL text from the rules), so pricing stays inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from branchbook.config import PriceRule
from branchbook.functions.sqltext import case_when, ident, in_list, literal


def rule_condition(rule: PriceRule) -> str | None:
    """SQL condition of a rule; ``None`` for the catch-all default rule."""
    if rule.match_column is None:
        return None
    return in_list(rule.match_column, rule.match_values)


def rule_price(rule: PriceRule) -> str:
    """SQL price of a matched row, in double arithmetic and unrounded."""
    if rule.constant is not None:
        return literal(float(rule.constant))
    price = f"CAST({ident(rule.base_column)} AS DOUBLE)"
    if rule.multiplier != 1.0:
        price = f"({price} * {literal(float(rule.multiplier))})"
    if rule.divisor != 1.0:
        price = f"({price} / {literal(float(rule.divisor))})"
    return price


def _first_match(rules: Sequence[PriceRule], value_of) -> str:
    branches = []
    default = "NULL"
    for rule in sorted(rules, key=lambda r: r.priority):
        cond = rule_condition(rule)
        if cond is None:
            default = value_of(rule)
            break
        # IN on a null key is null, which CASE treats as no match.
        branches.append((cond, value_of(rule)))
    return case_when(branches, default)


def matched_priority(rules: Sequence[PriceRule]) -> Column:
    """Priority of the first rule that matches the row."""
    return F.expr(f"CAST({_first_match(rules, lambda r: literal(r.priority))} AS INT)")


def rule_price_expr(rules: Sequence[PriceRule]) -> Column:
    """Price given by the first rule that matches the row."""
    return F.expr(f"CAST({_first_match(rules, rule_price)} AS DOUBLE)")
