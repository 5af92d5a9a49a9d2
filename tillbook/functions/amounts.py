"""Money and ratio expressions. Rounding is half up on decimals, so floating-point error cannot affect ties."""

from __future__ import annotations

MONEY = "DECIMAL(18, 2)"


def to_money(amount: str) -> str:
    return f"try_cast({amount} AS {MONEY})"


def total(amount: str, condition: str | None = None) -> str:
    """Sum ``amount`` as ``MONEY``, optionally filtered by ``condition``. The result is 0 if no rows match."""
    sum_expr = (
        f"sum({amount})"
        if condition is None
        else f"sum(if({condition}, {amount}, NULL))"
    )
    return to_money(f"coalesce({sum_expr}, 0)")


def _quotient(numerator: str, denominator: str) -> str:
    """Divide as decimals, narrowing the operands first so Spark does not drop most of the result's scale."""
    return f"try_divide(CAST({numerator} AS DECIMAL(21, 2)), CAST({denominator} AS DECIMAL(21, 2)))"


def rounded_ratio(numerator: str, denominator: str, scale: int = 2) -> str:
    """Return a ratio rounded to ``scale`` decimal places, or null if the denominator is 0."""
    return f"try_cast({_quotient(numerator, denominator)} AS DECIMAL(18, {scale}))"


def percent(numerator: str, denominator: str, scale: int = 2) -> str:
    """Return a percentage rounded to ``scale`` decimal places, or null if the denominator is 0."""
    return f"try_cast({_quotient(f'100 * ({numerator})', denominator)} AS DECIMAL(9, {scale}))"


def ratio(numerator: str, denominator: str) -> str:
    """Return an unrounded ratio, or null if either operand is null or the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def discounted_total(unit_price: str, quantity: str, discount_pct: str) -> str:
    """Return the expected line total after a percentage discount, rounded to the nearest cent."""
    return f"round({unit_price} * {quantity} * (100 - {discount_pct}) * 0.01, 2)"
