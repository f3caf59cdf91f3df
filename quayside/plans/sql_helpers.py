"""Fragments for the DuckDB reference SQL of the jobs (used by the tests).

DuckDB averages and divides decimals in floating point, so means that the jobs
round half up to cents are computed here in integer cents instead.
"""

from __future__ import annotations


def utc(ts: str) -> str:
    """A TIMESTAMPTZ column as a naive UTC timestamp."""
    return f"timezone('UTC', {ts})"


def tstz(text: str) -> str:
    """A UTC instant literal, e.g. tstz('2024-10-31 00:00:00')."""
    return f"TIMESTAMPTZ '{text}+00'"


def half_up_mean(expr: str, precision: int = 18) -> str:
    """Mean of a 2-place decimal expression, rounded half away from zero to cents."""
    cents = f"CAST(ROUND(SUM({expr}) * 100) AS HUGEINT)"
    n = f"COUNT({expr})"
    q = (
        f"CASE WHEN {n} = 0 THEN NULL "
        f"WHEN {cents} >= 0 THEN ({cents} * 2 + {n}) // ({n} * 2) "
        f"ELSE -((-{cents} * 2 + {n}) // ({n} * 2)) END"
    )
    return f"CAST(CAST(({q}) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL({precision},2))"


def exact_mean_double(expr: str) -> str:
    """Mean of a decimal expression as a double, from the exact sum."""
    return f"CAST(SUM({expr}) AS DOUBLE) / NULLIF(COUNT({expr}), 0)"


def cents(expr: str) -> str:
    """A 2-place decimal as an integer number of cents."""
    return f"CAST(round({expr} * 100) AS HUGEINT)"


def half_up_div(num: str, den: str) -> str:
    """Integer num / den rounded half away from zero (NULL when den is 0)."""
    n = f"(({num}) * sign({den}))"
    d = f"abs({den})"
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({n}) * ((abs({n}) * 2 + {d}) // ({d} * 2)) END)"


def half_even_div(num: str, den: str) -> str:
    """Integer num / den rounded half to even (NULL when den is 0)."""
    n = f"(({num}) * sign({den}))"
    d = f"abs({den})"
    q = f"(({n} - ((({n}) % {d}) + {d}) % {d}) // {d})"
    r = f"({n} - {q} * {d})"
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE {q} + CASE WHEN {r} * 2 > {d} THEN 1 "
        f"WHEN {r} * 2 = {d} AND abs({q} % 2) = 1 THEN 1 ELSE 0 END END)"
    )


def from_cents(expr: str, precision: int = 18) -> str:
    """An integer number of cents as decimal(precision, 2)."""
    return f"CAST(CAST({expr} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL({precision},2))"
