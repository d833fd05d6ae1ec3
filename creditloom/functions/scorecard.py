"""Scorecard rules: each turns one or two columns into points.

In every rule the bands are tried in order and the first match wins; an
input that matches no band gives NULL, which later makes the whole score
NULL.  Rules are plain ``when`` chains, so they compile into the generated
code of the projection that uses them.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Point levels of the scorecard, from unacceptable to excellent.
UNACCEPTABLE, VERY_BAD, BAD, GOOD, VERY_GOOD, EXCELLENT = 0, 100, 250, 500, 650, 800


def _d(x: str) -> Column:
    return F.lit(Decimal(x))


def last_payment_pts(last_payment: Column, installment: Column) -> Column:
    """Last payment against the loan's installment, compared as doubles."""
    p, i = last_payment.cast("double"), installment.cast("double")
    return (
        F.when(p.isNull() | i.isNull(), UNACCEPTABLE)
        .when(p < 0.5 * i, VERY_BAD)
        .when(p < i, BAD)
        .when(p == i, GOOD)
        .when(p <= 1.5 * i, VERY_GOOD)
        .when(p > 1.5 * i, EXCELLENT)
    )


def total_payment_pts(total_paid: Column, funded: Column, half_paid_pts: int = VERY_BAD) -> Column:
    """Total received against the amount funded by investors.

    Paying at least half earns ``half_paid_pts`` (100 as coded, 650 as
    documented); paying something under half earns 500; nothing paid, 0.
    """
    t, f = total_paid.cast("double"), funded.cast("double")
    return (
        F.when(t >= 0.5 * f, half_paid_pts)
        .when((t > 0) & (t < 0.5 * f), GOOD)
        .when(t.isNull() | (t == 0), UNACCEPTABLE)
    )


def count_band_pts(count: Column) -> Column:
    """Incident counts: none 800, one or two 250, three to five 100, more or unknown 0."""
    return (
        F.when(count == 0, EXCELLENT)
        .when(count.between(1, 2), BAD)
        .when(count.between(3, 5), VERY_BAD)
        .when(count.isNull() | (count > 5), UNACCEPTABLE)
    )


def hardship_pts(flag: Column) -> Column:
    """Not on a hardship plan 650; on one, or unknown, 250.  Case-sensitive."""
    return F.when(flag == "N", VERY_GOOD).when(flag.isNull() | (flag == "Y"), BAD)


def loan_status_pts(status: Column) -> Column:
    """Points by the first status phrase the lower-cased status contains."""
    s = F.lower(status)
    return (
        F.when(s.contains("fully paid"), EXCELLENT)
        .when(s.contains("current"), GOOD)
        .when(s.contains("in grace period"), BAD)
        .when(s.contains("late (16-30 days)") | s.contains("late (31-120 days)"), VERY_BAD)
        .when(s.contains("charged off"), UNACCEPTABLE)
    )


def home_pts(home_ownership: Column) -> Column:
    """Owners 800, renters 500, mortgages 250, ``any`` or unknown 100."""
    h = F.lower(home_ownership)
    return (
        F.when(h.contains("own"), EXCELLENT)
        .when(h.contains("rent"), GOOD)
        .when(h.contains("mortgage"), BAD)
        .when(h.isNull() | h.contains("any"), VERY_BAD)
    )


def credit_limit_pts(funded: Column, limit: Column) -> Column:
    """Funded amount as a share of the total credit limit, in exact integers.

    ``f <= r * l`` is tested as ``10 f <= 10 r l`` so no division happens and
    a zero limit is safe.
    """
    f, lim = funded.cast("bigint") * 10, limit.cast("bigint")
    return (
        F.when(f.isNull() | lim.isNull(), None)
        .when(f <= lim, EXCELLENT)
        .when(f <= lim * 2, VERY_GOOD)
        .when(f <= lim * 3, GOOD)
        .when(f <= lim * 5, BAD)
        .when(f <= lim * 7, VERY_BAD)
        .otherwise(UNACCEPTABLE)
    ).cast("int")


# Base points per platform grade.
GRADE_BASE = {"A": 800, "B": 650, "C": 500, "D": 250, "E": 100, "F": 0, "G": 0}
# Factor per sub-grade digit.
SUB_GRADE_FACTOR = {"1": "1.0", "2": "0.8", "3": "0.6", "4": "0.4", "5": "0.2"}


def grade_pts(grade: Column, sub_grade: Column) -> Column:
    """Grade base times the sub-grade factor, as decimal(12,2).

    The sub-grade must be the grade's letter (F and G interchangeable)
    followed by one digit from 1 to 5; anything else gives NULL.
    """
    base = F.create_map(*[x for k, v in GRADE_BASE.items() for x in (F.lit(k), F.lit(v))])
    factor = F.create_map(*[x for k, v in SUB_GRADE_FACTOR.items()
                            for x in (F.lit(k), _d(v))])
    letter, digit = F.substring(sub_grade, 1, 1), F.substring(sub_grade, 2, 1)
    fg = F.array(F.lit("F"), F.lit("G"))
    same_letter = (letter == grade) | (F.array_contains(fg, letter) & F.array_contains(fg, grade))
    valid = sub_grade.rlike("^[A-G][1-5]$") & same_letter
    pts = F.try_element_at(base, grade) * F.try_element_at(factor, digit)
    return F.when(valid, pts).cast("decimal(12,2)")


@dataclass(frozen=True)
class Weights:
    """Weights of the three point groups and the grade cut-offs of the score."""

    payment: str = "0.2"
    history: str = "0.45"
    health: str = "0.35"
    cutoffs: tuple[tuple[int, str], ...] = ((650, "A"), (500, "B"), (250, "C"), (100, "D"),
                                            (0, "E"))
    lowest: str = "F"


PAYMENT_POINTS = ("last_payment_pts", "total_payment_pts")
HISTORY_POINTS = ("delinquency_pts", "public_records_pts", "public_bankruptcies_pts",
                  "inquiries_6months_pts", "hardship_pts")
HEALTH_POINTS = ("loan_status_pts", "home_pts", "credit_limit_pts", "grade_pts")


def _group_sum(names: tuple[str, ...]) -> Column:
    total = F.col(names[0]).cast("decimal(12,2)")
    for n in names[1:]:
        total = total + F.col(n).cast("decimal(12,2)")
    return total


def weighted_score(w: Weights = Weights()) -> Column:
    """Weighted sum of the eleven points in exact decimals; any NULL point gives NULL."""
    score = (_d(w.payment) * _group_sum(PAYMENT_POINTS)
             + _d(w.history) * _group_sum(HISTORY_POINTS)
             + _d(w.health) * _group_sum(HEALTH_POINTS))
    return score.cast("decimal(20,4)")


def final_grade(score: Column, w: Weights = Weights()) -> Column:
    """Letter grade for a score: strictly above each cut-off in turn, else the lowest."""
    expr = None
    for cut, letter in w.cutoffs:
        cond = score > cut
        expr = F.when(cond, letter) if expr is None else expr.when(cond, letter)
    return expr.when(score.isNotNull(), w.lowest)
