"""Join cardinalities of the fact and both score linkages on small hand-built feeds.

All rows below are made up for the tests: one member, with loans, investor lines and
history rows chosen to show how each join repeats or drops rows.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from creditloom.operators import reports, scoring
from creditloom.operators.star import star_from_feeds
from creditloom.sources.feeds import FEEDS

ISSUED = dt.date(2020, 3, 1)


def _loan(k: int, member: str = "MB1"):
    loan, acc = f"LN{k}", f"AC{k}"
    return {
        "account_details": (acc, member, loan, "B", "B3", "Nurse", "3 years", "OWN", 60000,
                            "Verified", 100000, "Individual", None, "null"),
        "loan_defaulters": (loan, member, f"DF{k}", 0, 0, 0, 0, 1, 0, "N", "null", None, None),
        "loan_payment": (loan, member, f"TX{k}", 10000, 6000.0, 300.0, 300.0, ISSUED, ISSUED),
        "loan_details": (loan, member, acc, 10000, 10000, " 36 months", "10.5%", 300.0,
                         ISSUED, "Current", "car", "null", "CASH"),
    }


def _write_feeds(spark, loans: int, investors_per_loan: int = 1, age: int | None = 30) -> str:
    folder = tempfile.mkdtemp(prefix="feeds-")
    rows = {name: [] for name in FEEDS}
    rows["loan_customer_data"].append(("CU1", "MB1", "Ana", "Lee", "TRUE", age, "CA", "USA"))
    for k in range(1, loans + 1):
        for name, row in _loan(k).items():
            rows[name].append(row)
        for s in range(investors_per_loan):
            rows["loan_investors"].append((f"IL{k}{s}", f"LN{k}", f"IV{s}", 5000,
                                           "Individual", "40", "NY", "USA"))
    rows["loan_status_updates"].append(
        (1, "LN1", "MB1", "Current", 1.0, 1.0, ISSUED, ISSUED, dt.datetime(2020, 3, 2)))
    for name, schema in FEEDS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("loans,investors,age,fact,member,by_loan", [
    (1, 1, 30, 1, 1, 1),
    (2, 1, 30, 2, 8, 2),
    (1, 2, 30, 2, 4, 1),
    (1, 0, 30, 0, 1, 0),
    (1, 1, None, 1, 1, 0),
])
def test_join_cardinalities(spark, loans, investors, age, fact, member, by_loan):
    star = star_from_feeds(spark, _write_feeds(spark, loans, investors, age))
    assert star.fact.count() == fact
    member_rows = scoring.loan_score(star).collect()
    assert len(member_rows) == member
    assert scoring.loan_score(star, linkage="loan").count() == by_loan
    if fact == 0 or age is None:
        # The defaulter row finds no payment points: one row with every column NULL.
        assert all(v is None for r in member_rows for v in r)


def test_linkages_agree_on_one_to_one_data(spark):
    star = star_from_feeds(spark, _write_feeds(spark, 1, 1))
    member = sorted(tuple(r) for r in scoring.loan_score(star).collect())
    by_loan = sorted(tuple(r) for r in scoring.loan_score(star, linkage="loan").collect())
    assert member == by_loan
    assert member[0][-1] == "A"


def test_premium_campaign_rolls_up_to_monthly_report(spark, sf01):
    star = star_from_feeds(spark, sf01)
    by_bracket = reports.premium_campaign(star).groupBy("state", "month").sum(
        "total_premium_customers", "total_customers")
    monthly = reports.premium_by_month(star)
    left = sorted(tuple(r) for r in by_bracket.collect())
    right = sorted(tuple(r) for r in monthly.collect())
    assert left == right
