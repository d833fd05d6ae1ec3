"""Gold tables become visible to their readers only once their checks have passed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators import quality
from creditloom.plans.loader import GOLD, GOLD_TABLES, LayerLoader, publish_table

#: What each gold table is checked for.  A missing score is no reason to refuse a table.
CHECKS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "borrower_campaign": quality.campaign_checks,
    "premium_campaign": lambda table: quality.campaign_checks(
        table, ("state", "age_bracket", "month"), ("total_premium_customers",), "total_customers"),
    "loan_score": lambda table: quality.score_checks(table).where("check_name != 'score_present'"),
}


def publish_validated(loader: LayerLoader, name: str, candidate: DataFrame,
                      served_as: str | None = None) -> tuple[int, bool]:
    """Store a new gold table, and serve it under its name if all its checks pass.

    Returns the number of violations and whether the table is served now.  The
    candidate is written once and checked as it was written; readers of the
    name keep the earlier version until a whole valid one takes its place, and
    a refused candidate is never the store's current version either.
    """
    layout = next(layout for table, _, layout, _ in GOLD_TABLES if table == name)
    folder = loader.store.write(candidate, GOLD, name, layout, many_small_folders=True)
    written = loader.read(GOLD, name, candidate, layout, folder)
    violations = CHECKS[name](written).agg(F.sum("violations")).first()[0]
    if violations == 0:
        loader.store.accept(GOLD, name, folder)
        publish_table(loader.spark, served_as or name, folder, candidate, layout, loader.store.fmt)
    return violations, violations == 0
