"""Views of borrower data for analysts outside the data team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.cleaning import hash_text


def pii_masked_customers(customers: DataFrame) -> DataFrame:
    """The customer dimension with names hashed and the exact age dropped.

    Equal names give equal hashes, so analysts can still count and join on
    them; only the age bracket is kept.
    """
    return customers.select(
        "customer_key", "member_id",
        hash_text(F.col("first_name")).alias("first_name_hash"),
        hash_text(F.col("last_name")).alias("last_name_hash"),
        "premium_status", "age_bracket", "state", "country",
    )
