"""Feed and table checks in plain SQL over the raw feeds (DuckDB dialect).

Independent statements of ``creditloom.operators.quality`` for the tests.
The per-table statements are spelled out from the declared feed schemas.
"""

from creditloom.operators.star_sql import with_silver
from creditloom.sources.feeds import FEEDS

_TABLES = tuple(FEEDS)


def _q(name: str) -> str:
    return f'"{name}"'


# Present and missing values per feed and column.
COLUMN_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c.name}' AS column_name, count({_q(c.name)}) AS non_null_count,"
    f" count(*) - count({_q(c.name)}) AS null_count FROM {t}"
    for t in _TABLES for c in FEEDS[t].fields)


def _groups(t: str) -> str:
    cols = ", ".join(_q(f.name) for f in FEEDS[t].fields)
    return f"(SELECT {cols}, count(*) AS copies FROM {t} GROUP BY {cols})"


# Exact repeated rows per feed.
DUPLICATE_ROWS_BY_FEED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COALESCE(sum(copies), 0) AS BIGINT) AS total_rows,"
    f" count(*) FILTER (WHERE copies > 1) AS repeated_distinct_rows,"
    f" CAST(COALESCE(sum(copies) - count(*), 0) AS BIGINT) AS extra_copies FROM {_groups(t)}"
    for t in _TABLES)


def _feed_rules(t: str) -> str:
    first = _q(FEEDS[t].fields[0].name)
    has_loan = any(f.name == "loan_id" for f in FEEDS[t].fields) and t != "loan_details"
    unknown = ("(SELECT count(DISTINCT loan_id) FROM " + t + " x WHERE loan_id IS NOT NULL"
               " AND NOT EXISTS (SELECT 1 FROM loan_details d WHERE d.loan_id = x.loan_id))"
               if has_loan else "0")
    g = _groups(t)
    return f"""
SELECT '{t}' AS table_name, 'null_first_column' AS rule,
       CAST((SELECT count(*) FROM {t} WHERE {first} IS NULL) AS BIGINT) AS violations
UNION ALL SELECT '{t}', 'repeated_rows',
       CAST((SELECT COALESCE(sum(copies) - count(*), 0) FROM {g}) AS BIGINT)
UNION ALL SELECT '{t}', 'repeated_first_column',
       CAST((SELECT count({first}) - count(DISTINCT {first}) FROM {g}) AS BIGINT)
UNION ALL SELECT '{t}', 'unknown_loan', CAST({unknown} AS BIGINT)"""


# Missing ids, repeated rows, repeated ids and unknown loans per feed.
FEED_VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(_feed_rules(t) for t in _TABLES)

# Each cleaned loan row with its first failing loading rule.
QUARANTINE_BAD_LOANS_SQL = with_silver("""
SELECT loan_id, reason IS NOT NULL AS quarantined, reason FROM (
  SELECT loan_id, CASE
    WHEN loan_id IS NULL THEN 'missing_loan_id'
    WHEN member_id IS NULL THEN 'missing_member_id'
    WHEN issue_date IS NULL THEN 'missing_issue_date'
    WHEN term_months IS NULL THEN 'bad_term'
    WHEN interest IS NULL THEN 'bad_interest'
    WHEN funded_amount > loan_amount THEN 'funded_above_amount' END AS reason
  FROM clean_loans)""")

# Loans that never reach the fact and the first join that loses them.
FACT_RECONCILIATION_SQL = with_silver("""
, depth AS (
  SELECT l.loan_id, CASE
    WHEN NOT EXISTS (SELECT 1 FROM dim_investor_loan i WHERE i.loan_id = l.loan_id) THEN 0
    WHEN NOT EXISTS (SELECT 1 FROM dim_payment p WHERE p.loan_id = l.loan_id
                     AND p.member_id = l.member_id) THEN 1
    WHEN NOT EXISTS (SELECT 1 FROM dim_loan_defaulter d WHERE d.loan_id = l.loan_id
                     AND d.member_id = l.member_id) THEN 2
    WHEN NOT EXISTS (SELECT 1 FROM dim_account a WHERE a.loan_id = l.loan_id
                     AND a.member_id = l.member_id AND a.account_id = l.account_id) THEN 3
    WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.member_id = l.member_id) THEN 4
    ELSE 5 END AS d
  FROM clean_loans l WHERE l.loan_id IS NOT NULL
)
SELECT loan_id, ['no_investor', 'no_payment', 'no_defaulter', 'no_account', 'no_customer'][max(d) + 1]
  AS reason
FROM depth GROUP BY loan_id HAVING max(d) < 5""")

_KEYED = (
    ("dim_customer", "customer_key", "customer_id, member_id, age, state"),
    ("dim_account", "account_key", "member_id, account_id, loan_id"),
    ("dim_investor_loan", "investor_loan_key", "investor_loan_id, loan_id, investor_id"),
    ("dim_loan_defaulter", "loan_defaulter_key", "member_id, loan_id, defaulter_id"),
    ("dim_payment", "payment_key", "member_id, loan_id, latest_transaction_id"),
)

# Key values shared by several distinct natural-id tuples.
SURROGATE_KEY_COLLISIONS_SQL = with_silver("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS distinct_tuples FROM "
    f"(SELECT DISTINCT {k}, {parts} FROM {t} WHERE {k} IS NOT NULL) GROUP BY {k} "
    f"HAVING count(*) > 1"
    for t, k, parts in _KEYED))

# Loans whose distinct investor shares differ from the funded amount.
FUNDING_RECONCILIATION_SQL = """
WITH funded AS (
  SELECT loan_id, CAST(max(fnd_amt) AS BIGINT) AS funded_amount
  FROM loan_details WHERE loan_id IS NOT NULL GROUP BY loan_id
), invested AS (
  SELECT loan_id, CAST(sum(loan_funded_amt) AS BIGINT) AS invested_amount,
         count(*) AS investor_lines
  FROM (SELECT DISTINCT * FROM loan_investors) GROUP BY loan_id
)
SELECT f.loan_id, f.funded_amount, COALESCE(i.invested_amount, 0) AS invested_amount,
       f.funded_amount - COALESCE(i.invested_amount, 0) AS gap,
       COALESCE(i.investor_lines, 0) AS investor_lines
FROM funded f LEFT JOIN invested i ON i.loan_id = f.loan_id
WHERE f.funded_amount IS NOT NULL AND f.funded_amount <> COALESCE(i.invested_amount, 0)"""
