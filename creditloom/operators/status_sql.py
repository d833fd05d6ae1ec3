"""The status change feed jobs in plain SQL (DuckDB dialect), for the tests.

The per-message lateness rule is written as a brute-force correlated
subquery, the literal reading of the rule, to check the calendar method.
"""

from creditloom.operators.star_sql import with_silver

_LATEST = """
latest AS (
  SELECT loan_id, loan_status, total_pymnt_rec, last_pymnt_amnt, last_pymnt_d, as_of_date,
         received_at, update_id
  FROM (SELECT *, row_number() OVER (PARTITION BY loan_id
                  ORDER BY as_of_date DESC, received_at DESC, update_id DESC) AS rn
        FROM loan_status_updates)
  WHERE rn = 1
)"""

# Latest status and payment figures per loan.
STATUS_UPDATES_UPSERT_SQL = f"WITH {_LATEST}\nSELECT * FROM latest"

# Messages that arrived after a newer message of the same loan.
LATE_UPDATES_SQL = """
WITH once AS (SELECT DISTINCT * FROM loan_status_updates)
SELECT m.update_id, m.loan_id, m.as_of_date, m.received_at, max(o.as_of_date) AS newer_as_of_date
FROM once m JOIN once o ON o.loan_id = m.loan_id AND o.received_at < m.received_at
GROUP BY m.update_id, m.loan_id, m.as_of_date, m.received_at
HAVING max(o.as_of_date) > m.as_of_date"""

# Versioned status history with validity dates.
LOAN_STATUS_HISTORY_SCD2_SQL = """
WITH points AS (
  SELECT loan_id, as_of_date, loan_status FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, as_of_date
                                 ORDER BY received_at DESC, update_id DESC) AS rn
    FROM loan_status_updates WHERE loan_status IS NOT NULL)
  WHERE rn = 1
), marked AS (
  SELECT *, lag(loan_status) OVER (PARTITION BY loan_id ORDER BY as_of_date) AS prev
  FROM points
), starts AS (
  SELECT loan_id, as_of_date, loan_status FROM marked
  WHERE prev IS NULL OR prev <> loan_status
)
SELECT loan_id,
       CAST(row_number() OVER (PARTITION BY loan_id ORDER BY as_of_date) AS INTEGER) AS version,
       loan_status, as_of_date AS valid_from,
       lead(as_of_date) OVER (PARTITION BY loan_id ORDER BY as_of_date) AS valid_to,
       lead(as_of_date) OVER (PARTITION BY loan_id ORDER BY as_of_date) IS NULL AS is_current
FROM starts"""

# Status messages per business day, accepted or dropped by the seven-day rule.
DAILY_STATUS_COUNTS_SQL = """
WITH once AS (SELECT DISTINCT * FROM loan_status_updates),
judged AS (
  SELECT m.update_id, m.as_of_date, m.loan_status,
         (SELECT max(o.as_of_date) FROM once o WHERE o.received_at < m.received_at) AS newest
  FROM once m
)
SELECT as_of_date, loan_status,
       count(DISTINCT update_id) FILTER (WHERE NOT COALESCE(as_of_date < newest - 7, false))
         AS accepted_updates,
       count(DISTINCT update_id) FILTER (WHERE COALESCE(as_of_date < newest - 7, false))
         AS dropped_updates
FROM judged GROUP BY as_of_date, loan_status"""

# Loans whose feed status disagrees with the change feed's latest status.
STATUS_SNAPSHOT_DRIFT_SQL = with_silver(f""", {_LATEST}
SELECT f.loan_id, f.feed_status, l.loan_status AS latest_status,
       l.as_of_date AS latest_as_of_date
FROM (SELECT DISTINCT loan_id, loan_status AS feed_status FROM clean_loans
      WHERE loan_id IS NOT NULL) f
JOIN latest l ON l.loan_id = f.loan_id
WHERE lower(trim(f.feed_status)) IS DISTINCT FROM lower(trim(l.loan_status))""")

# Changes of status between consecutive versions, per pair of statuses.
STATUS_TRANSITION_COUNTS_SQL = f"""
WITH history AS ({LOAN_STATUS_HISTORY_SCD2_SQL}),
steps AS (
  SELECT loan_id, lag(loan_status) OVER (PARTITION BY loan_id ORDER BY version) AS from_status,
         loan_status AS to_status
  FROM history
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT loan_id) AS loans
FROM steps WHERE from_status IS NOT NULL GROUP BY from_status, to_status"""

# Late and charged-off share of loans per issue month at the end of each business month.
MONTHLY_DELINQUENCY_TREND_SQL = f"""
WITH history AS ({LOAN_STATUS_HISTORY_SCD2_SQL}),
months AS (SELECT DISTINCT last_day(as_of_date) AS month_end FROM loan_status_updates),
issued AS (
  SELECT DISTINCT loan_id, strftime(issue_date, '%Y%m') AS issue_month
  FROM loan_details WHERE issue_date IS NOT NULL AND loan_id <> 'null'
)
SELECT i.issue_month, strftime(m.month_end, '%Y%m') AS business_month,
       count(DISTINCT h.loan_id) AS loans,
       count(DISTINCT h.loan_id) FILTER (WHERE lower(trim(h.loan_status)) LIKE 'late%')
         AS late_loans,
       count(DISTINCT h.loan_id) FILTER (
         WHERE lower(trim(h.loan_status)) IN ('charged off', 'default')) AS charged_off_loans,
       (late_loans + charged_off_loans) / loans AS delinquent_share
FROM history h
JOIN months m ON h.valid_from <= m.month_end
             AND (h.valid_to IS NULL OR m.month_end < h.valid_to)
JOIN issued i ON i.loan_id = h.loan_id
GROUP BY i.issue_month, m.month_end"""

# Every investor's loans that turned late or were charged off, with the amount at stake.
INVESTOR_DELINQUENCY_ALERTS_SQL = """
WITH kept AS (
  SELECT DISTINCT ON (loan_id, as_of_date) loan_id, as_of_date,
         CASE WHEN lower(trim(loan_status)) IN ('charged off', 'default') THEN 'charged_off'
              WHEN lower(trim(loan_status)) LIKE 'late%' THEN 'late' ELSE '' END AS alert
  FROM loan_status_updates WHERE loan_status IS NOT NULL
  ORDER BY loan_id, as_of_date, received_at DESC, update_id DESC
),
raised AS (
  SELECT *, lag(alert, 1, '') OVER (PARTITION BY loan_id ORDER BY as_of_date) AS before FROM kept
)
SELECT investor_id, loan_id, as_of_date, alert,
       CAST(coalesce(sum(loan_funded_amt), 0) AS BIGINT) AS funded_amount
FROM raised JOIN (SELECT DISTINCT * FROM loan_investors) USING (loan_id)
WHERE alert <> '' AND alert <> before AND investor_id IS NOT NULL GROUP BY ALL"""
