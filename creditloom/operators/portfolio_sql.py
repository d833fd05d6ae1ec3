"""Loan book and investor analytics in plain SQL over the raw feeds (DuckDB dialect).

Independent statements of ``creditloom.operators.portfolio`` and
``creditloom.operators.privacy`` for the tests.
"""

from creditloom.operators.star_sql import with_silver

_CHARGED_OFF = "lower(trim({s})) IN ('charged off', 'default')"

_VISIBLE = """
visible AS (
  SELECT i.investor_id, i.loan_id, i.loan_funded_amount AS investor_funded_amount,
         l.funded_amount, l.issue_date, l.loan_status
  FROM (SELECT DISTINCT * FROM dim_investor_loan WHERE investor_id IS NOT NULL) i
  JOIN (SELECT DISTINCT * FROM clean_loans) l ON l.loan_id = i.loan_id
),
exposure AS (
  SELECT investor_id, count(DISTINCT loan_id) AS loans,
         CAST(COALESCE(sum(investor_funded_amount), 0) AS BIGINT) AS funded_total,
         CAST(COALESCE(sum(investor_funded_amount) FILTER (
           WHERE lower(trim(loan_status)) IN ('charged off', 'default')), 0) AS BIGINT)
           AS charged_off_funded
  FROM visible GROUP BY investor_id
)
"""


def _visible(select: str) -> str:
    return with_silver(f", {_VISIBLE}\n{select}")


# Per investor, only the loans it holds a line in.
INVESTOR_VISIBLE_LOANS_SQL = _visible("SELECT * FROM visible")

# Loans, amount funded and charged-off amount per investor.
INVESTOR_EXPOSURE_SQL = _visible("""
SELECT *, CASE WHEN funded_total <> 0 THEN charged_off_funded / funded_total END
  AS charged_off_share
FROM exposure""")

# The twenty largest investors by amount funded.
TOP_INVESTORS_BY_FUNDED_SQL = _visible("""
SELECT CAST(row_number() OVER (ORDER BY funded_total DESC, investor_id) AS INTEGER) AS rank,
       investor_id, funded_total, loans
FROM exposure ORDER BY funded_total DESC, investor_id LIMIT 20""")

# Loans, amount and mean interest per issue month.
MONTHLY_ISSUANCE_VOLUME_SQL = with_silver("""
SELECT strftime(issue_date, '%Y%m') AS month, count(DISTINCT loan_id) AS loans,
       CAST(sum(funded_amount) AS BIGINT) AS funded_total, avg(interest) AS average_interest
FROM (SELECT DISTINCT * FROM clean_loans) WHERE issue_date IS NOT NULL
GROUP BY strftime(issue_date, '%Y%m')""")

_LOANS_ACCOUNTS = """
  FROM (SELECT DISTINCT * FROM clean_loans) l
  JOIN (SELECT DISTINCT * FROM acc) a ON a.loan_id = l.loan_id AND a.account_id = l.account_id
"""

# Interest range and mean per sub-grade.
INTEREST_BY_SUB_GRADE_SQL = with_silver(f"""
SELECT a.sub_grade, count(DISTINCT l.loan_id) AS loans, avg(l.interest) AS average_interest,
       min(l.interest) AS min_interest, max(l.interest) AS max_interest
{_LOANS_ACCOUNTS} GROUP BY a.sub_grade""")

# Charge-off share per issue year and grade.
VINTAGE_CHARGE_OFF_RATE_SQL = with_silver(f"""
SELECT CAST(year(l.issue_date) AS INTEGER) AS issue_year, a.grade,
       count(DISTINCT l.loan_id) AS loans,
       count(DISTINCT l.loan_id) FILTER (WHERE {_CHARGED_OFF.format(s='l.loan_status')})
         AS charged_off,
       (count(DISTINCT l.loan_id) FILTER (WHERE {_CHARGED_OFF.format(s='l.loan_status')}))
         / count(DISTINCT l.loan_id) AS charge_off_rate
{_LOANS_ACCOUNTS} WHERE l.issue_date IS NOT NULL
GROUP BY year(l.issue_date), a.grade""")

# Members with two or more loans.
REPEAT_BORROWERS_SQL = with_silver(""", rows AS (
  SELECT DISTINCT * FROM clean_loans WHERE member_id IS NOT NULL AND loan_id IS NOT NULL
), pairs AS (SELECT DISTINCT member_id, loan_id, funded_amount FROM rows)
SELECT r.member_id, count(DISTINCT r.loan_id) AS loans,
       (SELECT CAST(sum(p.funded_amount) AS BIGINT) FROM pairs p WHERE p.member_id = r.member_id)
         AS total_funded,
       min(r.issue_date) AS first_issue_date, max(r.issue_date) AS last_issue_date
FROM rows r GROUP BY r.member_id HAVING count(DISTINCT r.loan_id) >= 2""")

# Distinct loans per borrower state and purpose.
PURPOSE_MIX_BY_STATE_SQL = with_silver("""
SELECT c.state, l.purpose, count(DISTINCT l.loan_id) AS loans
FROM (SELECT DISTINCT * FROM clean_loans) l
JOIN (SELECT DISTINCT member_id, state FROM dim_customer) c ON c.member_id = l.member_id
GROUP BY c.state, l.purpose""")

# Hardship plans per type.
HARDSHIP_SUMMARY_SQL = with_silver("""
SELECT hardship_type, count(*) AS hardship_rows, count(DISTINCT member_id) AS borrowers,
       avg(hardship_amount) AS average_amount, avg(hardship_length) AS average_length
FROM dim_loan_defaulter WHERE hardship_flag = 'Y' GROUP BY hardship_type""")

# Payment-feed installments that differ from the loan's own.
INSTALLMENT_MISMATCH_SQL = with_silver("""
SELECT l.loan_id, l.installment AS loan_installment, p.installment AS payment_installment,
       CAST(p.installment AS DOUBLE) - CAST(l.installment AS DOUBLE) AS difference
FROM (SELECT DISTINCT * FROM clean_loans) l
JOIN (SELECT DISTINCT * FROM dim_payment) p
  ON p.loan_id = l.loan_id AND p.member_id = l.member_id
WHERE abs(CAST(p.installment AS DOUBLE) - CAST(l.installment AS DOUBLE)) > 0.01""")

# Customer dimension with names hashed and the age dropped.
PII_MASKED_CUSTOMERS_SQL = with_silver("""
SELECT customer_key, member_id, sha256(first_name) AS first_name_hash,
       sha256(last_name) AS last_name_hash, premium_status, age_bracket, state, country
FROM dim_customer""")

# Exact distinct members per state, the value the sketch estimates.
EXACT_MEMBERS_BY_STATE_SQL = """
SELECT state, count(DISTINCT mem_id) AS members FROM loan_customer_data GROUP BY state"""

# Exact investor line counts, the values heavy hitters approximate.
INVESTOR_LINE_COUNTS_SQL = """
SELECT investor_id, count(*) AS lines, sum(count(*)) OVER () AS total
FROM loan_investors WHERE investor_id IS NOT NULL GROUP BY investor_id"""

# Share of each investor's funded amount per borrower state.
INVESTOR_CONCENTRATION_BY_STATE_SQL = with_silver("""
, lines AS (
  SELECT row_number() OVER () AS line, i.investor_id, i.loan_id, i.loan_funded_amount AS amount,
         l.member_id
  FROM (SELECT DISTINCT * FROM dim_investor_loan WHERE investor_id IS NOT NULL) i
  JOIN (SELECT DISTINCT * FROM clean_loans) l ON l.loan_id = i.loan_id
), totals AS (
  SELECT investor_id, CAST(COALESCE(sum(amount), 0) AS BIGINT) AS funded_total
  FROM lines GROUP BY investor_id
)
SELECT n.investor_id, s.state, count(DISTINCT n.loan_id) AS loans,
       CAST(COALESCE(sum(n.amount), 0) AS BIGINT) AS funded_amount, t.funded_total,
       CASE WHEN t.funded_total <> 0 THEN COALESCE(sum(n.amount), 0) / t.funded_total END
         AS state_share
FROM lines n
LEFT JOIN (SELECT DISTINCT member_id, state FROM dim_customer) s ON s.member_id = n.member_id
JOIN totals t ON t.investor_id = n.investor_id
GROUP BY n.investor_id, s.state, t.funded_total""")

# What settled loans have paid back to each investor.
INVESTOR_REALISED_RETURN_SQL = _visible("""
SELECT v.investor_id, count(DISTINCT v.loan_id) AS settled_loans,
       CAST(sum(v.investor_funded_amount) AS BIGINT) AS funded_total,
       sum(p.received * v.investor_funded_amount / v.funded_amount) AS received_total,
       CASE WHEN sum(v.investor_funded_amount) <> 0
            THEN received_total / sum(v.investor_funded_amount) END AS return_ratio
FROM visible v
JOIN (SELECT loan_id, CAST(max(total_payment_received) AS DOUBLE) AS received
      FROM dim_payment GROUP BY loan_id) p ON p.loan_id = v.loan_id
WHERE lower(trim(v.loan_status)) IN ('fully paid', 'charged off', 'default')
  AND v.investor_funded_amount IS NOT NULL AND p.received IS NOT NULL AND v.funded_amount > 0
GROUP BY v.investor_id""")

# Installments still owed per month after March 2021.
EXPECTED_INSTALLMENTS_BY_MONTH_SQL = with_silver("""
, owed AS (
  SELECT loan_id, CAST(installment AS DOUBLE) AS installment,
         unnest(generate_series(date_trunc('month', issue_date) + INTERVAL 1 MONTH,
                                date_trunc('month', issue_date) + to_months(term_months),
                                INTERVAL 1 MONTH)) AS month
  FROM (SELECT DISTINCT * FROM clean_loans)
  WHERE lower(trim(loan_status)) NOT IN ('fully paid', 'charged off', 'default')
    AND loan_id IS NOT NULL AND issue_date IS NOT NULL AND term_months IS NOT NULL
    AND installment IS NOT NULL
)
SELECT strftime(month, '%Y%m') AS month, count(DISTINCT loan_id) AS loans,
       sum(installment) AS expected_amount
FROM owed WHERE month > DATE '2021-03-31' GROUP BY ALL""")

# What each running loan still owes after March 2021.
OWED_BY_RUNNING_LOANS_SQL = with_silver("""
SELECT loan_id, sum(CAST(installment AS DOUBLE) * len(list_filter(
         range(1, term_months + 1),
         lambda k: date_trunc('month', issue_date) + to_months(CAST(k AS INTEGER)) > DATE '2021-03-31')))
         AS owed_amount
FROM (SELECT DISTINCT * FROM clean_loans)
WHERE lower(trim(loan_status)) NOT IN ('fully paid', 'charged off', 'default')
  AND loan_id IS NOT NULL AND issue_date IS NOT NULL AND term_months IS NOT NULL
  AND installment IS NOT NULL
GROUP BY loan_id""")
