"""Campaign reports in plain SQL over the raw feeds (DuckDB dialect).

Independent statements of what ``creditloom.operators.reports`` computes,
used by the tests.  Conditional counts use ``FILTER`` so a group with no match
counts 0, and the average age is rounded half up in integer arithmetic.
"""

from creditloom.operators.star_sql import with_silver

_FDC = """
  FROM {fact} f
  JOIN dim_loan_defaulter d ON d.loan_defaulter_key = f.loan_defaulter_key
  JOIN dim_customer c ON c.customer_key = f.customer_key
"""
_FCA = """
  FROM {fact} f
  JOIN dim_customer c ON c.customer_key = f.customer_key
  JOIN dim_account a ON a.account_key = f.account_key
"""
FDC = _FDC.format(fact="fact_loan")
FCA = _FCA.format(fact="fact_loan")
RECENT_FDC = _FDC.format(fact="recent_fact")
RECENT_FCA = _FCA.format(fact="recent_fact")
MONTH = "strftime(f.issue_date, '%Y%m')"
HALF_UP_AVG_AGE = ("CAST((200 * sum(c.age) + count(c.age)) // (2 * count(c.age)) AS DOUBLE)"
                   " / 100")

# Rows with recent delinquencies against all rows, per state and issue month.
LATE_LOANS_BY_STATE_MONTH_SQL = with_silver(f"""
SELECT c.state, count(*) FILTER (WHERE d.delinquency_2yrs > 0) AS total_late_loans,
       count(*) AS total_loans, {MONTH} AS month
{FDC} WHERE f.issue_date IS NOT NULL
GROUP BY c.state, {MONTH}""")

# Monthly income and debt per state and month, undated loans kept.
DEBT_AND_INCOME_BY_STATE_MONTH_SQL = with_silver(f"""
SELECT c.state, {MONTH} AS year_month, round(sum(a.annual_income / 12), 2) AS total_income,
       round(sum(CAST(f.installment AS DOUBLE)), 2) AS total_debt
{FCA} GROUP BY c.state, {MONTH}""")

# Customer-account rows per employment length and state.
EMPLOYMENT_LENGTH_DISTRIBUTION_SQL = with_silver("""
SELECT count(c.member_id) AS total_customers, c.state, a.employment_length
FROM dim_customer c JOIN dim_account a ON a.member_id = c.member_id
WHERE a.employment_length IS NOT NULL
GROUP BY a.employment_length, c.state""")

# Home-owning rows against all rows per state and (hidden) month.
HOME_OWNERS_BY_STATE_SQL = with_silver(f"""
SELECT c.state, count(*) FILTER (WHERE a.home_ownership = 'OWN') AS total_home_owners,
       count(*) AS total_customers
{FCA} GROUP BY c.state, {MONTH}""")

# Delinquencies over the two-year window, per state and month.
DELINQUENCY_BY_STATE_MONTH_SQL = with_silver(f"""
SELECT c.state, round(sum(d.delinquency_2yrs) / 24, 2) AS total_delinquency, {MONTH} AS month
{FDC} WHERE f.issue_date IS NOT NULL
GROUP BY c.state, {MONTH}""")

# Rows with derogatory records, per state and month.
DEROGATORY_BORROWERS_BY_STATE_MONTH_SQL = with_silver(f"""
SELECT c.state,
       count(*) FILTER (WHERE d.public_records > 0 OR d.public_record_bankruptcies > 0)
         AS total_derogatory_borrowers,
       {MONTH} AS month
{FDC} WHERE f.issue_date IS NOT NULL
GROUP BY c.state, {MONTH}""")

# Late fees per state and month.
LATE_FEES_BY_STATE_MONTH_SQL = with_silver(f"""
SELECT c.state, CAST(sum(d.total_received_late_fee) AS BIGINT) AS total_received_late_fee,
       {MONTH} AS month
{FDC} WHERE f.issue_date IS NOT NULL
GROUP BY c.state, {MONTH}""")

# The borrower campaign gold table.
BORROWER_CAMPAIGN_SELECT = f"""
SELECT c.state, a.employment_length, c.age_bracket, {MONTH} AS year_month,
       {HALF_UP_AVG_AGE} AS average_age,
       count(*) FILTER (WHERE c.premium_status = 'TRUE') AS total_premium_borrowers,
       count(*) AS total_borrowers,
       count(*) FILTER (WHERE d.delinquency_2yrs > 0) AS total_late_borrowers,
       count(*) FILTER (WHERE a.home_ownership = 'OWN') AS total_home_owners,
       round(sum(d.delinquency_2yrs) / 24, 2) AS total_delinquency,
       count(*) FILTER (WHERE d.public_records > 0 OR d.public_record_bankruptcies > 0)
         AS total_derogatory_borrowers,
       CAST(sum(d.total_received_late_fee) AS BIGINT) AS total_received_late_fee,
       round(sum(a.annual_income / 12), 2) AS total_income,
       round(sum(CAST(f.installment AS DOUBLE)), 2) AS total_debt
{FDC} JOIN dim_account a ON a.account_key = f.account_key
WHERE f.issue_date IS NOT NULL
GROUP BY c.state, a.employment_length, c.age_bracket, {MONTH}"""
BORROWER_CAMPAIGN_GOLD_SQL = with_silver(BORROWER_CAMPAIGN_SELECT)

# Defaulter rows of borrowers on a hardship plan.
HARDSHIP_BORROWERS_SQL = with_silver(
    "SELECT * FROM dim_loan_defaulter WHERE hardship_length > 0")

# Premium rows against all rows per state and month.
PREMIUM_BY_STATE_MONTH_SQL = with_silver(f"""
SELECT c.state, {MONTH} AS month,
       count(*) FILTER (WHERE c.premium_status = 'TRUE') AS total_premium_customers,
       count(*) AS total_customers
{FDC} WHERE f.issue_date IS NOT NULL
GROUP BY c.state, {MONTH}""")

# The premium campaign gold table.
PREMIUM_CAMPAIGN_GOLD_SQL = with_silver(f"""
SELECT c.state, c.age_bracket, {MONTH} AS month,
       count(*) FILTER (WHERE c.premium_status = 'TRUE') AS total_premium_customers,
       count(*) AS total_customers
{FDC} WHERE f.issue_date IS NOT NULL
GROUP BY c.state, c.age_bracket, {MONTH}""")

# Average age of premium customers per state.
PREMIUM_AVERAGE_AGE_BY_STATE_SQL = with_silver(f"""
SELECT c.state, {HALF_UP_AVG_AGE} AS average_age
FROM dim_customer c WHERE c.premium_status = 'TRUE' GROUP BY c.state""")

# Top ten states per month by on-time ratio, two latest years.
TOP_STATES_ON_TIME_SQL = with_silver(f"""
SELECT month, rank, state, on_time_ratio, total_late_loans, total_loans FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month
                 ORDER BY on_time_ratio DESC, state ASC NULLS LAST) AS INTEGER) AS rank
  FROM (
    SELECT c.state, {MONTH} AS month,
           count(*) FILTER (WHERE d.delinquency_2yrs > 0) AS total_late_loans,
           count(*) AS total_loans,
           1 - (count(*) FILTER (WHERE d.delinquency_2yrs > 0)) / count(*) AS on_time_ratio
    {RECENT_FDC} GROUP BY c.state, {MONTH}))
WHERE rank <= 10""")

# Ten lowest debt-to-income states per month, two latest years.
TOP_STATES_DEBT_TO_INCOME_SQL = with_silver(f"""
SELECT year_month, rank, state, debt_to_income, total_income, total_debt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year_month
                 ORDER BY debt_to_income ASC NULLS LAST, state ASC NULLS LAST) AS INTEGER)
            AS rank
  FROM (
    SELECT *, CASE WHEN total_income <> 0 THEN total_debt / total_income END AS debt_to_income
    FROM (
      SELECT c.state, {MONTH} AS year_month,
             round(sum(a.annual_income / 12), 2) AS total_income,
             round(sum(CAST(f.installment AS DOUBLE)), 2) AS total_debt
      {RECENT_FCA} GROUP BY c.state, {MONTH})))
WHERE rank <= 10""")

# Distinct members per employment length, two latest years.
CUSTOMERS_BY_EMPLOYMENT_LENGTH_SQL = with_silver(f"""
SELECT a.employment_length, count(DISTINCT c.member_id) AS total_customers
{RECENT_FCA} WHERE a.employment_length IS NOT NULL GROUP BY a.employment_length""")

# Distinct members with at most two delinquencies, per state and month.
LOW_DELINQUENCY_CUSTOMERS_SQL = with_silver(f"""
SELECT c.state, {MONTH} AS month,
       count(DISTINCT c.member_id) FILTER (WHERE d.delinquency_2yrs <= 2)
         AS low_delinquency_customers,
       count(DISTINCT c.member_id) AS total_customers
{RECENT_FDC} GROUP BY c.state, {MONTH}""")

# Percentage of derogatory rows per state and month.
DEROGATORY_PERCENTAGE_SQL = with_silver(f"""
SELECT c.state, {MONTH} AS month,
       count(*) FILTER (WHERE d.public_records > 0 OR d.public_record_bankruptcies > 0)
         AS derogatory_rows,
       count(*) AS total_rows,
       100.0 * (count(*) FILTER (WHERE d.public_records > 0
                                 OR d.public_record_bankruptcies > 0)) / count(*)
         AS derogatory_percentage
{RECENT_FDC} GROUP BY c.state, {MONTH}""")

_RECENT_MEMBERS = """
  FROM dim_customer c
  WHERE c.customer_key IN (SELECT customer_key FROM recent_fact)
"""

# Distinct premium members over distinct members with recent loans.
PREMIUM_RATIO_SQL = with_silver(f"""
SELECT premium_members, total_members,
       CASE WHEN total_members > 0 THEN premium_members / total_members END AS premium_ratio
FROM (
  SELECT count(DISTINCT c.member_id) FILTER (WHERE c.premium_status = 'TRUE')
           AS premium_members,
         count(DISTINCT c.member_id) AS total_members
  {_RECENT_MEMBERS})""")

# Premium member percentage per country and state.
PREMIUM_PERCENTAGE_BY_REGION_SQL = with_silver(f"""
SELECT country, state, premium_members, total_members,
       CASE WHEN total_members > 0 THEN 100.0 * premium_members / total_members END
         AS premium_percentage
FROM (
  SELECT c.country, c.state,
         count(DISTINCT c.member_id) FILTER (WHERE c.premium_status = 'TRUE')
           AS premium_members,
         count(DISTINCT c.member_id) AS total_members
  {_RECENT_MEMBERS} GROUP BY c.country, c.state)""")

# The feed ids behind each row of the borrower campaign gold table.
BORROWER_CAMPAIGN_LINEAGE_SQL = with_silver(f"""
SELECT c.state, a.employment_length, c.age_bracket, {MONTH} AS year_month, a.loan_id,
       a.account_id, c.customer_id, d.defaulter_id, count(*) AS joined_rows
{FDC} JOIN dim_account a ON a.account_key = f.account_key
WHERE f.issue_date IS NOT NULL
GROUP BY ALL""")

# Distinct borrowers per state and nationwide, for each month, year and all time.
CAMPAIGN_BORROWERS_ROLLUP_SQL = with_silver(f"""
, joined AS (
  SELECT c.member_id, c.state, {MONTH} AS month, c.premium_status = 'TRUE' AS premium,
         d.delinquency_2yrs > 0 AS late, a.home_ownership = 'OWN' AS owner,
         d.public_records > 0 OR d.public_record_bankruptcies > 0 AS derogatory
  {FDC} JOIN dim_account a ON a.account_key = f.account_key
  WHERE f.issue_date IS NOT NULL
),
grouped AS (
  SELECT j.* EXCLUDE (state), s.all_states, CASE WHEN NOT s.all_states THEN j.state END AS state,
         p.period_type,
         CASE p.period_type WHEN 'month' THEN month WHEN 'year' THEN month[:4] END AS period
  FROM joined j, (VALUES (true), (false)) s(all_states),
       (VALUES ('month'), ('year'), ('all')) p(period_type)
)
SELECT all_states, state, period_type, period, count(DISTINCT member_id) AS borrowers,
       count(DISTINCT member_id) FILTER (WHERE premium) AS premium_borrowers,
       count(DISTINCT member_id) FILTER (WHERE late) AS late_borrowers,
       count(DISTINCT member_id) FILTER (WHERE owner) AS home_owners,
       count(DISTINCT member_id) FILTER (WHERE derogatory) AS derogatory_borrowers
FROM grouped GROUP BY ALL""")
