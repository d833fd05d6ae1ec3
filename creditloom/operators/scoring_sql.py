"""The scorecard in plain SQL over the raw feeds (DuckDB dialect).

An independent statement of ``creditloom.operators.scoring`` for the tests.
Floats are compared as doubles, credit limits and weights in exact decimals.
"""

from creditloom.operators.reports_sql import BORROWER_CAMPAIGN_SELECT
from creditloom.operators.star_sql import with_silver


def _band(x: str) -> str:
    return (f"CASE WHEN {x} = 0 THEN 800 WHEN {x} BETWEEN 1 AND 2 THEN 250 "
            f"WHEN {x} BETWEEN 3 AND 5 THEN 100 WHEN {x} IS NULL OR {x} > 5 THEN 0 END")


def _total_paid(half_paid: int) -> str:
    t, f = "CAST(p.total_payment_received AS DOUBLE)", "CAST(p.funded_amount_investor AS DOUBLE)"
    return (f"CASE WHEN {t} >= 0.5 * {f} THEN {half_paid} "
            f"WHEN {t} > 0 AND {t} < 0.5 * {f} THEN 500 "
            f"WHEN {t} IS NULL OR {t} = 0 THEN 0 END")


_LAST_PAID = """CASE WHEN p.last_payment_amount IS NULL OR f.installment IS NULL THEN 0
  WHEN CAST(p.last_payment_amount AS DOUBLE) < 0.5 * CAST(f.installment AS DOUBLE) THEN 100
  WHEN CAST(p.last_payment_amount AS DOUBLE) < CAST(f.installment AS DOUBLE) THEN 250
  WHEN CAST(p.last_payment_amount AS DOUBLE) = CAST(f.installment AS DOUBLE) THEN 500
  WHEN CAST(p.last_payment_amount AS DOUBLE) <= 1.5 * CAST(f.installment AS DOUBLE) THEN 650
  WHEN CAST(p.last_payment_amount AS DOUBLE) > 1.5 * CAST(f.installment AS DOUBLE) THEN 800
  END"""

_HISTORY = f"""{_band('d.delinquency_2yrs')} AS delinquency_pts,
  {_band('d.public_records')} AS public_records_pts,
  {_band('d.public_record_bankruptcies')} AS public_bankruptcies_pts,
  {_band('d.inquiry_last_6months')} AS inquiries_6months_pts,
  CASE WHEN d.hardship_flag = 'N' THEN 650
       WHEN d.hardship_flag IS NULL OR d.hardship_flag = 'Y' THEN 250 END AS hardship_pts"""

_HEALTH = """CASE WHEN contains(lower(f.loan_status), 'fully paid') THEN 800
       WHEN contains(lower(f.loan_status), 'current') THEN 500
       WHEN contains(lower(f.loan_status), 'in grace period') THEN 250
       WHEN contains(lower(f.loan_status), 'late (16-30 days)')
         OR contains(lower(f.loan_status), 'late (31-120 days)') THEN 100
       WHEN contains(lower(f.loan_status), 'charged off') THEN 0 END AS loan_status_pts,
  CASE WHEN contains(lower(a.home_ownership), 'own') THEN 800
       WHEN contains(lower(a.home_ownership), 'rent') THEN 500
       WHEN contains(lower(a.home_ownership), 'mortgage') THEN 250
       WHEN a.home_ownership IS NULL OR contains(lower(a.home_ownership), 'any') THEN 100
       END AS home_pts,
  CASE WHEN f.funded_amount IS NULL OR a.total_high_credit_limit IS NULL THEN NULL
       WHEN f.funded_amount <= 0.1 * a.total_high_credit_limit THEN 800
       WHEN f.funded_amount <= 0.2 * a.total_high_credit_limit THEN 650
       WHEN f.funded_amount <= 0.3 * a.total_high_credit_limit THEN 500
       WHEN f.funded_amount <= 0.5 * a.total_high_credit_limit THEN 250
       WHEN f.funded_amount <= 0.7 * a.total_high_credit_limit THEN 100
       ELSE 0 END AS credit_limit_pts,
  CASE WHEN regexp_full_match(a.sub_grade, '[A-G][1-5]')
        AND (substr(a.sub_grade, 1, 1) = a.grade
             OR (substr(a.sub_grade, 1, 1) IN ('F', 'G') AND a.grade IN ('F', 'G')))
       THEN CAST((CASE a.grade WHEN 'A' THEN 800 WHEN 'B' THEN 650 WHEN 'C' THEN 500
                               WHEN 'D' THEN 250 WHEN 'E' THEN 100 ELSE 0 END)
                 * (CASE substr(a.sub_grade, 2, 1) WHEN '1' THEN 1.0 WHEN '2' THEN 0.8
                    WHEN '3' THEN 0.6 WHEN '4' THEN 0.4 ELSE 0.2 END) AS DECIMAL(12, 2))
       END AS grade_pts"""

_SCORE = """CAST(0.2 * (last_payment_pts + total_payment_pts)
     + 0.45 * (delinquency_pts + public_records_pts + public_bankruptcies_pts
               + inquiries_6months_pts + hardship_pts)
     + 0.35 * (loan_status_pts + home_pts + credit_limit_pts + grade_pts) AS DECIMAL(20, 4))"""


def _grade(score: str) -> str:
    return (f"CASE WHEN {score} > 650 THEN 'A' WHEN {score} > 500 THEN 'B' "
            f"WHEN {score} > 250 THEN 'C' WHEN {score} > 100 THEN 'D' "
            f"WHEN {score} > 0 THEN 'E' WHEN {score} IS NOT NULL THEN 'F' END")


def _member_stages(half_paid: int) -> str:
    return f"""
pp AS (
  SELECT c.member_id, c.first_name, c.last_name, c.state, c.country,
         {_LAST_PAID} AS last_payment_pts, {_total_paid(half_paid)} AS total_payment_pts
  FROM fact_loan f
  JOIN dim_customer c ON c.customer_key = f.customer_key
  JOIN dim_payment p ON p.payment_key = f.payment_key
),
dh AS (
  SELECT r.member_id, r.first_name, r.last_name, r.state, r.country, r.last_payment_pts,
         r.total_payment_pts, d.loan_defaulter_key, {_HISTORY}
  FROM dim_loan_defaulter d LEFT JOIN pp r ON d.member_id = r.member_id
),
fh AS (
  SELECT h.*, {_HEALTH}
  FROM dh h
  LEFT JOIN fact_loan f ON f.loan_defaulter_key = h.loan_defaulter_key
  LEFT JOIN dim_account a ON a.member_id = h.member_id
),
scored AS (SELECT *, {_SCORE} AS loan_score FROM fh)
"""


def _stage(select: str, half_paid: int = 100, documented: bool = False) -> str:
    return with_silver(f", {_member_stages(half_paid)}\n{select}", documented)


# First scorecard stage.
PAYMENT_POINTS_SQL = _stage("SELECT * FROM pp")
# Second scorecard stage.
DEFAULT_HISTORY_POINTS_SQL = _stage("SELECT * FROM dh")
# Third scorecard stage.
FINANCIAL_HEALTH_POINTS_SQL = _stage("SELECT * FROM fh")
# The loan score gold table, member linkage.
LOAN_SCORE_SELECT = ("SELECT member_id, first_name, last_name, state, country, loan_score, "
                     f"{_grade('loan_score')} AS loan_final_grade FROM scored")
LOAN_SCORE_GOLD_SQL = _stage(LOAN_SCORE_SELECT)

# The loan score gold table under the documented rule set.
LOAN_SCORE_DOCUMENTED_RULES_SQL = _stage(LOAN_SCORE_SELECT, half_paid=650, documented=True)

# Five named checks over the borrower campaign and loan score gold tables.
VALIDATE_GOLD_SQL = with_silver(f""", {_member_stages(100)},
campaign AS ({BORROWER_CAMPAIGN_SELECT}),
score AS ({LOAN_SCORE_SELECT}),
grain AS (
  SELECT count(*) AS n FROM campaign
  GROUP BY state, employment_length, age_bracket, year_month
)
SELECT 'campaign_grain_unique' AS check_name,
       CAST((SELECT COALESCE(sum(n) FILTER (WHERE n > 1), 0) FROM grain) AS BIGINT) AS violations
UNION ALL SELECT 'campaign_subcount_le_total', CAST((SELECT count(*) FROM campaign
  WHERE total_premium_borrowers > total_borrowers OR total_late_borrowers > total_borrowers
     OR total_home_owners > total_borrowers
     OR total_derogatory_borrowers > total_borrowers) AS BIGINT)
UNION ALL SELECT 'score_present',
  CAST((SELECT count(*) FROM score WHERE loan_score IS NULL) AS BIGINT)
UNION ALL SELECT 'score_in_range', CAST((SELECT count(*) FROM score
  WHERE loan_score < 147.5 OR loan_score > 3112.5) AS BIGINT)
UNION ALL SELECT 'grade_matches_score', CAST((SELECT count(*) FROM score
  WHERE loan_score IS NOT NULL
    AND loan_final_grade IS DISTINCT FROM ({_grade('loan_score')})) AS BIGINT)""")

_BY_LOAN = f"""
loans AS (
  SELECT DISTINCT payment_key, loan_defaulter_key, account_key, customer_key, loan_amount,
         funded_amount, term_months, interest, installment, issue_date, loan_status, purpose,
         title, disbursement_method
  FROM fact_loan
),
by_loan AS (
  SELECT c.member_id, c.first_name, c.last_name, c.state, c.country, f.payment_key,
         f.loan_defaulter_key, f.account_key, f.customer_key, f.issue_date, a.loan_id, a.grade,
         f.loan_status,
         {_LAST_PAID} AS last_payment_pts, {_total_paid(100)} AS total_payment_pts,
         {_HISTORY}, {_HEALTH}
  FROM loans f
  JOIN dim_payment p ON p.payment_key = f.payment_key
  JOIN dim_loan_defaulter d ON d.loan_defaulter_key = f.loan_defaulter_key
  JOIN dim_account a ON a.account_key = f.account_key
  JOIN dim_customer c ON c.customer_key = f.customer_key
),
by_loan_scored AS (
  SELECT *, {_SCORE} AS loan_score, {_grade(_SCORE)} AS loan_final_grade FROM by_loan
)
"""


def _by_loan(select: str) -> str:
    return with_silver(f", {_BY_LOAN}\n{select}")


# Each loan scored against its own rows.
LOAN_SCORE_BY_LOAN_SQL = _by_loan("""
SELECT member_id, first_name, last_name, state, country, payment_key, loan_defaulter_key,
       account_key, customer_key, issue_date, last_payment_pts, total_payment_pts,
       delinquency_pts, public_records_pts, public_bankruptcies_pts, inquiries_6months_pts,
       hardship_pts, loan_status_pts, home_pts, credit_limit_pts, grade_pts, loan_score,
       loan_final_grade
FROM by_loan_scored""")

# Total score per borrower over the two latest issue years.
CUSTOMER_TOTAL_SCORE_SQL = _by_loan("""
SELECT member_id, CAST(sum(loan_score) AS DECIMAL(30, 4)) AS total_loan_score,
       count(loan_score) AS loans_scored, count(*) AS scored_rows
FROM by_loan_scored
WHERE year(issue_date) >= (SELECT max(year(issue_date)) FROM fact_loan) - 1
  AND member_id IS NOT NULL
GROUP BY member_id""")

# Final grades per state with the mean score.
GRADE_DISTRIBUTION_BY_STATE_SQL = _by_loan("""
SELECT state, loan_final_grade, count(*) AS scored_rows,
       avg(CAST(loan_score AS DOUBLE)) AS average_score
FROM by_loan_scored GROUP BY state, loan_final_grade""")

# Platform grade against the scorecard grade.
SCORE_VS_PLATFORM_GRADE_SQL = _by_loan("""
SELECT grade, loan_final_grade, count(*) AS scored_rows
FROM by_loan_scored GROUP BY grade, loan_final_grade""")

# One risk line per borrower state: late share, premium share and mean loan-linked score.
STATE_RISK_SUMMARY_SQL = _by_loan(""",
dated AS (
  SELECT c.state, d.delinquency_2yrs, c.premium_status
  FROM fact_loan f
  JOIN dim_loan_defaulter d ON d.loan_defaulter_key = f.loan_defaulter_key
  JOIN dim_customer c ON c.customer_key = f.customer_key
  WHERE f.issue_date IS NOT NULL
),
late AS (
  SELECT state, count(*) AS total_loans,
         count(*) FILTER (WHERE delinquency_2yrs > 0) AS total_late_loans,
         count(*) FILTER (WHERE premium_status = 'TRUE') AS premium_rows
  FROM dated GROUP BY state
),
scores AS (
  SELECT state, avg(CAST(loan_score AS DOUBLE)) AS average_score
  FROM by_loan_scored GROUP BY state
),
states AS (SELECT state FROM late UNION SELECT state FROM scores)
SELECT s.state, l.total_loans, l.total_late_loans,
       l.total_late_loans / l.total_loans AS late_share,
       l.premium_rows / l.total_loans AS premium_share,
       sc.average_score
FROM states s
LEFT JOIN late l ON l.state IS NOT DISTINCT FROM s.state
LEFT JOIN scores sc ON sc.state IS NOT DISTINCT FROM s.state""")

# Observed charge-off share of settled loans per scorecard grade.
CHARGE_OFF_RATE_BY_SCORE_GRADE_SQL = _by_loan("""
SELECT loan_final_grade, count(DISTINCT loan_id) AS settled_loans,
       count(DISTINCT loan_id) FILTER (WHERE outcome = 1) AS charged_off_loans,
       count(DISTINCT loan_id) FILTER (WHERE outcome = 1) / count(DISTINCT loan_id)
           AS charge_off_rate
FROM (SELECT loan_final_grade, loan_id,
             CASE WHEN lower(trim(loan_status)) IN ('charged off', 'default') THEN 1
                  WHEN lower(trim(loan_status)) = 'fully paid' THEN 0 END AS outcome
      FROM by_loan_scored)
WHERE outcome IS NOT NULL GROUP BY loan_final_grade""")

# Loans per issue year, platform grade and scorecard grade.
GRADE_MIGRATION_BY_VINTAGE_SQL = _by_loan("""
SELECT CAST(year(issue_date) AS INTEGER) AS issue_year, grade, loan_final_grade,
       count(DISTINCT loan_id) AS loans,
       count(DISTINCT loan_id) FILTER (
         WHERE lower(trim(loan_status)) IN ('charged off', 'default')) AS charged_off,
       charged_off / loans AS charge_off_rate
FROM by_loan_scored WHERE issue_date IS NOT NULL GROUP BY ALL""")

# Borrowers with recent loans and no premium account.
PREMIUM_CONVERSION_TARGETS_SQL = _by_loan("""
SELECT DISTINCT c.member_id, c.first_name, c.last_name, c.age_bracket, c.state, c.country,
       t.average_loan_score
FROM dim_customer c
JOIN (SELECT member_id, CAST(sum(loan_score) AS DOUBLE) / NULLIF(count(loan_score), 0)
               AS average_loan_score
      FROM by_loan_scored
      WHERE year(issue_date) >= (SELECT max(year(issue_date)) FROM fact_loan) - 1
      GROUP BY member_id) t ON t.member_id = c.member_id
WHERE NOT EXISTS (SELECT 1 FROM dim_customer p
                  WHERE p.member_id = c.member_id AND p.premium_status = 'TRUE')""")

# Share of pairs of a repaid and a charged-off loan that each rule ranks the right way.
SCORECARD_RULE_POWER_SQL = _by_loan("""
, settled AS (
  SELECT *, lower(trim(loan_status)) <> 'fully paid' AS bad FROM by_loan_scored
  WHERE lower(trim(loan_status)) IN ('charged off', 'default', 'fully paid')
),
points AS (
  SELECT DISTINCT rule_name, loan_id, bad, value
  FROM (SELECT loan_id, bad, CAST(COLUMNS('_pts$|^loan_score$') AS DOUBLE) FROM settled)
  UNPIVOT (value FOR rule_name IN (COLUMNS('_pts$|^loan_score$')))
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY rule_name ORDER BY value)
            + (count(*) OVER (PARTITION BY rule_name, value) - 1) / 2 AS place
  FROM points
)
SELECT n.rule_name, count(r.bad) FILTER (WHERE NOT bad) AS good_count,
       count(r.bad) FILTER (WHERE bad) AS bad_count,
       (sum(place) FILTER (WHERE NOT bad) - good_count * (good_count + 1) / 2)
         / nullif(good_count * bad_count, 0) AS separation
FROM (SELECT unnest(['last_payment_pts', 'total_payment_pts', 'delinquency_pts',
                     'public_records_pts', 'public_bankruptcies_pts', 'inquiries_6months_pts',
                     'hardship_pts', 'loan_status_pts', 'home_pts', 'credit_limit_pts',
                     'grade_pts', 'loan_score']) AS rule_name) n
LEFT JOIN ranked r ON r.rule_name = n.rule_name GROUP BY n.rule_name""")
