"""The silver layer and the loan fact in plain SQL over the raw feeds.

DuckDB-dialect statements that state what the Spark builders compute, used by
the tests as an independent second implementation.  Raw feeds are expected as
views under their feed names.  ``ingestion_date`` is left out: it is a load
time, not a value that can be compared.
"""

# Silver tables and the fact as common table expressions, in load order.
SILVER_CTES = """
dim_customer AS (
  SELECT sha256(cust_id || mem_id || CAST(age AS VARCHAR) || state) AS customer_key,
         cust_id AS customer_id, mem_id AS member_id, fst_name AS first_name,
         lst_name AS last_name, prm_status AS premium_status, age, state, country,
         CASE WHEN age BETWEEN 18 AND 25 THEN 'Youngsters'
              WHEN age BETWEEN 26 AND 45 THEN 'Working class'
              WHEN age BETWEEN 46 AND 59 THEN 'Middle age'
              WHEN age >= 61 THEN 'Senior citizen' END AS age_bracket
  FROM loan_customer_data
),
acc AS (
  SELECT NULLIF(acc_id, 'null') AS account_id, NULLIF(mem_id, 'null') AS member_id,
         NULLIF(loan_id, 'null') AS loan_id, NULLIF(grade, 'null') AS grade,
         NULLIF(sub_grade, 'null') AS sub_grade, NULLIF(emp_title, 'null') AS employment_title,
         TRY_CAST(regexp_replace(NULLIF(emp_length, 'null'), '[^0-9]', '', 'g') AS INTEGER)
           AS employment_length,
         NULLIF(home_ownership, 'null') AS home_ownership, annual_inc AS annual_income,
         NULLIF(verification_status, 'null') AS verification_status,
         tot_hi_cred_lim AS total_high_credit_limit,
         NULLIF(application_type, 'null') AS application_type, annual_income_joint,
         NULLIF(verification_status_joint, 'null') AS verification_status_joint
  FROM account_details
),
dim_account AS (
  SELECT sha256(member_id || account_id || loan_id) AS account_key, * FROM acc
),
dim_investor_loan AS (
  SELECT sha256(investor_loan_id || loan_id || investor_id) AS investor_loan_key,
         investor_loan_id, loan_id, investor_id, loan_funded_amt AS loan_funded_amount,
         investor_type, age, state, country
  FROM loan_investors
),
dfl AS (
  SELECT NULLIF(loan_id, 'null') AS loan_id, NULLIF(mem_id, 'null') AS member_id,
         NULLIF(def_id, 'null') AS defaulter_id, delinq_2yrs AS delinquency_2yrs,
         delinq_amnt AS delinquency_amount, pub_rec AS public_records,
         pub_rec_bankruptcies AS public_record_bankruptcies,
         inq_last_6mths AS inquiry_last_6months, total_rec_late_fee AS total_received_late_fee,
         NULLIF(hardship_flag, 'null') AS hardship_flag,
         NULLIF(hardship_type, 'null') AS hardship_type, hardship_length, hardship_amount
  FROM loan_defaulters
),
dim_loan_defaulter AS (
  SELECT sha256(member_id || loan_id || defaulter_id) AS loan_defaulter_key, * FROM dfl
),
dim_payment AS (
  SELECT sha256(mem_id || loan_id || latest_transaction_id) AS payment_key,
         loan_id, mem_id AS member_id, latest_transaction_id,
         funded_amnt_inv AS funded_amount_investor, total_pymnt_rec AS total_payment_received,
         installment, last_pymnt_amnt AS last_payment_amount, last_pymnt_d AS last_payment_date,
         next_pymnt_d AS next_payment_d,
         COALESCE(strftime(last_pymnt_d, '%Y-%m'), '2022-04') AS year_month
  FROM loan_payment
),
ln AS (
  SELECT NULLIF(loan_id, 'null') AS loan_id, NULLIF(mem_id, 'null') AS member_id,
         NULLIF(acc_id, 'null') AS account_id, loan_amt AS loan_amount, fnd_amt AS funded_amount,
         TRY_CAST(regexp_replace(NULLIF(term, 'null'), '[^0-9]', '', 'g') AS INTEGER)
           AS term_months,
         TRY_CAST(trim(replace(NULLIF(interest, 'null'), '%', '')) AS FLOAT) AS interest,
         installment, issue_date, NULLIF(loan_status, 'null') AS loan_status,
         NULLIF(purpose, 'null') AS purpose, NULLIF(title, 'null') AS title,
         NULLIF(disbursement_method, 'null') AS disbursement_method
  FROM loan_details
),
clean_loans AS (
  SELECT *, sha256(member_id || loan_id || CAST(loan_amount AS VARCHAR)) AS loan_key FROM ln
),
fact_loan AS (
  SELECT i.investor_loan_key, p.payment_key, d.loan_defaulter_key, a.account_key,
         c.customer_key, l.loan_amount, l.funded_amount, l.term_months, l.interest,
         l.installment, l.issue_date, l.loan_status, l.purpose, l.title, l.disbursement_method
  FROM clean_loans l
  JOIN dim_investor_loan i ON i.loan_id = l.loan_id
  JOIN dim_payment p ON p.loan_id = l.loan_id AND p.member_id = l.member_id
  JOIN dim_loan_defaulter d ON d.loan_id = l.loan_id AND d.member_id = l.member_id
  JOIN dim_account a ON a.loan_id = l.loan_id AND a.member_id = l.member_id
                    AND a.account_id = l.account_id
  JOIN dim_customer c ON c.member_id = l.member_id
),
recent_fact AS (
  SELECT * FROM fact_loan
  WHERE year(issue_date) >= (SELECT max(year(issue_date)) FROM fact_loan) - 1
)
"""


# The silver CTEs under the documented rules: the customer key leaves out customer_id, and
# every payment string cell that is exactly 'null' becomes NULL before keying.
DOCUMENTED_SILVER_CTES = SILVER_CTES.replace(
    "sha256(cust_id || mem_id || CAST(age AS VARCHAR) || state) AS customer_key",
    "sha256(mem_id || CAST(age AS VARCHAR) || state) AS customer_key",
).replace("""  FROM loan_payment
),""", """  FROM (SELECT NULLIF(loan_id, 'null') AS loan_id, NULLIF(mem_id, 'null') AS mem_id,
               NULLIF(latest_transaction_id, 'null') AS latest_transaction_id, funded_amnt_inv,
               total_pymnt_rec, installment, last_pymnt_amnt, last_pymnt_d, next_pymnt_d
        FROM loan_payment)
),""")


def with_silver(select: str, documented: bool = False) -> str:
    """A statement over the silver CTEs (coded rules, or documented ones)."""
    ctes = DOCUMENTED_SILVER_CTES if documented else SILVER_CTES
    return f"WITH {ctes}\n{select}"


# The loan fact, fifteen columns in fact order.
FACT_LOAN_SQL = with_silver("SELECT * FROM fact_loan")

# Fact rows of the two latest issue years.
RECENT_TWO_YEARS_FACT_SQL = with_silver("SELECT * FROM recent_fact")

# Cleaned loans, without the load stamp.
CLEAN_LOANS_SQL = with_silver("SELECT * FROM clean_loans")
