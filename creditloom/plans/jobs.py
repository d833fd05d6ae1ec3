"""Named jobs: each takes a Spark session and a landing folder of raw feeds.

A job reads the raw feeds of that folder, builds what it needs lazily and
returns a DataFrame.  Jobs whose purpose is to store a table write it into the
folder's table store and return what can be read back from it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators import approx, portfolio, privacy, quality, reports, risk_model, scoring
from creditloom.operators import dimensions as dims
from creditloom.operators import status as status_ops
from creditloom.operators.star import Star, recent_years
from creditloom.plans.loader import GOLD_TABLES, LayerLoader, publish_table
from creditloom.sources.feeds import FEEDS, feed_path, read_feed
from creditloom.sources.storage import (
    checkpoint_dir,
    latest_version,
    read_version,
    store_for_source,
    write_version,
)
from creditloom.streaming import status_stream


def _loader(spark: SparkSession, source_dir: str) -> LayerLoader:
    return LayerLoader(spark, store_for_source(spark, source_dir), source_dir)


def _star(spark: SparkSession, source_dir: str) -> Star:
    """The stored silver star, loaded first where it is missing or older than its feeds."""
    return _loader(spark, source_dir).current_star()


def _gold(loader: LayerLoader, star: Star, name: str) -> DataFrame:
    """Build one gold table from the stored star, store it, read it back."""
    _, builder, layout, order = next(t for t in GOLD_TABLES if t[0] == name)
    return loader.load_gold(name, builder(star), layout, order)


# --- Silver layer --------------------------------------------------------------------


def ingest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer feed to ``dim_customer``, laid out by country and state."""
    return _loader(spark, source_dir).load_dimension(dims.CUSTOMER)


def ingest_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account feed to ``dim_account``."""
    return _loader(spark, source_dir).load_dimension(dims.ACCOUNT)


def ingest_investor_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investor feed to ``dim_investor_loan``, laid out by investor country and state."""
    return _loader(spark, source_dir).load_dimension(dims.INVESTOR_LOAN)


def ingest_loan_defaulters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit-history feed to ``dim_loan_defaulter``."""
    return _loader(spark, source_dir).load_dimension(dims.LOAN_DEFAULTER)


def ingest_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment feed to ``dim_payment``, laid out by payment month."""
    return _loader(spark, source_dir).load_dimension(dims.PAYMENT)


def clean_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan feed cleaned for the fact build; not stored."""
    return _loader(spark, source_dir).clean_loans()


def build_fact_loan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the five dimensions, then build ``fact_loan`` from what they stored."""
    loader = _loader(spark, source_dir)
    for spec in dims.DIMENSIONS:
        loader.load_dimension(spec)
    return loader.load_fact()


def dim_customer_documented_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension under the documented age bands and key."""
    return _loader(spark, source_dir).build_dimension(dims.documented_customer_spec())


# --- Borrower campaign ---------------------------------------------------------------


def late_loans_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with recent delinquencies against all rows, per state and issue month."""
    return reports.late_loans(_star(spark, source_dir))


def debt_and_income_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly income and monthly debt per state and issue month, undated loans kept."""
    return reports.debt_and_income(_star(spark, source_dir))


def employment_length_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-account rows per employment length and state."""
    return reports.employment_distribution(
        *_loader(spark, source_dir).current_dimensions("dim_customer", "dim_account"))


def home_owners_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home-owning rows against all rows per state, one line per month."""
    return reports.home_owners(_star(spark, source_dir))


def delinquency_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delinquency incidences averaged over two years, per state and month."""
    return reports.delinquency_rate(_star(spark, source_dir))


def derogatory_borrowers_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with derogatory public records or bankruptcies, per state and month."""
    return reports.derogatory_borrowers(_star(spark, source_dir))


def late_fees_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late fees received per state and month, largest first."""
    return reports.late_fees(_star(spark, source_dir))


def borrower_campaign_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten borrower measures per state, employment length, age bracket and month, stored."""
    loader = _loader(spark, source_dir)
    return _gold(loader, loader.current_star(), "borrower_campaign")


def hardship_borrowers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit-history rows of borrowers on a hardship plan."""
    return reports.hardship_borrowers(
        *_loader(spark, source_dir).current_dimensions("dim_loan_defaulter"))


def borrower_campaign_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed records behind each row of the borrower campaign gold table."""
    return reports.borrower_campaign_lineage(_star(spark, source_dir))


def campaign_borrowers_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct borrowers of both campaigns per month, year and overall, by state and nationwide."""
    return reports.campaign_borrowers(_star(spark, source_dir))


CAMPAIGN_REPORTS = (
    ("late_loans_by_state_month", reports.late_loans),
    ("debt_and_income_by_state_month", reports.debt_and_income),
    ("employment_length_distribution",
     lambda star, _: reports.employment_distribution(star.customer, star.account)),
    ("home_owners_by_state", reports.home_owners),
    ("delinquency_by_state_month", reports.delinquency_rate),
    ("derogatory_borrowers_by_state_month", reports.derogatory_borrowers),
    ("late_fees_by_state_month", reports.late_fees),
    ("premium_by_state_month", reports.premium_by_month),
    ("premium_campaign_gold", reports.premium_campaign),
    ("premium_average_age_by_state", lambda star, _: reports.premium_average_age(star.customer)),
)


def campaign_reports_from_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all reports of both campaigns from the stored silver tables; rows per report.

    Reports over the same joined rows share one join: its totals are kept while they are written.
    """
    loader = _loader(spark, source_dir)
    star = loader.current_star()
    checkpoint_dir(spark)
    joined = reports.campaign_totals(star)
    totals = reports.CampaignTotals(joined.history.checkpoint(), joined.accounts.checkpoint())
    counts = []
    for name, report in CAMPAIGN_REPORTS:
        folder = loader.store.overwrite(report(star, totals), "reports", name)
        counts.append((name, loader.store.read("reports", name, folder=folder).count()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


# --- Premium campaign ----------------------------------------------------------------


def premium_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium rows against all rows per state and issue month (the defaulter join kept)."""
    return reports.premium_by_month(_star(spark, source_dir))


def premium_campaign_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium rows against all rows per state, age bracket and month, stored."""
    loader = _loader(spark, source_dir)
    return _gold(loader, loader.current_star(), "premium_campaign")


def premium_average_age_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average age of premium customers per state, from the customer dimension alone."""
    return reports.premium_average_age(
        *_loader(spark, source_dir).current_dimensions("dim_customer"))


# --- The two latest years ------------------------------------------------------------


def recent_two_years_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows issued in the two latest calendar years present in the data."""
    return recent_years(_star(spark, source_dir).fact, 2)


def top_states_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, the ten states with the best on-time ratio over the two latest years."""
    return reports.top_states_on_time(_star(spark, source_dir))


def top_states_debt_to_income(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, the ten states with the lowest debt-to-income ratio, two latest years."""
    return reports.top_states_debt_to_income(_star(spark, source_dir))


def customers_by_employment_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct borrowers per known employment length over the two latest years."""
    return reports.customers_by_employment_length(_star(spark, source_dir))


def low_delinquency_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct borrowers with at most two delinquencies per state and month, two latest years."""
    return reports.low_delinquency_customers(_star(spark, source_dir))


def derogatory_percentage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of rows with derogatory records per state and month, two latest years."""
    return reports.derogatory_percentage(_star(spark, source_dir))


def premium_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct premium members over distinct members with loans in the two latest years."""
    return reports.premium_ratio(_star(spark, source_dir))


def premium_percentage_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premium member percentage per country and state, two latest years."""
    return reports.premium_percentage_by_region(_star(spark, source_dir))


# --- Scorecard -----------------------------------------------------------------------


def payment_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """First scorecard stage: last-payment and total-paid points per fact row."""
    return scoring.payment_points(_star(spark, source_dir))


def default_history_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second scorecard stage: credit-history points per defaulter row, linked by member."""
    return scoring.default_history_points(_star(spark, source_dir))


def financial_health_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Third scorecard stage: status, home, credit-limit and grade points."""
    return scoring.financial_health_points(_star(spark, source_dir))


def loan_score_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loan score gold table under the member linkage, stored."""
    loader = _loader(spark, source_dir)
    return _gold(loader, loader.current_star(), "loan_score")


def loan_score_by_loan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each loan scored against its own payment, history and account rows."""
    return scoring.loan_score_by_loan(_star(spark, source_dir))


def customer_total_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total loan score per borrower over loans of the two latest issue years."""
    return scoring.customer_total_score(_star(spark, source_dir))


def loan_score_documented_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan score gold with the documented customer key, payment cleaning and points."""
    changed = {spec.table: spec
               for spec in (dims.documented_customer_spec(), dims.documented_payment_spec())}
    loader = replace(_loader(spark, source_dir), silver="silver_documented",
                     dimensions=tuple(replace(changed.get(s.table, s), partition_by=())
                                      for s in dims.DIMENSIONS))
    return scoring.loan_score(loader.current_star(), scoring.DOCUMENTED)


def grade_distribution_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final scorecard grades per borrower state with the mean score."""
    return scoring.grade_distribution_by_state(_star(spark, source_dir))


def charge_off_rate_by_score_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed charge-off share of settled loans per scorecard grade."""
    return scoring.charge_off_rate_by_score_grade(_star(spark, source_dir))


def grade_migration_by_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans per issue year, platform grade and scorecard grade, with observed charge-offs."""
    return scoring.grade_migration_by_vintage(_star(spark, source_dir))


def premium_conversion_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent borrowers without a premium account, with their mean loan score."""
    return scoring.premium_conversion_targets(_star(spark, source_dir))


def scorecard_rule_power(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each scorecard rule separates repaid from charged-off loans."""
    return scoring.rule_power(_star(spark, source_dir))


def score_vs_platform_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """The platform's assigned grade against the scorecard's final grade."""
    return scoring.score_vs_platform_grade(_star(spark, source_dir))


# --- Loan book and investors ---------------------------------------------------------


def _silver(spark: SparkSession, source_dir: str, spec: dims.DimensionSpec) -> DataFrame:
    return _loader(spark, source_dir).build_dimension(spec)


def investor_visible_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each investor sees only the loans it holds a line in."""
    loader = _loader(spark, source_dir)
    return portfolio.investor_visible_loans(loader.build_dimension(dims.INVESTOR_LOAN),
                                            loader.clean_loans())


def investor_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per investor: loans, amount funded and amount in charged-off or defaulted loans."""
    loader = _loader(spark, source_dir)
    return portfolio.investor_exposure(loader.build_dimension(dims.INVESTOR_LOAN),
                                       loader.clean_loans())


def top_investors_by_funded(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty investors with the largest amount funded."""
    return portfolio.top_investors_by_funded(investor_exposure(spark, source_dir))


def investor_concentration_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each investor's funded amount per borrower state."""
    loader = _loader(spark, source_dir)
    return portfolio.investor_concentration_by_state(
        loader.build_dimension(dims.INVESTOR_LOAN), loader.clean_loans(),
        loader.build_dimension(dims.CUSTOMER))


def investor_realised_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """What settled loans have paid back to each investor against what it put in."""
    loader = _loader(spark, source_dir)
    return portfolio.investor_realised_return(
        loader.build_dimension(dims.INVESTOR_LOAN), loader.clean_loans(),
        loader.build_dimension(dims.PAYMENT))


def expected_installments_by_month(spark: SparkSession, source_dir: str,
                                   snapshot: dt.date = dt.date(2021, 3, 31)) -> DataFrame:
    """Installments that running loans still owe per month after the snapshot date's month."""
    return portfolio.expected_installments_by_month(_loader(spark, source_dir).clean_loans(),
                                                    snapshot)


def monthly_issuance_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans issued, amount funded and mean interest rate per issue month."""
    return portfolio.monthly_issuance_volume(_loader(spark, source_dir).clean_loans())


def interest_by_sub_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interest rate range and mean per assigned sub-grade."""
    loader = _loader(spark, source_dir)
    return portfolio.interest_by_sub_grade(loader.clean_loans(), loader.build_dimension(dims.ACCOUNT))


def vintage_charge_off_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charged-off share of loans per issue year and assigned grade."""
    loader = _loader(spark, source_dir)
    return portfolio.vintage_charge_off_rate(loader.clean_loans(),
                                             loader.build_dimension(dims.ACCOUNT))


def repeat_borrowers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borrowers with more than one loan: count, amount and issue span."""
    return portfolio.repeat_borrowers(_loader(spark, source_dir).clean_loans())


def purpose_mix_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct loans per borrower state and loan purpose."""
    loader = _loader(spark, source_dir)
    return portfolio.purpose_mix_by_state(loader.clean_loans(), loader.build_dimension(dims.CUSTOMER))


def hardship_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borrowers on hardship plans per plan type, with mean amount and length."""
    return portfolio.hardship_summary(_silver(spark, source_dir, dims.LOAN_DEFAULTER))


def installment_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans whose payment-feed installment differs from their own."""
    loader = _loader(spark, source_dir)
    return portfolio.installment_mismatch(loader.clean_loans(), loader.build_dimension(dims.PAYMENT))


def state_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One risk line per state: late share, premium share and mean loan score."""
    star = _star(spark, source_dir)
    checkpoint_dir(spark)
    joined = reports.campaign_totals(star)
    totals = replace(joined, history=joined.history.checkpoint())
    return portfolio.state_risk_summary(reports.late_loans(star, totals),
                                        reports.premium_by_month(star, totals),
                                        scoring.loan_score_by_loan(star, keys=False))


def pii_masked_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with names hashed and the age dropped."""
    return privacy.pii_masked_customers(_silver(spark, source_dir, dims.CUSTOMER))


# --- Approximate aggregates ----------------------------------------------------------


def approx_distinct_members_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct borrowers per state, within 5%."""
    return approx.approx_distinct_members_by_state(
        read_feed(spark, source_dir, "loan_customer_data"))


def approx_income_quantiles_by_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile income per assigned grade."""
    return approx.approx_income_quantiles_by_grade(_silver(spark, source_dir, dims.ACCOUNT))


def heavy_hitter_investors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Investors holding at least one percent of all investor lines."""
    return approx.heavy_hitter_investors(read_feed(spark, source_dir, "loan_investors"))


# --- Feed and table quality ----------------------------------------------------------


def _raw_feeds(spark: SparkSession, source_dir: str, names=tuple(FEEDS)) -> dict[str, DataFrame]:
    return {name: read_feed(spark, source_dir, name) for name in names}


def column_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw feed and column: values present and missing."""
    return quality.column_completeness(_raw_feeds(spark, source_dir))


def duplicate_rows_by_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows in each raw feed, as delivered."""
    return quality.duplicate_rows(_raw_feeds(spark, source_dir))


def feed_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing ids, repeated rows, repeated ids and unknown loans per raw feed."""
    feeds = _raw_feeds(spark, source_dir)
    return quality.feed_validation(feeds, feeds["loan_details"])


def quarantine_bad_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split cleaned loans into loadable and quarantined rows, store both, return the split."""
    loader = _loader(spark, source_dir)
    annotated = quality.annotate_quarantine(loader.clean_loans())
    loadable = annotated.where(~F.col("quarantined")).drop("reason", "quarantined")
    rejected = annotated.where(F.col("quarantined")).drop("quarantined")
    stored = {name: loader.store.overwrite(rows, "silver", name) for name, rows in (
        ("loans_loadable", loadable), ("loans_quarantine", rejected))}
    back_ok = loader.store.read(
        "silver", "loans_loadable", folder=stored["loans_loadable"]).select(
        "loan_id", F.lit(False).alias("quarantined"), F.lit(None).cast("string").alias("reason"))
    back_bad = loader.store.read(
        "silver", "loans_quarantine", folder=stored["loans_quarantine"]).select(
        "loan_id", F.lit(True).alias("quarantined"), "reason")
    return back_ok.unionByName(back_bad)


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans that never reach the fact, with the feed that lacks the match."""
    loader = _loader(spark, source_dir)
    d = {
        "investor": loader.build_dimension(dims.INVESTOR_LOAN),
        "payment": loader.build_dimension(dims.PAYMENT),
        "defaulter": loader.build_dimension(dims.LOAN_DEFAULTER),
        "account": loader.build_dimension(dims.ACCOUNT),
        "customer": loader.build_dimension(dims.CUSTOMER),
    }
    return quality.fact_reconciliation(loader.clean_loans(), d)


def surrogate_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values shared by different natural-id tuples."""
    loader = _loader(spark, source_dir)
    return quality.surrogate_key_collisions({
        spec.table: (loader.build_dimension(spec), spec.key_name, spec.key)
        for spec in dims.DIMENSIONS})


def funding_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans whose investor shares do not add up to the funded amount."""
    return quality.funding_reconciliation(read_feed(spark, source_dir, "loan_details"),
                                          read_feed(spark, source_dir, "loan_investors"))


def validate_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks on the stored borrower campaign and loan score gold tables."""
    loader = _loader(spark, source_dir)
    star = loader.current_star()
    return quality.validate_gold(_gold(loader, star, "borrower_campaign"),
                                 _gold(loader, star, "loan_score"))


# --- Status change feed --------------------------------------------------------------


def _status_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loan status change feed of a landing folder."""
    return read_feed(spark, source_dir, "loan_status_updates")


def status_updates_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the change feed into the stored current-state table and return it."""
    table = _loader(spark, source_dir).store.path("silver", "loan_status_current")
    return status_stream.upsert_status(spark, table, _status_feed(spark, source_dir))


def late_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status messages that arrived after a newer message of the same loan."""
    return status_ops.late_updates(_status_feed(spark, source_dir))


def loan_status_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the change feed into the stored status points and versioned history.

    Points and history are stored as numbered whole versions; a run reads
    the newest history version and the points of the same number, so a stop
    between the two writes never pairs a history with the wrong points.
    """
    store = _loader(spark, source_dir).store
    checkpoint_dir(spark)
    messages = _status_feed(spark, source_dir)
    points_path = store.path("silver", "loan_status_points")
    history_path = store.path("silver", "loan_status_history")
    last = latest_version(spark, history_path)
    stored_points = None if last is None else read_version(spark, points_path, version=last)
    stored_history = None if last is None else read_version(spark, history_path, version=last)
    points = status_ops.merge_status_points(stored_points, messages).checkpoint(eager=True)
    history = status_ops.merge_history(stored_history, points, messages)
    run = 0 if last is None else last + 1
    write_version(points, points_path, run)
    write_version(history, history_path, run)
    return read_version(spark, history_path, version=run).select(
        "loan_id", "version", "loan_status", "valid_from", "valid_to", "is_current")


def status_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often loans moved from one status to another in the change feed."""
    return status_ops.status_transitions(status_ops.status_points(_status_feed(spark, source_dir)))


def monthly_delinquency_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late and charged-off share of loans per issue month and business month."""
    return status_ops.monthly_delinquency_trend(_loader(spark, source_dir).clean_loans(),
                                                _status_feed(spark, source_dir))


def status_snapshot_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans whose feed status disagrees with the change feed's latest status."""
    current = status_ops.latest_status(_status_feed(spark, source_dir))
    return status_ops.status_snapshot_drift(_loader(spark, source_dir).clean_loans(), current)


def streaming_loan_status_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consume the change feed as a stream into the stored current-state table."""
    loader = _loader(spark, source_dir)
    table = loader.store.path("stream", "loan_status_latest")
    progress = loader.store.path("_streams", "loan_status_latest")
    status_stream.stream_latest_status(
        spark, feed_path(source_dir, "loan_status_updates"), table, progress)
    return status_stream.current_status(spark, table)


def daily_status_counts_streaming(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consume the change feed as a stream into per-day accepted and dropped counts."""
    loader = _loader(spark, source_dir)
    base = loader.store.path("stream", "daily_status_counts")
    progress = loader.store.path("_streams", "daily_status_counts")
    status_stream.stream_daily_counts(
        spark, feed_path(source_dir, "loan_status_updates"), base, progress)
    return status_stream.daily_counts_table(spark, base)


def investor_delinquency_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consume the change feed as a stream into alerts to the investors of troubled loans."""
    loader = _loader(spark, source_dir)
    base = loader.store.path("stream", "investor_alerts")
    progress = loader.store.path("_streams", "investor_alerts")
    status_stream.stream_investor_alerts(
        spark, feed_path(source_dir, "loan_status_updates"), loader.raw("loan_investors"), base,
        progress)
    return status_stream.investor_alerts(spark, base)


# --- Model -----------------------------------------------------------------------------


def default_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on settled loans issued before 2019, save the model, score the later ones."""
    loader = _loader(spark, source_dir)
    labelled = risk_model.labelled_loans(loader.clean_loans(),
                                         loader.build_dimension(dims.ACCOUNT),
                                         loader.build_dimension(dims.LOAN_DEFAULTER))
    model_path = loader.store.path("models", "charge_off")
    risk_model.train_charge_off_model(labelled, model_path)
    return risk_model.score_charge_off(labelled, model_path)


def expected_loss_of_running_loans(spark: SparkSession, source_dir: str,
                                   snapshot: dt.date = dt.date(2021, 3, 31)) -> DataFrame:
    """Provisions: chance of a charge-off, amount still owed and loss to expect per running loan."""
    loader = _loader(spark, source_dir)
    loans, accounts, defaulters = (loader.clean_loans(), loader.build_dimension(dims.ACCOUNT),
                                   loader.build_dimension(dims.LOAN_DEFAULTER))
    model_path = loader.store.path("models", f"charge_off_all/{uuid.uuid4().hex}")
    risk_model.train_charge_off_model(
        risk_model.labelled_loans(loans, accounts, defaulters), model_path, split=None)
    return risk_model.expected_losses(portfolio.owed_by_running_loans(loans, snapshot),
                                      loans, accounts, defaulters, model_path)


# --- Operations ------------------------------------------------------------------------


def daily_refresh_run(spark: SparkSession, source_dir: str,
                      at: dt.datetime | None = None) -> DataFrame:
    """Rebuild every silver and gold table of the environment; rows written per table.

    ``at`` is the run's timestamp, by default the present time.  A run that
    stopped is resumed by passing its timestamp again: tables it has finished
    are kept.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return replace(_loader(spark, source_dir), at=at or now).refresh(resume=at is not None)


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the three gold tables and register each under its name in the catalog."""
    loader = _loader(spark, source_dir)
    star = loader.current_star()
    counts = []
    for name, _, layout, _ in GOLD_TABLES:
        built = _gold(loader, star, name)
        table = publish_table(spark, name, loader.store.folder("gold", name), built, layout)
        counts.append((name, table.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
