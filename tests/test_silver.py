"""Cleaning rules, dimension builds, the fact, storage round trips and the daily refresh."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from creditloom.functions import cleaning
from creditloom.operators import dimensions as dims
from creditloom.operators import risk_model, star_sql
from creditloom.plans import jobs
from creditloom.plans.loader import LayerLoader, publish_table
from creditloom.sources.feeds import FEEDS, read_csv_feed
from creditloom.sources.storage import TableStore
from tests.oracle import assert_same


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_sentinel_only_whole_exact_cell(spark):
    got = _one(spark, cleaning.nullify_sentinel(F.col("s")),
               [("null",), ("NULL",), ("nullable",), (None,), ("x",)], "s string")
    assert got == [None, "NULL", "nullable", None, "x"]


def test_digits_and_percent(spark):
    got = _one(spark, cleaning.digits_to_int(F.col("s")),
               [("10+ years",), ("< 1 year",), (" 60 months",), ("1.5 years",), ("n/a",),
                (None,)], "s string")
    assert got == [10, 1, 60, 15, None, None]
    pct = _one(spark, cleaning.parse_percent(F.col("s")),
               [("13.25%",), ("7",), ("%",), (" 9.5%",), ("null",)], "s string")
    assert pct == [13.25, 7.0, None, 9.5, None]


def test_age_brackets(spark):
    ages = [(18,), (25,), (26,), (45,), (46,), (59,), (61,), (17,), (60,), (None,)]
    got = _one(spark, cleaning.age_bracket(F.col("a")), ages, "a int")
    assert got == ["Youngsters", "Youngsters", "Working class", "Working class", "Middle age",
                   "Middle age", "Senior citizen", None, None, None]
    documented = _one(spark, cleaning.age_bracket(F.col("a"), cleaning.DOCUMENTED_AGE_BANDS),
                      [(35,), (36,), (45,), (46,), (60,), (17,)], "a int")
    assert documented == ["Working class", "Middle Age", "Middle Age", "Senior Citizen",
                          "Senior Citizen", None]


def test_surrogate_key_has_no_separator(spark):
    rows = [("ab", "c"), ("a", "bc"), ("a", None)]
    got = _one(spark, cleaning.surrogate_key("x", "y"), rows, "x string, y string")
    assert got[0] == got[1] == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert got[2] is None


def test_payment_month(spark):
    got = _one(spark, cleaning.payment_month(F.col("d")),
               [(dt.date(2021, 12, 31),), (None,)], "d date")
    assert got == ["2021-12", "2022-04"]


DIMENSION_SQL = [
    (jobs.ingest_customers, "SELECT * FROM dim_customer"),
    (jobs.ingest_accounts, "SELECT * FROM dim_account"),
    (jobs.ingest_investor_loans, "SELECT * FROM dim_investor_loan"),
    (jobs.ingest_loan_defaulters, "SELECT * FROM dim_loan_defaulter"),
    (jobs.ingest_payments, "SELECT * FROM dim_payment"),
    (jobs.clean_loans, "SELECT * FROM clean_loans"),
    (jobs.build_fact_loan, "SELECT * FROM fact_loan"),
]


@pytest.mark.parametrize("job,select", DIMENSION_SQL, ids=[c[0].__name__ for c in DIMENSION_SQL])
def test_silver_matches_sql(spark, odd, job, select):
    df = job(spark, odd)
    stamps = df.select("ingestion_date").distinct().count() if "ingestion_date" in df.columns \
        else 1
    assert stamps == 1
    assert assert_same(df.drop("ingestion_date"), star_sql.with_silver(select), odd) > 0


def test_dimensions_keep_row_counts(spark, sf01):
    loader = LayerLoader(spark, TableStore(tempfile.mkdtemp()), sf01)
    for spec in dims.DIMENSIONS:
        assert loader.build_dimension(spec).count() == loader.raw(spec.feed).count()


def test_dimension_build_does_not_shuffle(spark, sf01):
    loader = LayerLoader(spark, TableStore(tempfile.mkdtemp()), sf01)
    for spec in (*dims.DIMENSIONS, dims.LOAN):
        plan = loader.build_dimension(spec)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_partitioned_rewrite_drops_stale_folders(spark, sf001):
    store = TableStore(tempfile.mkdtemp())
    df = spark.createDataFrame([("2020-01", 1), ("2020-02", 2)], "year_month string, v int")
    store.overwrite(df, "silver", "t", ("year_month",))
    store.overwrite(df.where("v = 2"), "silver", "t", ("year_month",))
    back = store.read("silver", "t", schema=df.schema, columns=df.columns).collect()
    assert [tuple(r) for r in back] == [("2020-02", 2)]


def test_documented_customer_rules(spark, sf001):
    df = jobs.dim_customer_documented_rules(spark, sf001)
    sample = df.where(F.col("customer_key").isNotNull()).first()
    expected = F.sha2(F.concat(F.col("member_id"), F.col("age").cast("string"), F.col("state")),
                      256)
    assert df.where(F.col("customer_key") != expected).count() == 0
    assert sample is not None
    assert set(r[0] for r in df.select("age_bracket").distinct().collect()) <= {
        "Youngsters", "Working class", "Middle Age", "Senior Citizen", None}


def test_csv_feed_binds_by_position(spark, scratch_dir):
    path = f"{scratch_dir}/accounts.csv"
    # Made-up rows: header names differ from the schema on purpose; values bind by position.
    with open(path, "w") as f:
        f.write("a,b,c,d,e,f,g,h,i,j,k,l,m,n\n")
        f.write("AC1,MB1,LN1,A,A1,Nurse,10+ years,OWN,14.5,Verified,7,Individual,,null\n")
    row = read_csv_feed(spark, path, "account_details").first()
    assert row.acc_id == "AC1" and row.annual_inc is None and row.tot_hi_cred_lim == 7
    assert len(row) == len(FEEDS["account_details"].fields)


def test_daily_refresh_twice_and_resume(spark, sf001):
    store = TableStore(tempfile.mkdtemp(prefix="refresh-"))
    at = dt.datetime(2021, 3, 31, 6, 0, 0)
    first = {r.table_name: r.row_count for r in LayerLoader(spark, store, sf001, at=at).refresh()
             .collect()}
    again = {r.table_name: r.row_count for r in LayerLoader(spark, store, sf001, at=at)
             .refresh(resume=True).collect()}
    assert first == again
    assert set(first) == {"dim_customer", "dim_account", "dim_investor_loan",
                          "dim_loan_defaulter", "dim_payment", "fact_loan", "borrower_campaign",
                          "loan_score", "premium_campaign"}
    stamps = store.read("silver", "dim_account").select("ingestion_date").distinct().collect()
    assert [r[0] for r in stamps] == [at]
    fact_rows = assert_same(store.read("silver", "fact_loan"), star_sql.FACT_LOAN_SQL, sf001)
    assert fact_rows == first["fact_loan"]


def test_publish_reads_back_by_name(spark, sf001):
    store = TableStore(tempfile.mkdtemp(prefix="publish-"))
    loader = LayerLoader(spark, store, sf001)
    df = spark.createDataFrame([("202001", "CA", 1)], "year_month string, state string, n int")
    loader.load_gold("demo_gold", df, ("year_month", "state"))
    table = publish_table(spark, "demo_gold", store.folder("gold", "demo_gold"), df)
    assert [tuple(r) for r in table.collect()] == [("202001", "CA", 1)]
    table = publish_table(spark, "demo_gold", store.folder("gold", "demo_gold"), df)
    assert table.count() == 1


def test_risk_model_beats_chance(spark, sf01):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = jobs.default_risk_model(spark, sf01)
    loader = LayerLoader(spark, TableStore(tempfile.mkdtemp()), sf01)
    labelled = risk_model.labelled_loans(loader.clean_loans(), loader.build_dimension(dims.ACCOUNT),
                                         loader.build_dimension(dims.LOAN_DEFAULTER))
    joined = scored.join(labelled.select("loan_id", "label", "issue_date"), "loan_id")
    assert joined.where(F.col("issue_date") < F.lit(risk_model.SPLIT_DATE)).count() == 0
    assert scored.count() == joined.count() == scored.select("loan_id").distinct().count()
    assert scored.where((F.col("default_probability") < 0) |
                        (F.col("default_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="default_probability",
                                        labelCol="label").evaluate(joined)
    assert auc >= 0.62, auc


def test_rename_and_views(spark, sf001):
    from creditloom.operators.star import star_from_feeds, star_views

    raw = spark.createDataFrame([("C1", "M1")], "cust_id string, mem_id string")
    assert cleaning.rename_columns(raw, {"mem_id": "member_id"}).columns == ["cust_id",
                                                                             "member_id"]
    views = star_views(star_from_feeds(spark, sf001))
    assert set(views) == {"dim_customer", "dim_account", "dim_investor", "dim_defaulter",
                          "dim_payment", "fact_loan"}
    n = spark.sql("SELECT count(*) FROM fact_loan f JOIN dim_defaulter d "
                  "ON d.loan_defaulter_key = f.loan_defaulter_key").first()[0]
    assert n > 0


def test_loan_linkage_score_has_one_row_per_scored_loan(spark, sf001):
    from creditloom.operators import scoring
    from creditloom.operators.star import star_from_feeds

    star = star_from_feeds(spark, sf001)
    by_loan = scoring.loan_score(star, linkage="loan")
    assert by_loan.columns == ["member_id", "first_name", "last_name", "state", "country",
                               "loan_score", "loan_final_grade"]
    assert by_loan.count() == scoring.loan_score_by_loan(star).count()
    with pytest.raises(ValueError):
        scoring.loan_score(star, linkage="account")


def test_csv_feeds_to_gold_match_parquet_feeds(spark, sf001):
    from creditloom.sources.feeds import LOAN_BOOK_FEEDS, read_feed

    landing = tempfile.mkdtemp(prefix="landing-")
    for name in LOAN_BOOK_FEEDS:
        (read_feed(spark, sf001, name).coalesce(1).write.option("header", True)
         .csv(f"{landing}/{name}.csv"))
    at = dt.datetime(2021, 3, 31, 6, 0, 0)
    from_csv = LayerLoader(spark, TableStore(tempfile.mkdtemp()), landing, "csv", at).refresh()
    from_parquet = LayerLoader(spark, TableStore(tempfile.mkdtemp()), sf001, at=at).refresh()
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())


def test_layout_columns_tell_empty_from_missing(spark, tmp_path):
    rows = spark.createDataFrame(
        [("", 1), (None, 2), ("CA", 3), ("null", 4)], "state string, n int")
    store = TableStore(str(tmp_path))
    store.overwrite(rows, "silver", "people", ["state"])
    for schema in (None, rows.schema):
        back = store.read("silver", "people", columns=rows.columns, schema=schema)
        assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == [
            ("", 1), (None, 2), ("CA", 3), ("null", 4)]
