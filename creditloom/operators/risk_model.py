"""Charge-off model: trained on settled older loans, applied to settled recent ones.

Training and scoring are Spark ML pipelines, so feature statistics, model
fitting and scoring all run distributed; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.cleaning import normalized_status
from creditloom.sources.storage import checkpoint_dir

NUMERIC_FEATURES = (
    "loan_amount", "funded_amount", "term_months", "interest", "installment",
    "employment_length", "annual_income", "total_high_credit_limit", "delinquency_2yrs",
    "public_records", "public_record_bankruptcies", "inquiry_last_6months",
)
CATEGORICAL_FEATURES = ("grade", "sub_grade", "home_ownership", "purpose",
                        "verification_status", "application_type")
SPLIT_DATE = dt.date(2019, 1, 1)


def charge_off_label(status: str = "loan_status"):
    """1 for charged off or defaulted, 0 for fully paid, NULL for loans still running."""
    s = normalized_status(F.col(status))
    return F.when(s.isin("charged off", "default"), 1.0).when(s == "fully paid", 0.0)


def labelled_loans(loans: DataFrame, accounts: DataFrame, defaulters: DataFrame) -> DataFrame:
    """One row per settled loan with its features, label and issue date.

    A loan's rows must all carry the same label, or the loan is left out.
    Feature values of repeated rows are reduced per loan id before the
    joins, so every join is one-to-one on the loan id.
    """
    per_loan = _loan_features(loans)
    settled = per_loan.where(
        (F.col("lo") == F.col("hi")) & (F.col("labelled") == F.col("rows"))
    ).withColumnRenamed("lo", "label").drop("hi", "labelled", "rows")
    return _with_history(settled, accounts, defaulters)


def _loan_features(loans: DataFrame) -> DataFrame:
    """One row per loan: its features, its issue date and how far its rows agree on the label."""
    loan_rows = loans.where(F.col("loan_id").isNotNull()).withColumn("label", charge_off_label())
    return loan_rows.groupBy("loan_id").agg(
        F.min("label").alias("lo"), F.max("label").alias("hi"),
        F.count("label").alias("labelled"), F.count(F.lit(1)).alias("rows"),
        F.min("issue_date").alias("issue_date"),
        *[F.max(c).alias(c) for c in ("loan_amount", "funded_amount", "term_months",
                                       "interest", "installment", "purpose")])


def _with_history(per_loan: DataFrame, accounts: DataFrame, defaulters: DataFrame) -> DataFrame:
    """Add the features of each loan's account and credit-history rows."""
    acc = accounts.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        *[F.max(c).alias(c) for c in ("grade", "sub_grade", "home_ownership",
                                       "verification_status", "application_type",
                                       "employment_length", "annual_income",
                                       "total_high_credit_limit")])
    hist = defaulters.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        *[F.max(c).alias(c) for c in ("delinquency_2yrs", "public_records",
                                       "public_record_bankruptcies", "inquiry_last_6months")])
    return per_loan.join(acc, "loan_id", "left").join(hist, "loan_id", "left")


def _prepared(df: DataFrame) -> DataFrame:
    cast = [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]
    cats = [F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL_FEATURES]
    return df.select("loan_id", "label", "issue_date", *cast, *cats)


def charge_off_pipeline() -> Pipeline:
    imputed = [f"{c}_filled" for c in NUMERIC_FEATURES]
    indexed = [f"{c}_index" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=list(NUMERIC_FEATURES), outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed,
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           standardization=True),
    ])


def train_charge_off_model(labelled: DataFrame, model_path: str,
                           split: dt.date | None = SPLIT_DATE) -> PipelineModel:
    """Fit on loans issued before ``split`` (None: on all) and save the fitted pipeline.

    Every stage reads the training rows, so they are computed once and kept.
    """
    train = _prepared(labelled)
    if split is not None:
        train = train.where(F.col("issue_date") < F.lit(split))
    checkpoint_dir(labelled.sparkSession)
    model = charge_off_pipeline().fit(train.checkpoint())
    model.write().overwrite().save(model_path)
    return model


def score_charge_off(labelled: DataFrame, model_path: str,
                     split: dt.date = SPLIT_DATE) -> DataFrame:
    """Load the saved pipeline and score every settled loan issued on or after ``split``."""
    model = PipelineModel.load(model_path)
    recent = _prepared(labelled).where(F.col("issue_date") >= F.lit(split))
    scored = model.transform(recent)
    return scored.select(
        "loan_id", vector_to_array("probability")[1].alias("default_probability"))


def expected_losses(owed: DataFrame, loans: DataFrame, accounts: DataFrame, defaulters: DataFrame,
                    model_path: str) -> DataFrame:
    """Chance of a charge-off times the amount still owed, for each loan of ``owed``.

    ``owed`` has loan_id and owed_amount, one row per running loan.
    """
    running = _loan_features(loans).withColumn("label", F.lit(None).cast("double")).join(
        owed.select("loan_id"), "loan_id", "left_semi")
    scored = PipelineModel.load(model_path).transform(
        _prepared(_with_history(running, accounts, defaulters)))
    chances = scored.select(
        "loan_id", vector_to_array("probability")[1].alias("default_probability"))
    return chances.join(owed, "loan_id").select(
        "loan_id", "default_probability", "owed_amount",
        (F.col("default_probability") * F.col("owed_amount")).alias("expected_loss"))
