"""Customer versions and campaign tables over deliveries in any cut.  Customers here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pandas.testing import assert_frame_equal
from pyspark.sql import functions as F

from creditloom.operators import reports
from creditloom.operators.star import star_from_feeds
from creditloom.plans import campaign_gold
from creditloom.plans.campaign_gold import BORROWER_CAMPAIGN, PREMIUM_CAMPAIGN, CampaignStore
from creditloom.plans.customer_history import CustomerHistory
from creditloom.plans.deliveries import DeliveryStore
from creditloom.sources.feeds import FEEDS, LOAN_BOOK_FEEDS, read_feed

DAY = dt.date(2021, 4, 1)


def test_campaign_tables_after_each_delivery(spark, odd, tmp_path, monkeypatch):
    feeds = {name: read_feed(spark, odd, name).withColumn("at", F.monotonically_increasing_id())
             for name in LOAN_BOOK_FEEDS}
    store = DeliveryStore(spark, str(tmp_path / "store"))
    campaigns = CampaignStore(store)
    with pytest.raises(LookupError):
        campaigns.read(BORROWER_CAMPAIGN)
    for number in range(3):
        # Equal rows fall into different deliveries, and loans are apart from their matches.
        store.load(str(number), {name: feed.where(F.pmod(F.xxhash64("at"), F.lit(3)) == number).drop("at")
                                 for name, feed in feeds.items()}, dt.datetime(2021, 4, 1 + number))
        if number == 1:  # a stop between the tables and the record that names them
            with monkeypatch.context() as m:
                m.setattr(campaign_gold, "append_record", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    campaigns.refresh()
        campaigns.refresh()
        campaigns.refresh()
        so_far = tmp_path / f"so-far-{number}"
        for name, feed in feeds.items():
            (feed.where(F.pmod(F.xxhash64("at"), F.lit(3)) <= number).drop("at").coalesce(1)
             .write.parquet(f"{so_far}/{name}.parquet"))
        star = star_from_feeds(spark, str(so_far))
        for table, whole in ((BORROWER_CAMPAIGN, reports.borrower_campaign(star)),
                             (PREMIUM_CAMPAIGN, reports.premium_campaign(star))):
            grain = list(table.grain)
            found = campaigns.read(table).select(*whole.columns).toPandas().sort_values(grain)
            assert_frame_equal(found.reset_index(drop=True),
                               whole.toPandas().sort_values(grain).reset_index(drop=True))
    assert len(found) > 0


def test_customer_versions(spark, tmp_path):
    def feed(*rows):
        return spark.createDataFrame(rows, FEEDS["loan_customer_data"])

    ana = ("C1", "M1", "Ana", "Lee", "FALSE", 30, "CA", "USA")
    moved = (*ana[:6], "NY", "USA")
    bo = ("C2", "M2", None, "Ray", "TRUE", None, "TX", "USA")
    history = CustomerHistory(spark, str(tmp_path))
    assert history.load("a", feed(ana, ana, ("C3", None, "No", "Id", None, 1, "CA", "USA")), DAY)
    assert history.load("b", feed(moved, bo), DAY + dt.timedelta(1))
    assert not history.load("a", feed(bo), DAY)
    assert history.load("c", feed(moved, bo), DAY + dt.timedelta(2))  # nothing changed
    assert history.load("d", feed(ana), DAY + dt.timedelta(3))
    found = [(r.member_id, r.version, r.state, (r.valid_from - DAY).days,
              r.valid_to and (r.valid_to - DAY).days, r.is_current)
             for r in history.read().orderBy("member_id", "version").collect()]
    assert found == [("M1", 1, "CA", 0, 1, False), ("M1", 2, "NY", 1, 3, False),
                     ("M1", 3, "CA", 3, None, True), ("M2", 1, "TX", 1, None, True)]


def test_no_customers(spark, tmp_path):
    history = CustomerHistory(spark, str(tmp_path))
    with pytest.raises(LookupError):
        history.read()
    history.load("a", spark.createDataFrame([], FEEDS["loan_customer_data"]), DAY)
    assert history.read().count() == 0
