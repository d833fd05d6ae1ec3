"""Deliveries in any cut and order end in the fact of a whole load.  Feeds are made up or given tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditloom.operators import dimensions as dims
from creditloom.operators.star import star_from_feeds
from creditloom.plans import deliveries
from creditloom.plans.deliveries import DeliveryStore
from creditloom.plans.loader import GOLD_TABLES, LayerLoader
from creditloom.plans.publishing import publish_validated
from creditloom.sources.feeds import LOAN_BOOK_FEEDS, read_feed
from creditloom.sources.storage import TableStore
from tests.test_cardinality import _write_feeds

AT = dt.datetime(2021, 3, 31)


@pytest.mark.parametrize("seed", [1, 2])
def test_deliveries_add_up_to_a_whole_load(spark, odd, tmp_path, monkeypatch, seed):
    rng = random.Random(seed)
    feeds = {name: read_feed(spark, odd, name) for name in LOAN_BOOK_FEEDS}
    numbers = {name: rng.sample(range(3), 3) for name in feeds}
    # Equal rows may come with different deliveries, so they are told apart by their position.
    cuts = [{name: feed.withColumn("at", F.monotonically_increasing_id())
             .where(F.pmod(F.xxhash64("at", F.lit(seed)), F.lit(3)) == numbers[name][i]).drop("at")
             for name, feed in feeds.items()} for i in range(3)]
    store = DeliveryStore(spark, str(tmp_path))
    assert store.load("a", cuts[0], AT)
    with monkeypatch.context() as m:
        m.setattr(deliveries, "completed_facts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.load("b", cuts[1], AT)
    assert store.load("b", cuts[1], AT + dt.timedelta(1)) and not store.load("a", cuts[0], AT)
    assert store.load("c", cuts[2], AT + dt.timedelta(2))
    whole = Counter(map(tuple, star_from_feeds(spark, odd).fact.collect()))
    assert Counter(map(tuple, store.fact().collect())) == whole and whole
    like = dims.build_dimension(feeds["account_details"], dims.ACCOUNT, AT)
    accounts = store.dimension(dims.ACCOUNT, like)
    assert accounts.count() == feeds["account_details"].count()
    assert accounts.select("ingestion_date").distinct().count() == 3


def test_refused_gold_leaves_the_served_version(spark, tmp_path):
    loader = LayerLoader(spark, TableStore(str(tmp_path)), _write_feeds(spark, loans=2), at=AT)
    star = loader.current_star()
    name, builder, _, _ = GOLD_TABLES[0]
    table = builder(star)
    assert publish_validated(loader, name, table, "checked_campaign") == (0, True)
    served = spark.table("checked_campaign").collect()
    assert publish_validated(loader, name, table.union(table), "checked_campaign") == (2, False)
    assert spark.table("checked_campaign").collect() == served
    assert loader.store.read("gold", name).count() == len(served) == 1
