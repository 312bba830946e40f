"""Backtest and text experiment: what they may learn from, and planted words that decide the label."""

from __future__ import annotations

import pandas as pd
from closecast.plans import models
from closecast.plans.features import feature_rows
from closecast.sources.tables import anchors_at


def test_backtest_knows_only_the_past(spark, sf0001):
    rows = feature_rows(spark, sf0001).where("domain = 'train'").toPandas()
    hours = anchors_at(spark, sf0001).horizon_hours
    got = models.backtest_over_time(spark, sf0001).toPandas().sort_values("quarter")
    quarter = rows.created_at.dt.to_period("Q").dt.start_time
    assert list(pd.to_datetime(got.quarter)) == sorted(quarter.unique())
    for r in got.itertuples():
        start = pd.Timestamp(r.quarter)
        known, mine = rows[rows.created_at + pd.Timedelta(hours=hours) <= start], rows[quarter == start]
        assert (r.train_rows, r.test_rows) == (len(known), len(mine)) and abs(r.positive_rate - mine.target.mean()) < 1e-9
        assert pd.isna(r.f1) == (known.target.nunique() < 2)
