"""Written model inputs, features of new issues from a reloaded bundle, and triage of open issues."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from closecast.models.bundle import Preprocessing, load_bundle
from closecast.operators import triage
from closecast.operators.features import MAGNITUDE_FEATURES
from closecast.plans import cleaning, features, models
from closecast.sources.tables import anchors_at, load, registry_at
from tests.conftest import duck, rows_of

KEY = ["repo", "issue_id"]


@pytest.fixture(scope="module")
def table(spark, sf001) -> pd.DataFrame:
    return models.train_features_table(spark, sf001).toPandas()


def issues(root: str) -> pd.DataFrame:
    """Cleaned issues with unscaled features, from the reference SQL."""
    con = duck(root)
    rows = con.execute(cleaning.CLEAN_ISSUES_SQL).df()[[*KEY, "created_at", "user_login", "author_association", "target", "domain"]]
    for sql in (features.TEXT_FEATURES_SQL, features.TIME_FEATURES_SQL):
        rows = rows.merge(con.execute(sql).df(), on=KEY)
    return rows


def test_table_follows_from_its_split(table, sf001):
    rows = issues(sf001)
    rows = rows[rows.domain == "train"].drop(columns=["domain"]).merge(table[[*KEY, "split"]], on=KEY)
    assert len(rows) == len(table)
    fitting = rows[rows.split != "test"]
    in_order = sorted(zip(fitting.created_at, fitting.repo, fitting.issue_id, fitting.user_login.fillna("")))
    counts = []
    for row in rows.fillna({"user_login": ""}).itertuples():
        mine = [r for r in in_order if r[3] == row.user_login != ""]
        if row.split == "test":
            counts.append(sum(r[0] <= row.created_at for r in mine))
        else:
            counts.append(sum(r[:3] < (row.created_at, row.repo, row.issue_id) for r in mine))
    rows["author_prior_count"] = counts
    fitting = rows[rows.split != "test"]
    for name in MAGNITUDE_FEATURES:
        rows[name] = (rows[name] - fitting[name].mean()) / (fitting[name].std(ddof=0) or 1)
    kinds = fitting.author_association.fillna("UNKNOWN")
    for prefix, seen, values in (("repo_", fitting.repo, rows.repo), ("aa_", kinds, rows.author_association.fillna("UNKNOWN"))):
        for value in sorted(seen.unique()):
            rows[prefix + value] = (values == value).astype(int)
    assert set(table.columns) == set(rows.columns) - {"created_at", "user_login", "author_association"}
    assert list(table.columns[:4]) == [*KEY, "split", "target"] and table.columns[-1] == "author_prior_count"
    columns = list(table.columns)
    assert rows_of(table, columns) == rows_of(rows, columns)


def test_reloaded_preprocessing_repeats_the_test_rows(spark, sf001, table, tmp_path):
    data = models.training_data(spark, sf001)
    Preprocessing(data.spec, data.history).save(f"{tmp_path}/saved")
    fitted = Preprocessing.load(spark, f"{tmp_path}/saved")
    test = features.feature_rows(spark, sf001).join(
        spark.createDataFrame(table[table.split == "test"][KEY]), KEY, "left_semi"
    )
    got = fitted.transform(test, KEY).toPandas().sort_values(KEY).reset_index(drop=True)
    want = table[table.split == "test"].sort_values(KEY).reset_index(drop=True)
    assert len(got) and (got[fitted.spec.feature_order] == want[fitted.spec.feature_order]).all(axis=None)


def test_new_issues_do_not_touch_each_other(spark, sf001, table):
    got = models.apply_features(spark, sf001)
    assert got.columns == [c for c in table.columns if c not in ("split", "target")]
    rows = issues(sf001)
    assert rows_of(got.toPandas(), KEY) == rows_of(rows[rows.domain == "ood"], KEY)
    data = models.training_data(spark, sf001)
    new = features.feature_rows(spark, sf001).where("domain = 'ood'")
    some = Preprocessing(data.spec, data.history).transform(new.where(F.crc32("issue_id") % 3 == 0), KEY).toPandas()
    every = got.toPandas().merge(some[KEY], on=KEY)
    assert rows_of(some, list(some.columns)) == rows_of(every, list(some.columns))


def test_open_issues(spark, sf001):
    got = models.triage_open_issues(spark, sf001).toPandas()
    want = duck(sf001).execute(cleaning.OPEN_ISSUES_SQL).df()
    columns = [*KEY, "title", "created_at", "hours_left"]
    assert len(want) and rows_of(got, columns) == rows_of(want, columns)
    assert got.p_close_7d.between(0, 1).all() and set(got.scope_caveat.dropna()) <= {"unseen_repo", "weak_slice"}
    # an issue's score does not depend on the other open issues
    bundle = load_bundle(spark, models.bundle_path(spark, sf001))
    few = triage.open_issues(load(spark, sf001, "issue_items")).where(F.crc32("issue_id") % 4 == 0)
    inputs = bundle.preprocessing.transform(few, [*KEY, "title", "created_at"])
    alone = triage.triage(inputs, bundle, registry_at(spark, sf001), anchors_at(spark, sf001)).toPandas()
    assert len(alone) and rows_of(alone, [*KEY, "p_close_7d"]) == rows_of(got.merge(alone[KEY], on=KEY), [*KEY, "p_close_7d"])
