import numpy as np
import pytest

from murai.operators.features import extract_features
from murai.plans import model_care as mc
from murai.plans.inputs import lexicon_sets
from murai.operators.documents import with_time_keys
from murai.schemas import FEATURE_NAMES
from murai.sources.tables import read_table
from tests.conftest import assert_same_as_sql


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_suggested_words_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_as_sql(mc.suggest_lexicon_words(spark, d), mc.SUGGEST_LEXICON_WORDS_SQL, d)


def test_drift_equals_a_comparison_at_every_value(spark, odd_dir):
    lexicon = lexicon_sets(spark, odd_dir)
    corpus = read_table(spark, odd_dir, "labeled_corpus").filter("sentiment IS NOT NULL AND text IS NOT NULL")
    posts = with_time_keys(read_table(spark, odd_dir, "post_feed")).filter("text IS NOT NULL AND date_id IS NOT NULL")
    known = extract_features(corpus.select("text"), lexicon).toPandas()
    seen = extract_features(posts.select("date_id", "text"), lexicon).toPandas()
    got = {(r.date_id, r.feature): r for r in mc.monitor_drift(spark, odd_dir).collect()}
    assert len(got) == 15 * seen.date_id.nunique()
    for (date, name), row in got.items():
        a, b = known[name].to_numpy(), seen[seen.date_id == date][name].to_numpy()
        gaps = [abs(np.mean(a <= x) - np.mean(b <= x)) for x in np.union1d(a, b)]
        assert row.posts == len(b) and name in FEATURE_NAMES
        assert np.allclose([row.live_mean, row.training_mean, row.distance], [b.mean(), a.mean(), max(gaps)])


def test_drift_without_training_rows_has_no_distance(spark):
    features = spark.createDataFrame([(20160501, *[1.0] * 15)], ["date_id", *FEATURE_NAMES])
    rows = mc.feature_drift(features, features.limit(0)).collect()
    assert len(rows) == 15 and all(r.distance is None and r.training_mean is None and r.posts == 1 for r in rows)
