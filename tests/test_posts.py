import pytest

from murai.plans import posts as pp
from tests.conftest import assert_same_as_sql

CASES = [
    (pp.parse_created_at, pp.PARSE_CREATED_AT_SQL),
    (pp.local_time_keys, pp.LOCAL_TIME_KEYS_SQL),
    (pp.iso_utc, pp.ISO_UTC_SQL),
    (pp.strip_html, pp.STRIP_HTML_SQL),
    (pp.default_count, pp.DEFAULT_COUNT_SQL),
    (pp.join_entities, pp.JOIN_ENTITIES_SQL),
    (pp.document_key, pp.DOCUMENT_KEY_SQL),
    (pp.flatten_posts, pp.FLATTEN_POSTS_SQL),
    (pp.search_documents, pp.SEARCH_DOCUMENTS_SQL),
    (pp.split_invalid, pp.SPLIT_INVALID_SQL),
    (pp.filter_feed, pp.FILTER_FEED_SQL),
    (pp.daily_hashtag_counts, pp.DAILY_HASHTAG_COUNTS_SQL),
    (pp.top_mentioned_accounts, pp.TOP_MENTIONED_ACCOUNTS_SQL),
    (pp.posts_by_place_country, pp.POSTS_BY_PLACE_COUNTRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_same_as_sql(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), sql, odd_dir)
