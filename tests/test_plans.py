"""Physical plans: scans read only what a job needs, and reports aggregate before shuffling."""

from murai.plans import posts as pp
from murai.plans import text_features as tf


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_two_columns_and_aggregates_map_side(spark, tables_dir):
    plan = _plan(tf.hourly_sentiment_totals(spark, tables_dir))
    assert "ReadSchema: struct<created_at:string,text:string>" in plan
    assert "partial_sum" in plan and "Python" not in plan


def test_hashtag_report_prunes_nested_fields(spark, tables_dir):
    plan = _plan(pp.daily_hashtag_counts(spark, tables_dir))
    assert "ReadSchema: struct<created_at:string,entities:struct<hashtags:array<struct<text:string>>>>" in plan
    assert "partial_count" in plan


def test_mentions_report_reads_only_handles(spark, tables_dir):
    plan = _plan(pp.top_mentioned_accounts(spark, tables_dir))
    assert "ReadSchema: struct<entities:struct<user_mentions:array<struct<screen_name:string>>>>" in plan
    assert "TakeOrderedAndProject" in plan
