import json

import pytest

from murai.plans import collections as cp
from murai.sinks.collection import append_versions, read_latest
from tests.conftest import assert_same_as_sql, rows_of

CASES = [
    (cp.upsert_documents, cp.UPSERT_DOCUMENTS_SQL),
    (cp.hourly_sentiment_counts, cp.HOURLY_SENTIMENT_COUNTS_SQL),
    (cp.search_sentiment_docs, cp.SEARCH_SENTIMENT_DOCS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_as_sql(job(spark, d), sql, d)


def test_upsert_is_idempotent_and_later_wins(spark, tmp_path):
    path = str(tmp_path / "c")
    a = spark.createDataFrame([("1", "old"), ("2", "keep")], "id string, text string")
    b = spark.createDataFrame([("1", "new")], "id string, text string")
    append_versions(a, path, 1)
    append_versions(b, path, 2)
    append_versions(b, path, 2)
    got = rows_of(read_latest(spark, path).select("id", "text"))
    assert got == [("1", "new"), ("2", "keep")]


def test_json_batches(spark, tables_dir):
    reqs = cp.write_json_batches(spark, tables_dir).collect()
    docs = cp.latest_documents(spark, tables_dir).count()
    assert sum(r.docs for r in reqs) == docs
    assert all(1 <= r.docs <= 100 for r in reqs)
    parsed = [d for r in reqs for d in json.loads(r.body)]
    assert len({d["id"] for d in parsed}) == docs
    assert all(d["created_at"].endswith("Z") for d in parsed if "created_at" in d)


def test_json_batches_in_one_partition(spark):
    from pyspark.sql import functions as F
    from murai.sinks.json_batches import json_requests
    docs = spark.range(250).select(F.col("id").cast("string").alias("id")).coalesce(1)
    sizes = sorted(r.docs for r in json_requests(docs, F.to_json(F.struct("id")), 100).collect())
    assert sizes == [50, 100, 100]


def test_compaction_keeps_the_latest_and_later_batches(spark, tmp_path):
    from murai.sinks.collection import compact, read_versions
    path = str(tmp_path / "c")
    for b, rows in enumerate([[("1", "a"), ("2", "b")], [("1", "a2")], [("3", "c")]], start=1):
        append_versions(spark.createDataFrame(rows, "id string, text string"), path, b)
    assert compact(spark, path) == 3
    assert read_versions(spark, path).count() == 3
    append_versions(spark.createDataFrame([("2", "b2")], "id string, text string"), path, 4)
    got = rows_of(read_latest(spark, path).select("id", "text"))
    assert got == [("1", "a2"), ("2", "b2"), ("3", "c")]
    append_versions(spark.createDataFrame([("2", "b2")], "id string, text string"), path, 4)
    assert rows_of(read_latest(spark, path).select("id", "text")) == got


def test_readers_open_the_folded_log_and_later_commits_only(spark, tmp_path, monkeypatch):
    from murai.sinks import commits
    monkeypatch.setattr(commits, "FOLD_AFTER", 8)
    log = commits.CommitLog(spark, str(tmp_path / "t"))
    for key in range(30):
        log.commit([key % 20], f"a{key:02d}")
    assert len(log._entries().inputFiles()) <= 10
    got = {r["key"]: r["attempt"] for r in log.current().collect()}
    assert got == {k: f"{k:012d}.a{k + 20 if k < 10 else k:02d}" for k in range(20)}
    assert log.has(3) and not log.has(20)
