import json
import time
import uuid

import pytest
from pyspark.sql import functions as F

from murai.plans import streams as st
from murai.plans import training as tr
from murai.schemas import POST_SCHEMA
from murai.sources.tables import read_table
from tests.conftest import rows_of


def test_read_post_stream_equals_table_and_restarts_cleanly(spark, tables_dir, tmp_path):
    root = str(tmp_path / "t")
    first = rows_of(st.read_post_stream(spark, tables_dir, root))
    again = rows_of(st.read_post_stream(spark, tables_dir, root))
    want = rows_of(read_table(spark, tables_dir, "topic_records").select("topic_partition", "record_offset",
                                                                         "record_ts", "value"))
    assert first == want == again


def test_land_raw_rolls_files(spark, odd_dir, tmp_path):
    root = str(tmp_path / "l")
    landed = st.land_raw(spark, odd_dir, root)
    per_file = landed.groupBy("file_name").agg(F.count("*").alias("n"), F.max("line_no").alias("m")).collect()
    assert all(r.n == r.m <= 10_000 and r.file_name.startswith("FlumeData.") for r in per_file)
    assert all(r.file_name[len("FlumeData."):].isdigit() for r in per_file)
    again = st.land_raw(spark, odd_dir, root)
    assert again.count() == landed.count()


def test_publish_and_collect(spark, tables_dir, tmp_path):
    pub = st.publish_posts(spark, tables_dir, str(tmp_path / "p"))
    lines = read_table(spark, tables_dir, "feed_lines").filter("line <> ''")
    assert pub.count() == lines.count()
    st.publish_posts(spark, tables_dir, str(tmp_path / "p"))
    from murai.streaming.topic import read_records
    assert read_records(spark, str(tmp_path / "p" / "records")).count() == lines.count()
    out = st.collect_feed(spark, tables_dir, str(tmp_path / "c"))
    for r in out.limit(200).collect():
        assert "\\n" not in r.value and "\n" not in r.value
        parsed = json.loads(r.value)
        assert parsed["id"] == r.id
    back = out.select("id", F.from_json("value", POST_SCHEMA).alias("p")).select("id", "p.text")
    posts = read_table(spark, tables_dir, "post_feed").select("id", F.regexp_replace("text", "[\r\n]", " ").alias("text"))
    assert back.join(posts, ["id", "text"], "left_anti").count() == 0


def test_score_stream_runs_on_a_two_second_trigger(spark, tables_dir, tmp_path):
    from murai.sinks.collection import read_latest
    root = str(tmp_path / "rt")
    query = st.score_stream(spark, tables_dir, root, available_now=False)
    try:
        query.processAllAvailable()
        assert query.lastProgress is not None
    finally:
        query.stop()
    batch_docs = st.score_stream(spark, tables_dir, str(tmp_path / "batch"))
    assert rows_of(read_latest(spark, f"{root}/scored/table=sentiment").select(*batch_docs.columns)) == rows_of(batch_docs)


def test_score_stream_with_compaction_reads_the_same(spark, tables_dir, tmp_path):
    plain = st.score_stream(spark, tables_dir, str(tmp_path / "a"), compact_every=None)
    folded = st.score_stream(spark, tables_dir, str(tmp_path / "b"), compact_every=1)
    assert (tmp_path / "b" / "scored" / "table=sentiment" / "_snapshots").exists()
    assert rows_of(folded) == rows_of(plain)


def test_a_failed_request_fails_the_batch(spark, tables_dir):
    from murai.plans.collections import write_json_batches

    def refuse(body):
        raise ConnectionError("refused")

    with pytest.raises(Exception, match="refused"):
        write_json_batches(spark, tables_dir, sender=refuse).count()


def test_feed_reaches_the_fact_table_once(spark, odd_dir, tmp_path):
    from murai.operators.documents import flatten_posts
    from murai.operators.filters import filter_feed
    root = str(tmp_path / "f")
    fact = rows_of(st.feed_to_warehouse(spark, odd_dir, root))
    posts = filter_feed(read_table(spark, odd_dir, "post_feed").filter("id IS NOT NULL"))
    line = F.regexp_replace(F.to_json(F.struct(*POST_SCHEMA.fieldNames())), r"(?<!\\)((?:\\\\)*)\\[nr]", "$1 ")
    spaced = posts.select(F.from_json(line, POST_SCHEMA).alias("p")).select("p.*")
    assert fact == rows_of(flatten_posts(spaced))
    assert rows_of(st.feed_to_warehouse(spark, odd_dir, root)) == fact
    assert st.feed_to_warehouse(spark, odd_dir, root, publish_id=2).count() == 2 * len(fact)


def test_a_warm_micro_batch_is_one_write_and_one_commit(spark, tables_dir, tmp_path):
    from murai.operators.forest import load_forest
    from murai.plans.inputs import lexicon_sets
    from murai.sinks.collection import read_latest
    from murai.streaming.scoring import score_batch
    records = read_table(spark, tables_dir, "topic_records").limit(120).persist()
    forest, lexicon = load_forest(spark, tr.trained_model(spark, tables_dir).path), lexicon_sets(spark, tables_dir)
    seconds = []
    for batch_id in range(6):
        started = time.perf_counter()
        score_batch(records, batch_id, lexicon, forest, str(tmp_path))
        seconds.append(time.perf_counter() - started)
    print("seconds per micro-batch:", [round(s, 2) for s in seconds])
    assert len(list(tmp_path.glob("_commits/*.parquet"))) == 6
    docs = read_latest(spark, str(tmp_path / "table=sentiment"))
    assert docs.count() > 90 and {r["_version_"] for r in docs.collect()} == {5}


def test_landing_files_are_named_at_the_same_time(spark, tmp_path, monkeypatch):
    from threading import Barrier
    from murai.streaming import landing
    opened, together, move = tmp_path / "_open" / "1", Barrier(3, timeout=20), landing.move_file
    for name in "abc":
        (opened / f"open_name={name}.tmp").mkdir(parents=True)
        (opened / f"open_name={name}.tmp" / "part-0.txt").write_text(name)

    def wait_and_move(*args):
        together.wait()
        move(*args)

    monkeypatch.setattr(landing, "move_file", wait_and_move)
    landing.name_files(spark, str(tmp_path), str(opened))
    assert [(tmp_path / name).read_text() for name in "abc"] == ["a", "b", "c"]
