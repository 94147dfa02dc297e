from collections import Counter

from murai.operators.documents import project_posts, with_time_keys
from murai.plans.reconcile import match_posts, reconcile_branches
from murai.sources.tables import read_table


def test_both_branches_agree_on_the_topic(spark, odd_dir, tmp_path):
    records = read_table(spark, odd_dir, "topic_records")
    posts = with_time_keys(project_posts(records)).filter("id IS NOT NULL").select("id", "date_id", "text").collect()
    dates, texts = {}, {r.id for r in posts if r.text is not None}
    for r in posts:
        dates[r.id] = min((d for d in (dates.get(r.id), r.date_id) if d is not None), default=None)
    rows, count = Counter(dates[r.id] for r in posts), Counter(dates.values())
    scored = Counter(dates[i] for i in texts)
    got = {r.date_id: (r.posts, r.fact_rows, r.loaded, r.scored) for r in reconcile_branches(spark, odd_dir, str(tmp_path)).collect()}
    assert got == {d: (count[d], rows[d], count[d], scored[d]) for d in count}


def test_posts_of_one_branch_only_are_found(spark):
    facts = spark.createDataFrame([(1, 20160502), (1, 20160501), (2, None), (None, 20160501)], "id long, date_id int")
    documents = spark.createDataFrame([("1", 20160503), ("3", 20160504)], "id string, date_id long")
    assert sorted(map(tuple, match_posts(facts, documents).collect())) == [
        ("1", 20160501, 2, True, True), ("2", None, 1, True, False), ("3", 20160504, 0, False, True)]
