import json
import re

from murai.plans import messages as mm
from murai.sources.tables import read_table


def _lines(spark, d):
    return {(r.file_name, r.line_no): r.line for r in read_table(spark, d, "feed_lines").collect()}


def _values(spark, d):
    return {(r.topic_partition, r.record_offset): r.value for r in read_table(spark, d, "topic_records").collect()}


def _scrub(line, repl=" "):
    return re.sub(r"(?<!\\)((?:\\\\)*)\\[nr]", lambda m: m.group(1) + repl, line)


def test_scrub_newlines_matches_python(spark, tables_dir):
    lines = _lines(spark, tables_dir)
    got = {(r.file_name, r.line_no): r.scrubbed for r in mm.scrub_newlines(spark, tables_dir).collect()}
    assert got == {k: _scrub(v) for k, v in lines.items()}
    assert any("\\n" in v for v in lines.values())


def test_scrub_newlines_keeps_escaped_backslash(spark):
    from murai.functions.payload import scrub_newlines
    df = spark.createDataFrame([(r'{"t":"a\nb\\nc\\\nd\r"}',)], "line string")
    out = df.select(scrub_newlines("line").alias("s"), scrub_newlines("line", "[ ]").alias("b")).first()
    assert out.s == r'{"t":"a b\\nc\\ d "}'
    assert out.b == r'{"t":"a[ ]b\\nc\\[ ]d[ ]"}'
    assert json.loads(out.s)["t"] == "a b\\nc\\ d "


def test_normalize_json_round_trips(spark, tables_dir):
    lines = _lines(spark, tables_dir)
    for r in mm.normalize_json(spark, tables_dir).collect():
        line = lines[(r.file_name, r.line_no)]
        try:
            want = json.loads(line)
        except ValueError:
            want = None
        if want is None or line.strip() == "":
            assert r.json is None
        else:
            assert "\n" not in r.json
            assert json.loads(r.json) == want


def test_decode_payload_drops_invalid_bytes(spark, tables_dir):
    values = _values(spark, tables_dir)
    got = {(r.topic_partition, r.record_offset): r.text for r in mm.decode_payload(spark, tables_dir).collect()}
    for k, v in values.items():
        assert got[k] == (None if v is None else bytes(v).decode("utf-8", "ignore"))


def test_extract_json_and_project(spark, tables_dir):
    values = _values(spark, tables_dir)
    got = {(r.topic_partition, r.record_offset): r.json for r in mm.extract_json(spark, tables_dir).collect()}
    projected = {(r.topic_partition, r.record_offset): r for r in mm.project_posts(spark, tables_dir).collect()}
    for k, v in values.items():
        text = None if v is None else bytes(v).decode("utf-8", "ignore")
        m = None if text is None else re.search(r"\{.+\}", text)
        assert got[k] == (m.group(0) if m else None)
        try:
            obj = json.loads(m.group(0)) if m else None
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            row = projected[k]
            want_id = obj.get("id") if isinstance(obj.get("id"), int) and not isinstance(obj.get("id"), bool) else None
            assert row.id == want_id
            assert row.text == (obj.get("text") if isinstance(obj.get("text"), str) else None)
        else:
            assert k not in projected


def test_read_posts_splits_rejects(spark, tables_dir):
    lines = _lines(spark, tables_dir)
    posts = mm.read_posts(spark, tables_dir)
    rejects = mm.read_posts_rejects(spark, tables_dir)
    assert posts.count() + rejects.count() == len(lines)
    by_key = {(r.file_name, r.line_no): r for r in posts.collect()}
    for k, line in lines.items():
        try:
            obj = json.loads(line)
        except ValueError:
            obj = None
        assert (k in by_key) == isinstance(obj, dict)
        if isinstance(obj, dict) and isinstance(obj.get("text"), str):
            assert by_key[k].text == obj["text"]


def test_read_posts_matches_sql(spark, tables_dir, odd_dir):
    from tests.conftest import assert_same_as_sql
    for d in (tables_dir, odd_dir):
        assert_same_as_sql(mm.read_posts(spark, d), mm.READ_POSTS_SQL, d)


def test_decode_keeps_a_real_replacement_character(spark):
    from murai.functions.payload import decode_payload
    df = spark.createDataFrame([(bytearray(b"a\xef\xbf\xbd\xff"),)], "v binary")
    assert df.select(decode_payload("v")).first()[0] == "a\ufffd"
