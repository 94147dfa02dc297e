"""Tables are read whole however they are stored, restarts lose nothing, and only clean messages count."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from murai.functions.payload import decode_payload, normalize_json
from murai.plans import streams
from tests.conftest import rows_of


def test_topic_table_stored_as_a_folder_is_read_whole(spark, tables_dir, tmp_path):
    spark.read.parquet(f"{tables_dir}/topic_records.parquet").repartition(3).write.parquet(f"{tmp_path}/topic_records.parquet")
    assert rows_of(streams.read_post_stream(spark, str(tmp_path))) == rows_of(streams.read_post_stream(spark, tables_dir))


# Lines made up for this test: valid ones with their compact form, then invalid ones.
@pytest.mark.parametrize("line, compact", [
    ('{"text":"a","id":1,"text":"b"}', '{"text":"a","id":1,"text":"b"}'), ('[1 , {"a" : [ ]}]', '[1,{"a":[]}]'),
    ('{"n":12345678901234567890123456789012345678901234}', '{"n":12345678901234567890123456789012345678901234}'),
    (' {"n": 1e400,\t"m":-0.10 }', '{"n":1e400,"m":-0.10}'), ('{"s":"\\ud800 x"}', '{"s":"\\ud800 x"}'), ('" a \\" b "', '" a \\" b "'),
    ("null", "null"), ("{'a':1}", None), ('{"a":NaN}', None), ('{"a":01}', None), ('{"a":"\t"}', None), ('{"a":1,}', None),
    ("", None), (None, None), ('{"a":"x}', None), ('{"a" 1}', None), ("{} {}", None)])
def test_valid_json_keeps_its_values(spark, line, compact):
    assert spark.createDataFrame([(line,)], "line string").select(normalize_json("line")).first()[0] == compact


def test_invalid_bytes_go_and_real_characters_stay(spark):
    # Deliberately corrupted byte strings, made up for this test.
    values = [b"a\xef\xbf\xbd\xff", b"\xc3\xa9\xc3(", b"\xed\xa0\x80x", "中😀".encode() + b"\xf0\x9f", b"", None]
    rows = spark.createDataFrame([(v,) for v in values], "value binary").select(decode_payload("value").alias("t")).collect()
    assert [r.t for r in rows] == ["a�", "é(", "x", "中😀", "", None]
