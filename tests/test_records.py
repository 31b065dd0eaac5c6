"""Topic records: keys, length ids and JSON posts, on hand-written rows."""

import pytest
from pyspark.sql import functions as F

from postmood.operators import records as rc


def test_json_post_rules(spark):
    # Payloads made up for the test; one per rule of the English-post reader.
    payloads = [
        (1, '{"id":7,"text":"Good day!","lang":"en"}', (7, "good day")),
        (2, '{"id":7,"text":"bon","lang":"fr"}', None),
        (3, '{"id":7,"text":"x"}', None),
        (4, '{"id":7,"lang":"en"}', None),
        (5, '{"id":7,"text":5,"lang":"en"}', None),
        (6, '{"id":"7","text":"x","lang":"en"}', None),
        (7, "{bad", None),
        (8, '  {"lang":"en","text":"\\ud83d\\ude00 Hi","id":-3}  ', (-3, "hi")),
        (9, '{"id":7.0,"text":"x","lang":"en"}', None),
        (10, '{"id":1e3,"text":"x","lang":"en"}', None),
        (11, '{"id":99999999999999999999,"text":"x","lang":"en"}', None),
        (12, '{"id":7,"text":"x","lang":"en"}}', None),
        (13, '[{"id":7,"text":"x","lang":"en"}]', None),
        (14, "null", None),
        (15, "", None),
        (16, '{"ID":7,"text":"x","lang":"en"}', None),
        (17, '{"id":7,"text":null,"lang":"en"}', None),
        (18, "{'id':1}", None),
        (19, '{"id":9223372036854775807,"text":"a{b}","lang":"en","user":{"id":1}}', (9223372036854775807, "ab")),
        (20, '{"id":7,"text":"x","lang":"EN"}', None),
        (21, '{"id":7,"id":8,"text":"x","lang":"en"}', None),
        (22, '{"id":7,"text":"x","lang":"en"} {"id":8}', None),
        (24, '{"id":7,"text":"x","lang":"en","user":{"a":1,"a":2}}', (7, "x")),
        (25, '{"id":7.0,"text":"x","lang":"en","user":{"a":1,"a":2}}', None),
        (26, '{"id":"7","text":"x","lang":"en","u":1,"u":2}', None),
        (27, '{"id":7,"text":"x","text":"y","lang":"en","u":1,"u":2}', None),
        (28, '{"id":7,"text":"x","lang":"en","u":1,"u":2} {"id":8}', None),
        (29, '{"id":7,"text":"x","lang":"en","u":1,"u":2} x}', None),
        (31, "{'id':7,'text':'x','lang':'en','u':1,'u':2}", None),
        (32, "{'id':7,'text':'x','lang':'en'}", None),
        (30, '{"id":7,"text":"x","lang":"en","u":{"a":1,"a":}}', None),
        (23, '\t{"id":-0,"text":"Ok","lang":"en","n":[1,{"a":"}"}]}\n', (0, "ok")),
    ]
    df = spark.createDataFrame([(o, p) for o, p, _ in payloads], "msg_offset long, payload string")
    kept = {r["msg_offset"]: (r["id"], r["clean_text"]) for r in rc.json_post_records(df).collect()}
    rejected = {r["msg_offset"] for r in rc.json_post_rejects(df).collect()}
    for offset, _, want in payloads:
        if want is None:
            assert offset not in kept and offset in rejected, offset
        else:
            assert kept.get(offset) == want and offset not in rejected, offset


def test_raw_record_keys(spark):
    rows = [
        (0, "123:0", "Hello"), (1, "123", "Hi"), (2, " 123:0", "x"), (3, "abc:1", "x"), (4, None, "x"),
        (5, "-5:2", ""), (6, "99999999999999999999:0", "x"), (7, "42:0", None), (8, "7:1:2", "A-b"),
    ]
    df = spark.createDataFrame(
        [(0, o, k, v) for o, k, v in rows], "msg_partition int, msg_offset long, msg_key string, msg_value string"
    )
    got = {r["msg_offset"]: (r["id"], r["clean_text"]) for r in rc.raw_message_records(df).collect()}
    assert got == {0: (123, "hello"), 1: (123, "hi"), 5: (-5, ""), 8: (7, "ab")}


def test_length_id_counts_utf16_units(spark):
    df = spark.createDataFrame(
        [(0, 0, "The best well-known café 😀"), (0, 1, None), (0, 2, "")],
        "msg_partition int, msg_offset long, msg_value string",
    )
    got = {r["msg_offset"]: r["id"] for r in rc.length_id_records(df).collect()}
    assert got == {0: 27, 2: 0}
    assert df.filter(F.col("msg_offset") == 0).select(F.length("msg_value")).first()[0] == 26


@pytest.mark.parametrize("text,line", [
    ("i love  great phone tech", "(1,i love  great phone tech,0.33333334,0.0,positive)"),
])
def test_result_line_golden(spark, text, line):
    from postmood.functions.render import result_line

    df = spark.createDataFrame([(1, text, 2 / 6, 0.0, "positive")], "id long, t string, p double, n double, l string")
    got = df.select(result_line(F.col("id"), F.col("t"), F.col("p"), F.col("n"), F.col("l"))).first()[0]
    assert got == line


def test_result_line_floats_and_breaks(spark):
    from postmood.functions.render import result_line

    df = spark.createDataFrame(
        [(2, "a\r\nb\tc", 1 / 2000, None, "negative"), (3, "", 1.0, 1.0, "positive")],
        "id long, t string, p double, n double, l string",
    )
    got = [r[0] for r in df.select(result_line(F.col("id"), F.col("t"), F.col("p"), F.col("n"), F.col("l"))).collect()]
    assert got == ["(2,a  b\tc,5.0E-4,NaN,negative)", "(3,,1.0,1.0,positive)"]
