"""Topic records in the shapes of Spark's Kafka source and sink."""

import datetime

from postmood.sources import topic


def test_kafka_source_rows_become_string_records(spark):
    # Rows made up for the test, in the Kafka source's schema.
    ts = datetime.datetime(2026, 3, 2)
    raw = spark.createDataFrame(
        [(b"1893:0", "Good day #x".encode(), "posts", 3, 17, ts), (None, None, "posts", 3, 18, ts),
         ("7:1".encode(), "café 😀".encode(), "posts", 0, 0, ts)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    got = sorted(map(tuple, topic.kafka_records(raw).collect()), key=lambda r: (r[0], r[1]))
    assert got == [
        (0, 0, "posts", "7:1", "café 😀", ts),
        (3, 17, "posts", "1893:0", "Good day #x", ts),
        (3, 18, "posts", None, None, ts),
    ]
    assert topic.kafka_records(raw).columns == ["msg_partition", "msg_offset", "topic", "msg_key", "msg_value", "produced_at"]


def test_records_take_the_kafka_sink_shape(spark, tmp_path):
    records = spark.createDataFrame([("1:0", "text"), ("1:1", "text")], "msg_key string, msg_value string")
    payload = topic.kafka_payload(records)
    assert payload.columns == ["key", "value"]
    assert sorted(map(tuple, payload.collect())) == [("1:0", "text"), ("1:1", "text")]
    path = str(tmp_path / "published")
    topic.publish_to_folder(records, path)
    assert sorted(map(tuple, topic.read_published(spark, path).collect())) == [("1:0", "text"), ("1:1", "text")]
