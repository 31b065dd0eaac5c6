"""Every job with a SQL statement of its result, compared with DuckDB row for row.

The tables in ``odd`` hold nulls, repeated rows and repeated keys; ``sf0.001``
is a plain sample. Both sides run over the same Parquet files.
"""

import os

import pytest

from postmood.plans import (
    ingest,
    ingest_sql,
    opinion,
    opinion_sql,
    records,
    records_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.rowsets import difference, duckdb_over, duckdb_rows, spark_rows

JOBS = {
    "lexicon_scan": (scoring.lexicon_scan, scoring_sql.LEXICON_SCAN_SQL),
    "unmatchable_lexicon_entries": (scoring.unmatchable_lexicon_entries, scoring_sql.UNMATCHABLE_LEXICON_ENTRIES_SQL),
    "normalize_text": (scoring.normalize_text, scoring_sql.NORMALIZE_TEXT_SQL),
    "remove_stop_words": (scoring.remove_stop_words, scoring_sql.REMOVE_STOP_WORDS_SQL),
    "remove_stop_words_wildcard": (scoring.remove_stop_words_wildcard, scoring_sql.REMOVE_STOP_WORDS_WILDCARD_SQL),
    "tokenize_split": (scoring.tokenize_split, scoring_sql.TOKENIZE_SPLIT_SQL),
    "tokenize_letter_runs": (scoring.tokenize_letter_runs, scoring_sql.TOKENIZE_LETTER_RUNS_SQL),
    "lexicon_hit_counts": (scoring.lexicon_hit_counts, scoring_sql.LEXICON_HIT_COUNTS_SQL),
    "lexicon_join_hit_counts": (scoring.lexicon_join_hit_counts, scoring_sql.LEXICON_JOIN_HIT_COUNTS_SQL),
    "sentiment_ratios": (scoring.sentiment_ratios, scoring_sql.SENTIMENT_RATIOS_SQL),
    "sentiment_labels": (scoring.sentiment_labels, scoring_sql.SENTIMENT_LABELS_SQL),
    "length_features": (scoring.length_features, scoring_sql.LENGTH_FEATURES_SQL),
    "score_posts_to_training_table": (scoring.score_posts_to_training_table, scoring_sql.SCORE_POSTS_TO_TRAINING_TABLE_SQL),
    "score_posts_letter_runs": (scoring.score_posts_letter_runs, scoring_sql.SCORE_POSTS_LETTER_RUNS_SQL),
    "score_posts_wildcard_stops": (scoring.score_posts_wildcard_stops, scoring_sql.SCORE_POSTS_WILDCARD_STOPS_SQL),
    "batch_preview": (scoring.batch_preview, scoring_sql.BATCH_PREVIEW_SQL),
    "label_counts": (scoring.label_counts, scoring_sql.LABEL_COUNTS_SQL),
    "hashtag_sentiment": (scoring.hashtag_sentiment, scoring_sql.HASHTAG_SENTIMENT_SQL),
    "lexicon_token_matches": (scoring.lexicon_token_matches, scoring_sql.LEXICON_TOKEN_MATCHES_SQL),
    "training_csv_roundtrip": (scoring.training_csv_roundtrip, scoring_sql.TRAINING_CSV_ROUNDTRIP_SQL),
    "stream_training_sink": (streams.stream_training_sink, scoring_sql.STREAM_TRAINING_SINK_SQL),
    "hashtag_extract": (scoring.hashtag_extract, scoring_sql.HASHTAG_EXTRACT_SQL),
    "keyword_track": (ingest.keyword_track, ingest_sql.KEYWORD_TRACK_SQL),
    "phrase_match_counts": (ingest.phrase_match_counts, ingest_sql.PHRASE_MATCH_COUNTS_SQL),
    "hashtag_fanout": (ingest.hashtag_fanout, ingest_sql.HASHTAG_FANOUT_SQL),
    "message_keying": (ingest.message_keying, ingest_sql.MESSAGE_KEYING_SQL),
    "ingest_track_fanout": (ingest.ingest_track_fanout, ingest_sql.INGEST_TRACK_FANOUT_SQL),
    "topic_publish": (ingest.topic_publish, ingest_sql.TOPIC_PUBLISH_SQL),
    "ingest_fanout_stream": (streams.ingest_fanout_stream, ingest_sql.INGEST_FANOUT_STREAM_SQL),
    "fanout_then_score": (ingest.fanout_then_score, ingest_sql.FANOUT_THEN_SCORE_SQL),
    "topic_read": (records.topic_read, records_sql.TOPIC_READ_SQL),
    "raw_message_records": (records.raw_message_records, records_sql.RAW_MESSAGE_RECORDS_SQL),
    "length_id_records": (records.length_id_records, records_sql.LENGTH_ID_RECORDS_SQL),
    "json_post_records": (records.json_post_records, records_sql.JSON_POST_RECORDS_SQL),
    "json_post_rejects": (records.json_post_rejects, records_sql.JSON_POST_REJECTS_SQL),
    "result_lines": (records.result_lines, records_sql.RESULT_LINES_SQL),
    "score_join": (records.score_join, records_sql.SCORE_JOIN_SQL),
    "score_messages_by_length_id": (records.score_messages_by_length_id, records_sql.SCORE_MESSAGES_BY_LENGTH_ID_SQL),
    "message_training_csv": (records.message_training_csv, records_sql.MESSAGE_TRAINING_CSV_SQL),
    "training_csv_parse": (training.training_csv_parse, training_sql.TRAINING_CSV_PARSE_SQL),
    "training_csv_rejects": (training.training_csv_rejects, training_sql.TRAINING_CSV_REJECTS_SQL),
    "hash_split": (training.hash_split, training_sql.HASH_SPLIT_SQL),
    "label_index": (training.label_index, training_sql.LABEL_INDEX_SQL),
    "feature_index": (training.feature_index, training_sql.FEATURE_INDEX_SQL),
    "feature_vectors": (training.feature_vectors, training_sql.FEATURE_VECTORS_SQL),
    "phrase_sentiment_daily": (opinion.phrase_sentiment_daily, opinion_sql.PHRASE_SENTIMENT_DAILY_SQL),
    "lexicon_candidates": (opinion.lexicon_candidates, opinion_sql.LEXICON_CANDIDATES_SQL),
    "latest_post_labels": (streams.latest_post_labels, streams_sql.LATEST_POST_LABELS_SQL),
    "hashtag_trends": (streams.hashtag_trends, streams_sql.HASHTAG_TRENDS_SQL),
    "message_stream_once": (streams.message_stream_once, streams_sql.MESSAGE_STREAM_ONCE_SQL),
    "republish_missing_records": (records.republish_missing_records, records_sql.REPUBLISH_MISSING_RECORDS_SQL),
    "category_detection": (training.category_detection, training_sql.CATEGORY_DETECTION_SQL),
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_sql(spark, tables, name):
    folder, con = tables
    job, sql = JOBS[name]
    got = spark_rows(job(spark, folder))
    want = duckdb_rows(con, sql)
    assert sum(want.values()) > 0 or name in {"batch_preview"}, "statement returned nothing"
    diff = difference(got, want)
    assert not diff, diff
