"""The headerless training file: line validation and the write/read round trip."""

import pytest

from postmood.sources import training_csv as tc


def test_line_validation(spark):
    # Lines made up for the test, each valid or invalid for one reason.
    lines = [
        (1, "7,i love  great,0.33333334,0.0,3,14,positive", True),
        (2, '8,"a, b",5.0E-4,NaN,2,4,negative', True),
        (3, '9,"",NaN,NaN,1,0,positive', True),
        (4, '10,"say ""hi""",0.5,0.5,2,9,positive', True),
        (5, "id,text,ratio_pos_words,ratio_neg_words,no_words,no_chars,label", False),
        (6, "11,x,0.5,0.5,1,1, negative", False),
        (7, "12,x,0.5,0.5,1.0,1,positive", False),
        (8, "\\N,x,0.5,0.5,1,1,positive", False),
        (9, "13,x,0.5,0.5,1,1,positive,extra", False),
        (10, "14,x,0.5,0.5,1,1", False),
        (11, "15,x,abc,0.5,1,1,positive", False),
        (12, "16,x,0.5,0.5,1,1,Positive", False),
        (13, "17,x,0.5,0.5,1,1,neutral", False),
        (14, "18,x,0.5,0.5,1,1,", False),
        (15, "19,x,,0.5,1,1,positive", False),
        (16, '20,"open quote,0.5,0.5,1,1,positive', False),
        (17, "99999999999999999999,x,0.5,0.5,1,1,positive", False),
        (18, "21,x,0.5,0.5,3000000000,1,positive", False),
        (19, "-22,  lead,1,0,2,6,positive", True),
    ]
    df = spark.createDataFrame([(n, line) for n, line, _ in lines], "line_no long, line string")
    good = {r["line_no"]: r for r in tc.parse_training_lines(df).collect()}
    bad = {r["line_no"] for r in tc.reject_training_lines(df).collect()}
    for n, _, valid in lines:
        assert (n in good) == valid and (n in bad) != valid, n
    assert good[2]["text"] == "a, b" and good[2]["ratio_pos_words"] == 5.0e-4 and good[2]["ratio_neg_words"] is None
    assert good[3]["text"] == "" and good[3]["ratio_pos_words"] is None
    assert good[4]["text"] == 'say "hi"'
    assert good[19]["id"] == -22 and good[19]["text"] == "  lead"
    model = {r["line_no"] for r in tc.training_rows(df).collect()}
    assert model == {1, 2, 4, 19} - {2}


def test_roundtrip_keeps_every_value(spark, tmp_path):
    rows = [
        (1, "", None, None, 1, 0, "positive"),
        (2, "  lead and trail  ", 0.25, 0.0, 4, 18, "positive"),
        (3, "tab\there\nnew line", 0.5, 0.5, 2, 18, "positive"),
        (4, 'comma, "quote"', 1.0, 0.0, 1, 14, "positive"),
        (5, "repeated  row", 0.0, 1.0, 3, 13, "negative"),
        (5, "repeated  row", 0.0, 1.0, 3, 13, "negative"),
        (-6, "x\r\ny", 5.0e-4, 0.33333334, 3, 4, "negative"),
    ]
    df = spark.createDataFrame(rows, tc.TRAINING_SCHEMA)
    path = str(tmp_path / "training_csv")
    tc.write_training_csv(df, path)
    back = sorted(tuple(r) for r in tc.read_training_csv(spark, path).collect())
    assert back == sorted(rows, key=lambda r: tuple(r))
    with pytest.raises(Exception):
        tc.write_training_csv(df, path)


def test_read_fails_on_malformed_record(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part-0.csv").write_text("1,x,0.5,0.5,1,1,positive\nnot-a-number,x,0.5,0.5,1,1,positive\n")
    with pytest.raises(Exception):
        tc.read_training_csv(spark, str(path)).collect()


def test_parse_runs_each_check_once(spark):
    df = spark.createDataFrame([(1, "7,x,0.5,0.5,1,1,positive")], "line_no long, line string")
    plan = tc.parse_training_lines(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_parse_job_quarantines_rejected_lines(spark, sf0001, tmp_path):
    from postmood.plans import training

    quarantine = str(tmp_path / "quarantine")
    valid = training.training_csv_parse(spark, sf0001, quarantine=quarantine)
    held = sorted(map(tuple, spark.read.parquet(quarantine).collect()))
    assert held == sorted(map(tuple, training.training_csv_rejects(spark, sf0001).collect()))
    total = spark.read.parquet(f"{sf0001}/training_lines.parquet").count()
    assert valid.count() + len(held) == total
