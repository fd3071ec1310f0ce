"""Hand-built inputs for the rules that are easy to get wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logpolicy.functions.adf_text import relabel_costs, strip_markers
from logpolicy.functions.numbers import parse_decimal, parse_whole, plain_double
from logpolicy.operators.candidates import expand_candidates
from logpolicy.operators.evaluate import REPORT_COLUMNS, ips_weight, match_predictions, parse_predictions, policy_report
from logpolicy.operators.examples import log_to_adf
from logpolicy.operators.export import example_records, parse_records, validate_records
from logpolicy.operators.prepare import clean_log, current_rows
from logpolicy.operators.propensity import empirical_propensity
from logpolicy.sources.adf import read_adf, write_adf
from logpolicy.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)


def log_frame(spark, rows):
    """Rows of (id, outcome, action, segment, balance, size_a, size_b, ticket, price, slot, channel)."""
    full = [(r[0], *r[1:], T0, T0 + dt.timedelta(minutes=i), "f.csv") for i, r in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["decision_log"])


# A small invented log: row 5 has no segment and is dropped by cleaning.
WORKED = [
    (1, "0", "3", "male", None, "1", "0", "X 100", "8.5", None, "S"),
    (2, "1", "1", "female", "40", "0", None, "Y 200", "60", "B 7", "C"),
    (3, "1", "2", "female", None, "0", "2", "300", "20.25", None, None),
    (4, None, "3", "male", "31.5", "0", "0", "400", None, None, "Q"),
    (5, "1", "1", None, "50", "0", "0", "500", "90", "A1", "S"),
]

EXPECTED_TEXT = (
    "shared 1|s segment_male balance:24.0 size_a:1 size_b:0 \n"
    "|a price:60.0 |i 1 \n"
    "|a price:20.25 |i 2 \n"
    "3:1:0.5 |a ticket_X100 slot_unknown channel_S price:8.5 |i 3 \n"
    "\n"
    "shared 2|s segment_female balance:40.0 size_a:0 size_b:0 \n"
    "1:-1:0.25 |a ticket_Y200 slot_B7 channel_C price:60.0 |i 1 \n"
    "|a price:20.25 |i 2 \n"
    "|a price:8.5 |i 3 \n"
    "\n"
    "shared 3|s segment_female balance:23.0 size_a:0 size_b:2 \n"
    "|a price:60.0 |i 1 \n"
    "2:-1:0.25 |a ticket_300 slot_unknown channel_unknown price:20.25 |i 2 \n"
    "|a price:8.5 |i 3 \n"
    "\n"
    "shared 4|s segment_male balance:31.5 size_a:0 size_b:0 \n"
    "|a price:60.0 |i 1 \n"
    "|a price:20.25 |i 2 \n"
    "3:1:0.5 |a ticket_400 slot_unknown channel_Q  |i 3 \n"
    "\n"
)


def test_worked_example_is_byte_exact(spark, tmp_path):
    clean = clean_log(current_rows(log_frame(spark, WORKED)))
    out = str(tmp_path / "adf")
    write_adf(log_to_adf(clean).orderBy("decision_id"), out, single_file=True)
    text = "".join(p.read_text() for p in sorted((tmp_path / "adf").glob("part-*")))
    assert text == EXPECTED_TEXT


def test_round_trip_inverts_writing(spark, tmp_path):
    clean = clean_log(current_rows(log_frame(spark, WORKED)))
    out = str(tmp_path / "adf")
    write_adf(log_to_adf(clean).repartition(3), out)
    back = read_adf(spark, out).select("decision_id", "action_index", "action_chosen", "cost", "prob", "s", "a", "i")
    cands = expand_candidates(clean).select(*back.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, cands.collect()))


def test_every_decision_has_k_candidates_in_order(spark):
    clean = clean_log(current_rows(log_frame(spark, WORKED + [(6, "1", "4", "male", "1", "0", "0", "t", "1", None, "S")])))
    rows = expand_candidates(clean).repartition(7).groupBy("decision_id").agg(
        F.array_sort(F.collect_list("action_index")).alias("pos"), F.sum("action_chosen").alias("chosen")).collect()
    assert all(r.pos == [0, 1, 2] for r in rows)
    assert {r.decision_id: r.chosen for r in rows}[6] == 0


def test_latest_delivery_wins_and_copies_collapse(spark):
    rows = [(1, "0", "1", "male", "1", "0", "0", "t", "1", None, "S", T0, T0, "a"),
            (1, "1", "2", "male", "1", "0", "0", "t", "1", None, "S", T0, T0 + dt.timedelta(days=3), "b"),
            (1, "1", "2", "male", "1", "0", "0", "t", "1", None, "S", T0, T0 + dt.timedelta(days=3), "b")]
    cur = current_rows(spark.createDataFrame(rows, SCHEMAS["decision_log"])).collect()
    assert len(cur) == 1 and cur[0].outcome == "1" and cur[0].source_file == "b"


def test_strict_number_parsing(spark):
    vals = [" 31", "45.", ".5", "-1", "+2", "NaN", "1e2", "1,024.50", "$12", "two", "", None, " 8.05 "]
    out = spark.createDataFrame([(v,) for v in vals], "v string").select(
        parse_decimal(F.col("v")).alias("d"), parse_whole(F.col("v")).alias("w")).collect()
    assert [r.d for r in out] == [31.0, 45.0, 0.5, -1.0, 2.0, None, None, None, None, None, None, None, 8.05]
    assert [r.w for r in out] == [31, None, None, -1, 2, None, None, None, None, None, None, None, None]


def test_plain_double_never_uses_exponent(spark):
    vals = [24.0, 8.5, 0.0, 1e-4, 1.5e-7, 1e7, 1.2345678e9, 123456789012.5, -2.5e-5, 0.595]
    out = spark.createDataFrame([(v,) for v in vals], "x double").select(plain_double(F.col("x")).alias("s")).collect()
    assert [r.s for r in out] == ["24.0", "8.5", "0.0", "0.0001", "0.00000015", "10000000.0", "1234567800.0",
                                  "123456789012.5", "-0.000025", "0.595"]


def test_relabel_law_and_marker_strip(spark):
    lines = ["1:1:0.5 |a x:1 |i 1 ", "1:0:0.5 |a x:0 |i 1 ", "|a price:1 $|i 2 $", "\x00shared 7|s a:1 $", "3:yes:0.2 |a"]
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    out = df.select(relabel_costs(strip_markers(F.col("v"))).alias("r")).collect()
    assert [r.r for r in out] == ["1:-1:0.5 |a x:1 |i 1 ", "1:1:0.5 |a x:0 |i 1 ", "|a price:1 |i 2 ", "shared 7|s a:1 ",
                                  "3:yes:0.2 |a"]


def test_prediction_lines_that_do_not_parse_are_dropped(spark):
    vals = ["", "2", "x 5", "1 5\r", "3 6", " 0  7", "0 8 extra", "1 99999999999999999999"]
    df = spark.createDataFrame([(1, "test", "f", i, v) for i, v in enumerate(vals)], SCHEMAS["predictions"])
    out = parse_predictions(df).orderBy("line_no").collect()
    assert [(r.action_index, r.decision_id) for r in out] == [(1, 5), (3, 6), (0, 8)]


def test_prediction_lines_are_compared_with_each_pattern_once(spark, capsys):
    parse_predictions(spark.range(9).selectExpr("1 AS n", "'test' AS pred_type", "concat('0 ', id) AS value")).explain()
    plan = capsys.readouterr().out
    assert plan.count("RLIKE") == 2 and "regexp_replace" not in plan


def test_record_lines_are_split_once(spark, capsys):
    text = "shared 7|s x:1.5 y:z \n|a price:3 |i 1 \n2:-1:0.25 |a price:4 |i 2 \n|a |i 2 "
    rows = parse_records(spark.createDataFrame([("f", 1, text)], "source_file string, first_line long, text string"))
    assert [(r.action_index, r.action_chosen, r.cost, r.prob, r.a[0].value) for r in rows.collect()] == [(0, 0, None, None, 3.0), (1, 1, -1.0, 0.25, 4.0)]
    rows.explain()
    assert capsys.readouterr().out.count("split(text") <= 2


# Golden report rows: N decisions, matched successes and failures, expected IPS loss and match rate.
GOLDEN = [
    (891, 134, 64, -0.235690, 0.222222), (891, 100, 27, -0.245791, 0.142536), (418, 58, 85, 0.193780, 0.342105),
    (891, 156, 91, -0.218855, 0.277217), (891, 171, 17, -0.518519, 0.210999), (418, 53, 84, 0.222488, 0.327751),
    (891, 163, 51, -0.377104, 0.240180), (891, 207, 2, -0.690236, 0.234568), (418, 63, 81, 0.129187, 0.344498),
    (891, 173, 45, -0.430976, 0.244669), (891, 271, 9, -0.882155, 0.314254), (418, 60, 99, 0.279904, 0.380383),
]


@pytest.mark.parametrize("n_dec,succ,fail,loss,rate", GOLDEN)
def test_report_arithmetic_matches_recorded_rows(spark, n_dec, succ, fail, loss, rate):
    logged = spark.createDataFrame(
        [("train", i, 0, -1 if i < succ else 1) for i in range(n_dec)], "split string, decision_id long, action_index int, cost int")
    preds = spark.createDataFrame([(1, "train", i, 0 if i < succ + fail else 1) for i in range(n_dec)],
                                  "n int, pred_type string, decision_id long, action_index int")
    row = policy_report(ips_weight(match_predictions(preds, logged), 3), logged).collect()[0]
    assert row.total_user == succ + fail and row.total_N == n_dec
    assert abs(row.avg_loss_only_matched - loss) < 5e-7 and abs(row.match_rate - rate) < 5e-7
    assert list(row.asDict()) == REPORT_COLUMNS


def test_no_match_gives_no_report_row(spark):
    logged = spark.createDataFrame([("test", 1, 0, 1)], "split string, decision_id long, action_index int, cost int")
    preds = spark.createDataFrame([(1, "test", 1, 2)], "n int, pred_type string, decision_id long, action_index int")
    assert policy_report(ips_weight(match_predictions(preds, logged), 3), logged).count() == 0


def test_propensities_sum_to_one(spark):
    clean = clean_log(current_rows(log_frame(spark, WORKED)))
    assert abs(sum(r.prob for r in empirical_propensity(clean, ["action", "channel"]).collect()) - 1) < 1e-12


def test_export_records_parse_and_validate(spark):
    # An invented export file: a good example, a junk line, an example missing action 2, and a last
    # example without its terminator, with blank-line runs and carriage returns.
    lines = ["shared 10|s segment_male balance:1.5 ", "|a price:2.0 |i 1 ", "1:-1:0.25 |a t_x price:3 |i 2 \r",
             "|a price:4.0 |i 3 ", "", "", "junk", "", "shared 11|s segment_female ", "|a price:2.0 |i 1 ",
             "|a price:4.0 |i 3 ", "\r", "shared 12|s ", "|a |i 1 ", "|a |i 2 ", "|a |i 3 "]
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(lines)], SCHEMAS["adf_export"])
    recs = example_records(df, chunk_lines=4)
    assert sorted((r.first_line, r.n_lines) for r in recs.collect()) == [(1, 4), (7, 1), (9, 3), (13, 4)]
    checks = {r.first_line: r for r in validate_records(recs).collect()}
    assert checks[1].valid and not checks[7].valid and not checks[9].valid and checks[13].valid
    assert checks[7].decision_id is None and checks[9].action_lines == 2
    parsed = {(r.decision_id, r.action_index): r for r in parse_records(recs).collect()}
    assert set(parsed) == {(10, 0), (10, 1), (10, 2), (11, 0), (11, 2), (12, 0), (12, 1), (12, 2)}
    chosen = parsed[(10, 1)]
    assert chosen.action_chosen == 1 and chosen.cost == -1.0 and chosen.prob == 0.25
    assert [(f.name, f.value) for f in chosen.a] == [("t_x", 1.0), ("price", 3.0)]
    assert [(f.name, f.value) for f in parsed[(10, 0)].s] == [("segment_male", 1.0), ("balance", 1.5)]
