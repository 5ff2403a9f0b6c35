from pyspark.sql import functions as F

from stratus.schemas import DELIVERY_LINES_SCHEMA, OBSERVATION_HEADER
from stratus.sources.text_feed import parse_lines, rejected_lines, valid_rows

GOOD = '40002,7,2024-01-24T00:00:00,14,5,,72900,4.4,1013,0,BRANNESS (40002),52.691,-1.906,Wendle,ESTRAVIA'


def _lines(spark, texts):
    rows = [(1, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DELIVERY_LINES_SCHEMA)


def test_reasons_and_parsing(spark):
    # Made-up lines for the test, covering each reason and the quoting rules.
    texts = [
        "﻿" + OBSERVATION_HEADER,                                   # line 1: skipped
        GOOD + "\r",                                                # valid, CR removed
        "",                                                         # skipped
        OBSERVATION_HEADER,                                         # repeated header: skipped
        GOOD.replace(",7,", ",24,"),                                # bad_hour
        GOOD.replace(",7,", ",,"),                                  # bad_hour (blank)
        GOOD.replace(",1013,", ",10O3,"),                           # bad_value
        GOOD.replace("40002,7", ",7", 1),                           # bad_value (no site code)
        GOOD.replace("2024-01-24", "2024-02-30"),                   # bad_value (no such date)
        GOOD[:40],                                                  # field_count
        GOOD.replace("BRANNESS (40002)", '"BRANNESS, ""OLD"" (40002)"'),  # valid, quoted
        GOOD.replace("BRANNESS (40002)", '"BRANNESS (40002)'),      # unclosed quote
        GOOD.replace(",4.4,", ",NA,"),                              # valid, NA is null
        GOOD.replace(",4.4,", ",-99,"),                             # valid, -99 kept
    ]
    parsed = parse_lines(_lines(spark, texts))
    reasons = {r.line_no: r.reason for r in parsed.collect()}
    assert 1 not in reasons and 3 not in reasons and 4 not in reasons
    assert reasons == {
        2: None, 5: "bad_hour", 6: "bad_hour", 7: "bad_value", 8: "bad_value", 9: "bad_value",
        10: "field_count", 11: None, 12: "field_count", 13: None, 14: None,
    }
    valid = {r.line_no: r for r in valid_rows(parsed).collect()}
    assert valid[2].ForecastSiteCode == 40002 and valid[2].ObservationTime == 7
    assert valid[2].WindGust is None and valid[2].ScreenTemperature == 4.4
    assert valid[2].Country == "ESTRAVIA"
    assert valid[11].SiteName == 'BRANNESS, "OLD" (40002)'
    assert valid[13].ScreenTemperature is None and valid[14].ScreenTemperature == -99.0


def test_every_line_lands_once(spark, sf01):
    from stratus.sources.tables import delivery_lines

    lines = delivery_lines(spark, sf01)
    parsed = parse_lines(lines)
    ok = valid_rows(parsed).select("delivery_id", "line_no")
    bad = rejected_lines(parsed).select("delivery_id", "line_no")
    both = ok.unionByName(bad)
    assert both.count() == both.distinct().count()
    skipped = lines.where(F.col("line_no") == 1).count()
    assert both.count() + skipped <= lines.count()
    assert bad.join(ok, ["delivery_id", "line_no"], "inner").count() == 0
