import pytest
from pyspark.sql import functions as F

from helpers import GOLDEN_TEMPS, frame, golden_rows, obs_row
from stratus.operators import MissingKeyMappingError, UnknownDimensionError, attach_foreign_key
from stratus.plans.cleansing import cleanse
from stratus.plans.star import geo_dimension_rows, location_key, site_dimension_rows, site_key
from stratus.schemas import OBSERVATION_HEADER
from stratus.sources.store import read_report_csv, write_report_csv
from stratus.sources.tables import read_observation_csv


def test_lookup_matches_computed_keys_and_never_multiplies(spark):
    rows = [obs_row(line_no=2 + h, hour=h, lat=60.7 if h < 5 else 60.8) for h in range(10)]
    rows.append(obs_row(line_no=20, site=9, region="Nowhere", country=None))
    raw = frame(spark, rows)
    geo, site = geo_dimension_rows(raw), site_dimension_rows(raw)
    moved = site.where(F.col("ForecastSiteCode") == 3002).collect()
    assert len(moved) == 2 and len({r.site_id for r in moved}) == 1  # moved: two rows, one id
    out = attach_foreign_key(raw, "geo_location", geo)
    out = attach_foreign_key(out, "site", site)
    assert out.count() == raw.count()
    got = out.select("line_no", "fk_location_id", "fk_site_id").collect()
    want = raw.select("line_no", location_key().alias("l"), site_key().alias("s")).collect()
    by_line = {r.line_no: (r.fk_location_id, r.fk_site_id) for r in got}
    for r in want:
        # A pair with no dimension row (null country) gets a null key.
        assert by_line[r.line_no] == (r.l, r.s)


def test_lookup_honours_mapping_and_rejects_bad_requests(spark):
    raw = frame(spark, [obs_row()])
    geo = geo_dimension_rows(raw)
    renamed = raw.withColumnRenamed("Region", "Area")
    out = attach_foreign_key(renamed, "geo_location", geo, "loc", {"Region": "Area", "Country": "Country"})
    assert out.first().loc == geo.first().location_id
    with pytest.raises(UnknownDimensionError):
        attach_foreign_key(raw, "weather", geo)
    with pytest.raises(MissingKeyMappingError):
        attach_foreign_key(raw, "geo_location", geo, col_names={"Region": "Region"})


def test_csv_scan_with_byte_order_mark(spark, scratch):
    # A made-up monthly file: header with a byte-order mark, blank fields, NaN and -99.
    lines = ["﻿" + OBSERVATION_HEADER]
    for h, t in enumerate(GOLDEN_TEMPS):
        temp = "NaN" if h == 3 else ("-99" if h == 11 else str(t))
        country = "" if h in (7, 17) else "SCOTLAND"
        lines.append(
            f"3002,{h},2016-02-01T00:00:00,12,8,,30000,{temp},997,8,BALTASOUND (3002),60.749,-0.854,Orkney & Shetland,{country}"
        )
    path = f"{scratch}/weather.20160201.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = read_observation_csv(spark, path)
    rows = df.orderBy("ObservationTime").collect()
    assert len(rows) == 24 and df.columns[0] == "ForecastSiteCode"
    assert rows[0].ForecastSiteCode == 3002 and rows[0].WindGust is None
    assert rows[3].ScreenTemperature is None and rows[11].ScreenTemperature == -99.0
    assert rows[7].Country is None
    with_ids = df.withColumn("delivery_id", F.lit(1).cast("bigint")).withColumn(
        "line_no", F.col("ObservationTime").cast("bigint") + 2
    )
    out = {int(r.ObservationTime[:2]): r for r in cleanse(with_ids).collect()}
    assert out[3].ScreenTemperature == pytest.approx((1.3 + 3.4) / 2)
    assert out[7].Country == "SCOTLAND"


def test_report_file_keeps_odd_texts(spark, scratch):
    texts = ["two\nlines", "\r\n", r"\N", "", None, " x ", 'a "b"', "a,b", "\\"]
    rows = [(None, 1.5, {"09:00": None, "08:00": 1.0}, text, text, 1, text, None, 2.0) for text in texts]
    schema = (
        "ObservationDate date, avg_temp double, Temperature map<string,double>, Region string, "
        "Country string, ForecastSiteCode int, SiteName string, Latitude double, Longitude double"
    )
    write_report_csv(spark.createDataFrame(rows, schema), f"{scratch}/report")
    found = read_report_csv(spark, f"{scratch}/report").collect()
    expected = [(None, 1.5, '{"08:00":1.0,"09:00":null}', *row[3:]) for row in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
