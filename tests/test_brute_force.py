"""Queries without reference SQL, checked against plain-Python versions of their rules."""

import csv
import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from stratus.plans import reports
from stratus.schemas import OBSERVATION_COLUMNS, OBSERVATION_HEADER
from stratus.sources.tables import delivery_lines
from stratus.sources.text_feed import parse_lines, rejected_lines, valid_rows

INT_COLS = {0, 1, 3, 4, 5, 6, 8, 9}
DOUBLE_COLS = {7, 11, 12}


@pytest.fixture(scope="module")
def odd(data_dir) -> str:
    return str(data_dir / "odd")


def _classify(text):
    """The line rules in plain Python: (reason, fields) for a cleaned, non-skipped line."""
    if not re.fullmatch(r'(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*', text):
        return "field_count", None
    fields = next(csv.reader([text]))
    if len(fields) != 15:
        return "field_count", None
    def is_int(v):
        return re.fullmatch(r"[+-]?[0-9]+", v) is not None and -2**31 <= int(v) < 2**31
    hour = fields[1]
    if not is_int(hour) or not 0 <= int(hour) <= 23:
        return "bad_hour", None
    ok = fields[0] != "" and is_int(fields[0])
    d = fields[2]
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T00:00:00", d):
        try:
            dt.date.fromisoformat(d[:10])
        except ValueError:
            ok = False
    else:
        ok = False
    for i in INT_COLS - {0, 1}:
        ok = ok and (fields[i] == "" or is_int(fields[i]))
    for i in DOUBLE_COLS:
        v = fields[i]
        ok = ok and (v in ("", "NA", "NaN") or re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", v) is not None)
    return (None, fields) if ok else ("bad_value", None)


def test_text_parser_matches_plain_python(spark, odd):
    lines = delivery_lines(spark, odd)
    expected_reason, expected_rows = {}, {}
    for r in lines.collect():
        text = re.sub("\r$", "", r.line)
        text = text[1:] if text.startswith("﻿") else text
        if r.line_no == 1 or text == "" or text == OBSERVATION_HEADER:
            continue
        reason, fields = _classify(text)
        expected_reason[(r.delivery_id, r.line_no)] = reason
        if fields is not None:
            expected_rows[(r.delivery_id, r.line_no)] = fields
    parsed = parse_lines(lines)
    got_reason = {(r.delivery_id, r.line_no): r.reason for r in parsed.collect()}
    assert got_reason == expected_reason
    for r in valid_rows(parsed).collect():
        f = expected_rows[(r.delivery_id, r.line_no)]
        assert r.SiteName == (f[10] or None) and r.Country == (f[14] or None)
        assert r.ForecastSiteCode == int(f[0]) and r.ObservationTime == int(f[1])
        t = f[7]
        want = None if t in ("", "NA", "NaN") else float(t)
        assert r.ScreenTemperature == want
    assert rejected_lines(parsed).count() == sum(1 for v in expected_reason.values() if v)


def test_approx_sites_within_ten_percent(spark, odd):
    exact = {(r.Region, r.ObservationDate): r.sites for r in reports.sites_reporting_per_region_day(spark, odd).collect()}
    approx = {(r.Region, r.ObservationDate): r.sites_estimate for r in reports.approx_sites_per_region_day(spark, odd).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert approx[k] >= 1 and abs(approx[k] - n) <= 0.1 * n


def test_approx_quantiles_rank_tolerance(spark, odd):
    rows = reports._with_reading(reports.current_rows(spark, odd)).where("Region IS NOT NULL AND reading IS NOT NULL")
    groups = defaultdict(list)
    for r in rows.select("Region", "ObservationDate", "reading").collect():
        groups[(r.Region, r.ObservationDate[:7])].append(r.reading)
    got = {(r.Region, r.month): r for r in reports.approx_temperature_quantiles(spark, odd).collect()}
    assert got.keys() == groups.keys()
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k].readings == n
        for q, v in ((0.1, got[k].p10), (0.5, got[k].p50), (0.9, got[k].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            tol = max(1, 0.01 * n)
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_region_country_variants_plain_python(spark, odd):
    from stratus.sources.tables import observations

    counts = Counter(
        (r.Region, r.Country)
        for r in observations(spark, odd).select("Region", "Country").collect()
        if r.Region is not None and r.Country is not None
    )
    region_rows = Counter()
    for (reg, _), n in counts.items():
        region_rows[reg] += n
    got = {(r.Region, r.Country): r for r in reports.region_country_variants(spark, odd).collect()}
    assert got.keys() == counts.keys()
    for (reg, c), n in counts.items():
        g = got[(reg, c)]
        assert g.rows == n and g.normalized == c.strip().upper()
        assert g.is_variant == (c != c.strip().upper())
        assert g.region_rows == region_rows[reg] and abs(g.share - n / region_rows[reg]) < 1e-12


def test_site_attribute_history_plain_python(spark, odd):
    rows = reports.current_rows(spark, odd).select(
        "ForecastSiteCode", "SiteName", "Latitude", "Longitude", "ObservationDate", "ObservationTime"
    ).collect()
    versions = {}
    for r in rows:
        n = len(str(r.ForecastSiteCode)) + 3
        name = None if r.SiteName is None else (r.SiteName[:-n] if len(r.SiteName) > n else "")
        key = (r.ForecastSiteCode, name, r.Latitude, r.Longitude)
        t = dt.datetime.fromisoformat(r.ObservationDate[:10]) + dt.timedelta(hours=r.ObservationTime)
        lo, hi, c = versions.get(key, (t, t, 0))
        versions[key] = (min(lo, t), max(hi, t), c + 1)
    got = {
        (r.ForecastSiteCode, r.SiteName, r.Latitude, r.Longitude): r
        for r in reports.site_attribute_history(spark, odd).collect()
    }
    assert got.keys() == versions.keys()
    by_site = defaultdict(list)
    for k, (lo, hi, c) in versions.items():
        assert (got[k].first_seen, got[k].last_seen, got[k].rows) == (lo, hi, c)
        by_site[k[0]].append((lo, k))
    for site, vs in by_site.items():
        vs.sort(key=lambda x: (x[0], x[1][1] or "", x[1][2] or 0, x[1][3] or 0))
        for (t0, k0), (t1, _) in zip(vs, vs[1:]):
            assert got[k0].valid_to == t1 and not got[k0].is_current
        assert got[vs[-1][1]].is_current
