"""Declared schemas. Nothing is inferred: inference costs a scan and lets types drift."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 columns of an observation file, in file order, with their declared types.
OBSERVATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("ForecastSiteCode", T.IntegerType()),
    ("ObservationTime", T.IntegerType()),
    ("ObservationDate", T.StringType()),
    ("WindDirection", T.IntegerType()),
    ("WindSpeed", T.IntegerType()),
    ("WindGust", T.IntegerType()),
    ("Visibility", T.IntegerType()),
    ("ScreenTemperature", T.DoubleType()),
    ("Pressure", T.IntegerType()),
    ("SignificantWeatherCode", T.IntegerType()),
    ("SiteName", T.StringType()),
    ("Latitude", T.DoubleType()),
    ("Longitude", T.DoubleType()),
    ("Region", T.StringType()),
    ("Country", T.StringType()),
]
OBSERVATION_COLUMNS = [name for name, _ in OBSERVATION_FIELDS]

# The six measures carried through untouched.
PASS_THROUGH_MEASURES = [
    "WindDirection",
    "WindSpeed",
    "WindGust",
    "Visibility",
    "Pressure",
    "SignificantWeatherCode",
]

# The header line of an observation file.
OBSERVATION_HEADER = ",".join(OBSERVATION_COLUMNS)

OBSERVATION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in OBSERVATION_FIELDS])

OBSERVATIONS_TABLE_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType(), True), T.StructField("line_no", T.LongType(), True)]
    + list(OBSERVATION_SCHEMA.fields)
)

DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("dt", T.StringType(), True),
        T.StructField("feed", T.StringType(), True),
        T.StructField("delivered_at", T.TimestampType(), True),
        T.StructField("declared_rows", T.LongType(), True),
    ]
)

DELIVERY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "observations": OBSERVATIONS_TABLE_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
    "delivery_lines": DELIVERY_LINES_SCHEMA,
}

GEO_DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("Region", T.StringType(), True),
        T.StructField("Country", T.StringType(), True),
        T.StructField("location_id", T.StringType(), True),
    ]
)

SITE_DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("ForecastSiteCode", T.IntegerType(), True),
        T.StructField("SiteName", T.StringType(), True),
        T.StructField("Latitude", T.DoubleType(), True),
        T.StructField("Longitude", T.DoubleType(), True),
        T.StructField("site_id", T.StringType(), True),
    ]
)

FACT_COLUMNS = [
    "delivery_id",
    "line_no",
    "ObservationDate",
    "ObservationTime",
    "WindDirection",
    "WindSpeed",
    "WindGust",
    "Visibility",
    "ScreenTemperature",
    "Pressure",
    "SignificantWeatherCode",
    "fk_location_id",
    "fk_site_id",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("ObservationDate", T.DateType(), True),
        T.StructField("ObservationTime", T.StringType(), True),
        T.StructField("WindDirection", T.IntegerType(), True),
        T.StructField("WindSpeed", T.IntegerType(), True),
        T.StructField("WindGust", T.IntegerType(), True),
        T.StructField("Visibility", T.IntegerType(), True),
        T.StructField("ScreenTemperature", T.DoubleType(), True),
        T.StructField("Pressure", T.IntegerType(), True),
        T.StructField("SignificantWeatherCode", T.IntegerType(), True),
        T.StructField("fk_location_id", T.StringType(), True),
        T.StructField("fk_site_id", T.StringType(), True),
        T.StructField("dt", T.StringType(), True),
    ]
)

TEMPERATURE_MAP = T.MapType(T.StringType(), T.DoubleType(), True)

AGGREGATE_SCHEMA = T.StructType(
    [
        T.StructField("fk_location_id", T.StringType(), True),
        T.StructField("fk_site_id", T.StringType(), True),
        T.StructField("ObservationDate", T.DateType(), True),
        T.StructField("avg_temp", T.DoubleType(), True),
        T.StructField("Temperature", TEMPERATURE_MAP, True),
        T.StructField("dt", T.StringType(), True),
    ]
)

REPORT_COLUMNS = [
    "ObservationDate",
    "avg_temp",
    "Temperature",
    "Region",
    "Country",
    "ForecastSiteCode",
    "SiteName",
    "Latitude",
    "Longitude",
]
