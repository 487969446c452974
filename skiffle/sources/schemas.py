"""Declared schemas of the raw inputs, in file column order."""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 columns of the daily pollutant summary file, in file order, with their declared types.
AIR_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("state_code", T.IntegerType()),
        T.StructField("county_code", T.IntegerType()),
        T.StructField("site_num", T.IntegerType()),
        T.StructField("parameter_code", T.IntegerType()),
        T.StructField("poc", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("datum", T.StringType()),
        T.StructField("parameter_name", T.StringType()),
        T.StructField("sample_duration", T.StringType()),
        T.StructField("pollutant_standard", T.StringType()),
        T.StructField("date_local", T.DateType()),
        T.StructField("units_of_measure", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("observation_count", T.IntegerType()),
        T.StructField("observation_percent", T.FloatType()),
        T.StructField("arithmetic_mean", T.FloatType()),
        T.StructField("first_max_value", T.FloatType()),
        T.StructField("first_max_hour", T.IntegerType()),
        T.StructField("aqi", T.StringType()),
        T.StructField("method_code", T.IntegerType()),
        T.StructField("method_name", T.StringType()),
        T.StructField("local_site_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("county_name", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("cbsa_name", T.StringType()),
        T.StructField("date_of_last_change", T.DateType()),
    ]
)

AIR_READINGS_COLUMNS = [f.name for f in AIR_READINGS_SCHEMA.fields]

# Identity of one reading: site, instrument, pollutant code, day and sample duration.
READING_KEY = ["state_code", "county_code", "site_num", "parameter_code", "poc", "date_local", "sample_duration"]

# One daily price file: date, open, high, low, close, volume, open interest (the file spells volume "volumn").
PRICE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("opint", T.IntegerType()),
    ]
)

# Raw loan records: 47 text columns named by 1-based position.
LOAN_RAW_COLUMNS = [f"c{i:02d}" for i in range(1, 48)]
LOAN_RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOAN_RAW_COLUMNS])

# The 23 loan columns the analyses use: raw 1-based positions and the names given to them.
LOAN_FEATURE_POSITIONS = [3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 15, 17, 18, 19, 20, 21, 22, 38, 43, 44, 45, 46, 47]
LOAN_FEATURE_NAMES = [
    "V1", "V2", "V3", "V4", "V5", "V6", "V7", "State", "State_Abbr", "V10", "Dwelling", "Occupancy", "V13",
    "Loan_Type", "Loan_Purpose", "Lien_Type", "HOEPA", "Gender", "Race", "SpaOrLat", "Administration",
    "Admin_Abbr", "Loan_Status",
]
