"""Names and declared schemas shared by every job.

A listing's week is kept as a struct of seven raw schedule strings, Monday first, with lower-case
field names whatever the source spelled. Reports flatten it to seven columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Weekday names, Monday first, as used for columns, the hours struct and the `day` values.
DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

POSTAL_KEYS = ["state", "city", "postal_code"]
CITY_KEYS = ["state", "city"]

# Free-form listing flags carried by the raw listing file.
ATTRIBUTE_FIELDS = ["takeout", "wifi", "price_band", "noise", "parking", "outdoor_seats", "accepts_cards"]

WEEK = T.StructType([T.StructField(d, T.StringType()) for d in DAYS])
ATTRIBUTES = T.StructType([T.StructField(a, T.StringType()) for a in ATTRIBUTE_FIELDS])

# Every field of a listing line, typed; the table an ingest of listing lines writes.
LISTING_RECORD = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("is_open", T.LongType()),
        T.StructField("attributes", ATTRIBUTES),
        T.StructField("categories", T.StringType()),
        T.StructField("hours", WEEK),
    ]
)

# Every field of a review line, typed; the table an ingest of review lines writes.
REVIEW_RECORD = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

# The listing fields the reports use: the "listing frame" every operator takes.
LISTING = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("is_open", T.BooleanType()),
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("hours", WEEK),
    ]
)

# The review fields the reports use.
REVIEW = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("cool", T.LongType()),
    ]
)

# Output names of the batch job, in the order it writes them.
PERCENTILE_FRACTIONS = (0.5, 0.95)
OPEN_COUNT_TIME = "21:00"
