"""Booking upload: every column arrives as text.

A row is valid when its normalised account is non-empty and the first ten
characters of ``booked_ts`` read as ``yyyy-MM-dd``. Valid rows are typed;
the rest go to quarantine with their raw values and a reason, so valid plus
quarantined rows always equal the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine.functions.dates import booking_day
from audience_engine.functions.keys import normalize_account

# Declared text schema of the upload.
BOOKINGS_SCHEMA = T.StructType([
    T.StructField("raw_acct", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("booked_ts", T.StringType()),
    T.StructField("contact_token", T.StringType()),
])


def _annotated(bookings: DataFrame) -> DataFrame:
    key = normalize_account("raw_acct")
    return (bookings
            .withColumn("acct", key)
            .withColumn("booked_day", booking_day("booked_ts"))
            .withColumn("reason",
                        F.when(key.isNull() | (F.length(key) == 0), F.lit("blank account"))
                        .when(F.col("booked_day").isNull(), F.lit("unreadable booked_ts"))))


def validate_bookings(bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the upload into typed rows and quarantined rows."""
    for field in BOOKINGS_SCHEMA.fields:
        if field.name in bookings.columns and bookings.schema[field.name].dataType != T.StringType():
            bookings = bookings.withColumn(field.name, F.col(field.name).cast("string"))
    annotated = _annotated(bookings)
    valid = (annotated.where(F.col("reason").isNull())
             .select("acct", "channel", "booked_day",
                     F.try_to_timestamp(F.col("booked_ts"), F.lit("yyyy-MM-dd HH:mm:ss"))
                     .cast("timestamp_ntz").alias("booked_at")))
    quarantine = annotated.where(F.col("reason").isNotNull()).select(
        *[c for c in bookings.columns], "reason")
    return valid, quarantine


def load_bookings_upload(bookings: DataFrame, typed_path: str | None = None,
                         quarantine_path: str | None = None) -> DataFrame:
    """Validate, type and store the upload; returns the typed bookings."""
    valid, quarantine = validate_bookings(bookings)
    if quarantine_path:
        quarantine.write.mode("overwrite").parquet(quarantine_path)
    if typed_path:
        valid.write.mode("overwrite").parquet(typed_path)
        return valid.sparkSession.read.parquet(typed_path)
    return valid


def readable_bookings(bookings: DataFrame) -> DataFrame:
    """``(acct, booked_day, channel)`` for every readable booking row, repeats kept."""
    return (bookings
            .select(normalize_account("raw_acct").alias("acct"), "channel",
                    booking_day("booked_ts").alias("booked_day"))
            .where((F.length("acct") > 0) & F.col("booked_day").isNotNull()))
