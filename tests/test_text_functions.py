"""Match keys and timestamp texts."""

from pyspark.sql import functions as F

from relayspark.functions.keys import trim_unicode
from relayspark.functions.timefmt import date_text, time_text


def test_only_unicode_white_space_is_trimmed(spark):
    rows = spark.createDataFrame([("\u0085 \ta b \u0085",), ("﻿a",), (" ",), (None,)], "code string")
    assert [r[0] for r in rows.select(trim_unicode(F.col("code"))).collect()] == ["a b", "﻿a", "", None]


def test_time_of_a_skipped_hour_is_kept(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.to_timestamp_ntz(F.lit("2024-03-10 02:30:00"))
        assert tuple(spark.range(1).select(date_text(ts), time_text(ts)).first()) == ("2024-03-10", "02:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
