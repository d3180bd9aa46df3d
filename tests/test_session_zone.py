"""Results must not depend on the session time zone of whoever runs the jobs."""

import pytest

from strata.plans import calendar, columns, forecasting, streams

JOBS = [
    calendar.month_bounds,
    calendar.days_between,
    calendar.local_date_to_utc,
    columns.stringify_by_type,
    forecasting.daily_forecast_accuracy,
    streams.late_price_rows,
]


def _rows(df):
    # instants as epoch microseconds, so the comparison itself is zone-free
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted(map(tuple, df.select(cols).collect()), key=str)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_any_session_zone(spark, sf_dir, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _rows(job(spark, sf_dir))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far = _rows(job(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert far == utc
