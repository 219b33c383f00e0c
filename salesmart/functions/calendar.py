"""Calendar attributes of a date, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(c: Column) -> Column:
    """``yyyyMMdd`` as an integer; NULL stays NULL."""
    d = F.to_date(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(c: Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def calendar_attributes(d: Column) -> list[Column]:
    """The calendar columns of the date dimension for date column ``d``.

    ``week_of_year`` is the ISO week paired with the calendar year, and weekdays
    are numbered from Sunday = 1.
    """
    dow = F.dayofweek(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("calendar_date"),
        F.year(d).alias("year_number"),
        F.quarter(d).alias("quarter_number"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week_number"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        (d == F.last_day(d)).alias("is_month_end"),
        dow.isin(1, 7).alias("is_weekend"),
    ]
