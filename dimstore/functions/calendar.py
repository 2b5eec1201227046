"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimstore.functions.cleaning import date_key


def calendar_columns(d: Column) -> dict[str, Column]:
    """The attribute columns of a calendar day, in table order.

    ``week`` is the ISO week number, ``day_of_week`` counts Sunday as 0 and
    Saturday as 6, and month and day names are three-letter English names.
    """
    dow = F.dayofweek(d) - 1
    return {
        "date_key": date_key(d),
        "full_date": d,
        "year": F.year(d).cast("bigint"),
        "quarter": F.quarter(d).cast("bigint"),
        "month": F.month(d).cast("bigint"),
        "month_name": F.date_format(d, "MMM"),
        "week": F.weekofyear(d).cast("bigint"),
        "day": F.dayofmonth(d).cast("bigint"),
        "day_of_week": dow.cast("bigint"),
        "day_name": F.date_format(d, "EEE"),
        "is_weekend": dow.isin(0, 6),
    }
