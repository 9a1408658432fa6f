"""Order times and the calendar columns derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weekday labels, Sunday first, as the reports show them.
WEEKDAY_LABELS = (
    "Domingo", "Segunda-feira", "Terça-feira", "Quarta-feira",
    "Quinta-feira", "Sexta-feira", "Sábado",
)

TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_order_time(col: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' (or with 'T') into a time without zone; else NULL."""
    return F.when(col.rlike(TIMESTAMP_PATTERN), col.try_cast("timestamp_ntz"))


def weekday_label(ts: Column, labels: tuple[str, ...] = WEEKDAY_LABELS) -> Column:
    """Weekday name of a time; Spark's dayofweek counts Sunday as 1."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), F.dayofweek(ts))


def weekday_order(weekday: Column, labels: tuple[str, ...] = WEEKDAY_LABELS) -> Column:
    """Position 1..7 of a weekday label, Sunday first; 0 for an unknown label."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), weekday)


def year_month(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def with_calendar(orders: DataFrame, ts: str = "ordered_at") -> DataFrame:
    """Add year_month, weekday, month, year and quarter from an order time."""
    t = F.col(ts)
    return orders.withColumns({
        "year_month": year_month(t),
        "weekday": weekday_label(t),
        "month": F.month(t),
        "year": F.year(t),
        "quarter": F.quarter(t),
    })


def day_span(first: Column, last: Column) -> Column:
    """Days between the calendar dates of two times, no day added."""
    return F.datediff(F.to_date(last), F.to_date(first))
