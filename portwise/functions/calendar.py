"""Calendar dimension and public-holiday calendar.

The calendar is a small, fixed-size table (one row per day of the configured range), so it is
generated from rules rather than shipped as data. Holidays are rules (fixed dates and n-th weekday
of a month) expanded for every year of the range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# Holiday rules of the three countries served: (country, month, day, name) for fixed dates.
FIXED_HOLIDAYS = [
    ("US", 1, 1, "New Year's Day"),
    ("US", 7, 4, "Independence Day"),
    ("US", 11, 11, "Veterans Day"),
    ("US", 12, 25, "Christmas Day"),
    ("ES", 1, 1, "Año Nuevo"),
    ("ES", 1, 6, "Epifanía del Señor"),
    ("ES", 3, 19, "San José (aprox.)"),
    ("ES", 5, 1, "Fiesta del Trabajo"),
    ("ES", 8, 15, "Asunción de la Virgen"),
    ("ES", 10, 12, "Fiesta Nacional de España"),
    ("ES", 11, 1, "Todos los Santos"),
    ("ES", 12, 6, "Día de la Constitución"),
    ("ES", 12, 8, "Inmaculada Concepción"),
    ("ES", 12, 25, "Navidad"),
    ("IT", 1, 1, "Capodanno"),
    ("IT", 1, 6, "Epifania"),
    ("IT", 4, 25, "Festa della Liberazione"),
    ("IT", 5, 1, "Festa dei Lavoratori"),
    ("IT", 6, 2, "Festa della Repubblica"),
    ("IT", 8, 15, "Ferragosto"),
    ("IT", 11, 1, "Ognissanti"),
    ("IT", 12, 8, "Immacolata Concezione"),
    ("IT", 12, 25, "Natale"),
    ("IT", 12, 26, "Santo Stefano"),
    ("IT", 9, 19, "San Gennaro (Naples patron)"),
]

# Floating US holidays: (country, month, weekday with Monday = 0, n, name); n = -1 is the last one.
WEEKDAY_HOLIDAYS = [
    ("US", 1, 0, 3, "Martin Luther King Jr. Day"),
    ("US", 2, 0, 3, "Presidents' Day"),
    ("US", 5, 0, -1, "Memorial Day"),
    ("US", 9, 0, 1, "Labor Day"),
    ("US", 11, 3, 4, "Thanksgiving Day"),
]

# Order in which the names of one day are listed.
COUNTRY_ORDER = {"US": 1, "ES": 2, "IT": 3}

# Northern-hemisphere season of each month.
SEASONS = {
    1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring", 6: "Summer",
    7: "Summer", 8: "Summer", 9: "Autumn", 10: "Autumn", 11: "Autumn", 12: "Winter",
}

# English names of months and of weekdays from Monday.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
               "November", "December"]
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Month in which the fiscal year starts; the fiscal year is named after the year it ends in.
FISCAL_YEAR_START_MONTH = 10

DEFAULT_START = dt.date(2022, 1, 1)
DEFAULT_END = dt.date(2024, 12, 31)


def _nth_weekday(year: int, month: int, weekday: int, n: int) -> dt.date:
    if n > 0:
        first = dt.date(year, month, 1)
        return first + dt.timedelta(days=(weekday - first.weekday()) % 7 + 7 * (n - 1))
    nxt = dt.date(year + month // 12, month % 12 + 1, 1)
    last = nxt - dt.timedelta(days=1)
    return last - dt.timedelta(days=(last.weekday() - weekday) % 7)


def holidays(first_year: int, last_year: int) -> dict[dt.date, str]:
    """Holiday names per date: names of one day joined by ' | ' in country order, each name once."""
    named: dict[dt.date, list[tuple[int, str]]] = {}
    for year in range(first_year, last_year + 1):
        for country, month, day, name in FIXED_HOLIDAYS:
            named.setdefault(dt.date(year, month, day), []).append((COUNTRY_ORDER[country], name))
        for country, month, weekday, n, name in WEEKDAY_HOLIDAYS:
            named.setdefault(_nth_weekday(year, month, weekday, n), []).append((COUNTRY_ORDER[country], name))
    out = {}
    for day, names in named.items():
        ordered = [name for _, name in sorted(names, key=lambda x: x[0])]
        out[day] = " | ".join(dict.fromkeys(ordered))
    return out


CALENDAR_SCHEMA = (
    "date_key int, full_date date, year int, quarter int, month int, month_name string, week_of_year int, "
    "day_of_month int, day_of_week int, day_name string, is_weekend int, fiscal_year int, fiscal_quarter int, "
    "is_public_holiday int, holiday_name string, season_name string"
)


def dim_date(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """The calendar dimension: one row per day from ``start`` to ``end`` inclusive.

    Its size is fixed by the date range (about 365 rows a year), so it is generated from the rules
    as a local table: Spark plans it as an in-memory relation and broadcasts it to every join
    without a shuffle.
    """
    names = holidays(start.year, end.year)
    rows = []
    day = start
    while day <= end:
        quarter = (day.month - 1) // 3 + 1
        weekday = day.isoweekday()
        holiday = names.get(day)
        rows.append((
            day.year * 10000 + day.month * 100 + day.day, day, day.year, quarter, day.month,
            MONTH_NAMES[day.month - 1], day.isocalendar()[1], day.day, weekday, DAY_NAMES[weekday - 1],
            int(weekday >= 6),
            day.year + 1 if day.month >= FISCAL_YEAR_START_MONTH else day.year, quarter,
            int(holiday is not None), holiday or "", SEASONS[day.month],
        ))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, CALENDAR_SCHEMA)


def calendar_months(start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> list[tuple[int, int, str]]:
    """(year, month, English month name) of every calendar month from ``start`` to ``end``."""
    out = []
    year, month = start.year, start.month
    while (year, month) <= (end.year, end.month):
        out.append((year, month, MONTH_NAMES[month - 1]))
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return out
