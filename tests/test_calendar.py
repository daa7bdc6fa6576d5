import datetime as dt

from portwise.functions.calendar import dim_date


def _row(cal, day):
    return cal.where(cal.full_date == day).first()


def test_calendar_shape_and_first_day(spark):
    cal = dim_date(spark)
    assert cal.count() == 1096
    first = _row(cal, dt.date(2022, 1, 1))
    assert first.date_key == 20220101
    assert first.week_of_year == 52
    assert first.day_of_week == 6 and first.day_name == "Saturday" and first.is_weekend == 1
    assert first.is_public_holiday == 1
    assert first.holiday_name == "New Year's Day | Año Nuevo | Capodanno"
    assert first.season_name == "Winter" and first.month_name == "January"


def test_floating_and_fiscal_rules(spark):
    cal = dim_date(spark)
    assert _row(cal, dt.date(2022, 1, 17)).holiday_name == "Martin Luther King Jr. Day"
    assert _row(cal, dt.date(2022, 5, 30)).holiday_name == "Memorial Day"
    assert _row(cal, dt.date(2022, 11, 24)).holiday_name == "Thanksgiving Day"
    assert _row(cal, dt.date(2023, 9, 4)).holiday_name == "Labor Day"
    plain = _row(cal, dt.date(2023, 10, 3))
    assert plain.is_public_holiday == 0 and plain.holiday_name == ""
    assert plain.fiscal_year == 2024 and plain.fiscal_quarter == 4 and plain.season_name == "Autumn"
    # Christmas is a holiday in all three countries; each name appears once.
    assert _row(cal, dt.date(2024, 12, 25)).holiday_name == "Christmas Day | Navidad | Natale"
