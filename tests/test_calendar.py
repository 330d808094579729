"""The calendar dimension: size, spot values and ISO-week edges."""

from __future__ import annotations

import datetime as dt

from starloom.functions.calendar import dim_date

SPOTS = {
    # date_id: day_suffix, day_name, week_of_month, week_of_year_iso, first_day_of_week, last_day_of_month,
    #          last_day_of_quarter, weekend_indr
    19980101: ("1st", "Thursday", 1, "1998-W01", dt.date(1997, 12, 29), dt.date(1998, 1, 31), dt.date(1998, 3, 31), "weekday"),
    19990101: ("1st", "Friday", 1, "1998-W53", dt.date(1998, 12, 28), dt.date(1999, 1, 31), dt.date(1999, 3, 31), "weekday"),
    20000229: ("29th", "Tuesday", 5, "2000-W09", dt.date(2000, 2, 28), dt.date(2000, 2, 29), dt.date(2000, 3, 31), "weekday"),
    20210103: ("3rd", "Sunday", 1, "2020-W53", dt.date(2020, 12, 28), dt.date(2021, 1, 31), dt.date(2021, 3, 31), "weekend"),
    20240330: ("30th", "Saturday", 5, "2024-W13", dt.date(2024, 3, 25), dt.date(2024, 3, 31), dt.date(2024, 3, 31), "weekend"),
    20241230: ("30th", "Monday", 5, "2025-W01", dt.date(2024, 12, 30), dt.date(2024, 12, 31), dt.date(2024, 12, 31), "weekday"),
    20771231: ("31st", "Friday", 5, "2077-W52", dt.date(2077, 12, 27), dt.date(2077, 12, 31), dt.date(2077, 12, 31), "weekday"),
}


def test_calendar_size_and_counts(spark):
    cal = dim_date(spark)
    assert len(cal.columns) == 25
    stats = cal.selectExpr(
        "count(*) AS n", "count_if(weekend_indr = 'weekend') AS weekend",
        "count_if(cast(substr(week_of_year_iso, 1, 4) AS int) <> year_actual) AS iso_year_differs",
        "min(date_actual) AS lo", "max(date_actual) AS hi", "count(distinct date_id) AS ids",
    ).first()
    assert stats["n"] == 29220 == stats["ids"]
    assert stats["weekend"] == 8348
    assert stats["iso_year_differs"] == 136
    assert stats["lo"] == dt.date(1998, 1, 1) and stats["hi"] == dt.date(2077, 12, 31)


def test_calendar_spot_values(spark):
    rows = {r["date_id"]: r for r in dim_date(spark).where(f"date_id IN ({','.join(map(str, SPOTS))})").collect()}
    for date_id, expected in SPOTS.items():
        r = rows[date_id]
        got = (r["day_suffix"], r["day_name"], r["week_of_month"], r["week_of_year_iso"], r["first_day_of_week"],
               r["last_day_of_month"], r["last_day_of_quarter"], r["weekend_indr"])
        assert got == expected, date_id
    r = rows[20240330]
    assert r["mmddyyyy"] == "03302024" and r["mmyyyy"] == "032024" and r["quarter_name"] == "First"
    assert r["month_name"] == "March" and r["month_name_abbreviated"] == "Mar" and r["day_of_year"] == 90


def calendar_row(d: dt.date) -> tuple:
    """All columns of one day by Python's own calendar."""
    year, week, weekday = d.isocalendar()
    quarter = (d.month + 2) // 3
    suffix = "th" if d.day in (11, 12, 13) else {1: "st", 2: "nd", 3: "rd"}.get(d.day % 10, "th")
    next_month = dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)
    next_quarter = dt.date(d.year + quarter // 4, quarter % 4 * 3 + 1, 1)
    day = dt.timedelta(days=1)
    return (
        int(f"{d:%Y%m%d}"), d, f"{d.day}{suffix}", f"{d:%A}", d.timetuple().tm_yday, (d.day + 6) // 7, week,
        f"{year}-W{week:02}", d.month, f"{d:%B}", f"{d:%b}", quarter, ["First", "Second", "Third", "Fourth"][quarter - 1], d.year,
        d - day * (weekday - 1), d + day * (7 - weekday), d.replace(day=1), next_month - day,
        dt.date(d.year, quarter * 3 - 2, 1), next_quarter - day, dt.date(d.year, 1, 1), dt.date(d.year, 12, 31),
        f"{d:%m%Y}", f"{d:%m%d%Y}", "weekend" if weekday > 5 else "weekday",
    )


def test_every_column_of_every_day(spark):
    rows = dim_date(spark, sort=True).collect()
    assert [tuple(r) for r in rows] == [calendar_row(dt.date(1998, 1, 1) + dt.timedelta(days=i)) for i in range(29_220)]


def test_stored_calendar_is_sorted(spark):
    ids = [r[0] for r in dim_date(spark, sort=True).select("date_id").collect()]
    assert ids == sorted(ids)


def test_calendar_of_supplied_dates_removes_repeats(spark):
    from starloom.functions.calendar import calendar_of

    # made-up dates, one repeated and one NULL
    dates = spark.createDataFrame(
        [(dt.date(2024, 3, 30),), (dt.date(2024, 3, 30),), (None,), (dt.date(1999, 1, 1),)], "d date"
    )
    rows = calendar_of(dates).collect()
    assert [r["date_id"] for r in rows] == [19990101, 20240330]
    assert rows[0]["week_of_year_iso"] == "1998-W53"
