"""Pay expressions: packages, full-time scaling, rounding and bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKS_PER_YEAR = 52.0
FULL_TIME_HOURS = 35.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_number(c) -> Column:
    """Text that parses as a number, else NULL (sentinels such as 'No bonus' or 'N/A')."""
    return _col(c).try_cast("double")


def package(pay="ft_pay_amount", bonus="total_bonus_amount") -> Column:
    """Full-time package: pay plus the bonus when the bonus text is numeric (else plus 0)."""
    return _col(pay) + F.coalesce(as_number(bonus), F.lit(0.0))


def round2(c) -> Column:
    """Round to 2 dp, ties to even on the scaled binary value: rint(x * 100) / 100."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def safe_div(num, den) -> Column:
    """Division where a zero or NULL denominator gives NULL instead of an error."""
    return F.try_divide(_col(num), F.when(_col(den) != 0, _col(den)))


def weekly_from_hourly(hourly, hours: float = FULL_TIME_HOURS) -> Column:
    return _col(hourly) * F.lit(hours)


def monthly_from_weekly(weekly) -> Column:
    return _col(weekly) * F.lit(WEEKS_PER_YEAR) / F.lit(12.0)


def annual_from_weekly(weekly) -> Column:
    return _col(weekly) * F.lit(WEEKS_PER_YEAR)


def hourly_from_annual(annual, weekly_hours) -> Column:
    """annual / (52 x weekly hours); NULL when hours are 0 or missing."""
    return safe_div(_col(annual), F.lit(WEEKS_PER_YEAR) * _col(weekly_hours))


def hourly_from_monthly(monthly, weekly_hours) -> Column:
    """monthly / (4 x weekly hours); NULL when hours are 0 or missing."""
    return safe_div(_col(monthly), F.lit(4.0) * _col(weekly_hours))


def fte_scaled(pay, weekly_hours, fte_hours) -> Column:
    """Pay scaled to full time: pay x fte_hours / weekly hours (NULL for 0 hours)."""
    return safe_div(_col(pay) * _col(fte_hours), _col(weekly_hours))


def service_band(years) -> Column:
    """Service bands on whole years: '<1', '1-5', '6-10', ..., '26-30', '30<'."""
    y = F.floor(_col(years))
    out = F.when(y < 1, F.lit("<1"))
    for lo in range(1, 30, 5):
        hi = lo + 4
        out = out.when(y <= hi, F.lit(f"{lo}-{hi}"))
    return F.when(y.isNull(), F.lit(None).cast("string")).otherwise(out.otherwise(F.lit("30<")))


# Monthly salary bands, lower bound included: (lower bound, label).
SALARY_BANDS = [
    (15000, "15000<"), (10000, "10000-15000"), (9000, "9000-10000"), (8000, "8000-9000"),
    (7000, "7000-8000"), (6000, "6000-7000"), (5000, "5000-6000"), (4000, "4000-5000"),
    (3000, "3000-4000"), (2000, "2000-3000"), (1500, "1500-2000"),
]


def salary_band(monthly) -> Column:
    m = _col(monthly)
    out = None
    for lower, label in SALARY_BANDS:
        out = F.when(m >= lower, F.lit(label)) if out is None else out.when(m >= lower, F.lit(label))
    return F.when(m.isNull(), F.lit(None).cast("string")).otherwise(out.otherwise(F.lit("<1500")))


def package_tens(pkg) -> Column:
    """t = trunc(package / 10000) x 10 (thousands of pounds, in tens)."""
    return F.when(_col(pkg).isNotNull(), (F.floor(F.abs(_col(pkg)) / 10000.0)
                                          * F.signum(_col(pkg)) * 10).cast("bigint"))


def package_band(pkg) -> Column:
    """Fine band '<t> - <t+10>'."""
    t = package_tens(pkg)
    return F.concat(t.cast("string"), F.lit(" - "), (t + 10).cast("string"))


def coarse_band(pkg) -> Column:
    """Coarse bands of 30: '10 - 39' ... '190 - 219', then '220 - 9999'; NULL outside."""
    t = package_tens(pkg)
    lo = F.floor((t - 10) / 30) * 30 + 10
    return (F.when((t >= 220) & (t <= 9999), F.lit("220 - 9999"))
            .when((t >= 10) & (t < 220),
                  F.concat(lo.cast("bigint").cast("string"), F.lit(" - "),
                           (lo + 29).cast("bigint").cast("string"))))
