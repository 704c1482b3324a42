"""Text and date expressions: keys, genders, cities, service lengths, spreadsheet dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def employee_key(c="payroll_number") -> Column:
    """Payroll numbers arrive in mixed case and with stray spaces: trim and upper-case."""
    return F.upper(F.trim(_col(c)))


def fold_gender(c="gender") -> Column:
    """'female'/'f' -> Female, 'male'/'m' -> Male (trimmed, any case); anything else NULL."""
    g = F.lower(F.trim(_col(c)))
    return (F.when(g.isin("female", "f"), F.lit("Female"))
            .when(g.isin("male", "m"), F.lit("Male")))


def fold_value(c, mapping: dict[str, str] | None = None) -> Column:
    """Trim and case-fold a value, with optional short forms (e.g. 'm' -> 'male')."""
    v = F.lower(F.trim(_col(c)))
    if mapping:
        out = None
        for short, full in mapping.items():
            out = (F.when(v == short, F.lit(full)) if out is None
                   else out.when(v == short, F.lit(full)))
        v = out.otherwise(v)
    return v


def city_from_location(c="location") -> Column:
    """`<City> - <Site>` gives the first word, `<Prefix> <City>` the last word."""
    loc = _col(c)
    words = F.split(loc, " ")
    return (F.when(loc.isNull(), F.lit(None).cast("string"))
            .when(F.instr(loc, "-") > 0, F.element_at(words, 1))
            .otherwise(F.element_at(words, -1)))


def price_city(c="location") -> Column:
    """City key used to look prices up: first word of the location's city, lower-cased."""
    return F.lower(F.element_at(F.split(city_from_location(c), " "), 1))


def service_years(c="service_length") -> Column:
    """'Y years M months' -> round(Y + M/12, 2); 'Y years' -> Y; anything else NULL."""
    s = _col(c)
    full = F.regexp_extract(s, r"^\s*(\d+) years? (\d+) months?\s*$", 1)
    months = F.regexp_extract(s, r"^\s*(\d+) years? (\d+) months?\s*$", 2)
    only = F.regexp_extract(s, r"^\s*(\d+) years?\s*$", 1)
    with_months = F.bround(full.cast("double") + months.cast("double") / 12.0, 2)
    return (F.when(full != "", with_months)
            .when(only != "", only.cast("double")))


_SLASH_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def serial_or_slash_timestamp(c) -> Column:
    """Spreadsheet day serial d -> 1970-01-01 + (d - 25569) days (fraction kept);
    'dd/mm/yyyy' -> that day at midnight; anything else NULL.  Result is TIMESTAMP_NTZ."""
    s = F.trim(_col(c))
    serial = s.try_cast("double")
    micros = F.round((serial - F.lit(25569.0)) * F.lit(86400000000.0)).try_cast("bigint")
    day = F.regexp_extract(s, _SLASH_DATE, 1).try_cast("int")
    month = F.regexp_extract(s, _SLASH_DATE, 2).try_cast("int")
    year = F.regexp_extract(s, _SLASH_DATE, 3).try_cast("int")
    from_slash = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(serial.isNotNull(), _timestamp_from_micros(micros)).otherwise(from_slash)


def _timestamp_from_micros(micros: Column) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros, epoch)


def year_ends_since(c, as_of) -> Column:
    """Number of 31 Decembers between a date and ``as_of``: year(as_of + 1 day) - year(date), >= 0; NULL if either is."""
    years = F.year(F.date_add(_col(as_of), 1)) - F.year(_col(c))
    return F.when(years.isNotNull(), F.greatest(F.lit(0), years))


def label_key(c="review_label") -> Column:
    """Reviewer label text: trimmed, lower-cased, spaces to underscores."""
    return F.regexp_replace(F.lower(F.trim(_col(c))), " ", "_")
