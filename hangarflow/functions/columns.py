"""Scalar column expressions: durations, categories, periods and labels.

Every function returns a native ``Column``; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hangarflow import schemas

ColumnOrName = Column | str

#: Period grains of the trend reports and the key text each produces.
GRAINS = ["month", "quarter", "year"]


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Elapsed time from start to end in fractional days; negative allowed."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return (micros / F.lit(86_400_000_000.0)).cast("double")


def material_category(vm: ColumnOrName) -> Column:
    """'consumable' for AA, EA, AS, ES; 'rotable' for YA, YE; else null."""
    vm = _col(vm)
    return (F.when(vm.isin(schemas.CONSUMABLE_MODES), F.lit("consumable"))
            .when(vm.isin(schemas.ROTABLE_MODES), F.lit("rotable")))


def period_key(ts: ColumnOrName, grain: str) -> Column:
    """'yyyy-MM' for month, 'yyyyQn' for quarter, 'yyyy' for year."""
    ts = _col(ts)
    if grain == "month":
        return F.date_format(ts, "yyyy-MM")
    if grain == "quarter":
        return F.concat(F.date_format(ts, "yyyy"), F.lit("Q"), F.quarter(ts).cast("string"))
    if grain == "year":
        return F.date_format(ts, "yyyy")
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def all_periods(ts: ColumnOrName) -> Column:
    """Array of (grain, period) for all three grains, null for a null time."""
    return F.when(_col(ts).isNotNull(), F.array(*[
        F.struct(F.lit(g).alias("grain"), period_key(ts, g).alias("period")) for g in GRAINS]))


def check_type_category(check_type: ColumnOrName) -> Column:
    """Group free check-type codes: the first matching rule wins.

    Null is 'Unknown'; text containing '6' or '72' is '6-year', then '4' is
    '4-year', then '2' is '2-year', anything else 'Other'.  So 'C-24M' is a
    '4-year' check, since it contains a 4 before the 2 is tested.
    """
    c = _col(check_type)
    return (F.when(c.isNull(), F.lit("Unknown"))
            .when(c.contains("6") | c.contains("72"), F.lit("6-year"))
            .when(c.contains("4"), F.lit("4-year"))
            .when(c.contains("2"), F.lit("2-year"))
            .otherwise(F.lit("Other")))


def check_label(wpno: ColumnOrName = "wpno", ac_registr: ColumnOrName = "ac_registr",
                ac_typ: ColumnOrName = "ac_typ", start_date: ColumnOrName = "start_date") -> Column:
    """'WPNO - REG (TYPE) - yyyy-MM-dd'; 'nan' for missing text, 'N/A' for no date."""
    return F.concat(
        F.coalesce(_col(wpno), F.lit("nan")), F.lit(" - "),
        F.coalesce(_col(ac_registr), F.lit("nan")), F.lit(" ("),
        F.coalesce(_col(ac_typ), F.lit("nan")), F.lit(") - "),
        F.coalesce(F.date_format(_col(start_date), "yyyy-MM-dd"), F.lit("N/A")))


def _fixed(value: Column, places: int, commas: bool) -> Column:
    # format_number rounds the exact double value, halves to even.
    text = F.format_number(value, places)
    return text if commas else F.regexp_replace(text, ",", "")


def compact_number(value: ColumnOrName, prefix: str = "") -> Column:
    """Compact display text: 1.2M, 12K, 1.2K or 1,234; sign before the prefix.

    Null gives 'N/A'.
    """
    v = _col(value).cast("double")
    a = F.abs(v)
    body = (F.when(a >= 1_000_000, F.concat(_fixed(a / 1e6, 1, False), F.lit("M")))
            .when(a >= 10_000, F.concat(_fixed(a / 1e3, 0, False), F.lit("K")))
            .when(a >= 1_000, F.concat(_fixed(a / 1e3, 1, False), F.lit("K")))
            .otherwise(_fixed(a, 0, True)))
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(v.isNull(), F.lit("N/A")).otherwise(F.concat(sign, F.lit(prefix), body))


def compact_currency(value: ColumnOrName) -> Column:
    """Compact euro amount such as '€1.2M' or '-€12K'."""
    return compact_number(value, "€")


def currency_label(value: ColumnOrName, places: int = 2) -> Column:
    """Fixed euro text such as '€1,234.50' or '-€12.00'; null gives 'N/A'."""
    v = _col(value).cast("double")
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(v.isNull(), F.lit("N/A")).otherwise(
        F.concat(sign, F.lit("€"), _fixed(F.abs(v), places, True)))


def percent_label(value: ColumnOrName, places: int = 1) -> Column:
    """'12.3%'; null gives 'N/A'."""
    v = _col(value).cast("double")
    return F.when(v.isNull(), F.lit("N/A")).otherwise(F.concat(_fixed(v, places, False), F.lit("%")))


def pct(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """part / whole × 100 as a double, null when whole is 0 or null."""
    whole = _col(whole).cast("double")
    return F.when(whole != 0, _col(part).cast("double") / whole * 100.0)


def ratio_or_zero(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """part / whole × 100 when whole > 0, else 0."""
    whole = _col(whole).cast("double")
    return F.when(whole > 0, _col(part).cast("double") / whole * 100.0).otherwise(F.lit(0.0))


def band(value: ColumnOrName, green_at: float, orange_at: float, higher_is_better: bool = True) -> Column:
    """Traffic-light band of a score."""
    v = _col(value)
    if higher_is_better:
        return (F.when(v >= green_at, F.lit("green")).when(v >= orange_at, F.lit("orange"))
                .otherwise(F.lit("red")))
    return (F.when(v < green_at, F.lit("green")).when(v < orange_at, F.lit("orange"))
            .otherwise(F.lit("red")))


def sum_or_zero(c: ColumnOrName) -> Column:
    """Sum that skips nulls and gives 0 when nothing remains."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))
