"""Column expressions used by the cleaning and mart operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km (IUGG), used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088

# Money and package measures are held as exact decimals with cents.
MONEY_TYPE = "decimal(18,2)"

# Time text that the cleaning layer accepts: a 4-digit year, then month, day,
# hour, minute and second of one or two digits each.
TIME_TEXT_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def parse_time_text(c: str) -> Column:
    """Parse ``YYYY-M-D H:M:S`` text (after trimming spaces) to a timestamp.

    Anything else -- date-only text, fractional seconds, slashes, a ``T``, a
    line break at the end, impossible dates such as month 13 or Feb 29 of a
    common year -- gives NULL instead of failing, so one bad value never
    stops a load.
    """
    text = f"trim({_sql_name(c)})"
    pattern = TIME_TEXT_PATTERN.replace("\\", "\\\\")
    parts = [f"CAST(regexp_extract({text}, '{pattern}', {i}) AS INT)" for i in range(1, 7)]
    return F.expr(
        f"CASE WHEN {text} RLIKE '{pattern}' AND {parts[5]} < 60 "
        f"THEN try_make_timestamp_ntz({', '.join(parts)}) END"
    )


def time_text_unparsed(c: str) -> Column:
    """True when non-NULL time text does not parse under :func:`parse_time_text`."""
    return _col(c).isNotNull() & parse_time_text(c).isNull()


def strict_cast(c: str | Column, data_type: str, what: str) -> Column:
    """Cast that fails the job on a malformed or unrepresentable value.

    NULL stays NULL. Unlike a plain cast this does not depend on the
    session's ANSI setting: bad numbers must never turn silently into NULL.
    """
    if isinstance(c, str):
        name = _sql_name(c)
        message = "'malformed " + what.replace("'", "") + ": '"
        return F.expr(
            f"CASE WHEN {name} IS NULL THEN CAST(NULL AS {data_type}) ELSE coalesce(try_cast({name} AS {data_type}), "
            f"CAST(raise_error(concat({message}, CAST({name} AS STRING))) AS {data_type})) END"
        )
    col = c
    return F.when(col.isNull(), F.lit(None).cast(data_type)).otherwise(
        F.coalesce(
            col.try_cast(data_type),
            F.raise_error(F.concat(F.lit(f"malformed {what}: "), col.cast("string"))).cast(data_type),
        )
    )


def money(c: str | Column, what: str, data_type: str = MONEY_TYPE) -> Column:
    """Exact decimal with cents, rounded half away from zero; fails on overflow."""
    return strict_cast(c, data_type, what)


def numeric_zip(c: str | Column, what: str) -> Column:
    """Numeric value of a zip prefix, so '01037' and '1037' are the same key."""
    return strict_cast(c, "bigint", what)


def round_half_away(c: str | Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero."""
    return F.round(_col(c), places)


def round_cents(c: str | Column) -> Column:
    """Round a score to two places as ``floor(x * 100 + 0.5) / 100``.

    Written this way so it gives bit-identical results in every engine.
    """
    return F.floor(_col(c) * 100 + 0.5) / 100


def mean(c: str | Column) -> Column:
    """Mean of non-NULL values as a double; exact decimal sum, one division."""
    col = _col(c)
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def share(predicate: Column) -> Column:
    """Share of all rows where ``predicate`` is true; NULL counts as false."""
    return F.avg(F.when(predicate, F.lit(1.0)).otherwise(F.lit(0.0)))


def lower_median(name: str) -> Column:
    """Exact lower middle value of column ``name``: the ceil(m/2)-th smallest of m non-NULL values.

    ``percentile_disc`` keeps a value -> count map per group and merges
    partial maps, so a hot group costs memory for its distinct values only.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY CAST(`{name}` AS DOUBLE))")


def approx_median(c: str | Column, accuracy: int = 10_000) -> Column:
    """Median from a bounded-size quantile sketch; rank error about 1/accuracy of m."""
    return F.percentile_approx(_col(c).cast("double"), F.lit(0.5), F.lit(accuracy))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km between two (lat, lng) points in degrees.

    NULL when any coordinate is NULL; the argument of asin is clamped to 1
    only after that check, so a missing point never becomes a half-circle.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    known = lat1.isNotNull() & lng1.isNotNull() & lat2.isNotNull() & lng2.isNotNull()
    return F.when(known, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), a))))


def geo_point(lng: Column, lat: Column) -> Column:
    """Point as struct<lng, lat>; NULL when either coordinate is NULL."""
    return F.when(lng.isNotNull() & lat.isNotNull(), F.struct(lng.alias("lng"), lat.alias("lat")))


def sorted_distinct_list(c: str | Column, sep: str = ",") -> Column:
    """Aggregate: distinct non-NULL values in byte order joined by ``sep``; NULL if none.

    ``collect_set`` aggregates partially before the shuffle, unlike a
    DISTINCT aggregate, which would expand the input rows.
    """
    values = F.array_sort(F.collect_set(_col(c)))
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def normalized_label(c: str | Column) -> Column:
    """Trimmed, upper-cased label such as a state code."""
    return F.upper(F.trim(_col(c)))
