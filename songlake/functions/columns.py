"""Column expressions for the activity log and the catalogue.

All calendar arithmetic is done on epoch numbers and DATE values, so results
are in UTC whatever ``spark.sql.session.timeZone`` says, and every expression
stays inside whole-stage code generation (no Python on the executors).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
SECONDS_PER_DAY = 86_400
MS_PER_DAY = 86_400_000

# Event kind of a song play in the activity log.
PLAY_PAGE = "NextSong"

# A user id is an optional sign, digits, and an optional '.' with any digits.
_USER_ID_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: str | Column, n: int) -> Column:
    """Integer division rounding toward minus infinity, as bigint.

    The dividend is first made a multiple of ``n``, so the quotient is exact
    for every epoch value below 2**53.
    """
    c = _col(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def strip_blanks(c: str | Column) -> Column:
    """Removes surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def user_id(c: str | Column = "userId") -> Column:
    """Lenient text-to-int user id.

    Surrounding white space is removed; a value made of an optional sign,
    digits and an optional fraction gives its integer part, or NULL when that
    does not fit an int. Anything else (blank, '.5', '1e2', ...) is NULL.
    """
    plain = _col(c).try_cast("int")
    digits = F.regexp_extract(strip_blanks(c), _USER_ID_PATTERN, 1)
    # Nearly all ids are plain numbers, which need no slow patterns.
    return F.when(plain.cast("string") == _col(c), plain).otherwise(digits.try_cast("int"))


def is_play(page: str | Column = "page") -> Column:
    """True for a song play: page equal to 'NextSong', case and blanks included."""
    return _col(page) == F.lit(PLAY_PAGE)


def epoch_second(ts: str | Column = "ts") -> Column:
    """Epoch milliseconds truncated to the whole second (floor), as bigint."""
    return floor_div(ts, MS_PER_SECOND)


def utc_date(ts: str | Column = "ts") -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(floor_div(ts, MS_PER_DAY).cast("int"))


def _date_of_second(sec: Column) -> Column:
    return F.date_from_unix_date(floor_div(sec, SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column = "ts") -> Column:
    """Hour of day (0-23) in UTC of epoch milliseconds."""
    sod = F.pmod(epoch_second(ts), F.lit(SECONDS_PER_DAY))
    return (sod / 3600).cast("int")


def start_time(sec: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of an epoch second, in UTC."""
    sec = _col(sec)
    sod = F.pmod(sec, F.lit(SECONDS_PER_DAY))
    clock = [(sod / 3600).cast("int"), (F.pmod(sod, F.lit(3600)) / 60).cast("int"), F.pmod(sod, F.lit(60)).cast("int")]
    # Padding two digits takes a fraction of the time of ``format_string``.
    hours, minutes, seconds = (F.lpad(part.cast("string"), 2, "0") for part in clock)
    return F.concat(_date_of_second(sec).cast("string"), F.lit(" "), hours, F.lit(":"), minutes, F.lit(":"), seconds)


def time_parts(sec: str | Column) -> dict[str, Column]:
    """Calendar breakdown of an epoch second in UTC.

    ``week`` is the ISO-8601 week paired with the calendar year (so
    2018-12-31 is week 1 of 2018) and ``weekday`` runs from 1 (Sunday) to
    7 (Saturday).
    """
    sec = _col(sec)
    day = _date_of_second(sec)
    return {
        "start_time": start_time(sec),
        "hour": (F.pmod(sec, F.lit(SECONDS_PER_DAY)) / 3600).cast("int"),
        "day": F.dayofmonth(day),
        "week": F.weekofyear(day),
        "month": F.month(day),
        "year": F.year(day),
        "weekday": F.dayofweek(day),
    }


def year_month(ts: str | Column = "ts") -> Column:
    """'yyyy-MM' text of epoch milliseconds in UTC."""
    d = utc_date(ts)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def platform(user_agent: str | Column = "userAgent") -> Column:
    """Client platform read from a user-agent text; the first rule that applies wins."""
    ua = _col(user_agent)
    return (
        F.when(ua.isNull(), "Unknown")
        .when(ua.contains("iPhone"), "iPhone")
        .when(ua.contains("Windows"), "Windows")
        .when(ua.contains("Macintosh"), "Mac")
        .when(ua.contains("Linux"), "Linux")
        .otherwise("Other")
    )


def region(location: str | Column = "location") -> Column:
    """Text after the last comma of a location, stripped; NULL without a comma."""
    loc = _col(location)
    return F.when(F.instr(loc, ",") > 0, strip_blanks(F.substring_index(loc, ",", -1)))


def row_digest(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 of a row's values in ``columns``: equal where all values are equal, NULLs included.

    Rows that are only compared can carry these 32 bytes in place of long texts.
    """
    doubles = {name for name, kind in df.dtypes if kind == "double"}
    # Adding zero makes -0.0 and 0.0 the same text, as they are equal.
    values = [(F.col(c) + F.lit(0.0) if c in doubles else F.col(c)).alias(c) for c in columns]
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def comparable(df: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and a digest of all others, ``_rest``; rows are equal where whole rows of ``df`` are."""
    return df.select(*keep, row_digest(df, [c for c in df.columns if c not in keep]).alias("_rest"))
