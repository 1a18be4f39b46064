"""Parsing of the date and timestamp text forms found in ridership exports.

All parsing stays in JVM expressions: each accepted form is matched by a
strict regular expression and assembled from its numeric fields with the
``try_`` constructors, so an impossible date (February 30th) or an unknown
form becomes null rather than an error, and the result does not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Month/day/four-digit-year, leading zeros optional.
US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
# The same date followed by a 12-hour clock time and AM or PM.
US_TIME_12H = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])$"
# The same date followed by a 24-hour clock time.
US_TIME_24H = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$"
# ISO date and time with a T separator and an optional fraction of a second.
ISO_TIME = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$"


def _tok(tokens: Column, i: int) -> Column:
    return F.try_element_at(tokens, F.lit(i + 1))


def us_date(text: Column) -> Column:
    """``M/d/yyyy`` text to a date; any other text gives null."""
    tok = F.split(text, "/")
    iso = F.concat_ws("-", _tok(tok, 2), F.lpad(_tok(tok, 0), 2, "0"), F.lpad(_tok(tok, 1), 2, "0"))
    return F.when(text.rlike(US_DATE), iso.try_cast("date"))


def _feed_time_from(text: Column, tok: Column, form: Column) -> Column:
    iso = form == F.lit(3)
    year = F.when(iso, _tok(tok, 0)).otherwise(_tok(tok, 2)).try_cast("int")
    month = F.when(iso, _tok(tok, 1)).otherwise(_tok(tok, 0)).try_cast("int")
    day = F.when(iso, _tok(tok, 2)).otherwise(_tok(tok, 1)).try_cast("int")
    h = _tok(tok, 3).try_cast("int")
    pm = F.upper(F.substring(text, -2, 2)) == F.lit("PM")
    hour = F.when(form == F.lit(1), F.when((h >= 1) & (h <= 12), (h % 12) + F.when(pm, 12).otherwise(0))) \
        .otherwise(h)
    minute = _tok(tok, 4).try_cast("int")
    whole = _tok(tok, 5).try_cast("int")
    frac = F.when(iso & (F.size(tok) > 6), F.concat(F.lit("0."), _tok(tok, 6)).try_cast("decimal(16,6)")) \
        .otherwise(F.lit(0).cast("decimal(16,6)"))
    seconds = F.when(whole < 60, whole.cast("decimal(16,6)") + frac)
    return F.when(form > 0, F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds))


def _fields(text: Column) -> Column:
    """Fields of any accepted form: separators become commas, then one literal split.

    (Splitting on one literal character avoids a regular expression.)
    """
    return F.split(F.translate(text, "/: -T.", ",,,,,,"), ",")


def _form(text: Column) -> Column:
    return (F.when(text.rlike(US_TIME_12H), F.lit(1)).when(text.rlike(US_TIME_24H), F.lit(2))
            .when(text.rlike(ISO_TIME), F.lit(3)).otherwise(F.lit(0)))


def feed_time(text: Column) -> Column:
    """Feed timestamp text to ``timestamp_ntz`` (wall-clock time).

    Accepts ``M/d/yyyy h:mm:ss AM``, ``M/d/yyyy H:mm:ss`` and
    ``yyyy-MM-ddTHH:mm:ss[.fff]``; anything else is null. The text is
    validated by one regular expression per form, split into its numeric
    fields, and assembled with ``try_make_timestamp_ntz``, so an impossible
    date or hour gives null. Prefer :func:`with_feed_time` on large tables.
    """
    return _feed_time_from(text, _fields(text), _form(text))


def with_feed_time(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = :func:`feed_time` of ``text_col``, parsing each row once.

    The numeric fields are split out in their own projection, and the
    timestamp is produced by a one-row generator. Filters on ``out_col``
    therefore stay above the generator instead of being inlined (with the
    whole parse repeated per reference) into the scan's filter, while
    filters on the raw text still reach the scan.
    """
    text = F.col(text_col)
    staged = df.withColumns({"_ft_tok": _fields(text), "_ft_form": _form(text)})
    parsed = _feed_time_from(text, F.col("_ft_tok"), F.col("_ft_form")).alias(out_col)
    return staged.select("*", F.inline(F.array(F.struct(parsed)))).drop("_ft_tok", "_ft_form")
