"""UTC date and timestamp functions that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400
_CALENDAR_DATE = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
_ISO_INSTANT = r"\A(?!0000)(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal. A naive ``datetime`` is treated as UTC."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return timestamp_micros(
        lit((aware - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1))
    )


def period_number(moment: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``moment``."""
    return floor(unix_seconds(moment) / period_seconds)


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(moment, _SECONDS_PER_DAY).cast("int"))


def month_start(date: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(date.cast("string"), "-", 2)


def utc_hour(moment: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(period_number(moment, 3600) * 3600)


def iso_seconds(moment: Column | str) -> Column:
    """Format a timestamp in UTC like ``2026-04-03T09:15:00``, without fractional seconds or a zone."""
    second_of_day = pmod(unix_seconds(moment), lit(_SECONDS_PER_DAY))
    time_parts = (
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return format_string(
        "%sT%02d:%02d:%02d", utc_date(moment).cast("string"), *time_parts
    )


def iso_instant(moment: Column | str) -> Column:
    """Format a timestamp in UTC like ``2026-04-03T09:15:00.250000Z``, omitting fractional seconds if zero."""
    micros = pmod(unix_micros(moment), lit(1_000_000))
    return concat(
        iso_seconds(moment),
        when(micros > 0, format_string(".%06dZ", micros)).otherwise("Z"),
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict year-month-day format, or return null. A plain cast would also accept ``2026``."""
    return when(text.rlike(_CALENDAR_DATE), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date and time, assuming UTC if it has no offset. Returns null for any other input."""

    def extract_group(group: int, default: str) -> Column:
        matched = regexp_extract(text, _ISO_INSTANT, group)
        return when(matched == "", default).otherwise(matched)

    minute_prefix = regexp_replace(text, _ISO_INSTANT, "$1-$2-$3T$4:$5:")
    normalized = concat(
        minute_prefix,
        extract_group(6, "00"),
        lit("."),
        extract_group(7, "0"),
        extract_group(8, "Z"),
    )
    return when(text.rlike(_ISO_INSTANT), normalized.try_cast("timestamp"))
