"""Date parsing for Spanish free text and machine-readable formats."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from agendario.functions.columns import ColumnOrName, eval_once
from agendario.functions.text import normalize_whitespace
from agendario.functions.times import MINUTE, to_micros, utc_day

# Spanish month names, and the English abbreviations used in feed dates.
MONTHS = (
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()
FEED_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()

# A date without a year resolves to its first occurrence starting this many days before it was
# written, so that a recently expired listing does not roll over to the next year.
LOOKBACK_DAYS = 30

MONTH_NAME_PATTERN = "|".join(MONTHS)

_ISO_DATE_PATTERN = (
    r"^(\d{4})-(\d\d)-(\d\d)(?:t(\d\d):(\d\d):(\d\d))?(?:(z)|([+-])(\d\d):(\d\d))?$"
)
_FEED_DATE_PATTERN = (
    rf"^[a-z]{{3}}, (\d\d?) ({'|'.join(FEED_MONTHS)}) (\d{{4}}) "
    r"(\d\d):(\d\d):(\d\d) (?:(gmt)|([+-])(\d\d)(\d\d))$"
)
_NAMED_MONTH_PATTERN = rf" de ({MONTH_NAME_PATTERN})(?!\p{{L}})(?: de (\d{{4}})(?!\d))?"
_LISTING_DATE_PATTERN = (
    rf"(?<!\d)(\d\d?)(?:/(\d\d?)/(\d{{4}})(?!\d)|{_NAMED_MONTH_PATTERN})"
    r"(?:.*?(?<!\d)(\d\d?):(\d\d)(?!\d))?"
)
_REQUEST_DATE_PATTERN = (
    rf"(?<!\d)(\d\d?)(?:/(\d\d?)(?!\d)(?:/(\d{{4}})(?!\d))?|{_NAMED_MONTH_PATTERN})"
)

# Each format pairs a regex with a replacement that rewrites the match into these fields.
_DATETIME_FIELDS = (
    "year month day hour minute second offset_hours offset_minutes".split()
)
_EVENT_DATE_FORMATS = (
    (_ISO_DATE_PATTERN, "$1,$2,$3,0$4,0$5,0$6,$7$8$9,$8$10"),
    (_FEED_DATE_PATTERN, "$3,$2,$1,$4,$5,$6,$7$8$9,$8$10"),
    (_LISTING_DATE_PATTERN, "$3$5,$2$4,$1,0$6,0$7,0,,"),
)
_REQUEST_DATE_FORMATS = ((_REQUEST_DATE_PATTERN, "$3$5,$2$4,$1,0,0,0,,"),)

# Numeric values of the non-numeric fields: month names and UTC designators.
_MONTH_NUMBERS = {
    name: n for names in (MONTHS, FEED_MONTHS) for n, name in enumerate(names, 1)
}
_MONTH_NUMBERS |= {"z": 0, "gmt": 0}


def parse_event_time(
    text: ColumnOrName, written_at: ColumnOrName, time_zone: str = "UTC"
) -> Column:
    """Parse a listing's date text into a timestamp, or null if the date is missing or invalid.

    Matches the whole text in ISO or feed format, falling back to the first ``10/02/2024`` or
    ``10 de febrero [de 2024]`` and the first ``21:00`` after it. The time defaults to midnight,
    and ``time_zone`` applies when there is no offset.
    """
    parsed = _parse_datetime_fields(text, _EVENT_DATE_FORMATS)
    return eval_once(
        parsed, lambda fields: _build_timestamp(fields, written_at, time_zone)
    )


def parse_requested_date(text: ColumnOrName, written_at: ColumnOrName) -> Column:
    """Parse the first ``12/2[/2024]`` or ``12 de febrero [de 2024]`` in a message into a date."""
    parsed = _parse_datetime_fields(text, _REQUEST_DATE_FORMATS)
    return eval_once(
        parsed, lambda fields: utc_day(_build_timestamp(fields, written_at, "UTC"))
    )


def _parse_datetime_fields(
    text: ColumnOrName, formats: tuple[tuple[str, str], ...]
) -> Column:
    """Parse ``_DATETIME_FIELDS`` as integers with the first matching format; null where absent."""

    def split_fields(normalized: Column) -> Column:
        candidates = [
            F.when(
                normalized.rlike(pattern),
                F.regexp_replace(normalized, f"^.*?{pattern}.*", replacement),
            )
            for pattern, replacement in formats
        ]
        return F.split(F.coalesce(*candidates), ",")

    def parse_field(field: Column) -> Column:
        name_lookup = F.from_json(F.lit(json.dumps(_MONTH_NUMBERS)), "map<string, int>")
        is_name = field >= "a"
        return F.when(is_name, F.try_element_at(name_lookup, field)).when(
            field != "", field.cast("int")
        )

    return F.transform(
        eval_once(F.lower(normalize_whitespace(text)), split_fields), parse_field
    )


def _build_timestamp(
    fields: Column, written_at: ColumnOrName, time_zone: str
) -> Column:
    year, month, day, hour, minute, second, offset_hours, offset_minutes = (
        fields[i] for i in range(len(_DATETIME_FIELDS))
    )
    min_date = F.date_sub(utc_day(written_at), LOOKBACK_DAYS)
    is_next_year = month * 100 + day < F.month(min_date) * 100 + F.day(min_date)
    resolved_year = F.coalesce(year, F.year(min_date) + is_next_year.cast("int"))
    zone = F.when(offset_hours.isNull(), time_zone).otherwise("UTC")
    wall_clock_ts = F.try_make_timestamp(
        resolved_year, month, day, hour, minute, second, zone
    )

    offset_micros = F.coalesce(offset_hours * 60 + offset_minutes, F.lit(0)).cast(
        "bigint"
    ) * to_micros(MINUTE)
    is_invalid = (year == 0) | (second > 59)
    is_invalid |= (F.abs(offset_hours) > 23) | (F.abs(offset_minutes) > 59)
    return F.when(is_invalid, None).otherwise(
        F.timestamp_micros(F.unix_micros(wall_clock_ts) - offset_micros)
    )
