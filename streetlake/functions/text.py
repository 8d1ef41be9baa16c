"""Text-level checks on broker values: UTF-8 repair, JSON shape, strict event time."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters JSON allows as white space around a value.
JSON_WHITESPACE = " \t\r\n"

# Strict JSON: numbers must be JSON numbers ("NaN" or "Infinity" are not doubles) and
# strings need double quotes; anything else the parser rejects.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# Event-time text: date, 'T', time, optional fraction of 1 to 6 digits, no zone.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def utf8_text(binary: Column) -> Column:
    """Bytes read as UTF-8, each invalid sequence replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(binary.cast("string"))


def json_whitespace_trim(text: Column) -> Column:
    return F.trim(text, F.lit(JSON_WHITESPACE))


def looks_like_object(text: Column) -> Column:
    """Cheap shape test: after JSON white space the text starts with '{' and ends with '}'."""
    t = json_whitespace_trim(text)
    return t.startswith("{") & t.endswith("}")


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object (white space around it allowed); NULL gives False.

    Read as the only element of a JSON array, text after the object makes the array malformed or longer.
    """
    read = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", JSON_OPTIONS)
    return F.coalesce(looks_like_object(text) & (F.size(read) == 1), F.lit(False))


def strict_timestamp(text: Column) -> Column:
    """Event-time text ``yyyy-MM-ddTHH:mm:ss[.f{1,6}]`` as a UTC timestamp, else NULL.

    Spark's lenient JSON timestamp reading also accepts spaces, zones and short
    dates; the wire format is stricter, so the text is matched first and parsed
    with ``try_to_timestamp``, which gives NULL for impossible dates and times.
    The session time zone must be UTC (see ``streetlake.session.configure``).
    """
    return F.when(
        text.rlike(EVENT_TIME_PATTERN),
        F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT)),
    )


_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def numbers_as_text(text: Column, fields: Iterable[str]) -> Column:
    """A JSON object with the numbers of ``fields`` in quotes, so that they are read exactly as written."""
    keys = "|".join(fields)
    quoted = F.regexp_replace(text, rf'("(?:{keys})"\s*:\s*)({_NUMBER})(?=\s*[,}}])', '$1"$2"')
    return F.when(text.rlike(rf'"(?:{keys})"\s*:\s*[-0-9]'), quoted).otherwise(text)


def only_text(text: Column, fields: Iterable[str]) -> Column:
    """A JSON object in which ``fields`` hold text, or numbers as written, and nothing else.

    Spark reads any JSON value into a text column. Here a true, false, array or object of one of the fields gets another
    key, so that the field is absent. Few records need it, and only those are changed.
    """
    keys = "|".join(fields)
    renamed = F.regexp_replace(numbers_as_text(text, fields), rf'"({keys})"(\s*:\s*[\[{{tf])', '"$1 "$2')
    return F.when(text.rlike(rf'"(?:{keys})"\s*:\s*[^"\sn]'), renamed).otherwise(text)
