"""Typed decoding of broker values into feed rows.

The value bytes are read as UTF-8 (invalid sequences become U+FFFD) and parsed
with the feed's fixed schema. Spark's permissive parsing never drops a record:
a value that is not a JSON object gives a row whose fields are all NULL, a field
whose JSON type does not fit becomes NULL on its own, unknown keys are ignored
and key names are matched exactly. A text field takes JSON text, or a number as written. Event time is parsed
strictly from its text.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streetlake.functions.geo import latitude_of, longitude_of
from streetlake.functions.text import JSON_OPTIONS, looks_like_object, only_text, strict_timestamp, utf8_text
from streetlake.sources.feeds import Feed


def parse_schema(feed: Feed, fields: Collection[str] | None = None) -> T.StructType:
    """The schema of all or some of a feed's fields, with timestamps read as text, for strict parsing afterwards."""
    return T.StructType([
        T.StructField(n, T.StringType() if isinstance(t, T.TimestampType) else t, True)
        for n, t in feed.fields if fields is None or n in fields
    ])


def event_struct(value: Column, feed: Feed) -> Column:
    """The decoded event as a struct column (all fields NULL when not a JSON object)."""
    read = _only_element(utf8_text(value), feed)
    return F.when(F.size(read) == 1, F.get(read, F.lit(0)))


def _only_element(text: Column, feed: Feed, fields: Collection[str] | None = None) -> Column:
    """The event read as the only element of an array: text after the object makes it malformed or longer."""
    schema = parse_schema(feed, fields)
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    event = F.when(looks_like_object(text), only_text(text, texts) if texts else text)
    return F.from_json(F.concat(F.lit("["), event, F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)


def decode(records: DataFrame, feed: Feed, *, keep=("topic", "partition", "offset"),
           coordinates: bool = True, location: bool = False, fields: Collection[str] | None = None) -> DataFrame:
    """Decoded rows: the kept record columns, then the feed's fields in declared order.

    With ``fields`` only those are parsed; long ones that a job doesn't use are skipped over.

    ``keep`` names record columns to carry along; the record's ``timestamp`` is
    renamed ``record_time`` so it cannot be confused with event time. With
    ``coordinates`` the location text is replaced by ``latitude`` and
    ``longitude`` at the end; ``location=True`` also keeps the text.

    The JSON is parsed once per record, by a generator (``inline_outer``) over
    the parsed event: Catalyst cannot push a later filter on a decoded field (such
    as the NOT NULL it infers from a join key) beneath a generator, so the
    filter never re-evaluates the parser.
    """
    rename = {"timestamp": "record_time"}
    cols = [rename.get(c, c) for c in keep]
    text = records.select(*[F.col(c).alias(rename.get(c, c)) for c in keep],
                          utf8_text(F.col("value")).alias("_text"))
    read = text.select(*cols, _only_element(F.col("_text"), feed, fields).alias("_events"))
    parsed = read.select(*cols, F.inline_outer(F.when(F.size("_events") == 1, F.col("_events"))))
    out = []
    for name, dtype in feed.fields:
        if fields is not None and name not in fields:
            continue
        src = F.col(name)
        if isinstance(dtype, T.TimestampType):
            out.append(strict_timestamp(src).alias(name))
        elif name == "location":
            if location or not coordinates:
                out.append(src.alias(name))
        else:
            out.append(src)
    if coordinates and feed.has_location and (fields is None or "location" in fields):
        loc = F.col("location")
        out += [latitude_of(loc).alias("latitude"), longitude_of(loc).alias("longitude")]
    return parsed.select(*cols, *out)


def stored_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """The rows a landed dataset stores: decoded fields, location split into coordinates."""
    return decode(records, feed, keep=()).select(*feed.stored_columns)
