"""Feed definitions, record readers and the JSON decoder."""

from streetlake.sources.feeds import FEEDS, LOCATION_FEEDS, Feed, feed
from streetlake.sources.records import RECORD_SCHEMA, read_records, read_record_stream
from streetlake.sources.decode import decode, stored_rows

__all__ = [
    "FEEDS",
    "LOCATION_FEEDS",
    "Feed",
    "feed",
    "RECORD_SCHEMA",
    "read_records",
    "read_record_stream",
    "decode",
    "stored_rows",
]
