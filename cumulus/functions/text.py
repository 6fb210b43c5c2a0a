"""Parsing helpers: url paths, box-score minutes, IPv4 addresses, event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MILLIS_UTC = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}\.\d{3})Z$"
IPV4 = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"
MINUTES_SECONDS = r"^(\d{1,2}):(\d{2})$"
WHOLE_MINUTES = r"^(\d+)$"


def url_path(url: Column) -> Column:
    """The url up to, not including, the first '?'."""
    return F.substring_index(url, "?", 1)


def normalize_host(host: Column) -> Column:
    """Host with surrounding blanks removed, lower-cased."""
    return F.lower(F.trim(host))


def minutes_to_seconds(text: Column) -> Column:
    """Seconds from 'm:ss' / 'mm:ss' or a bare whole number of minutes; else NULL."""
    mm = F.regexp_extract(text, MINUTES_SECONDS, 1)
    ss = F.regexp_extract(text, MINUTES_SECONDS, 2)
    whole = F.regexp_extract(text, WHOLE_MINUTES, 1)
    return (F.when(text.rlike(MINUTES_SECONDS), mm.cast("bigint") * 60 + ss.cast("bigint"))
             .when(text.rlike(WHOLE_MINUTES), whole.cast("bigint") * 60))


def ipv4_to_long(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for dotted IPv4 text with octets 0..255, else NULL."""
    octets = [F.regexp_extract(ip, IPV4, i).cast("bigint") for i in range(1, 5)]
    valid = ip.rlike(IPV4)
    for o in octets:
        valid = valid & (o <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(valid, value)


def parse_iso_utc_millis(text: Column) -> Column:
    """Timestamp (without zone) of text in the exact form yyyy-MM-ddTHH:mm:ss.SSSZ.

    Any other form, and impossible dates, give NULL instead of failing.
    """
    part = [F.regexp_extract(text, ISO_MILLIS_UTC, i) for i in range(1, 7)]
    return F.when(
        text.rlike(ISO_MILLIS_UTC) & (part[5] < "60"),
        F.try_make_timestamp_ntz(part[0].cast("int"), part[1].cast("int"), part[2].cast("int"),
                                 part[3].cast("int"), part[4].cast("int"),
                                 part[5].cast("decimal(8,6)")))
