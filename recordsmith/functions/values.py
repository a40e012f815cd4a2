"""Column helpers for values read from cleaned records: scrape times, URLs, model numbers, numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordsmith.functions.json import trim_control

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()


def scrape_seconds(found_time: Column) -> Column:
    """Scrape time in Unix seconds from FoundTime text; NULL when unknown.

    1 to 10 ASCII digits are seconds; exactly 13 digits are milliseconds,
    rounded down to seconds; anything else (empty, 11-12 digits, signs,
    spaces) is unknown.
    """
    return (F.when(found_time.rlike(r"\A[0-9]{1,10}\z"), found_time.cast("long"))
            .when(found_time.rlike(r"\A[0-9]{13}\z"), F.floor(found_time.cast("long") / F.lit(1000)).cast("long")))


def seconds_to_timestamp(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def epoch_seconds_floor(ts: Column) -> Column:
    """Whole seconds since the epoch of a timestamp, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def ascii_upper(c: Column) -> Column:
    """Upper-case ASCII letters only; other letters keep their case."""
    return F.translate(c, _LOWER, _UPPER)


def ascii_lower(c: Column) -> Column:
    return F.translate(c, _UPPER, _LOWER)


def model_key(model_number: Column) -> Column:
    """Model number trimmed of characters up to U+0020 with ASCII letters upper-cased; NULL when empty."""
    return F.nullif(ascii_upper(trim_control(model_number)), F.lit(""))


def url_base(url: Column) -> Column:
    """A URL's product base: trimmed, scheme lower-cased with http read as https,
    query removed from the first '?', then one trailing '/' removed; the rest keeps its case.
    """
    trimmed = trim_control(url)
    scheme = F.regexp_extract(trimmed, r"\A([A-Za-z][A-Za-z0-9+.-]*):", 1)
    lowered = ascii_lower(scheme)
    normalized_scheme = F.when(lowered == "http", F.lit("https")).otherwise(lowered)
    rest = trimmed.substr(F.length(scheme) + 1, F.length(trimmed))
    rebuilt = F.when(scheme != "", F.concat(normalized_scheme, rest)).otherwise(trimmed)
    no_query = F.substring_index(rebuilt, "?", 1)
    return F.regexp_replace(no_query, r"/\z", "")


def url_host(url: Column) -> Column:
    """The host of a URL in lower case, with its port if given; empty or NULL when there is none."""
    return ascii_lower(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1))


# Query parameters that say where a visitor came from and never which product the page shows.
TRACKING_PARAMETERS = "utm_[a-z0-9_]*|ref|gclid|fbclid|msclkid|mc_[a-z]+"


def page_address(url: Column) -> Column:
    """What tells one product page from another: lower-case host, path and the query without tracking parameters.

    Scheme, fragment, a trailing '/' of the path and the order of parameters do
    not count, and a second '?' parts parameters too. A text that is no URL stands for itself.
    """
    text = trim_control(url)
    part = lambda i: F.regexp_extract(text, r"(?s)\A[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)(?:\?([^#]*))?", i)
    kept = F.filter(F.split(part(3), "[&?]"), lambda p: (p != "") & ~p.rlike(rf"(?i)\A(?:{TRACKING_PARAMETERS})(?:=|\z)"))
    return F.when(part(1) == "", text).otherwise(
        F.concat(ascii_lower(part(1)), F.regexp_replace(part(2), r"/+\z", ""), F.lit("?"), F.array_join(F.array_sort(kept), "&")))


def plain_number(text: Column) -> Column:
    """A double when the text is ASCII digits with at most one '.' between digits, else NULL."""
    return F.when(text.rlike(r"\A[0-9]+(?:\.[0-9]+)?\z"), text.cast("double"))


def utc_date(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
