"""Column expressions over file paths and member names.

All of these run inside the JVM as ordinary Spark SQL expressions, so they
stay in whole-stage code generation and push no Python into the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class indices used throughout: 0 is cat, 1 is dog.
CLASS_NAMES = ("cat", "dog")

# The glob the CNN trainer uses to list a flat folder.
FLAT_FOLDER_GLOB_REGEX = r"(?s)^.*\.jp.*g\z"

ARCHIVE_SUFFIXES = (".tar", ".tgz", ".tar.gz")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def base_name(path) -> Column:
    """Text after the last '/' (the whole value when there is none)."""
    return F.substring_index(_c(path), "/", -1)


def folder_of(path) -> Column:
    """Text before the last '/' ('' when there is none)."""
    p = _c(path)
    return F.when(p.contains("/"), F.regexp_extract(p, r"(?s)^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def parent_name(path) -> Column:
    """Name of the folder just above the file ('' when there is none)."""
    return F.regexp_extract(_c(path), r"(?s)([^/]*)/[^/]*$", 1)


def extension(path) -> Column:
    """Lower-cased text after the last '.' of the base name, '' if none."""
    name = base_name(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def matches_flat_glob(path) -> Column:
    """Base name matches ``*.jp*g`` case-sensitively."""
    return base_name(path).rlike(FLAT_FOLDER_GLOB_REGEX)


def is_sidecar(path) -> Column:
    """AppleDouble sidecar: base name starts with '._'."""
    return base_name(path).startswith("._")


def has_archive_suffix(path) -> Column:
    """The whole ending is .tar, .tgz or .tar.gz (case-sensitive)."""
    p = _c(path)
    cond = F.lit(False)
    for suffix in ARCHIVE_SUFFIXES:
        cond = cond | p.endswith(suffix)
    return cond


def label_by_prefix(path) -> Column:
    """0 (cat) when the base name starts with 'cat' exactly, else 1 (dog)."""
    return F.when(base_name(path).startswith("cat"), F.lit(0)).otherwise(F.lit(1)).cast("int")


def label_by_name_or_parent(path) -> Column:
    """Tree label on the lower-cased base name and parent folder.

    0 when the name starts with 'cat' or the parent contains 'cat'; otherwise
    1 when the same holds for 'dog'; otherwise null (unlabelled).  The cat
    test comes first, so a file directly in ``dogs-vs-cats/`` is a cat.
    """
    name = F.lower(base_name(path))
    parent = F.lower(parent_name(path))
    return (
        F.when(name.startswith("cat") | parent.contains("cat"), F.lit(0))
        .when(name.startswith("dog") | parent.contains("dog"), F.lit(1))
        .otherwise(F.lit(None))
        .cast("int")
    )


def class_name(label) -> Column:
    """'cat' for 0, 'dog' for 1."""
    return F.element_at(F.array(*[F.lit(n) for n in CLASS_NAMES]), _c(label) + 1)


def path_components(path) -> Column:
    """Path split at '/', an array whose ordering is component by component.

    Spark compares strings by UTF-8 bytes, which is code-point order, and
    arrays element by element with a shorter prefix first.
    """
    return F.split(_c(path), "/", -1)


def strip_scheme_host(path) -> Column:
    """``scheme://host/rest`` becomes ``rest``; other paths are unchanged."""
    return F.regexp_replace(_c(path), r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/", "")


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_week_monday(ts) -> Column:
    """Monday (UTC) of the week holding the timestamp."""
    d = F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int")
    # 1970-01-01 was a Thursday: (d + 3) mod 7 is 0 on Mondays.
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def utc_hour_start(ts) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
