"""Scalar Column expressions shared by the jobs.

All of them are native Catalyst expressions, so they stay inside whole-stage
codegen; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from archivist.profile import DEFAULT_PROFILE, Profile

# Characters that Python's str.strip() removes: Unicode white space plus the
# four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_LEAD_TRAIL_WS = rf"(?U)^{_WS}+|{_WS}+$"

GIB = 1073741824


def py_strip(col: Column) -> Column:
    """Strip white space at both ends the way Python's str.strip() does.

    Spark's trim() removes only the space character, so a regex over the
    Unicode white space class is used instead.
    """
    return F.regexp_replace(col, _LEAD_TRAIL_WS, "")


def last_segment(col: Column) -> Column:
    """Text after the last '/', query and fragment included; empty after a trailing '/'."""
    return F.substring_index(col, "/", -1)


def item_id(url: Column) -> Column:
    """The item ID of an item URL: its last path segment, as the URL spells it."""
    return last_segment(url)


def file_ext(name: Column) -> Column:
    """Text after the last '.', ignoring dots at the very start of the name; '' if none."""
    return F.regexp_extract(name, r"(?s)^\.*[^.].*\.([^.]*)$", 1)


def file_stem(name: Column) -> Column:
    """The name before the extension dot; the whole name when there is no extension."""
    stem = F.regexp_extract(name, r"(?s)^(\.*[^.].*)\.[^.]*$", 1)
    return F.when(F.regexp_like(name, F.lit(r"(?s)^\.*[^.].*\.[^.]*$")), stem).otherwise(name)


def ext_rank(ext: Column, exts: Sequence[str]) -> Column:
    """1-based rank of `ext` in `exts`, null when it is not listed (case-sensitive)."""
    pos = F.array_position(F.array(*[F.lit(e) for e in exts]), ext)
    return F.when(pos > 0, pos.cast("int"))


def strip_quality(stem: Column, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Remove every quality token from a stem, one token after another, anywhere in it."""
    out = stem
    for tok in profile.quality_strip:
        out = F.replace(out, F.lit(tok), F.lit(""))
    return out


def name_variants(title: Column, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Array of the exact stems a title may be stored under: bare, then with each suffix."""
    return F.array(title, *[F.concat(title, F.lit(s)) for s in profile.quality_suffixes])


def contains_any(col: Column, needles: Sequence[str]) -> Column:
    """True when `col` contains one of `needles`; false (not null) for a null input."""
    out = F.lit(False)
    for n in needles:
        out = out | col.contains(n)
    return F.coalesce(out, F.lit(False))


def is_valid_title(text: Column, profile: Profile = DEFAULT_PROFILE) -> Column:
    """A stripped text usable as a title: longer than 2, no blocked phrase, not all digits, no ':'."""
    return (
        text.isNotNull()
        & (F.length(text) > 2)
        & ~contains_any(text, profile.blocked_phrases)
        & ~F.regexp_like(text, F.lit(r"^\p{Nd}+$"))
        & ~text.contains(":")
    )


def is_generic_title(title: Column, profile: Profile = DEFAULT_PROFILE) -> Column:
    """A placeholder title: a listed phrase after lower-casing, or at most 2 characters once stripped."""
    return F.lower(title).isin(*profile.generic_titles) | (F.length(py_strip(title)) <= 2)


def to_gib(nbytes: Column) -> Column:
    """Bytes as GiB rounded to 2 decimals, ties to even."""
    return F.bround(nbytes.cast("double") / F.lit(GIB), 2)


def outcome(ok: Column, already: Column) -> Column:
    """Outcome of one attempt: failed, skipped, downloaded, or unknown when ok is null."""
    return (
        F.when(ok.isNull(), F.lit("unknown"))
        .when(~ok, F.lit("failed"))
        .when(already, F.lit("skipped"))
        .otherwise(F.lit("downloaded"))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from `start` to `end`, both without a time zone; the session's zone plays no part."""
    gap = end - start
    part = lambda unit: F.extract(F.lit(unit), gap)
    return (part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")).cast("double")
