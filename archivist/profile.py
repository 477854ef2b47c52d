"""The matching profile: every list and constant the rules depend on.

Order matters wherever a list is ranked: the position in the tuple is the
rank used to pick a winner, so the tuples are kept in priority order.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    # Markers that make a resolved link look like an item link.
    include: tuple[str, ...] = ("/video/", "/movie/", "/watch/", "/view/")
    # Markers that disqualify a candidate link (first filter).
    exclude_links: tuple[str, ...] = ("/video/mine", "/my-movies", "/videos", "/dashboard")
    # Markers that disqualify a unique URL (validation).
    exclude_urls: tuple[str, ...] = ("/mine", "/my-movies", "/videos", "/dashboard")
    # Extensions searched by item ID and counted by the storage report, in rank order.
    id_exts: tuple[str, ...] = ("mp4", "mov", "avi", "mkv", "webm")
    # Extensions searched by title, in rank order.
    title_exts: tuple[str, ...] = ("mp4", "avi", "mov", "mkv", "wmv", "webm")
    # Quality suffixes tried after a title, in order (variants 1 to 4).
    quality_suffixes: tuple[str, ...] = ("_HD", "_FULL_HD", "_HQ", "_FULL")
    # Quality tokens removed from a stem before the flexible length test, in order.
    quality_strip: tuple[str, ...] = ("_FULL_HD", "_HD", "_HQ", "_FULL")
    # Placeholder titles, compared after lower-casing.
    generic_titles: tuple[str, ...] = (
        "untitled", "bez názvu", "no title", "no name",
        "untitled video", "new video", "video", "my video",
    )
    # Phrases that disqualify a title text (case-sensitive); the first is the site's brand.
    blocked_phrases: tuple[str, ...] = ("Reelnest", "Download", "Page not Found")
    # Substrings that make a URL look like a library listing.
    listing_like: tuple[str, ...] = ("/video/", "/my-movies", "mine")
    # Paths appended to the account's origin to form the known library targets.
    listing_paths: tuple[str, ...] = ("/video/mine", "/my-movies", "/videos", "/dashboard", "/library", "/home")
    # URL substrings that count as evidence of a signed-in session.
    signed_in_urls: tuple[str, ...] = ("/dashboard", "/video/", "/my-movies", "/profile")
    # Title prefix lengths.
    truncate_len: int = 20
    flexible_len: int = 15
    # Unchanged readings that end a listing load.
    patience: int = 15
    # Minimum number of "/" and last-segment length of a valid item URL.
    min_slashes: int = 4
    min_id_len: int = 5
    # A candidate link's last segment must be longer than this.
    min_link_tail: int = 3
    # File name endings of unfinished downloads.
    partial_suffixes: tuple[str, ...] = (".crdownload", ".part")


DEFAULT_PROFILE = Profile()
