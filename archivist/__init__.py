"""archivist: reconcile a video site's catalog with a backup archive, on Spark.

The inputs are stored page captures, archive folder listings, the raw
URL-to-file ledger, fetch attempts and folder snapshots. The library turns
them into element rows, item lists, per-item match decisions, work lists,
ledger updates and reports, all as DataFrame plans that Catalyst optimises.
"""

from archivist.profile import DEFAULT_PROFILE, Profile

__all__ = ["DEFAULT_PROFILE", "Profile"]
