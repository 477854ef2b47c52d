"""Deciding whether the archive already holds an item.

Six rules, strongest first: the item ID inside a file stem, a ledger entry
whose file still exists, then four title rules (exact name with an optional
quality suffix, stem starting with the title, the first 20 characters, and
the first 15 characters with a length check). The first that matches wins.

`contains` and `startswith` conditions alone would plan nested-loop joins
between items and files. Every rule here is instead an equi-join on a key
derived from both sides: substrings or prefixes of the stem at the lengths
the items actually use, or fixed-length prefixes. The file side is reduced to
its best file per key before the join, so a key shared by many files never
fans out.

Items, files and keys all grow with the archives, and one decision joins them
dozens of times. The joins therefore ask for a merge: a broadcast would hold
each of those tables whole in the driver, all at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivist.functions.columns import (
    ext_rank,
    is_generic_title,
    item_id,
    name_variants,
    strip_quality,
)
from archivist.functions.folding import folded
from archivist.profile import DEFAULT_PROFILE, Profile

ITEM = ["account_id", "url"]
TITLE_RULES = ("exact", "prefix", "truncated", "flexible")
#: Half the width of a 95% interval, in standard deviations.
Z = 1.96
TIERS = ("id", "ledger", "exact", "prefix", "truncated", "flexible")


def _best(df: DataFrame, keys: list[str], *order: str, name: str = "b") -> DataFrame:
    """Per key, the row with the smallest `order` tuple (a min over a struct)."""
    return df.groupBy(*keys).agg(F.min(F.struct(*order)).alias(name))


def video_files(manifest: DataFrame, exts, rank_col: str = "r") -> DataFrame:
    """Manifest rows that are not dot-files and carry one of `exts`, with the extension's rank.

    A manifest with an `order_key` column ranks its files by that key instead
    (used to prefer the earliest-fetched file when replaying a run).
    """
    files = (
        manifest.where(~F.col("hidden"))
        .withColumn(rank_col, ext_rank(F.col("ext"), exts))
        .where(F.col(rank_col).isNotNull())
    )
    if "order_key" in manifest.columns:
        files = files.withColumn(rank_col, F.col("order_key"))
    return files.select("account_id", "file_name", "stem", rank_col)


def distinct_items(attempts: DataFrame) -> DataFrame:
    """The items the runs handled: distinct (account_id, url), with the first attempt as their order."""
    return attempts.groupBy(*ITEM).agg(F.min("attempt_id").alias("first_attempt_id"))


def _substrings(stem: Column, n: Column) -> Column:
    """All substrings of `stem` of length `n` (empty when the stem is shorter)."""
    starts = F.sequence(F.lit(1), F.length(stem) - n + 1)
    return F.transform(starts, lambda i: F.substring(stem, i, n))


def spread_files(files: DataFrame, lengths: DataFrame) -> DataFrame:
    """Each file with the key lengths `n` of its account, dealt out by file.

    Files are cut into keys right after this, so a large account's keys are
    made and reduced in many tasks. A file gives hundreds of them: the number
    of partitions is set, or Spark would join partitions by the size of the names.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_account = lengths.groupBy("account_id").agg(F.collect_set("n").alias("ns"))
    dealt = files.join(per_account.hint("merge"), "account_id").repartition(tasks, "account_id", "file_name")
    return dealt.select("*", F.explode("ns").alias("n")).drop("ns")


# J1 -------------------------------------------------------------------------

def match_by_id(items: DataFrame, manifest: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per item, the best video file whose stem contains the item ID.

    Stems are cut into substrings at the distinct ID lengths of the account's
    items only, so the file side grows with stem length times a small set of
    lengths, never with the number of items.
    """
    ids = items.select(*ITEM, item_id(F.col("url")).alias("item_id")).where(F.col("item_id") != "")
    lens = ids.select("account_id", F.length("item_id").alias("n")).distinct()
    files = video_files(manifest, profile.id_exts)
    cut = (
        spread_files(files, lens)
        .where(F.length("stem") >= F.col("n"))
        .select("account_id", "file_name", "r", F.explode(_substrings(F.col("stem"), F.col("n"))).alias("key"))
    )
    best = _best(cut, ["account_id", "key"], "r", "file_name")
    return ids.join(best.hint("merge"), (ids.account_id == best.account_id) & (ids.item_id == best.key)).select(
        ids.account_id, "url", "item_id", F.col("b.file_name").alias("file_name"), F.col("b.r").alias("rank")
    )


# J2 -------------------------------------------------------------------------

def match_by_ledger(items: DataFrame, ledger: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per item, the earliest ledger entry for its URL whose file is still in the archive."""
    alive = ledger.join(manifest.select("account_id", "file_name").hint("merge"), ["account_id", "file_name"], "left_semi")
    best = _best(alive, ITEM, "seq", "file_name")
    return items.select(*ITEM).join(best.hint("merge"), ITEM).select(
        *ITEM, F.col("b.seq").alias("seq"), F.col("b.file_name").alias("file_name")
    )


# Title rules ------------------------------------------------------------------

def usable_titles(titled: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Items whose title is present and not a placeholder; title matching applies only to them."""
    t = F.col("title")
    return titled.where(t.isNotNull() & (t != "") & ~is_generic_title(t, profile)).select(*ITEM, "title")


def match_exact_title(titled: DataFrame, manifest: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per item, a file whose stem is the title alone (variant 0) or with a quality suffix (1-4)."""
    items = usable_titles(titled, profile).select(
        *ITEM, F.posexplode(name_variants(F.col("title"), profile)).alias("variant", "stem")
    )
    files = video_files(manifest, profile.title_exts)
    pairs = items.join(files.hint("merge"), ["account_id", "stem"])
    best = _best(pairs, ITEM, "r", "variant", "file_name")
    return best.select(
        *ITEM, F.col("b.file_name").alias("file_name"), F.col("b.variant").cast("int").alias("variant"),
        F.col("b.r").alias("rank"),
    )


def match_title_prefix(titled: DataFrame, manifest: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per item, a file whose stem starts with the whole title (equality included)."""
    items = usable_titles(titled, profile)
    lens = items.select("account_id", F.length("title").alias("n")).distinct()
    files = video_files(manifest, profile.title_exts)
    cut = (
        spread_files(files, lens)
        .where(F.length("stem") >= F.col("n"))
        .select("account_id", "file_name", "r", F.expr("substring(stem, 1, n)").alias("key"))
    )
    best = _best(cut, ["account_id", "key"], "r", "file_name")
    return items.join(best.hint("merge"), (items.account_id == best.account_id) & (items.title == best.key)).select(
        items.account_id, "url", F.col("b.file_name").alias("file_name"), F.col("b.r").alias("rank")
    )


def match_truncated_title(titled: DataFrame, manifest: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per item with a title longer than the cut, a file whose stem starts with the title's first 20 characters."""
    n = profile.truncate_len
    items = (
        usable_titles(titled, profile)
        .where(F.length("title") > n)
        .select(*ITEM, F.substring("title", 1, n).alias("key"))
    )
    files = video_files(manifest, profile.title_exts).where(F.length("stem") >= n)
    best = _best(files.select("account_id", "file_name", "r", F.substring("stem", 1, n).alias("key")),
                 ["account_id", "key"], "r", "file_name")
    return items.join(best.hint("merge"), ["account_id", "key"]).select(
        *ITEM, F.col("b.file_name").alias("file_name"), F.col("b.r").alias("rank")
    )


def match_flexible_title(titled: DataFrame, manifest: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per item with a title longer than 15, a file starting like it whose cleaned stem is no longer.

    The stem must start with the title's first 15 characters, the stem without
    quality tokens must start with them ignoring case, and must be no longer
    than the title. Only the last test needs the item, so files are reduced
    to the best one per (prefix, cleaned length) first.
    """
    n = profile.flexible_len
    items = (
        usable_titles(titled, profile)
        .where(F.length("title") > n)
        .select(*ITEM, F.substring("title", 1, n).alias("key"), F.length("title").alias("tlen"))
    )
    files = (
        video_files(manifest, profile.title_exts)
        .where(F.length("stem") >= n)
        .select("account_id", "file_name", "r", F.substring("stem", 1, n).alias("key"),
                strip_quality(F.col("stem"), profile).alias("clean"))
        .where(F.startswith(F.lower("clean"), F.lower("key")))
        .select("account_id", "file_name", "r", "key", F.length("clean").alias("clen"))
    )
    per_len = _best(files, ["account_id", "key", "clen"], "r", "file_name", name="f")
    pairs = items.join(per_len.hint("merge"), ["account_id", "key"]).where(F.col("clen") <= F.col("tlen"))
    best = pairs.groupBy(*ITEM).agg(F.min("f").alias("b"))
    return best.select(*ITEM, F.col("b.file_name").alias("file_name"), F.col("b.r").alias("rank"))


# Near misses ------------------------------------------------------------------

def missed_copies(titled: DataFrame, manifest: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Video files that fit an item's title but for letter case, Unicode form or white space.

    A file fits if its folded stem starts with the first 20 characters of the
    folded title, or with all of a shorter one. Returns every fitting pair:
    account_id, url, file_name, title.
    """
    items = (
        titled.select(*ITEM, "title", F.substring(folded(F.col("title")), 1, profile.truncate_len).alias("key"))
        .where(F.length("key") > 0)
    )
    lengths = items.select("account_id", F.length("key").alias("n"))
    files = (
        manifest.where(~F.col("hidden") & F.lower("ext").isin(*profile.title_exts))
        .select("account_id", "file_name", F.substring(folded(F.col("stem")), 1, profile.truncate_len).alias("start"))
    )
    cut = (
        spread_files(files, lengths).where(F.length("start") >= F.col("n"))
        .select("account_id", "file_name", F.expr("substring(start, 1, n)").alias("key"))
    )
    return items.join(cut.hint("merge"), ["account_id", "key"]).select(*ITEM, "file_name", "title")


# Combined ---------------------------------------------------------------------

def reconcile_by_id_and_ledger(items: DataFrame, manifest: DataFrame, ledger: DataFrame,
                               profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Status per item from the two evidence-only rules: no_id, id, ledger or pending."""
    base = items.select(*ITEM).distinct().withColumn("item_id", item_id(F.col("url")))
    by_id = match_by_id(base, manifest, profile).select(*ITEM, F.col("file_name").alias("id_file"))
    by_ledger = match_by_ledger(base, ledger, manifest).select(*ITEM, F.col("file_name").alias("ledger_file"))
    joined = base.join(by_id.hint("merge"), ITEM, "left").join(by_ledger.hint("merge"), ITEM, "left")
    status = (
        F.when(F.col("item_id") == "", F.lit("no_id"))
        .when(F.col("id_file").isNotNull(), F.lit("id"))
        .when(F.col("ledger_file").isNotNull(), F.lit("ledger"))
        .otherwise(F.lit("pending"))
    )
    matched = F.when(status == "id", F.col("id_file")).when(status == "ledger", F.col("ledger_file"))
    return joined.select(*ITEM, "item_id", status.alias("status"), matched.alias("matched_file"))


def title_candidates(titled: DataFrame, manifest: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Best title-rule match per item and rule, as (account_id, url, tier, a, b, file_name, status).

    tier/a/b order the rules: exact and prefix share tier 3 with the extension
    rank first, so a better extension beats an exact name.
    """
    ex = match_exact_title(titled, manifest, profile).select(
        *ITEM, F.lit(3).alias("tier"), F.col("rank").alias("a"), F.col("variant").alias("b"),
        "file_name", F.lit("exact").alias("status"))
    pre = match_title_prefix(titled, manifest, profile).select(
        *ITEM, F.lit(3).alias("tier"), F.col("rank").alias("a"), F.lit(5).alias("b"),
        "file_name", F.lit("prefix").alias("status"))
    tr = match_truncated_title(titled, manifest, profile).select(
        *ITEM, F.lit(4).alias("tier"), F.col("rank").alias("a"), F.lit(0).alias("b"),
        "file_name", F.lit("truncated").alias("status"))
    fl = match_flexible_title(titled, manifest, profile).select(
        *ITEM, F.lit(5).alias("tier"), F.col("rank").alias("a"), F.lit(0).alias("b"),
        "file_name", F.lit("flexible").alias("status"))
    return ex.unionByName(pre).unionByName(tr).unionByName(fl)


def evidence_candidates(items: DataFrame, manifest: DataFrame, ledger: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Best match per item by ID and by ledger, with the columns of `title_candidates`."""
    by_id = match_by_id(items, manifest, profile).select(
        *ITEM, F.lit(1).alias("tier"), F.col("rank").cast("long").alias("a"), F.lit(0).alias("b"), "file_name", F.lit("id").alias("status"))
    by_ledger = match_by_ledger(items, ledger, manifest).select(
        *ITEM, F.lit(2).alias("tier"), F.col("seq").alias("a"), F.lit(0).alias("b"), "file_name", F.lit("ledger").alias("status"))
    return by_id.unionByName(by_ledger)


def reconcile(items: DataFrame, manifest: DataFrame, ledger: DataFrame, titles_for,
              profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The full decision per item.

    `items` holds (account_id, url, first_attempt_id); `titles_for(items)`
    returns (account_id, url, title) for the items passed to it. Titles are
    looked up only for items that neither the ID nor the ledger resolves,
    because reading a title means parsing a stored page.

    Status, first that applies: no_id, id, ledger, generic, no_title, then
    the best of exact/prefix, truncated, flexible, else no_match.
    """
    # The evidence decisions feed three branches; writing them once keeps each branch's plan short.
    first = reconcile_by_id_and_ledger(items, manifest, ledger, profile).checkpoint(eager=True)
    order = items.select(*ITEM, "first_attempt_id")
    decided = first.where(F.col("status") != "pending").withColumn("title", F.lit(None).cast("string"))
    pending = first.where(F.col("status") == "pending").select(*ITEM, "item_id")
    titled = pending.join(titles_for(pending.select(*ITEM)).hint("merge"), ITEM, "left")
    cands = title_candidates(titled, manifest, profile)
    best = cands.groupBy(*ITEM).agg(F.min(F.struct("tier", "a", "b", "file_name", "status")).alias("m"))
    t = F.col("title")
    status = (
        F.when(t.isNotNull() & (t != "") & is_generic_title(t, profile), F.lit("generic"))
        .when(t.isNull() | (t == ""), F.lit("no_title"))
        .when(F.col("m").isNotNull(), F.col("m.status"))
        .otherwise(F.lit("no_match"))
    )
    by_title = titled.join(best.hint("merge"), ITEM, "left").select(
        *ITEM, "item_id", status.alias("status"), F.col("m.file_name").alias("matched_file"), "title"
    )
    out = decided.select(*ITEM, "item_id", "status", "matched_file", "title").unionByName(by_title)
    return out.join(order.hint("merge"), ITEM).select(
        *ITEM, "item_id", "title", "status",
        F.col("status").isin(*TIERS).alias("matched"),
        F.when(F.col("status").isin(*TIERS), F.col("matched_file")).alias("matched_file"),
        "first_attempt_id",
    )


def decisions_at_attempts(attempts: DataFrame, titled: DataFrame, manifest: DataFrame, ledger: DataFrame,
                          profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per attempt, the full decision on its item from the files that were stored before it started.

    Files are ranked by age, so each rule's best match is the file that has
    been there longest; a rule counts for an attempt that started after that.
    A file without a time counts as always there, and a ledger entry exists
    as long as its file. Returns attempt_id, status, matched and matched_file.
    """
    by_age = manifest.withColumn("order_key", F.col("modified_at"))
    items = titled.where(item_id(F.col("url")) != "")
    named = ledger.join(by_age.select("account_id", "file_name", "order_key").hint("merge"), ["account_id", "file_name"])
    by_ledger = _best(named, ITEM, "order_key", "file_name")
    columns = [*ITEM, "tier", "since", "file_name", "status"]
    known = (
        match_by_id(items, by_age, profile)
        .select(*ITEM, F.lit(1).alias("tier"), F.col("rank").alias("since"), "file_name", F.lit("id").alias("status"))
        .unionByName(by_ledger.join(items.select(*ITEM).hint("merge"), ITEM).select(
            *ITEM, F.lit(2).alias("tier"), F.col("b.order_key").alias("since"), F.col("b.file_name").alias("file_name"),
            F.lit("ledger").alias("status")))
        .unionByName(title_candidates(items, by_age, profile).withColumnRenamed("a", "since").select(*columns))
    )
    rows = attempts.select("attempt_id", *ITEM, "started_at")
    seen = (
        rows.join(known.hint("merge"), ITEM).where(F.col("since").isNull() | (F.col("since") < F.col("started_at")))
        .groupBy("attempt_id").agg(F.min(F.struct("tier", "since", "file_name", "status")).alias("m"))
    )
    title = F.col("title")
    status = (
        F.when(item_id(F.col("url")) == "", F.lit("no_id"))
        .when(F.col("m").isNotNull(), F.col("m.status"))
        .when(title.isNull() | (title == ""), F.lit("no_title"))
        .when(is_generic_title(title, profile), F.lit("generic"))
        .otherwise(F.lit("no_match"))
    )
    return rows.join(titled.hint("merge"), ITEM, "left").join(seen.hint("merge"), "attempt_id", "left").select(
        "attempt_id", status.alias("status"), F.col("m").isNotNull().alias("matched"), F.col("m.file_name").alias("matched_file"))


def all_match_pairs(items: DataFrame, titled: DataFrame, manifest: DataFrame, ledger: DataFrame,
                    profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every rule's best pair per item, regardless of which rule would win: (account_id, url, file_name, tier)."""
    parts = [
        match_by_id(items, manifest, profile).select(*ITEM, "file_name", F.lit("id").alias("tier")),
        match_by_ledger(items, ledger, manifest).select(*ITEM, "file_name", F.lit("ledger").alias("tier")),
        match_exact_title(titled, manifest, profile).select(*ITEM, "file_name", F.lit("exact").alias("tier")),
        match_title_prefix(titled, manifest, profile).select(*ITEM, "file_name", F.lit("prefix").alias("tier")),
        match_truncated_title(titled, manifest, profile).select(*ITEM, "file_name", F.lit("truncated").alias("tier")),
        match_flexible_title(titled, manifest, profile).select(*ITEM, "file_name", F.lit("flexible").alias("tier")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_reliability(matches: DataFrame, proven: DataFrame, rules: Sequence[str]) -> DataFrame:
    """How often each rule picks another item's file, as far as other evidence can tell.

    `matches` are (account_id, url, file_name, rule), `proven` pairs of items
    and their own files (account_id, url, file_name). A match is right if its
    pair is proven, wrong if its file is proven for other items only, and not
    judged otherwise. One row for each of `rules`: n_right, n_wrong,
    error_rate, and its 95% Wilson score interval from low to high; the last
    three are null if no match was judged.
    """
    pair = [*ITEM, "file_name"]
    own = proven.select(*pair).distinct().withColumn("own", F.lit(True))
    owned = proven.select("account_id", "file_name").distinct().withColumn("owned", F.lit(True))
    judged = matches.join(own, pair, "left").join(owned, ["account_id", "file_name"], "left").groupBy("rule").agg(
        F.count_if("own").alias("n_right"), F.count_if(F.col("owned") & F.col("own").isNull()).alias("n_wrong"))
    named = matches.sparkSession.createDataFrame([(r,) for r in rules], "rule string").join(judged, "rule", "left").fillna(0)
    right, wrong, z2 = F.col("n_right"), F.col("n_wrong"), Z * Z
    n = F.nullif(right + wrong, F.lit(0)).cast("double")
    rate = wrong / n
    middle, spread = rate + z2 / (2 * n), Z * F.sqrt(rate * (1 - rate) / n + z2 / (4 * n * n))
    low, high = (middle - spread) / (1 + z2 / n), (middle + spread) / (1 + z2 / n)
    return named.select(
        "rule", "n_right", "n_wrong", rate.alias("error_rate"),
        F.when(n.isNotNull() & (wrong == 0), F.lit(0.0)).otherwise(low).alias("low"),
        F.when(n.isNotNull() & (right == 0), F.lit(1.0)).otherwise(high).alias("high"))
