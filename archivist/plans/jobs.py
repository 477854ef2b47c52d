"""End-to-end jobs over a folder of raw tables.

Every job takes (spark, data_dir), reads the raw tables it needs with their
declared schemas and returns a DataFrame. Jobs whose purpose is to store
something (a manifest, a parsed ledger, an audit, ledger appends) write it
under a fresh folder below the session's shared folder and return the
stored table as read back.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from archivist.functions.columns import file_ext, file_stem, is_generic_title, item_id, seconds_between
from archivist.operators import crawl, downloads, graph, matching, pages, reports, urls
from archivist.operators.matching import ITEM
from archivist.profile import DEFAULT_PROFILE
from archivist.session import ensure_checkpoint_dir, run_dir
from archivist.sources import captures as cap_src
from archivist.sources import catalog as cat_src
from archivist.sources import ledger as ledger_src
from archivist.sources import manifest as man_src
from archivist.sources.tables import SCHEMAS, Tables

P = DEFAULT_PROFILE


# Shared inputs -------------------------------------------------------------------

def manifest_of(t: Tables) -> DataFrame:
    return man_src.load_archive_manifest(t.archive_files)


def _stored_manifest(t: Tables) -> DataFrame:
    """The manifest written to the shared folder, for jobs that read it several times."""
    ensure_checkpoint_dir(t.spark)
    return manifest_of(t).checkpoint(eager=True)


def ledger_of(t: Tables) -> DataFrame:
    """The parsed ledger; a missing table is an empty ledger, any other failure is raised."""
    try:
        lines = t.ledger_lines
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        lines = t.spark.createDataFrame([], SCHEMAS["ledger_lines"])
    return ledger_src.parse_ledger_lines(lines)


def items_of(t: Tables) -> DataFrame:
    """Items the backup runs handled, with their first attempt as discovery order."""
    return matching.distinct_items(t.fetch_attempts)


def titles_for(t: Tables):
    """A function giving, for (account_id, url) items, the title of each item's latest capture."""
    def lookup(items: DataFrame) -> DataFrame:
        caps = t.captures
        latest = (
            caps.select("account_id", "url", "capture_id")
            .join(items.select(*ITEM).distinct().hint("merge"), ITEM, "left_semi")
            .groupBy(*ITEM).agg(F.max("capture_id").alias("capture_id"))
        )
        page_rows = caps.select("capture_id", "url", "html").join(latest.select("capture_id").hint("merge"), "capture_id", "left_semi")
        titles = pages.extract_page_title(pages.page_elements(page_rows, ancestor_tags=pages.TITLE_ANCESTORS))
        out = (items.select(*ITEM).distinct().join(latest.hint("merge"), ITEM, "left")
               .join(titles.hint("merge"), "capture_id", "left").select(*ITEM, "title"))
        # Several rules read the titles; writing them once keeps the pages from being parsed per rule.
        ensure_checkpoint_dir(t.spark)
        return out.checkpoint(eager=True)
    return lookup


def _signals(t: Tables) -> DataFrame:
    return pages.page_signals(t.captures)


def _links(page_rows: DataFrame) -> DataFrame:
    els = pages.page_elements(page_rows, text_tags=("a",), ancestor_tags=("a",))
    return pages.extract_links(els)


# Sources -------------------------------------------------------------------------

def ingest_captures(spark: SparkSession, base: str) -> DataFrame:
    """Validate captures, quarantine unusable rows and store the accepted ones by capture date."""
    out = run_dir(spark, "ingest_captures")
    accepted, rejected = cap_src.split_captures(Tables(spark, base).captures)
    cap_src.write_ingest(accepted, rejected, f"{out}/captures", f"{out}/quarantine")
    return spark.read.schema(SCHEMAS["captures"]).parquet(f"{out}/captures").select(*cap_src.CAPTURE_COLUMNS)


def load_archive_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Store one clean row per archived file and return the stored manifest."""
    out = run_dir(spark, "archive_manifest")
    man_src.write_manifest(manifest_of(Tables(spark, base)), out)
    return spark.read.parquet(out).select(*man_src.MANIFEST_COLUMNS)


def import_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Parse every account's ledger lines, store them as a table and return it."""
    out = run_dir(spark, "ledger")
    ledger_src.write_ledger_table(ledger_of(Tables(spark, base)), out)
    return spark.read.schema(ledger_src.LEDGER_SCHEMA).parquet(out).select("account_id", "seq", "url", "file_name")


# Pages ---------------------------------------------------------------------------

def page_elements(spark: SparkSession, base: str) -> DataFrame:
    """Element rows of every stored page."""
    return pages.page_elements(Tables(spark, base).captures)


def extract_page_title(spark: SparkSession, base: str) -> DataFrame:
    caps = Tables(spark, base).captures
    return pages.extract_page_title(pages.page_elements(caps, ancestor_tags=pages.TITLE_ANCESTORS))


def extract_links(spark: SparkSession, base: str) -> DataFrame:
    return _links(Tables(spark, base).captures)


def rule_hit_counts(spark: SparkSession, base: str) -> DataFrame:
    links = extract_links(spark, base)
    return links.groupBy("rule_rank").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.count_distinct("capture_id").alias("n_captures"),
        F.count_distinct("href").alias("n_hrefs"),
    )


def page_census(spark: SparkSession, base: str) -> DataFrame:
    caps = Tables(spark, base).captures
    return pages.page_census(pages.page_elements(caps, text_tags=(), ancestor_tags=()))


def flag_error_pages(spark: SparkSession, base: str) -> DataFrame:
    return pages.flag_error_pages(_signals(Tables(spark, base)))


def flag_item_pages(spark: SparkSession, base: str) -> DataFrame:
    return pages.flag_item_pages(_signals(Tables(spark, base)))


def flag_signed_in(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pages.flag_signed_in(_signals(t), t.captures)


def detect_login_wall(spark: SparkSession, base: str) -> DataFrame:
    return pages.detect_login_wall(_signals(Tables(spark, base)))


def find_download_controls(spark: SparkSession, base: str) -> DataFrame:
    caps = Tables(spark, base).captures
    return pages.find_download_controls(pages.page_elements(caps, text_tags=()))


# URLs ------------------------------------------------------------------------------

def filter_candidate_links(spark: SparkSession, base: str) -> DataFrame:
    return urls.filter_candidate_links(extract_links(spark, base))


def dedupe_links(spark: SparkSession, base: str) -> DataFrame:
    return urls.dedupe_links(filter_candidate_links(spark, base))


def validate_item_urls(spark: SparkSession, base: str) -> DataFrame:
    return urls.validate_item_urls(dedupe_links(spark, base))


def url_funnel(spark: SparkSession, base: str) -> DataFrame:
    return urls.url_funnel(extract_links(spark, base))


def preview_urls(spark: SparkSession, base: str) -> DataFrame:
    return urls.preview_urls(validate_item_urls(spark, base))


def classify_listing_urls(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return urls.classify_listing_urls(t.captures, t.accounts)


# Crawls ------------------------------------------------------------------------------

def choose_listing(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return crawl.choose_listing(t.captures, _signals(t), urls.classify_listing_urls(t.captures, t.accounts))


def detect_scroll_plateau(spark: SparkSession, base: str) -> DataFrame:
    return crawl.detect_scroll_plateau(Tables(spark, base).scroll_polls)


def crawl_outcomes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    # three branches read the signals; storing them keeps each page from being parsed three times
    ensure_checkpoint_dir(spark)
    sig = _signals(t).checkpoint(eager=True)
    chosen = crawl.choose_listing(t.captures, sig, urls.classify_listing_urls(t.captures, t.accounts))
    return crawl.crawl_outcomes(t.captures, pages.flag_signed_in(sig, t.captures), sig, chosen,
                                crawl.detect_scroll_plateau(t.scroll_polls))


def listed_items(t: Tables) -> DataFrame:
    """The valid item URLs that the chosen listings show: capture_id, crawl_id, account_id, captured_at, url, seq."""
    caps = t.captures
    chosen = crawl.choose_listing(caps, _signals(t), urls.classify_listing_urls(caps, t.accounts))
    listing_pages = caps.join(chosen.select("capture_id"), "capture_id", "left_semi")
    uniq = urls.dedupe_links(urls.filter_candidate_links(_links(listing_pages)))
    valid = urls.validate_item_urls(uniq).where(F.col("valid"))
    return valid.join(caps.select("capture_id", "crawl_id", "account_id", "captured_at"), "capture_id").select(
        "capture_id", "crawl_id", "account_id", "captured_at", F.col("href").alias("url"), "seq")


def discover_items(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl: the chosen listing's valid item URLs in discovery order, numbered with the total."""
    w = Window.partitionBy("capture_id").orderBy("seq")
    return listed_items(Tables(spark, base)).select(
        "crawl_id", "account_id", "capture_id",
        F.row_number().over(w).cast("long").alias("idx"),
        F.count(F.lit(1)).over(Window.partitionBy("capture_id")).alias("total"),
        "url", item_id(F.col("url")).alias("item_id"),
    )


def explain_empty_crawls(spark: SparkSession, base: str) -> DataFrame:
    """For each crawl that found no items, the page it read: title, counts and first links."""
    t = Tables(spark, base)
    caps = t.captures
    ensure_checkpoint_dir(spark)
    # The choice of a listing and the report read the same facts; storing them keeps each page from being parsed again.
    overview = pages.page_overview(caps).checkpoint(eager=True)
    chosen = crawl.choose_listing(caps, overview, urls.classify_listing_urls(caps, t.accounts))
    shown = crawl.pages_of_empty_crawls(caps, chosen, overview.where("has_candidates"))
    return shown.join(caps.select("capture_id", "account_id", "url"), "capture_id").join(overview, "capture_id", "left").select(
        "crawl_id", "account_id", "capture_id", "url", "page_title", "n_links", "n_item_links", "n_images",
        "first_links", "item_links")


# Items and titles ---------------------------------------------------------------------

def extract_item_titles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return titles_for(t)(t.fetch_attempts.select(*ITEM))


def generic_title_items(spark: SparkSession, base: str) -> DataFrame:
    titled = extract_item_titles(spark, base)
    return titled.where(F.col("title").isNotNull() & is_generic_title(F.col("title"), P))


def duplicate_titles_within_account(spark: SparkSession, base: str) -> DataFrame:
    titled = extract_item_titles(spark, base).where(F.col("title").isNotNull())
    out = titled.groupBy("account_id", "title").agg(F.count_distinct("url").alias("n_items"))
    return out.where(F.col("n_items") >= 2)


def title_changes_between_captures(spark: SparkSession, base: str) -> DataFrame:
    caps = Tables(spark, base).captures
    titles = pages.extract_page_title(pages.page_elements(caps, ancestor_tags=pages.TITLE_ANCESTORS)).where(F.col("title").isNotNull())
    x = titles.join(caps.select("capture_id", "account_id", "url"), "capture_id")
    out = x.groupBy(*ITEM).agg(
        F.count_distinct("title").alias("n_titles"),
        F.min_by("title", "capture_id").alias("first_title"),
        F.max_by("title", "capture_id").alias("last_title"),
    )
    return out.where(F.col("n_titles") >= 2)


def items_missing_pages(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    items = t.fetch_attempts.select(*ITEM).distinct()
    return items.join(t.captures.select(*ITEM), ITEM, "left_anti")


def time_to_backup(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    a = reports.with_outcome(reports.unique_attempts(t.fetch_attempts))
    first_dl = a.where(F.col("outcome") == "downloaded").groupBy(*ITEM).agg(
        F.min("started_at").alias("first_download_at"))
    seen = t.captures.groupBy(*ITEM).agg(F.min("captured_at").alias("first_seen_at"))
    x = first_dl.join(seen, ITEM, "left")
    wait = seconds_between(F.col("first_seen_at"), F.col("first_download_at"))
    return x.select(*ITEM, "first_seen_at", "first_download_at", wait.alias("wait_s"))


def url_variants_per_item(spark: SparkSession, base: str) -> DataFrame:
    return reports.url_variants_per_item(Tables(spark, base).fetch_attempts)


# Matching ------------------------------------------------------------------------------

def match_by_id(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return matching.match_by_id(t.fetch_attempts.select(*ITEM).distinct(), manifest_of(t), P).drop("rank")


def match_by_ledger(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return matching.match_by_ledger(t.fetch_attempts.select(*ITEM).distinct(), ledger_of(t), manifest_of(t))


def match_exact_title(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return matching.match_exact_title(extract_item_titles(spark, base), manifest_of(t), P).drop("rank")


def match_title_prefix(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return matching.match_title_prefix(extract_item_titles(spark, base), manifest_of(t), P).drop("rank")


def match_truncated_title(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return matching.match_truncated_title(extract_item_titles(spark, base), manifest_of(t), P).drop("rank")


def match_flexible_title(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return matching.match_flexible_title(extract_item_titles(spark, base), manifest_of(t), P).drop("rank")


def reconcile_by_id_and_ledger(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return matching.reconcile_by_id_and_ledger(t.fetch_attempts.select(*ITEM), manifest_of(t), ledger_of(t), P)


def reconcile_items(spark: SparkSession, base: str) -> DataFrame:
    """Full decision per handled item: status, whether matched, and the matched file."""
    t = Tables(spark, base)
    return reconciled(t, items_of(t))


def reconciled(t: Tables, items: DataFrame) -> DataFrame:
    """Full decision for `items` (account_id, url, first_attempt_id) against the tables as they stand."""
    # Six rules read the manifest; it is one row per stored file, so it is written once.
    return matching.reconcile(items, _stored_manifest(t), ledger_of(t), titles_for(t), P)


def export_video_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Write every item the archive holds, with its account, title and file, as CSV; returns the rows read back."""
    t = Tables(spark, base)
    items, manifest = items_of(t), _stored_manifest(t)
    # The catalogue names the title of every item, so the title rules read the same lookup.
    titles = titles_for(t)(items)
    held = matching.reconcile(items, manifest, ledger_of(t), lambda _: titles, P).where("matched")
    files = manifest.select("account_id", F.col("file_name").alias("matched_file"), "size_bytes", "modified_at")
    catalog = (
        held.drop("title").join(titles, ITEM, "left").join(files, ["account_id", "matched_file"])
        .join(t.accounts.select("account_id", "handle"), "account_id", "left")
        .select("account_id", "handle", "url", "title", "status", F.col("matched_file").alias("file_name"), "size_bytes", "modified_at")
    )
    out = run_dir(spark, "video_catalog")
    cat_src.write_catalog(catalog, out)
    return cat_src.read_catalog(spark, out, catalog.schema)


def find_missed_copies(spark: SparkSession, base: str) -> DataFrame:
    """Stored files that probably hold an unmatched item but are spelled differently from its title."""
    open_items = reconcile_items(spark, base).where(F.col("status") == "no_match").select(*ITEM, "title").checkpoint(eager=True)
    return matching.missed_copies(open_items, manifest_of(Tables(spark, base)), P)


def plan_backup_runs(spark: SparkSession, base: str) -> DataFrame:
    """The backup run that each crawl calls for: its items in order, each to be skipped or fetched."""
    t = Tables(spark, base)
    ensure_checkpoint_dir(spark)
    found = discover_items(spark, base).select("crawl_id", "account_id", "idx", "total", "url").checkpoint(eager=True)
    decided = reconciled(t, found.groupBy(*ITEM).agg(F.min("idx").alias("first_attempt_id")))
    return found.join(decided, ITEM).select(
        "crawl_id", "account_id", "idx", "total", "url", "status", "matched_file", (~F.col("matched")).alias("fetch"))


def resume_interrupted_runs(spark: SparkSession, base: str) -> DataFrame:
    """For each run that stopped early, the items that the archive still lacks, in the order to go on with."""
    t = Tables(spark, base)
    ensure_checkpoint_dir(spark)
    listed = listed_items(t).checkpoint(eager=True)
    todo = reports.items_of_interrupted_runs(t.fetch_attempts, listed).checkpoint(eager=True)
    decided = reconciled(t, todo.select(*ITEM, F.lit(0).cast("long").alias("first_attempt_id")).distinct())
    lacking = todo.join(decided.where(~F.col("matched")).select(*ITEM), ITEM)
    order = Window.partitionBy("run_id", "account_id").orderBy(F.col("attempt_id").asc_nulls_last(), "seq")
    return lacking.select("run_id", "account_id", F.row_number().over(order).cast("long").alias("idx"), "url", "reason")


def measure_title_rules(spark: SparkSession, base: str) -> DataFrame:
    """How often each title rule picks another item's file, judged by item IDs and the ledger."""
    t = Tables(spark, base)
    items, manifest = t.fetch_attempts.select(*ITEM).distinct(), _stored_manifest(t)
    pairs = matching.all_match_pairs(items, titles_for(t)(items), manifest, ledger_of(t), P)
    by_title = pairs.where(F.col("tier").isin(*matching.TITLE_RULES)).withColumnRenamed("tier", "rule")
    proven = matching.match_by_id(items, manifest, P).select(*ITEM, "file_name").unionByName(ledger_of(t).select(*ITEM, "file_name"))
    return matching.rule_reliability(by_title, proven, matching.TITLE_RULES)


def backup_status_by_account(spark: SparkSession, base: str) -> DataFrame:
    """Per account and status of the full reconciliation: item count and share of the account."""
    dec = reconcile_items(spark, base)
    per = dec.groupBy("account_id", "status").agg(F.count(F.lit(1)).alias("n_items"))
    total = F.sum("n_items").over(Window.partitionBy("account_id"))
    return per.select("account_id", "status", "n_items", (F.col("n_items") / total).alias("share"))


def build_fetch_worklist(spark: SparkSession, base: str) -> DataFrame:
    """Unmatched items per account in discovery order (first attempt), with the reason."""
    dec = reconcile_items(spark, base)
    return dec.where(~F.col("matched")).select(
        "account_id", F.col("first_attempt_id").alias("discovery_seq"), "url", "item_id", "title",
        F.col("status").alias("reason"),
    )


def _decided_at_attempts(t: Tables, attempts: DataFrame, titled: DataFrame) -> DataFrame:
    return matching.decisions_at_attempts(attempts, titled, _stored_manifest(t), ledger_of(t), P)


def skip_decision_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """Attempts whose recorded skip flag contradicts what the archive held when they started."""
    t = Tables(spark, base)
    a = reports.unique_attempts(t.fetch_attempts)
    x = a.join(_decided_at_attempts(t, a, titles_for(t)(a.select(*ITEM))), "attempt_id")
    kind = (F.when(F.col("already") & ~F.col("matched"), F.lit("skipped_without_evidence"))
            .when(~F.col("already") & F.col("matched"), F.lit("fetched_though_stored")))
    return x.where(kind.isNotNull()).select(
        "attempt_id", "run_id", "account_id", "url", "already", "status", "matched_file", kind.alias("kind")
    )


def serial_run_replay(spark: SparkSession, base: str) -> DataFrame:
    """Replay each run in attempt order, where an attempt also sees files fetched earlier in its run.

    The backup tool checks the folder before each item, so a file fetched for
    one item can make a later item of the same run look stored (two items
    with one title, or one item listed twice). Per attempt this gives the
    decision against the archive as it was when the attempt started, the rule by which a file fetched earlier in
    the run matches it, and whether the tool would have skipped it, beside
    the skip flag the run recorded.

    The run's fetched files are matched with the same keyed rules, with
    run_id as the partition key and each file ranked by the attempt that
    fetched it: the best match is the earliest-fetched file, and it counts
    for an attempt only when it was fetched before that attempt.
    """
    t = Tables(spark, base)
    ensure_checkpoint_dir(spark)
    attempts = reports.unique_attempts(t.fetch_attempts).select("attempt_id", "run_id", "account_id", "url", "started_at", "already")
    titled = titles_for(t)(attempts.select(*ITEM))
    decided = _decided_at_attempts(t, attempts, titled).select("attempt_id", F.col("status").alias("archive_status"), "matched")
    credit = downloads.new_files(t.folder_snapshots).groupBy("attempt_id").agg(F.min("file_name").alias("file_name"))
    fetched = credit.join(attempts.hint("merge"), "attempt_id").select(
        F.col("run_id").alias("account_id"), "file_name", file_stem(F.col("file_name")).alias("stem"),
        file_ext(F.col("file_name")).alias("ext"), F.lit(False).alias("hidden"),
        F.col("attempt_id").alias("order_key"), "url",
    ).checkpoint(eager=True)
    run_items = attempts.select(F.col("run_id").alias("account_id"), "url").distinct()
    titles = titled.join(
        attempts.select("account_id", "url", "run_id").hint("merge"), ITEM).select(
        F.col("run_id").alias("account_id"), "url", "title").distinct()
    firsts = [
        matching.match_by_id(run_items, fetched, P).select(*ITEM, "rank", F.lit(1).alias("tier")),
        fetched.select(*ITEM, F.col("order_key").alias("rank"), F.lit(2).alias("tier")),
        matching.match_exact_title(titles, fetched, P).select(*ITEM, "rank", F.lit(3).alias("tier")),
        matching.match_title_prefix(titles, fetched, P).select(*ITEM, "rank", F.lit(3).alias("tier")),
        matching.match_truncated_title(titles, fetched, P).select(*ITEM, "rank", F.lit(4).alias("tier")),
        matching.match_flexible_title(titles, fetched, P).select(*ITEM, "rank", F.lit(5).alias("tier")),
    ]
    hits = firsts[0]
    for h in firsts[1:]:
        hits = hits.unionByName(h)
    names = F.create_map(*[x for n, name in ((1, "id"), (2, "ledger"), (3, "title"), (4, "truncated"),
                                             (5, "flexible")) for x in (F.lit(n), F.lit(name))])
    a = attempts.alias("a")
    seen = (a.join(hits.alias("h").hint("merge"), (F.col("a.run_id") == F.col("h.account_id")) & (F.col("a.url") == F.col("h.url"))
                   & (F.col("h.rank") < F.col("a.attempt_id")))
            .groupBy("a.attempt_id").agg(F.min("h.tier").alias("tier")))
    w = Window.partitionBy("run_id").orderBy("attempt_id")
    out = attempts.join(decided.hint("merge"), "attempt_id", "left").join(seen.hint("merge"), "attempt_id", "left")
    replay_skip = F.coalesce(F.col("matched"), F.lit(False)) | F.col("tier").isNotNull()
    return out.select(
        "run_id", "attempt_id", F.row_number().over(w).cast("long").alias("idx"), "account_id", "url",
        "archive_status", names[F.col("tier")].alias("run_match"), replay_skip.alias("replay_skip"),
        F.col("already").alias("recorded_skip"), (replay_skip == F.col("already")).alias("agrees"),
    )


def _pairs(t: Tables, manifest: DataFrame) -> DataFrame:
    """Every rule's best pair per handled item; `manifest` should be stored, since each rule reads it."""
    items = t.fetch_attempts.select(*ITEM).distinct()
    return matching.all_match_pairs(items, titles_for(t)(items), manifest, ledger_of(t), P)


def files_claimed_by_many_items(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    out = _pairs(t, _stored_manifest(t)).groupBy("account_id", "file_name").agg(
        F.count_distinct("url").alias("n_items"), F.array_sort(F.collect_set("tier")).alias("tiers")
    )
    return out.where(F.col("n_items") >= 2)


def orphan_archive_files(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    manifest, name = _stored_manifest(t), ["account_id", "file_name"]
    files = manifest.where(~F.col("hidden") & F.col("ext").isin(*P.title_exts)).select(*name, "size_bytes", "modified_at")
    known = _pairs(t, manifest).select(*name).unionByName(ledger_of(t).select(*name))
    return files.join(known, name, "left_anti")


def match_clusters(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return graph.match_clusters(_pairs(t, _stored_manifest(t)))


def one_to_one_file_assignment(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return graph.one_to_one_assignment(_pairs(t, _stored_manifest(t)))


def account_backup_coverage(spark: SparkSession, base: str) -> DataFrame:
    dec = reconcile_by_id_and_ledger(spark, base)
    s = F.col("status")
    out = dec.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(s == "id").alias("n_id"), F.count_if(s == "ledger").alias("n_ledger"),
        F.count_if(s == "pending").alias("n_pending"), F.count_if(s == "no_id").alias("n_no_id"),
    )
    return out.withColumn("matched_share", (F.col("n_id") + F.col("n_ledger")) / F.col("n_items"))


# Runs and downloads ----------------------------------------------------------------------

def new_download_credits(t: Tables) -> DataFrame:
    """(account_id, url, file_name): the smallest new non-dot name of each attempt's folder snapshot."""
    credit = downloads.new_files(t.folder_snapshots).groupBy("attempt_id").agg(F.min("file_name").alias("file_name"))
    a = reports.unique_attempts(t.fetch_attempts).select("attempt_id", "account_id", "url")
    return credit.join(a, "attempt_id").select("account_id", "url", "file_name")


def record_new_downloads(spark: SparkSession, base: str) -> DataFrame:
    """Append newly credited (url, file) pairs to a copy of the ledger; returns the appended pairs."""
    t = Tables(spark, base)
    out = run_dir(spark, "record_new_downloads")
    ledger_path = f"{out}/ledger"
    ledger_src.write_ledger_table(ledger_of(t), ledger_path)
    appended = ledger_src.append_ledger(spark, new_download_credits(t), ledger_path, f"{out}/staging-1")
    return appended.select("account_id", "url", "file_name")


def repeat_downloads(spark: SparkSession, base: str) -> DataFrame:
    """Items fetched more than once, and the bytes that a working skip check would have saved."""
    t = Tables(spark, base)
    return downloads.repeat_downloads(t.fetch_attempts, t.folder_snapshots)


def rebuild_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Store a ledger that names finished, still stored files only, and return it."""
    t, out = Tables(spark, base), run_dir(spark, "rebuilt_ledger")
    ensure_checkpoint_dir(spark)
    ledger_src.write_ledger_table(downloads.rebuilt_ledger(ledger_of(t), t.fetch_attempts, t.folder_snapshots, manifest_of(t)), out)
    return spark.read.schema(ledger_src.LEDGER_SCHEMA).parquet(out).select("account_id", "seq", "url", "file_name")


def write_ledger_files(spark: SparkSession, base: str) -> DataFrame:
    """Write each account's rebuilt ledger as the backup tool's own text file; returns the lines read back."""
    out = run_dir(spark, "ledger_files")
    ledger_src.write_ledger_texts(rebuild_ledger(spark, base), f"{out}/ledgers", f"{out}/rejected")
    return ledger_src.read_ledger_texts(spark, f"{out}/ledgers").withColumnRenamed("seq", "line_no")


def write_run_audit(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "run_audit")
    audit = reports.run_audit(Tables(spark, base).fetch_attempts)
    reports.write_run_audit(audit, out)
    return spark.read.schema(audit.schema).parquet(out).select("run_id", "attempt_id", "account_id", "url", "started_at", "outcome")


def report_runs(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "run_report")
    reports.report_runs(Tables(spark, base).fetch_attempts).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def number_attempts(spark: SparkSession, base: str) -> DataFrame:
    return reports.number_attempts(Tables(spark, base).fetch_attempts)


def retry_history(spark: SparkSession, base: str) -> DataFrame:
    return reports.retry_history(Tables(spark, base).fetch_attempts)


def run_durations(spark: SparkSession, base: str) -> DataFrame:
    return reports.run_durations(Tables(spark, base).fetch_attempts)


def daily_attempt_throughput(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_attempt_throughput(Tables(spark, base).fetch_attempts)


def top_failing_accounts(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_failing_accounts(Tables(spark, base).fetch_attempts)


def approx_distinct_urls_per_account(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_distinct_urls(Tables(spark, base).fetch_attempts)


# Storage ----------------------------------------------------------------------------------

def report_storage(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    storage = reports.report_storage(manifest_of(t), P)
    listed = reports.accounts_listed(t.archive_files)
    return listed.join(storage, "account_id", "left").select(
        "account_id",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("total_bytes", F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce("size_gib", F.lit(0.0)).alias("size_gib"),
    )


def storage_by_extension(spark: SparkSession, base: str) -> DataFrame:
    return reports.storage_by_extension(manifest_of(Tables(spark, base)))


def top_accounts_by_storage(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_accounts_by_storage(report_storage(spark, base))


def archive_growth_by_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.archive_growth_by_month(manifest_of(Tables(spark, base)), P)


def partial_downloads(spark: SparkSession, base: str) -> DataFrame:
    return reports.partial_downloads(manifest_of(Tables(spark, base)), P)


def approx_file_size_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_file_size_quantiles(manifest_of(Tables(spark, base)), P)


def stale_ledger_entries(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.stale_ledger_entries(ledger_of(t), manifest_of(t))


def ledger_fanout(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.ledger_fanout(ledger_of(t), manifest_of(t))
