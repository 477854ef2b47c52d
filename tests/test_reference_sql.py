"""Jobs against their DuckDB reference SQL on the shared tables, including the dirty copy."""

import datetime

import duckdb
import pytest

from archivist.plans import jobs
from archivist.plans import reference_sql as sql
from archivist.streaming import jobs as stream_jobs

TABLES = ["accounts", "captures", "scroll_polls", "archive_files", "ledger_lines", "fetch_attempts",
          "folder_snapshots"]

CASES = {
    "ingest_captures": (jobs.ingest_captures, sql.ACCEPTED_CAPTURES_SQL),
    "load_archive_manifest": (jobs.load_archive_manifest, sql.ARCHIVE_MANIFEST_SQL),
    "import_ledger": (jobs.import_ledger, sql.LEDGER_ENTRIES_SQL),
    "report_runs": (jobs.report_runs, sql.RUN_OUTCOME_COUNTS_SQL),
    "write_run_audit": (jobs.write_run_audit, sql.ATTEMPT_OUTCOMES_SQL),
    "number_attempts": (jobs.number_attempts, sql.ATTEMPT_POSITIONS_SQL),
    "retry_history": (jobs.retry_history, sql.ITEM_RETRIES_SQL),
    "run_durations": (jobs.run_durations, sql.RUN_SPANS_SQL),
    "daily_attempt_throughput": (jobs.daily_attempt_throughput, sql.DAILY_OUTCOMES_SQL),
    "top_failing_accounts": (jobs.top_failing_accounts, sql.MOST_FAILED_ACCOUNTS_SQL),
    "report_storage": (jobs.report_storage, sql.ACCOUNT_STORAGE_SQL),
    "storage_by_extension": (jobs.storage_by_extension, sql.EXTENSION_STORAGE_SQL),
    "top_accounts_by_storage": (jobs.top_accounts_by_storage, sql.LARGEST_ARCHIVES_SQL),
    "archive_growth_by_month": (jobs.archive_growth_by_month, sql.MONTHLY_ARCHIVE_GROWTH_SQL),
    "partial_downloads": (jobs.partial_downloads, sql.UNFINISHED_DOWNLOADS_SQL),
    "stale_ledger_entries": (jobs.stale_ledger_entries, sql.STALE_LEDGER_SQL),
    "ledger_fanout": (jobs.ledger_fanout, sql.LEDGER_FANOUT_SQL),
    "match_by_id": (jobs.match_by_id, sql.ID_MATCHES_SQL),
    "match_by_ledger": (jobs.match_by_ledger, sql.LEDGER_MATCHES_SQL),
    "reconcile_by_id_and_ledger": (jobs.reconcile_by_id_and_ledger, sql.ID_AND_LEDGER_DECISIONS_SQL),
    "account_backup_coverage": (jobs.account_backup_coverage, sql.EVIDENCE_COVERAGE_SQL),
    "record_new_downloads": (jobs.record_new_downloads, sql.NEW_LEDGER_PAIRS_SQL),
    "url_variants_per_item": (jobs.url_variants_per_item, sql.URL_SPELLINGS_SQL),
    "items_missing_pages": (jobs.items_missing_pages, sql.ITEMS_WITHOUT_PAGES_SQL),
    "time_to_backup": (jobs.time_to_backup, sql.CAPTURE_TO_DOWNLOAD_DELAY_SQL),
    "detect_scroll_plateau": (jobs.detect_scroll_plateau, sql.SCROLL_PLATEAU_SQL),
    "classify_listing_urls": (jobs.classify_listing_urls, sql.LISTING_URL_CLASSES_SQL),
    "flag_error_pages": (jobs.flag_error_pages, sql.PAGE_ERROR_FLAGS_SQL),
    "page_census": (jobs.page_census, sql.PAGE_LINK_COUNTS_SQL),
    "merge_archive_listings": (stream_jobs.merge_archive_listings, sql.ARCHIVE_MANIFEST_SQL),
    "stream_run_counters": (stream_jobs.stream_run_counters, sql.RUN_OUTCOME_COUNTS_SQL),
    "stream_reconcile_by_id_and_ledger": (stream_jobs.stream_reconcile_by_id_and_ledger,
                                          sql.ID_AND_LEDGER_DECISIONS_SQL),
    "stream_scroll_plateaus": (stream_jobs.stream_scroll_plateaus, sql.SCROLL_PLATEAU_SQL),
}


def as_rows(pdf):
    def cell(v):
        if hasattr(v, "tolist"):
            v = v.tolist()
        if isinstance(v, list):
            return tuple(v)
        if isinstance(v, float) and v != v:
            return None
        if isinstance(v, float):
            return round(v, 9)
        if v is None or (hasattr(v, "__class__") and v.__class__.__name__ == "NaTType"):
            return None
        if hasattr(v, "to_pydatetime"):
            return v.to_pydatetime().replace(tzinfo=None)
        if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
            return datetime.datetime.combine(v, datetime.time())
        return v
    return sorted((tuple(cell(v) for v in row) for row in pdf.itertuples(index=False)), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    job, statement = CASES[name]
    got = job(spark, base).toPandas()
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    exp = con.execute(statement).df()[list(got.columns)]
    assert as_rows(got) == as_rows(exp)
