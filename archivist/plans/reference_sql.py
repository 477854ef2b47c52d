"""Reference SQL (DuckDB) for the jobs whose result plain SQL can state.

Each statement runs over the raw tables registered as views under their
own names. They are written the naive way, with `contains` and
`starts_with` joins, so they share no key derivation with the Spark jobs;
the tests compare the two.
"""

# Python's str.strip() white space, as an RE2 class.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"

# One row per stored file: latest listing row per name, with stem, ext and hidden.
ARCHIVE_MANIFEST_SQL = r"""
SELECT account_id, file_name,
       CASE WHEN regexp_matches(file_name, '(?s)^\.*[^.].*\.[^.]*$')
            THEN regexp_extract(file_name, '(?s)^(\.*[^.].*)\.[^.]*$', 1) ELSE file_name END AS stem,
       CASE WHEN regexp_matches(file_name, '(?s)^\.*[^.].*\.[^.]*$')
            THEN regexp_extract(file_name, '(?s)\.([^.]*)$', 1) ELSE '' END AS ext,
       starts_with(file_name, '.') AS hidden, size_bytes, modified_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, file_name
                               ORDER BY modified_at DESC, size_bytes DESC) AS rn
  FROM (SELECT DISTINCT * FROM archive_files WHERE NOT coalesce(is_dir, false))
) WHERE rn = 1
"""

# Parsed ledger entries: lines with a pipe, stripped, split at the first pipe.
LEDGER_ENTRIES_SQL = rf"""
SELECT account_id, seq, split_part(t, '|', 1) AS url, substr(t, strpos(t, '|') + 1) AS file_name
FROM (
  SELECT account_id, line_no AS seq,
         regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS t
  FROM (SELECT DISTINCT account_id, line_no, line FROM ledger_lines)
  WHERE contains(line, '|')
)
"""

_ATTEMPTS = "(SELECT DISTINCT * FROM fetch_attempts)"
_OUTCOME = ("CASE WHEN ok IS NULL THEN 'unknown' WHEN NOT ok THEN 'failed' "
            "WHEN already THEN 'skipped' ELSE 'downloaded' END")

RUN_OUTCOME_COUNTS_SQL = f"""
SELECT run_id, min(account_id) AS account_id,
       count(*) FILTER (WHERE o = 'downloaded') AS n_downloaded,
       count(*) FILTER (WHERE o = 'skipped') AS n_skipped,
       count(*) FILTER (WHERE o = 'failed') AS n_failed,
       count(*) FILTER (WHERE o = 'unknown') AS n_unknown,
       count(*) AS n_total
FROM (SELECT *, {_OUTCOME} AS o FROM {_ATTEMPTS}) GROUP BY run_id
"""

ATTEMPT_OUTCOMES_SQL = f"""
SELECT run_id, attempt_id, account_id, url, started_at, {_OUTCOME} AS outcome FROM {_ATTEMPTS}
"""

ATTEMPT_POSITIONS_SQL = f"""
SELECT attempt_id, run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY attempt_id) AS idx,
       count(*) OVER (PARTITION BY run_id) AS total
FROM {_ATTEMPTS}
"""

ITEM_RETRIES_SQL = f"""
SELECT account_id, url, count(DISTINCT attempt_id) AS n_attempts, count(DISTINCT run_id) AS n_runs,
       coalesce(bool_or(ok), false) AS ever_ok,
       min(started_at) FILTER (WHERE ok) AS first_ok_at,
       arg_max({_OUTCOME}, attempt_id) AS last_outcome
FROM {_ATTEMPTS} GROUP BY account_id, url
"""

RUN_SPANS_SQL = f"""
SELECT run_id, account_id, first_at, last_at, duration_s, n_attempts,
       CASE WHEN duration_s <> 0 THEN n_attempts / (duration_s / 3600.0) END AS per_hour
FROM (
  SELECT run_id, min(account_id) AS account_id, min(started_at) AS first_at, max(started_at) AS last_at,
         (epoch_us(max(started_at)) - epoch_us(min(started_at))) / 1000000.0 AS duration_s,
         count(*) AS n_attempts
  FROM {_ATTEMPTS} GROUP BY run_id
)
"""

DAILY_OUTCOMES_SQL = f"""
SELECT account_id, CAST(started_at AS DATE) AS day, count(*) AS n_attempts,
       count(*) FILTER (WHERE o = 'downloaded') AS n_downloaded,
       count(*) FILTER (WHERE o = 'skipped') AS n_skipped,
       count(*) FILTER (WHERE o = 'failed') AS n_failed,
       count(*) FILTER (WHERE o = 'unknown') AS n_unknown
FROM (SELECT *, {_OUTCOME} AS o FROM {_ATTEMPTS}) GROUP BY account_id, CAST(started_at AS DATE)
"""

MOST_FAILED_ACCOUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_failed DESC, account_id) AS INTEGER) AS rank,
       account_id, n_failed, n_attempts
FROM (SELECT account_id, count(*) FILTER (WHERE ok = false) AS n_failed, count(*) AS n_attempts
      FROM {_ATTEMPTS} GROUP BY account_id)
WHERE n_failed > 0 ORDER BY n_failed DESC, account_id LIMIT 10
"""

_COUNTED = "NOT hidden AND ext IN ('mp4', 'mov', 'avi', 'mkv', 'webm')"

ACCOUNT_STORAGE_SQL = f"""
WITH m AS ({ARCHIVE_MANIFEST_SQL})
SELECT a.account_id,
       count(m.file_name) FILTER (WHERE {_COUNTED}) AS n_files,
       CAST(coalesce(sum(m.size_bytes) FILTER (WHERE {_COUNTED}), 0) AS BIGINT) AS total_bytes,
       round_even(coalesce(sum(m.size_bytes) FILTER (WHERE {_COUNTED}), 0) / 1073741824.0, 2) AS size_gib
FROM (SELECT DISTINCT account_id FROM archive_files) a LEFT JOIN m USING (account_id)
GROUP BY a.account_id
"""

EXTENSION_STORAGE_SQL = f"""
WITH m AS ({ARCHIVE_MANIFEST_SQL})
SELECT account_id, ext, count(*) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE hidden) AS n_hidden
FROM m GROUP BY account_id, ext
"""

LARGEST_ARCHIVES_SQL = f"""
WITH s AS ({ACCOUNT_STORAGE_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, account_id) AS INTEGER) AS rank,
       account_id, total_bytes, n_files
FROM s ORDER BY total_bytes DESC, account_id LIMIT 10
"""

MONTHLY_ARCHIVE_GROWTH_SQL = f"""
WITH m AS ({ARCHIVE_MANIFEST_SQL}),
g AS (SELECT account_id, CAST(date_trunc('month', modified_at) AS DATE) AS month,
             count(*) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS bytes
      FROM m WHERE {_COUNTED} GROUP BY 1, 2)
SELECT account_id, month, n_files, bytes,
       CAST(sum(bytes) OVER (PARTITION BY account_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum_bytes
FROM g
"""

UNFINISHED_DOWNLOADS_SQL = f"""
WITH m AS ({ARCHIVE_MANIFEST_SQL})
SELECT account_id, count(*) AS n_partial, CAST(sum(size_bytes) AS BIGINT) AS partial_bytes
FROM m WHERE ends_with(file_name, '.crdownload') OR ends_with(file_name, '.part')
GROUP BY account_id
"""

STALE_LEDGER_SQL = f"""
WITH m AS ({ARCHIVE_MANIFEST_SQL}), l AS ({LEDGER_ENTRIES_SQL})
SELECT l.account_id, l.seq, l.url, l.file_name FROM l
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.account_id = l.account_id AND m.file_name = l.file_name)
"""

LEDGER_FANOUT_SQL = f"""
WITH m AS ({ARCHIVE_MANIFEST_SQL}), l AS ({LEDGER_ENTRIES_SQL})
SELECT l.account_id, l.url, count(DISTINCT l.file_name) AS n_files, count(*) AS n_lines,
       count(DISTINCT m.file_name) AS n_existing
FROM l LEFT JOIN m ON m.account_id = l.account_id AND m.file_name = l.file_name
GROUP BY l.account_id, l.url HAVING count(DISTINCT l.file_name) >= 2
"""

_ITEMS = "(SELECT DISTINCT account_id, url FROM fetch_attempts)"

ID_MATCHES_SQL = f"""
WITH m AS ({ARCHIVE_MANIFEST_SQL}),
i AS (SELECT account_id, url, regexp_extract(url, '(?s)([^/]*)$', 1) AS item_id FROM {_ITEMS}),
c AS (
  SELECT i.account_id, i.url, i.item_id, m.file_name,
         list_position(['mp4', 'mov', 'avi', 'mkv', 'webm'], m.ext) AS r
  FROM i JOIN m ON m.account_id = i.account_id AND NOT m.hidden
   AND m.ext IN ('mp4', 'mov', 'avi', 'mkv', 'webm') AND contains(m.stem, i.item_id)
  WHERE i.item_id <> ''
)
SELECT account_id, url, item_id, file_name FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, url ORDER BY r, file_name) AS rn FROM c
) WHERE rn = 1
"""

LEDGER_MATCHES_SQL = f"""
WITH m AS ({ARCHIVE_MANIFEST_SQL}), l AS ({LEDGER_ENTRIES_SQL}),
q AS (SELECT l.* FROM l JOIN {_ITEMS} i ON i.account_id = l.account_id AND i.url = l.url
      WHERE EXISTS (SELECT 1 FROM m WHERE m.account_id = l.account_id AND m.file_name = l.file_name))
SELECT account_id, url, min(seq) AS seq, arg_min(file_name, seq) AS file_name FROM q GROUP BY account_id, url
"""

ID_AND_LEDGER_DECISIONS_SQL = f"""
WITH a AS ({ID_MATCHES_SQL}), b AS ({LEDGER_MATCHES_SQL}),
i AS (SELECT account_id, url, regexp_extract(url, '(?s)([^/]*)$', 1) AS item_id FROM {_ITEMS})
SELECT i.account_id, i.url, i.item_id,
       CASE WHEN i.item_id = '' THEN 'no_id' WHEN a.file_name IS NOT NULL THEN 'id'
            WHEN b.file_name IS NOT NULL THEN 'ledger' ELSE 'pending' END AS status,
       CASE WHEN i.item_id = '' THEN NULL ELSE coalesce(a.file_name, b.file_name) END AS matched_file
FROM i LEFT JOIN a USING (account_id, url) LEFT JOIN b USING (account_id, url)
"""

EVIDENCE_COVERAGE_SQL = f"""
WITH d AS ({ID_AND_LEDGER_DECISIONS_SQL})
SELECT account_id, count(*) AS n_items,
       count(*) FILTER (WHERE status = 'id') AS n_id, count(*) FILTER (WHERE status = 'ledger') AS n_ledger,
       count(*) FILTER (WHERE status = 'pending') AS n_pending, count(*) FILTER (WHERE status = 'no_id') AS n_no_id,
       (count(*) FILTER (WHERE status IN ('id', 'ledger'))) / count(*) AS matched_share
FROM d GROUP BY account_id
"""

NEW_LEDGER_PAIRS_SQL = f"""
WITH s AS (SELECT DISTINCT attempt_id, phase, file_name FROM folder_snapshots),
n AS (SELECT a.attempt_id, min(a.file_name) AS file_name FROM s a
      WHERE a.phase = 'after' AND NOT starts_with(a.file_name, '.')
        AND NOT EXISTS (SELECT 1 FROM s b WHERE b.attempt_id = a.attempt_id AND b.phase = 'before'
                        AND b.file_name = a.file_name)
      GROUP BY a.attempt_id),
c AS (SELECT DISTINCT t.account_id, t.url, n.file_name FROM n JOIN {_ATTEMPTS} t USING (attempt_id)),
l AS ({LEDGER_ENTRIES_SQL})
SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM l WHERE l.account_id = c.account_id AND l.url = c.url AND l.file_name = c.file_name)
"""

URL_SPELLINGS_SQL = f"""
SELECT account_id, item_key, count(*) AS n_urls, list_sort(list(url)) AS urls
FROM (SELECT account_id, url, regexp_extract(regexp_extract(url, '(?s)([^/]*)$', 1), '(?s)^([^?#]*)', 1) AS item_key
      FROM {_ITEMS})
WHERE item_key <> '' GROUP BY account_id, item_key HAVING count(*) >= 2
"""

ITEMS_WITHOUT_PAGES_SQL = f"""
SELECT i.account_id, i.url FROM {_ITEMS} i
WHERE NOT EXISTS (SELECT 1 FROM captures c WHERE c.account_id = i.account_id AND c.url = i.url)
"""

CAPTURE_TO_DOWNLOAD_DELAY_SQL = f"""
WITH d AS (SELECT account_id, url, min(started_at) AS first_download_at FROM {_ATTEMPTS}
           WHERE ok AND NOT already GROUP BY account_id, url),
s AS (SELECT account_id, url, min(captured_at) AS first_seen_at FROM captures GROUP BY account_id, url)
SELECT d.account_id, d.url, s.first_seen_at, d.first_download_at,
       (epoch_us(d.first_download_at) - epoch_us(s.first_seen_at)) / 1000000.0 AS wait_s
FROM d LEFT JOIN s USING (account_id, url)
"""

SCROLL_PLATEAU_SQL = """
WITH p AS (SELECT DISTINCT crawl_id, poll_seq, height FROM scroll_polls),
c AS (SELECT *, CASE WHEN lag(height) OVER w IS NULL OR lag(height) OVER w <> height THEN 1 ELSE 0 END AS chg
      FROM p WINDOW w AS (PARTITION BY crawl_id ORDER BY poll_seq)),
r AS (SELECT *, sum(chg) OVER (PARTITION BY crawl_id ORDER BY poll_seq ROWS UNBOUNDED PRECEDING) AS run FROM c),
k AS (SELECT *, row_number() OVER (PARTITION BY crawl_id, run ORDER BY poll_seq) - 1 AS counter FROM r)
SELECT crawl_id, CAST(min(poll_seq) FILTER (WHERE counter = 15) AS INTEGER) AS stop_seq FROM k GROUP BY crawl_id
"""

LISTING_URL_CLASSES_SQL = """
SELECT v.account_id, v.url,
       contains(v.url, '/video/') OR contains(v.url, '/my-movies') OR contains(v.url, 'mine') AS listing_like,
       coalesce(list_bool_or([contains(v.url, a.origin || p) FOR p IN
                ['/video/mine', '/my-movies', '/videos', '/dashboard', '/library', '/home']]), false) AS known_target
FROM (SELECT DISTINCT account_id, url FROM captures) v LEFT JOIN accounts a USING (account_id)
"""

ACCEPTED_CAPTURES_SQL = """
SELECT capture_id, crawl_id, visit_seq, account_id, url, captured_at, html FROM captures
WHERE html IS NOT NULL AND html <> '' AND (starts_with(url, 'http://') OR starts_with(url, 'https://'))
"""

# The stored pages follow one template, so two page jobs can be stated with regular expressions.

PAGE_ERROR_FLAGS_SQL = r"""
SELECT capture_id,
  coalesce(contains(lower(regexp_extract(html, '(?s)<title>(.*?)</title>', 1)), 'error'), false)
  OR contains(lower(html), 'not found') AS is_error
FROM captures WHERE html IS NOT NULL
"""

PAGE_LINK_COUNTS_SQL = r"""
WITH b AS (SELECT capture_id, url, regexp_replace(html, '(?s)<script\b.*?</script>', '', 'g') AS h
           FROM captures WHERE html IS NOT NULL)
SELECT capture_id,
  CAST(len(regexp_extract_all(h, '<a\s[^>]*\bhref=')) AS BIGINT) AS n_links,
  CAST(len(list_filter(regexp_extract_all(h, '<a\s[^>]*\bhref="([^"]*)"', 1),
      lambda x: contains(CASE WHEN starts_with(x, '/') THEN regexp_extract(url, '^(https?://[^/]+)', 1) || x
                              ELSE x END, '/video/'))) AS BIGINT) AS n_item_links,
  CAST(len(regexp_extract_all(h, '<img\b')) AS BIGINT) AS n_images
FROM b
"""
