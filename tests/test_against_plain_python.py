"""Link, crawl, title and file reports recomputed in plain Python from the rows they build on."""

from collections import Counter, defaultdict

import pytest

from archivist.plans import jobs
from archivist.sources.tables import Tables


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def rows(spark, base):
    """Rows of a job as tuples, run once."""
    known = {}

    def of(job):
        if job not in known:
            known[job] = [tuple(r) for r in job(spark, base).collect()]
        return known[job]

    return of


@pytest.fixture(scope="module")
def captures(spark, base):
    """(crawl_id, visit_seq, account_id, url, has html) by capture_id."""
    found = Tables(spark, base).captures.selectExpr("capture_id", "crawl_id", "visit_seq", "account_id", "url", "html IS NOT NULL AS has_html")
    return {r.capture_id: tuple(r)[1:] for r in found.collect()}


def reason(url):
    if url.count("/") < 4:
        return "few_slashes"
    if any(part in url for part in ("/mine", "/my-movies", "/videos", "/dashboard")):
        return "excluded"
    return "short_id" if len(url.split("/")[-1]) < 5 else None


def test_links(rows):
    links, unique, valid = rows(jobs.extract_links), rows(jobs.dedupe_links), rows(jobs.validate_item_urls)
    assert sorted(valid) == sorted((c, href, seq, reason(href) is None, reason(href)) for c, href, _, _, seq in unique)
    count = lambda found: Counter(r[0] for r in found)
    hits, uniq, bad = count(links), count(unique), count(r for r in valid if not r[3])
    assert sorted(rows(jobs.url_funnel)) == sorted((c, n, uniq[c], bad[c], uniq[c] - bad[c]) for c, n in hits.items())
    by_rule = defaultdict(list)
    for capture, rule, _, href, _ in links:
        by_rule[rule].append((capture, href))
    assert sorted(rows(jobs.rule_hit_counts)) == sorted(
        (rule, len(found), len({c for c, _ in found}), len({h for _, h in found if h is not None})) for rule, found in by_rule.items())


def test_previews(rows):
    kinds = defaultdict(list)
    for capture, href, seq, valid, _ in rows(jobs.validate_item_urls):
        kinds[capture, "valid" if valid else "invalid"].append((seq, href))
    expected = [(c, kind, k, href, max(0, len(found) - 5)) for (c, kind), found in kinds.items()
                for k, (_, href) in enumerate(sorted(found)[:5], start=1)]
    assert sorted(rows(jobs.preview_urls)) == sorted(expected)


def test_crawls(rows, captures):
    errors, items = dict(rows(jobs.flag_error_pages)), dict(rows(jobs.flag_item_pages))
    signed_in = {r[0]: r[1] for r in rows(jobs.flag_signed_in)}
    walls, stops = {r[0] for r in rows(jobs.detect_login_wall)}, dict(rows(jobs.detect_scroll_plateau))
    listing = {(account, url): (like, known) for account, url, like, known in rows(jobs.classify_listing_urls)}
    crawls = defaultdict(list)
    for capture, (crawl, visit, *_) in captures.items():
        crawls[crawl].append((visit, capture))
    chosen, outcomes = {}, []
    for crawl, visits in crawls.items():
        for visit, capture in sorted(visits):
            _, _, account, url, has_html = captures[capture]
            like, known = listing[account, url]
            if visit == 0 and (known or like and items.get(capture)) or visit > 0 and has_html and not errors[capture] and items[capture]:
                chosen[crawl] = (capture, visit)
                break
        ids = [c for _, c in visits]
        outcomes.append((crawl, captures[ids[0]][2], len(ids), next((captures[c][3] for v, c in visits if v == 0), None),
                         sum(signed_in[c] for c in ids), not walls.isdisjoint(ids), sum(errors.get(c, False) for c in ids),
                         chosen.get(crawl, (None,))[0], stops.get(crawl)))
    assert sorted(rows(jobs.choose_listing)) == sorted((crawl, *found) for crawl, found in chosen.items())
    assert sorted(rows(jobs.crawl_outcomes), key=str) == sorted(outcomes, key=str)

    discovered = defaultdict(list)
    for capture, href, seq, valid, _ in rows(jobs.validate_item_urls):
        if valid and chosen.get(captures[capture][0], (None,))[0] == capture:
            discovered[capture].append((seq, href))
    expected = [(captures[c][0], captures[c][2], c, k, len(found), href, href.split("/")[-1])
                for c, found in discovered.items() for k, (_, href) in enumerate(sorted(found), start=1)]
    assert sorted(rows(jobs.discover_items)) == sorted(expected)


def test_titles(spark, base, rows, captures):
    titles, pages = dict(rows(jobs.extract_page_title)), defaultdict(list)
    for capture, (_, _, account, url, _) in captures.items():
        pages[account, url].append(capture)
    items = {tuple(r) for r in Tables(spark, base).fetch_attempts.select("account_id", "url").distinct().collect()}
    title_of = {item: titles.get(max(pages[item])) if pages[item] else None for item in items}
    assert {(a, u): t for a, u, t in rows(jobs.extract_item_titles)} == title_of
    shared = Counter((account, title) for (account, _), title in title_of.items() if title is not None)
    assert sorted(rows(jobs.duplicate_titles_within_account)) == sorted((*k, n) for k, n in shared.items() if n > 1)
    changes = []
    for item, found in pages.items():
        seen = [titles[c] for c in sorted(found) if titles.get(c) is not None]
        if len(set(seen)) > 1:
            changes.append((*item, len(set(seen)), seen[0], seen[-1]))
    assert sorted(rows(jobs.title_changes_between_captures)) == sorted(changes)


def test_claimed_and_orphan_files(spark, base, rows):
    claims = defaultdict(set)
    for tier, job in {"id": jobs.match_by_id, "ledger": jobs.match_by_ledger, "exact": jobs.match_exact_title, "prefix": jobs.match_title_prefix,
                      "truncated": jobs.match_truncated_title, "flexible": jobs.match_flexible_title}.items():
        for r in job(spark, base).select("account_id", "file_name", "url").collect():
            claims[r.account_id, r.file_name].add((r.url, tier))
    many = [(*k, len({u for u, _ in found}), sorted({t for _, t in found})) for k, found in claims.items()]
    assert sorted(rows(jobs.files_claimed_by_many_items)) == sorted(r for r in many if r[2] > 1)
    named = {(r[0], r[3]) for r in rows(jobs.import_ledger)}
    orphans = {(account, name, size, time) for account, name, _, ext, hidden, size, time in rows(jobs.load_archive_manifest)
               if not hidden and ext in ("mp4", "avi", "mov", "mkv", "wmv", "webm") and (account, name) not in claims.keys() | named}
    assert set(rows(jobs.orphan_archive_files)) == orphans and len(rows(jobs.orphan_archive_files)) == len(orphans)


def test_status_counts_and_worklist(rows):
    decided = rows(jobs.reconcile_items)
    counts, totals = Counter((r[0], r[4]) for r in decided), Counter(r[0] for r in decided)
    found = rows(jobs.backup_status_by_account)
    assert sorted(r[:3] for r in found) == sorted((*k, n) for k, n in counts.items())
    assert all(share == pytest.approx(n / totals[account]) for account, _, n, share in found)
    expected = [(account, first, url, item, title, status) for account, url, item, title, status, matched, _, first in decided if not matched]
    assert sorted(rows(jobs.build_fetch_worklist), key=str) == sorted(expected, key=str)
