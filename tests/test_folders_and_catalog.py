"""Real folders, the CSV catalogue, and files that are spelled differently from a title."""

import os
import random
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from archivist.operators import matching
from archivist.sources.catalog import read_catalog, write_catalog
from archivist.sources.folders import folder_manifest, list_folders
from archivist.sources.manifest import load_archive_manifest

NAMES = ["a.mp4", ".hidden.mov", "_draft.mp4", "100% [new] *.mkv", "a|b:c.webm", "caf\u00e9.mp4", "cafe\u0301.mp4", " outer .avi", "no extension"]


def test_folders_give_their_regular_files(spark, scratch):
    os.makedirs(f"{scratch}/one/inner folder.mp4")
    for k, name in enumerate(NAMES):
        with open(f"{scratch}/one/{name}", "wb") as out:
            out.write(b"x" * k)
        os.utime(f"{scratch}/one/{name}", ns=(1_700_000_000_999_999_999,) * 2)
    with open(f"{scratch}/one/inner folder.mp4/inside.mp4", "wb"):
        os.symlink(f"{scratch}/nothing", f"{scratch}/one/broken link.mp4")
    folders = [(1, f"{scratch}/one"), (1, f"{scratch}/one"), (2, f"file:{scratch}/missing"), (3, None)]
    found = folder_manifest(spark.createDataFrame(folders, "account_id long, path string")).collect()
    assert {r.file_name: r.size_bytes for r in found} == {n: k for k, n in enumerate(NAMES)} and len(found) == len(NAMES)
    assert {(r.account_id, r.modified_at) for r in found} == {(1, datetime(2023, 11, 14, 22, 13, 20))}
    assert {r.file_name for r in found if r.hidden} == {".hidden.mov"}


def test_a_folder_takes_several_tasks_and_other_stores_are_an_error(spark, scratch):
    for k in range(200):
        with open(f"{scratch}/{k}.mp4", "wb"):
            pass
    listed = list_folders(spark.createDataFrame([(1, scratch)], "account_id long, path string"))
    assert listed.select(F.spark_partition_id()).distinct().count() > 1 and listed.count() == 200
    with pytest.raises(Exception, match="s3:"):
        list_folders(spark.createDataFrame([(1, "s3://bucket/folder")], "account_id long, path string")).count()


@pytest.mark.parametrize("zone", ["UTC", "Europe/Prague"])
def test_catalog_gives_back_what_was_written(spark, scratch, zone):
    rng = random.Random(5)
    values = ["".join(rng.choices('aN ",;\\\n\r\t#\x00\u00e9\u0301\u00a0', k=rng.randrange(6))) for _ in range(5000)]
    values += [None, "", "\\N", "\\\\N", '""', " a ", "null"]
    time = datetime(2025, 3, 30, 2, 30, 0, 123456)  # an hour that Prague skips
    rows = [(k, v, values[-k], time if k % 2 else None) for k, v in enumerate(values)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        catalog = spark.createDataFrame(rows, "account_id long, title string, url string, modified_at timestamp_ntz")
        write_catalog(catalog, f"{scratch}/catalog")
        assert sorted(map(tuple, read_catalog(spark, f"{scratch}/catalog", catalog.schema).collect()), key=lambda r: r[0]) == rows
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_missed_copies_ignore_case_form_and_white_space(spark):
    titles = {"v": "Výlet na hory", "long": "A very long holiday film / part one", "odd": "ΟΔΟΣ  street"}
    names = {
        "VÝLET na hory_HD.MP4": "v", unicodedata.normalize("NFD", "výlet  na HORY.mkv"): "v", "Vylet na hory.mp4": None,
        ".výlet na hory.mp4": None, "výlet na hory.txt": None, "výlet na hor.mp4": None, "a VERY long holiday.mp4": None,
        "a VERY long holiday film.webm": "long", "οδος street.mov": "odd", "οδοσ street 2.mov": "odd"}
    files = [(1, n, 1, None, False) for n in names] + [(2, "Výlet na hory.mp4", 1, None, False)]
    manifest = load_archive_manifest(spark.createDataFrame(
        files, "account_id long, file_name string, size_bytes long, modified_at timestamp_ntz, is_dir boolean"))
    titled = spark.createDataFrame([(1, u, t) for u, t in titles.items()], "account_id long, url string, title string")
    found = {(r.url, r.file_name, r.title) for r in matching.missed_copies(titled, manifest).collect()}
    assert found == {(u, n, titles[u]) for n, u in names.items() if u}
