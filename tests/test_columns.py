from pyspark.sql import functions as F

from archivist.functions import columns as C


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col(F.col("v")).alias("r")).first()["r"]


def test_file_parts(spark):
    cases = {
        "Beach.mp4": ("Beach", "mp4"), ".DS_Store": (".DS_Store", ""), "._x.mp4": ("._x", "mp4"),
        "a.mp4.crdownload": ("a.mp4", "crdownload"), "noext": ("noext", ""), "a|b.MP4": ("a|b", "MP4"),
    }
    for name, (stem, ext) in cases.items():
        assert one(spark, C.file_stem, name) == stem
        assert one(spark, C.file_ext, name) == ext


def test_item_id_keeps_query_and_is_empty_after_slash(spark):
    assert one(spark, C.item_id, "https://x.example/movie/AB?x=1") == "AB?x=1"
    assert one(spark, C.item_id, "https://x.example/video/ABC123/") == ""


def test_strip_quality_anywhere(spark):
    assert one(spark, C.strip_quality, "a_HDR") == "aR"
    assert one(spark, C.strip_quality, "x_FULL_HD_HQ") == "x"


def test_py_strip_unicode_whitespace(spark):
    assert one(spark, C.py_strip, "  a b\r\n\x1c") == "a b"


def test_generic_titles(spark):
    def gen(v):
        return one(spark, C.is_generic_title, v)

    assert gen("BEZ NÁZVU") and gen("My Video") and gen(" a ")
    assert not gen("Bez nazvu") and not gen("Untitled 2")


def test_valid_titles(spark):
    def ok(v):
        return one(spark, C.is_valid_title, v)

    assert ok("Second")
    assert not ok("12:34") and not ok("2024") and not ok("Download now") and not ok("ab")
    assert not ok("My clip | Reelnest")


def test_gib_rounds_half_to_even(spark):
    assert one(spark, C.to_gib, 134217728, "v long") == 0.12
