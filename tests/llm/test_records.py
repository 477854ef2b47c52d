"""Archives, token files, shards, packing and benchmark leaks: round trips and brute force on made-up rows."""

import base64
import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from archivist.llm import decontamination, jobs, packing
from archivist.llm.decontamination import with_leaks
from archivist.llm.sharding import balanced_shards
from archivist.llm.token_counts import token_counts
from archivist.llm.tokens import WordTokenizer
from archivist.llm.warc import page_records, read_chunks, write_archives

ODD_TEXTS = [None, "", "a  b", "<|endoftext|> x<|startoftext|>y", "Σίσυφος ΣΑΣ", "İstanbul é", "it's 'stupid we'LL", "\0 a\0b",
             "１２ ３", "a\x1cb\x85c d", "日本語", "~`!@ *** $$$,", "word " * 5000]


@pytest.mark.parametrize("least", [0, 10])
def test_archives_round_trip(spark, scratch, least):
    rows = [(1, "https://a.example/", "<p>same</p>", "z"), (7, "https://b.example/", "<p>same</p>", "z"), (3, "bad\r\nurl", None, "z"),
            (4, None, "", "z"), (5, "u", "é\r\n\r\nWARC/1.1\r\n" * 2000, "z"), (None, "u", "<p>same</p>", "z"), (8, "u", "x" * 9, "z"), (9, "u", "x" * 9, "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_type string").repartition(3)
    archives = write_archives(pages, f"file://{scratch}/warc", least, chunk_bytes=700)
    chunks = read_chunks(spark, archives, chunk_bytes=1000)
    found = {r.page_id: r for r in page_records(chunks).collect()}
    for i, _, html, _ in rows:
        body = (html or "").encode()
        visit = {1: 7} | ({3: 4, 8: 9} if least == 0 else {})
        assert (found[i].payload_bytes, found[i].refers_to) == (len(body), visit.get(i))
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert found[i].record_type == ("revisit" if i in visit else "response")
    parts = chunks.where("page_id = 5").orderBy("chunk").collect()
    assert b"".join(p.payload for p in parts).decode() == rows[4][2] and max(len(p.payload) for p in parts) <= 1000
    assert [p.chunk for p in parts] == list(range(len(parts)))
    path = archives.first().path.removeprefix("file://")
    assert gzip.open(path).read(8) == b"WARC/1.1"


def test_token_counts_across_blocks(spark, scratch):
    rng, expected = np.random.default_rng(2), []
    for name, tail in (("a.bin", 0), ("b.bin", 5), ("c.bin", 0)):
        sizes = [0, 0, 700, *rng.integers(0, 40, 200).tolist()] if name != "c.bin" else []
        tokens = np.concatenate([*(np.append(rng.integers(1, 9, n), 0) for n in sizes), rng.integers(1, 9, tail)]).astype("<u2")
        tokens.tofile(f"{scratch}/{name}")
        expected += [(name, k, n, True) for k, n in enumerate(sizes)] + [(name, len(sizes), tail, False)] * (tail > 0)
    got = token_counts(spark, scratch, separator=0, block_tokens=64).collect()
    assert sorted((os.path.basename(r.path), r.document, r.n_tokens, r.ended) for r in got) == sorted(expected)


def test_word_tokenizer_equals_the_tokenizer():
    path = jobs.tokenizer_file()
    fast, plain = WordTokenizer(path), Tokenizer.from_file(path)
    for text in ODD_TEXTS:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("words", [400_000, 1_000_000])
def test_texts_of_very_many_words(words):
    path = jobs.tokenizer_file()
    fast, plain = WordTokenizer(path), Tokenizer.from_file(path)
    fast.encode(" ".join(f"old{k}" for k in range(300_000)))
    for text in (" ".join(f"w{k}" for k in range(words + 5)), "w1 new é"):
        assert fast.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_places_every_token(spark):
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(ODD_TEXTS)] + [(None, "no id", 1)], "doc_id long, text string, length int")
    pieces = packing.token_pieces(docs, jobs.tokenizer_file(), 0, 64)
    got = packing.pack(pieces, 64).collect()
    assert len(got) == pieces.count()
    sequences = {}
    for r in got:
        assert r.start == 64 * r.piece and len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(pieces.limit(0), 64).isEmpty()


def test_evolution_keeps_all_pieces_and_never_gets_worse():
    rng = random.Random(3)
    lengths = [rng.randint(1, 60) for _ in range(300)]
    start = packing.best_fit(lengths, list(range(300)), 100, [])
    child = packing.crossover(lengths, 100, start, packing.best_fit(lengths, list(range(150)), 100, packing.best_fit(lengths, list(range(150, 300)), 100, [])), rng)
    best = packing.evolve(lengths, 100, [], 5, rng)
    for bins in (start, child, best):
        assert sorted(i for b in bins for i in b) == list(range(300)) and max(sum(lengths[i] for i in b) for b in bins) <= 100
    assert len(best) <= len(start)


def test_evolution_packs_triples_that_fill_a_sequence():
    rng, lengths = random.Random(1), []
    for _ in range(1365):
        first = rng.randint(520, 1000)
        second = rng.randint(520, 2048 - first - 520)
        lengths += [first, second, 2048 - first - second]
    rng.shuffle(lengths)
    start = packing.as_they_come(lengths, 2048, rng)
    best = packing.evolve(lengths, 2048, [], packing.GENERATIONS, rng)
    assert len(start) > 1600 and len(best) < 1385  # longest first, each to the fullest sequence with room, takes about 1,580


def test_shards_are_contiguous_and_even(spark):
    rng = random.Random(4)
    rows = [(k, "é" * rng.randint(0, 50), "z") for k in range(500)] + [(600, None, "z"), (None, "x", "z"), (3, "again", "z")]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(7), 8).collect()
    assert len(got) == len(rows)
    totals = [sum(r.size for r in got if r.shard == s) for s in range(8)]
    assert max(totals) - min(totals) <= 2 * max(r.size for r in got)
    by_place = sorted(got, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in by_place[1:]] == sorted(r.doc_id for r in got if r.doc_id is not None) and by_place[0].doc_id is None
    for s in range(8):
        assert [r.slot for r in by_place if r.shard == s] == list(range(sum(r.shard == s for r in got)))
    assert {r.text_crc32 for r in got if r.doc_id == 600} == {zlib.crc32(b"")}
    assert balanced_shards(spark.createDataFrame([], "doc_id long, text string"), 8).isEmpty()


@pytest.mark.parametrize("block", [1, 100])
def test_leaks_found_verbatim_and_edited(spark, block):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [[word() for _ in range(40)] for _ in range(4)]
    filler = lambda: [word() for _ in range(200)]
    edited = [w if k % 6 else word() for k, w in enumerate(items[1])]
    shorter = items[2][:15] + items[2][18:]
    rows = [(1, " ".join(filler() + items[0] + filler())), (2, " ".join(filler() + edited + filler())), (3, ", ".join(shorter).upper()),
            (4, " ".join(filler())), (5, None), (6, ""), (7, " ".join(items[3][:8] + filler()))]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(8, None), (9, "two words"), (None, "")], "item_id long, text string")
    got = {r.doc_id: r.leaks for r in with_leaks(docs, benchmark, block_items=block).collect()}
    assert {k: [x.item_id for x in v] for k, v in got.items()} == {1: [0], 2: [1], 3: [2], 4: [], 5: [], 6: [], 7: []}
    assert (got[1][0].similarity, got[1][0].first_word, got[1][0].last_word) == (1.0, 200, 239)
    assert with_leaks(docs, benchmark.limit(0)).where("size(leaks) > 0").isEmpty()


@pytest.mark.parametrize("changed, similarity", [({6, 13}, 0.85), ({3, 7, 11, 15, 19}, 0.65)])
def test_leaks_found_in_many_copies_of_one_edit(spark, changed, similarity):
    item = [f"w{k}" for k in range(20)]  # made up for the test
    edited = ["new" if k in changed else w for k, w in enumerate(item)]
    docs = spark.createDataFrame([(0, " ".join(item))] + [(k, " ".join(edited)) for k in range(1, 31)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: [x.similarity for x in r.leaks] for r in with_leaks(docs, benchmark).collect()}
    assert got == {0: [1.0]} | {k: [similarity] for k in range(1, 31)}


def test_a_phrase_that_many_items_share_hides_no_edited_copy(monkeypatch):
    rng, vocabulary = random.Random(5), [f"v{k}" for k in range(400)]  # all texts are made up for the test
    items = ["which of the following is".split() + rng.choices(vocabulary, k=rng.randint(1, 25)) for _ in range(100)]
    texts = []
    for _ in range(300):
        edits = rng.choice((0, 0.1, 0.3, 0.45))
        copy = [rng.choice(vocabulary) if rng.random() < edits else w for w in rng.choice(items) if rng.random() > edits / 3]
        texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(0, 40)) + copy + rng.choices(vocabulary, k=20)))
    rows, found = [(k, " ".join(i)) for k, i in enumerate(items)], []
    for shared in (8, 1000):  # with 1000 every run is a seed by itself
        monkeypatch.setattr(decontamination, "SHARED_ITEMS", shared)
        found.append(decontamination.leaks_in(decontamination.Items(rows, 0.5), texts, 0.5))
    assert found[0] == found[1] and sum(map(len, found[0])) > 300


def test_long_items_are_aligned_few_at_a_time(monkeypatch):
    rng = random.Random(8)
    items = [(k, " ".join(f"w{rng.randint(0, 5000)}" for _ in range(size))) for k, size in enumerate((10, 30, 900, 1000))]  # made up for the test
    known, texts = decontamination.Items(items, 0.5), [f"so {a} {b} end" for (_, a), (_, b) in zip(items, items[1:])]
    together = decontamination.leaks_in(known, texts, 0.5)
    monkeypatch.setattr(decontamination, "ALIGNED_WORDS", 100)
    assert decontamination.leaks_in(known, texts, 0.5) == together
    assert [[x["item_id"] for x in found] for found in together] == [[0, 1], [1, 2], [2, 3]]


def test_leaks_of_few_words_and_without_spaces(spark):
    # all sentences are made up for the test
    items = [(1, "北京是哪个国家的首都"), (2, "ประเทศไทยมีกี่จังหวัด"), (3, "blue whale"), (4, "Reykjavik"), (5, "犬"), (6, "!")]
    rows = [(1, "有人问北京是哪个国家的首都吗"), (2, "ถามว่าประเทศไทยมีกี่จังหวัดครับ"), (3, "the Blue, whale sings"), (4, "in reykjavik"), (5, "これは犬です"),
            (6, "有人问北京是那个国家的首都吗"), (7, "blue or whale !"), (8, "whale blue")]
    got = with_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: [(x.item_id, x.similarity) for x in r.leaks] for r in got} == {k: [(k, 1.0)] for k in range(1, 6)} | {6: [(1, 0.85)], 7: [], 8: []}
    assert [(x.first_word, x.last_word) for r in got if r.doc_id in (3, 5) for x in r.leaks] == [(1, 2), (3, 3)]
