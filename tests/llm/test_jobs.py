"""The corpus jobs on the stored tables: folds, thresholds and results against plain Python."""

import hashlib
import re
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from archivist.llm import jobs


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def documents(spark, base):
    return {r.doc_id: r for r in spark.read.parquet(f"{base}/documents.parquet").collect()}


def in_fold(doc_id, folds, fold):
    return crc32(str(doc_id).encode()) % folds == fold


@pytest.mark.parametrize("job, label, folds, held", [(jobs.document_quality, "quality", 5, 0), (jobs.document_toxicity, "toxic", 4, 2)])
def test_scores_ignore_held_out_labels(spark, base, scratch, documents, job, label, folds, held):
    got = {r.doc_id: r for r in job(spark, base).collect()}
    assert set(got) == set(documents)
    for k, r in got.items():
        assert r.held_out == in_fold(k, folds, held) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    # the same tables with the held-out labels turned around, and other columns without meaning
    turned = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held, 1 - F.col(label)).otherwise(F.col(label))
    spark.read.parquet(f"{base}/labels.parquet").withColumn(label, turned).write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumns({"lang": F.lit("xx"), "source": F.lit(None).cast("string")})
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert {r.doc_id: round(r.score, 6) for r in job(spark, scratch).collect()} == {k: round(r.score, 6) for k, r in got.items()}


def test_languages_ignore_held_out_documents(spark, base, scratch, documents):
    got = {r.doc_id: r for r in jobs.document_languages(spark, base).collect()}
    assert set(got) == set(documents) and all(r.held_out == in_fold(k, 3, 1) for k, r in got.items())
    hidden = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit("xx")).otherwise(F.col("lang"))
    spark.read.parquet(f"{base}/documents.parquet").withColumn("lang", hidden).write.parquet(f"{scratch}/documents.parquet")
    assert {r.doc_id: r.lang_pred for r in jobs.document_languages(spark, scratch).collect()} == {k: r.lang_pred for k, r in got.items()}
    known = [k for k, d in documents.items() if got[k].held_out and d.lang and len((d.text or "").split()) > 5]
    assert np.mean([got[k].lang_pred == documents[k].lang for k in known]) > 0.95


def test_exact_duplicates(spark, base, documents):
    groups = defaultdict(list)
    for k, d in documents.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", d.text or "")].append(k)
    expected = {(k, min(ids), len(ids), k == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for k in ids}
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in jobs.exact_duplicate_documents(spark, base).collect()} == expected


def test_packed_documents(spark, base, documents):
    plain, pieces, sequences = Tokenizer.from_file(jobs.tokenizer_file()), defaultdict(list), defaultdict(list)
    for r in jobs.packed_documents(spark, base).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(documents)
    total = 0
    for k, own in pieces.items():
        ids = np.array([*plain.encode(documents[k].text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        own.sort(key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in own] == [
            (n, at, len(ids[at:at + 2048]), crc32(ids[at:at + 2048].tobytes())) for n, at in enumerate(range(0, len(ids), 2048))]
    for members in sequences.values():
        members.sort()
        assert [at for at, _ in members] == [sum(n for _, n in members[:k]) for k in range(len(members))] and sum(n for _, n in members) <= 2048
    assert len(sequences) <= -(-total // 2048) + 1


def alignment(item, text):
    """Best local alignment: 2 for an equal word, -1 for a changed, missing or added one."""
    best, above = 0, [0] * (len(text) + 1)
    for word in item:
        row = [0]
        for j, other in enumerate(text, 1):
            row.append(max(0, above[j - 1] + (2 if word == other else -1), above[j] - 1, row[-1] - 1))
        best, above = max(best, max(row)), row
    return best


def test_leaks_equal_an_alignment_of_every_pair(spark, base, scratch, documents):
    items = {r.item_id: re.findall(r"\w+", (r.text or "").lower()) for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()}
    found = {(r.doc_id, r.item_id): r.similarity for r in jobs.leaked_benchmark_items(spark, base).collect()}
    near = {k for k, _ in found} | set(sorted(documents)[:25])
    for k in near:
        words = re.findall(r"\w+", (documents[k].text or "").lower())[:400]
        whole = len(words) < 400
        for i, item in items.items():
            similarity = alignment(item, words) / (2 * len(item)) if set(item) & set(words) else 0
            if whole and similarity >= 0.65:
                assert found[k, i] == pytest.approx(similarity)
            elif whole and similarity < 0.5:
                assert (k, i) not in found
