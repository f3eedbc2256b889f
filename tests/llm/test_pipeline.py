"""The pipeline from made-up documents to packed rows: each stage's decisions take effect, and clean documents stay."""

import random
import zlib

import corpus_pipeline
import pytest
from corpus_rows import frame

from corater.llm import jobs
from corater.llm.quality import quality_scores

SYLLABLES = "th en er ing wh ou la mi".split()


def made_up(seed, length=150):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(length))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    junk = [made_up(f"junk{i}").upper().replace(" ", " $$ ") for i in range(60)]
    rows = [(i, made_up(i), "xa" if i % 2 else None, f"site{i % 3}") for i in range(120)]
    rows += [(200 + i, t, "xa", f"site{i % 3}") for i, t in enumerate(junk)]
    passage = made_up("passage", 20)
    edited = made_up(7).split(" ")
    edited[70] = "changed"
    rows += [(300, made_up(5).capitalize(), "xa", "site1"),  # an equal text but for a capital
             (301, " ".join(edited), "xa", "site1"),
             (302, f"{made_up('before', 60)} {passage} {made_up('after', 60)}", "xa", "site1")]
    frame(spark, rows).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 120, 2)] + [(200 + i, i % 3 // 2, int(i % 3 == 2)) for i in range(0, 60, 2)]
    spark.createDataFrame([*labels, (1, None, None), (400, 1, None), (400, None, 1)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    spark.createDataFrame([("q1", passage), ("q2", None), (None, "")], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_drops_what_it_has_to(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    have = {r.doc_id for r in docs.collect()}
    gone = [set(range(200, 260)), {5}, {301}, {302}]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, gone):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        left = {r.doc_id for r in kept.collect()}
        assert have - left == expected
        docs, have = docs.where(docs.doc_id.isin(sorted(left))), left
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == have


def test_labels_of_good_documents(spark, folder):
    found = {r.doc_id: r.good for r in jobs.good_labels(spark, folder).collect()}
    assert found[0] and not found[200] and not found[204] and not found[400]
    assert 1 not in found


def test_languages_are_learned_from_three_quarters(spark, folder):
    found = jobs.document_languages(spark, folder).collect()
    assert len(found) == 183
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)


def test_own_evidence_is_no_part_of_the_prior(spark):
    rows = [(i, made_up(i) if i % 2 else made_up(i).upper().replace(" ", " $$ "), "xa", "large") for i in range(80)]
    rows += [(100, made_up(100), "xa", "single"), (101, made_up(101).upper().replace(" ", " $$ "), "xa", "alone")]
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(80)], "doc_id long, good boolean")
    found = {r.doc_id: r for r in quality_scores(frame(spark, rows), labels).collect()}
    # nothing else is known about either site, so both have the prior of the whole corpus
    assert found[100].evidence > 0.9 > 0.1 > found[101].evidence
    assert found[100].path_quality == pytest.approx(found[101].path_quality)
    assert found[100].quality == pytest.approx(found[100].evidence)
