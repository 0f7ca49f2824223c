"""Every stage of the corpus pipeline on odd rows, and the whole pipeline on a small table."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the river was wide and slow where the old road met the water near town"
GERMAN = "der alte weg lag am breiten fluss und die kleine stadt schlief noch lange"
# Made up for the tests, the password too: null, empty, repeated and very long rows.
ROWS = [
    (1, ENGLISH, "en", "web", 70),
    (2, ENGLISH, "en", None, 70),
    (3, GERMAN, "de", "web", 73),
    (4, "my password = hunter2222 is here", "en", "notes", None),
    (5, None, None, None, None),
    (6, "", "en", "web", 0),
    (7, " \n 123", "de", "web", 6),
    (8, "word " * 40_000, "en", "notes", 200_000),
    (9, "x" * 100_000, None, "notes", 100_000),
    (None, "a row without id", "en", "web", 16),
    (10, GERMAN[::-1], "de", "books", 73),
    (10, GERMAN[::-1], "de", "books", 73),
]
#: Names that the operators use for columns of their own.
CLASHING = (
    "documents size base spans weak row_no copies copy kept component_id digest bands sketch target taken cell start "
    "score lang_pred token_ids n_tokens order piece rank document row"
).split()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, COLUMNS).withColumns({name: F.lit(1) for name in CLASHING})


def ids(rows):
    return sorted((r.doc_id for r in rows), key=lambda i: (i is None, i))


def test_language_stage_drops_only_texts_without_letters(spark, docs):
    kept = corpus_pipeline.identified(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept.collect()) == [1, 2, 3, 4, 8, 9, 10, 10, None]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identified(spark, unlabelled, "").count() == len(ROWS)


def test_near_duplicate_stage_keeps_one_of_each_group(spark, docs):
    kept = corpus_pipeline.deduplicated(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept.collect()) == [1, 3, 4, 5, 6, 7, 8, 9, 10, 10, None]


def test_secret_stage_masks_secrets_and_keeps_every_row(spark, docs):
    rows = corpus_pipeline.redacted(spark, docs, "")
    assert rows.columns == docs.columns
    found = rows.collect()
    assert len(found) == len(ROWS)
    masked = {r.doc_id: (r.text, r.n_chars) for r in found}
    assert masked[4] == ("my [SECRET] is here", 19) and masked[1] == (ENGLISH, len(ENGLISH)) and masked[5] == (None, None)


def test_mix_stage_takes_documents_twice_at_most(spark, docs):
    rows = corpus_pipeline.mixed(spark, docs, "")
    assert rows.columns == docs.columns
    taken = ids(rows.collect())
    given = [r[0] for r in ROWS]
    assert taken and all(taken.count(i) <= 2 * given.count(i) for i in given) and not {5, 6} & set(taken)


def test_token_stage_encodes_every_row(spark, docs):
    rows = corpus_pipeline.encoded(spark, docs, "").collect()
    assert ids(rows) == ids(docs.collect())
    assert all(len(np.frombuffer(r.token_ids, dtype="<u4")) == r.n_tokens for r in rows)
    assert {r.doc_id: r.n_tokens for r in rows}[5] == 0


def test_stages_take_empty_tables(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_run_goes_from_documents_to_tokens(spark, docs, tmp_path):
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "token_ids", "n_tokens"} <= set(rows.columns)
    found = {r.doc_id for r in rows.collect()}
    assert found and found <= {1, 3, 4, 8, 9, 10, None}
