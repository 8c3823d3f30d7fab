"""Search jobs against brute-force SQL (every query scored against every document)."""

from __future__ import annotations

import pytest

from clinlake.plans import search
from tests.compare import assert_matches
from tests.conftest import duck_for

CASES = [
    (search.admission_documents, search.ADMISSION_DOCUMENTS_SQL),
    (search.query_input_validate, search.QUERY_INPUT_VALIDATE_SQL),
    (search.tfidf_index, search.TFIDF_INDEX_SQL),
    (search.lexical_search, search.LEXICAL_SEARCH_SQL),
    (search.patient_scoped_search, search.PATIENT_SCOPED_SEARCH_SQL),
    (search.prefiltered_patient_search, search.PREFILTERED_PATIENT_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_search_matches_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), duck_for(odd_dir), sql)


MORE = [
    (search.batch_search, search.BATCH_SEARCH_SQL),
    (search.grounded_answer, search.GROUNDED_ANSWER_SQL),
    (search.retrieval_evaluation, search.RETRIEVAL_EVALUATION_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_answers_match_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_empty_corpus_is_refused_and_writes_nothing(spark, odd_dir):
    import os
    import tempfile

    src = tempfile.mkdtemp(prefix="empty-corpus-")
    spark.read.parquet(os.path.join(odd_dir, "admissions.parquet")).limit(0).write.parquet(
        os.path.join(src, "admissions.parquet")
    )
    folder = tempfile.mkdtemp(prefix="empty-index-")
    with pytest.raises(ValueError):
        search.build_corpus(spark, src, folder)
    assert os.listdir(folder) == []


def test_agent_answers_match_sql(spark, odd_dir):
    df = search.patient_context_answer(spark, odd_dir)
    assert df.select("audit_id").distinct().count() == df.count()
    assert_matches(df.drop("audit_id"), duck_for(odd_dir), search.PATIENT_CONTEXT_ANSWER_SQL)
