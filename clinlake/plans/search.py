"""Retrieval jobs: documents, index, batch search, patient-scoped search and answers.

A run builds the corpus once - documents and the TF-IDF index are written
to the run folder and read back - and answers every request of the
request table in the same job.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake import code_digest
from clinlake.operators import clean, retrieval as r
from clinlake.operators.block_index import pack_index, query_blocks, search_index
from clinlake.operators.word_index import HAS_DIGIT, pack_words, search_words
from clinlake.plans.cleaning import CLEAN_CTES, raw_admissions
from clinlake.plans.cohort import patient_360_table
from clinlake.session import new_run_id, run_folder, shared_root
from clinlake.sources.audit import utc_now
from clinlake.sources.files import list_names, read_text, write_text
from clinlake.sources.layers import read_layer, write_and_read
from clinlake.sources.manifest import source_key
from clinlake.sources.registry import registered_datasets
from clinlake.sources.scan import read_table


@dataclass
class Corpus:
    documents: DataFrame
    postings: DataFrame
    blocks: DataFrame
    words: DataFrame
    vocab: DataFrame
    n_docs: int
    folder: str


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    silver, _ = clean.clean_admissions(raw_admissions(spark, source_dir), r.DOCUMENT_INPUT_COLUMNS)
    return r.admission_documents(silver)


def build_corpus(spark: SparkSession, source_dir: str, folder: str, documents: DataFrame | None = None) -> Corpus:
    """Documents from Silver admissions and their TF-IDF index, written under ``folder``.

    The index is registered under the raw admissions' checksums, so later
    searches over identical data reuse it (:func:`corpus_for`).
    """
    docs_plan = documents if documents is not None else _documents(spark, source_dir)
    if docs_plan.isEmpty():
        raise ValueError("cannot index an empty corpus")
    docs = write_and_read(docs_plan, folder, "retrieval/documents")
    n = docs.count()
    tf = write_and_read(r.document_term_counts(docs), folder, "retrieval/term_counts")
    vocab = write_and_read(r.vocabulary(tf, n), folder, "retrieval/vocabulary")
    postings = write_and_read(r.postings_from(tf, vocab), folder, "retrieval/index")
    blocks = write_and_read(pack_index(postings, docs, n), folder, "retrieval/blocks")
    norms = postings.groupBy("document_id").agg(F.max("norm").alias("norm"))
    words = write_and_read(pack_words(docs, norms, n), folder, "retrieval/words")
    corpus = Corpus(docs, postings, blocks, words, vocab, n, folder)
    _register(spark, corpus, raw_key(spark, source_dir))
    return corpus


def raw_key(spark: SparkSession, source_dir: str) -> str:
    """Registry key of indexes built from these raw admissions with this code."""
    return source_key(spark, source_dir, registered_datasets(), ["admissions"], f"clinlake {code_digest()} lexical")


def _registry(spark: SparkSession, key: str) -> str:
    return f"{shared_root(spark)}/clinlake/indexes/lexical/{key}"


def _register(spark: SparkSession, corpus: Corpus, key: str) -> None:
    meta = {"folder": corpus.folder, "n_docs": corpus.n_docs}
    stamp = f"{int(time.time() * 1000):015d}-{new_run_id()}.json"
    write_text(spark, f"{_registry(spark, key)}/{stamp}", json.dumps(meta))


def corpus_for(spark: SparkSession, source_dir: str, folder: str) -> Corpus:
    """The newest index built from these raw admissions, else a new one under ``folder``.

    Documents are a deterministic function of the raw admissions and the
    code, so the registry is keyed by the raw files' checksums and the
    library version.
    """
    key = raw_key(spark, source_dir)
    names = [n for n in list_names(spark, _registry(spark, key)) if n.endswith(".json")]
    if names:
        meta = json.loads(read_text(spark, f"{_registry(spark, key)}/{names[-1]}"))
        base = meta["folder"]
        return Corpus(
            read_layer(spark, f"{base}/retrieval/documents"),
            read_layer(spark, f"{base}/retrieval/index"),
            read_layer(spark, f"{base}/retrieval/blocks"),
            read_layer(spark, f"{base}/retrieval/words"),
            read_layer(spark, f"{base}/retrieval/vocabulary"),
            int(meta["n_docs"]),
            base,
        )
    return build_corpus(spark, source_dir, folder)


def checked_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search requests with validity, violations and effective limit."""
    return r.validate_queries(read_table(spark, source_dir, "search_requests"))


def _accepted(requests: DataFrame, endpoint: str) -> DataFrame:
    return requests.where(F.col("valid") & (F.col("endpoint") == endpoint)).select(
        "query_id", "query_text", F.col("effective_limit").alias("k"), "subject_id"
    )


def ranked_search(corpus: Corpus, queries: DataFrame) -> DataFrame:
    """The ``depth`` best documents of each query (query_id, query_text, depth), by TF-IDF.

    Queries without numbers go through the index of words, the others through
    the index of all terms. The packed queries are written first: they are small
    next to the index, and their size on disk decides how they are sent to it.
    """
    folder = run_folder(queries.sparkSession, "search_queries")
    queries = queries.where(F.col("query_id").isNotNull())
    vectors = write_and_read(r.query_vectors(queries, corpus.vocab), folder, "vectors")
    numbered = vectors.where(F.col("term").rlike(HAS_DIGIT)).select("query_id").distinct()

    def packed(kind: str, chosen: DataFrame, weight: Column) -> DataFrame:
        blocks = query_blocks(chosen.select("query_id", "depth"), vectors.withColumn("wq", weight), chosen.count())
        return write_and_read(blocks, folder, kind)

    by_words = packed("words", queries.join(numbered, "query_id", "left_anti"), F.col("wq") * F.col("idf"))
    ranked = search_words(corpus.words, by_words, corpus.documents, r.MAX_DEPTH)
    if numbered.isEmpty():
        return ranked
    by_terms = packed("terms", queries.join(numbered, "query_id", "left_semi"), F.col("wq"))
    return ranked.unionByName(search_index(corpus.blocks, by_terms, r.MAX_DEPTH))


def evidence(corpus: Corpus, accepted: DataFrame) -> DataFrame:
    """Hits per request: patient-scoped when a subject is given, else global (k = request's k).

    Only patient-scoped requests need ten candidates for each hit.
    """
    scoped = F.col("subject_id").isNotNull()
    depth = F.when(scoped, r.CANDIDATE_FACTOR * F.col("k")).otherwise(F.col("k"))
    ranked = ranked_search(corpus, accepted.select("query_id", "query_text", depth.alias("depth")))
    return hits_of(ranked, accepted, corpus.documents)


def hits_of(ranked: DataFrame, accepted: DataFrame, documents: DataFrame) -> DataFrame:
    """The hits of global and patient-scoped requests from one ranking of both."""
    ranked = write_and_read(ranked, run_folder(ranked.sparkSession, "search_ranking"), "ranking")
    scoped = F.col("subject_id").isNotNull()
    of_patient = r.patient_scoped(ranked, accepted.where(scoped), documents)
    return of_patient.unionByName(r.top_k(ranked, accepted.where(~scoped).select("query_id", "k")))


def admission_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One searchable document per Silver admission, with provenance."""
    return _documents(spark, source_dir)


def tfidf_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """The written TF-IDF index of the admission documents."""
    return build_corpus(spark, source_dir, run_folder(spark, "tfidf_index")).postings.drop("norm")


def retrieval_index_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write documents and index; report encoder, document count and dimensions."""
    folder = run_folder(spark, "retrieval_index_build")
    corpus = build_corpus(spark, source_dir, folder)
    report = corpus.vocab.agg(F.count(F.lit(1)).alias("dimensions")).select(
        F.lit("lexical").alias("encoder"),
        F.lit(corpus.n_docs).cast("bigint").alias("document_count"),
        F.col("dimensions").cast("bigint"),
        F.lit(utc_now()).cast("timestamp").alias("built_at"),
    )
    return write_and_read(report, folder, "retrieval/index_report")


def query_input_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every search, answer and agent request checked, with the limit used."""
    return checked_requests(spark, source_dir).select("query_id", "valid", "violations", "effective_limit")


def lexical_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global TF-IDF top-k of every accepted search request."""
    corpus = corpus_for(spark, source_dir, run_folder(spark, "lexical_search"))
    acc = _accepted(checked_requests(spark, source_dir), "search")
    return ranked_search(corpus, acc.select("query_id", "query_text", F.col("k").alias("depth")))


def patient_scoped_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global top 10k candidates filtered to the requested patient (may be empty)."""
    corpus = corpus_for(spark, source_dir, run_folder(spark, "patient_scoped_search"))
    acc = _accepted(checked_requests(spark, source_dir), "search").where(F.col("subject_id").isNotNull())
    return evidence(corpus, acc)


def prefiltered_patient_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank only the requested patient's documents."""
    corpus = corpus_for(spark, source_dir, run_folder(spark, "prefiltered_patient_search"))
    acc = _accepted(checked_requests(spark, source_dir), "search").where(F.col("subject_id").isNotNull())
    return r.prefiltered_search(acc, corpus.postings, corpus.vocab, corpus.documents)


def batch_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """All search requests in one job: hits with text and provenance; rejects recorded."""
    folder = run_folder(spark, "batch_search")
    corpus = corpus_for(spark, source_dir, folder)
    checked = checked_requests(spark, source_dir)
    write_and_read(
        checked.where(~F.col("valid")).select("query_id", "endpoint", "violations"), folder, "search/rejected"
    )
    hits = evidence(corpus, _accepted(checked, "search"))
    docs = corpus.documents.select(
        "document_id",
        "text",
        "source",
        F.col("subject_id").alias("hit_subject_id"),
        F.col("hadm_id").alias("hit_hadm_id"),
        F.col("admission_type").alias("hit_admission_type"),
    )
    return hits.join(docs, "document_id").select(
        "query_id", "rank", "document_id", "score", "text", "source", "hit_subject_id", "hit_hadm_id", "hit_admission_type"
    )


def grounded_answer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extractive cited answers for all accepted answer requests."""
    corpus = corpus_for(spark, source_dir, run_folder(spark, "grounded_answer"))
    acc = _accepted(checked_requests(spark, source_dir), "answer")
    return r.grounded_answers(evidence(corpus, acc), acc, corpus.documents)


def patient_context_answer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agent answers: top-5 evidence, a grounded answer, the patient's summary and an audit id."""
    corpus = corpus_for(spark, source_dir, run_folder(spark, "patient_context_answer"))
    acc = _accepted(checked_requests(spark, source_dir), "agent").withColumn("k", F.lit(5))
    answers = r.grounded_answers(evidence(corpus, acc), acc, corpus.documents)
    p360 = patient_360_table(spark, source_dir).select(
        "subject_id", F.lit(True).alias("_found"), F.col("admission_count").alias("patient_admission_count")
    )
    run_id = new_run_id()
    with_patient = acc.select("query_id", "subject_id").join(p360, "subject_id", "left")
    tools = F.when(
        F.col("subject_id").isNotNull(),
        F.array(F.lit("get_patient_context"), F.lit("retrieve_clinical_context")),
    ).otherwise(F.array(F.lit("retrieve_clinical_context")))
    found = F.when(F.col("subject_id").isNotNull(), F.coalesce(F.col("_found"), F.lit(False)))
    return answers.join(with_patient, "query_id").select(
        "query_id",
        "answer",
        "citation_ids",
        "grounded",
        tools.alias("tools_executed"),
        found.alias("patient_found"),
        "patient_admission_count",
        F.lit(1).alias("iterations"),
        F.sha2(F.concat_ws(":", F.lit(run_id), F.col("query_id").cast("string")), 256).alias("audit_id"),
    )


EVALUATION_SCHEMA = "admission_type string, relevant bigint, hits bigint, precision_at_5 double, recall_at_5 double, reciprocal_rank double, ndcg_at_5 double"


def evaluate_rankings(ranked: DataFrame, queries: DataFrame, documents: DataFrame, k: int = 5) -> DataFrame:
    """Per evaluation query: relevant count, hits, precision, recall, reciprocal rank, NDCG at k.

    ``queries``: query_id, admission_type; ``ranked``: query_id, rank,
    document_id. Relevance is equal admission type.
    """
    relevant = documents.groupBy("admission_type").agg(F.count(F.lit(1)).alias("relevant"))
    hits = ranked.where(F.col("rank") <= k).join(
        documents.select("document_id", F.col("admission_type").alias("doc_type")), "document_id"
    ).join(queries, "query_id").withColumn("rel", (F.col("doc_type") == F.col("admission_type")).cast("int"))
    per_q = hits.groupBy("query_id", "admission_type").agg(
        F.sum("rel").alias("hits"),
        F.min(F.when(F.col("rel") == 1, F.col("rank"))).alias("first_rank"),
        F.sum(F.col("rel") / F.log2(F.col("rank") + F.lit(1))).alias("dcg"),
    )
    base = queries.join(relevant, "admission_type", "left").join(per_q.drop("admission_type"), "query_id", "left")
    ideal_n = F.least(F.lit(k), F.col("relevant"))
    # Ideal DCG: min(k, relevant) relevant hits at ranks 1.. (at most k terms).
    idcg = F.aggregate(
        F.sequence(F.lit(1), F.greatest(ideal_n, F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc + F.when(i <= ideal_n, F.lit(1.0) / F.log2(i + F.lit(1))).otherwise(F.lit(0.0)),
    )
    h = F.coalesce(F.col("hits"), F.lit(0)).cast("bigint")
    return base.select(
        "admission_type",
        F.col("relevant").cast("bigint"),
        h.alias("hits"),
        (h / F.lit(float(k))).alias("precision_at_5"),
        F.when(F.col("relevant") > 0, h / F.col("relevant")).otherwise(F.lit(0.0)).alias("recall_at_5"),
        F.coalesce(F.lit(1.0) / F.col("first_rank"), F.lit(0.0)).alias("reciprocal_rank"),
        F.when(idcg > 0, F.coalesce(F.col("dcg"), F.lit(0.0)) / idcg).otherwise(F.lit(0.0)).alias("ndcg_at_5"),
    )


def evaluation_queries(documents: DataFrame) -> DataFrame:
    """One templated query per distinct admission type of the documents."""
    types = documents.select("admission_type").distinct()
    return types.select(
        F.xxhash64("admission_type").alias("query_id"),
        "admission_type",
        F.concat(F.lit(r.EVALUATION_QUERY_PREFIX), F.col("admission_type")).alias("query_text"),
    )


def retrieval_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lexical retrieval quality per admission type; the report row is written too."""
    folder = run_folder(spark, "retrieval_evaluation")
    corpus = corpus_for(spark, source_dir, folder)
    queries = evaluation_queries(corpus.documents)
    ranked = ranked_search(corpus, queries.select("query_id", "query_text", F.lit(5).alias("depth")))
    rows = write_and_read(
        evaluate_rankings(ranked, queries.select("query_id", "admission_type"), corpus.documents),
        folder,
        "retrieval/evaluation",
    )
    write_and_read(evaluation_report(rows, "lexical"), folder, "retrieval/evaluation_report")
    return rows


def evaluation_report(rows: DataFrame, encoder: str) -> DataFrame:
    """Means of the per-query metrics, the query count and the encoder."""
    return rows.agg(
        F.count(F.lit(1)).alias("queries"),
        F.avg("precision_at_5").alias("precision_at_5"),
        F.avg("recall_at_5").alias("recall_at_5"),
        F.avg("reciprocal_rank").alias("mrr"),
        F.avg("ndcg_at_5").alias("ndcg_at_5"),
    ).withColumns({"encoder": F.lit(encoder), "evaluated_at": F.lit(utc_now()).cast("timestamp")})


# --- SQL statements of the same results -------------------------------------------

_DOC_CTE = f"""{CLEAN_CTES},
documents AS (
  SELECT 'admission-' || CAST(hadm_id AS VARCHAR) AS document_id,
         'Hospital admission type ' || coalesce(admission_type, 'None') || '. Admission location '
         || coalesce(admission_location, 'None') || '. Discharge location ' || coalesce(discharge_location, 'None')
         || '. Insurance ' || coalesce(insurance, 'None') || '. Race ' || coalesce(race, 'None')
         || '. Admitted ' || strftime(admittime, '%Y-%m-%d %H:%M:%S') || ' and discharged '
         || strftime(dischtime, '%Y-%m-%d %H:%M:%S') || '.' AS text,
         'silver.admissions' AS source, subject_id, hadm_id, coalesce(admission_type, 'None') AS admission_type
  FROM silver_admissions
)"""

ADMISSION_DOCUMENTS_SQL = f"""
WITH {_DOC_CTE}
SELECT * FROM documents
"""

QUERY_INPUT_VALIDATE_SQL = """
WITH c AS (
  SELECT query_id, endpoint, result_limit,
         endpoint IN ('search', 'answer', 'agent') AS known,
         coalesce(NOT (length(query_text) BETWEEN 2 AND CASE WHEN endpoint = 'agent' THEN 2000 ELSE 1000 END)
                  OR regexp_full_match(query_text, '\\s*'), true) AS bad_text,
         coalesce(endpoint <> 'agent' AND result_limit IS NOT NULL AND NOT (result_limit BETWEEN 1 AND 20), false)
           AS bad_limit
  FROM search_requests
),
v AS (
  SELECT query_id, endpoint, result_limit, list_filter([
    CASE WHEN NOT coalesce(known, false) THEN 'endpoint' END,
    CASE WHEN coalesce(known, false) AND bad_text THEN 'query_text' END,
    CASE WHEN coalesce(known, false) AND bad_limit THEN 'result_limit' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM c
)
SELECT query_id, len(violations) = 0 AS valid, violations,
       CASE WHEN len(violations) = 0 THEN
         CAST(CASE WHEN endpoint = 'agent' THEN 5 ELSE coalesce(result_limit, 5) END AS INTEGER) END
         AS effective_limit
FROM v
"""

# Tokens, unigram+bigram terms, TF-IDF and validated requests, written out in full.
_INDEX_CTE = f"""{_DOC_CTE},
toks AS (SELECT document_id, regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS t FROM documents),
dterms AS (
  SELECT document_id, unnest(t) AS term FROM toks
  UNION ALL
  SELECT document_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) FROM toks
),
tf AS (SELECT document_id, term, count(*) AS tf FROM dterms GROUP BY ALL),
ndocs AS (SELECT count(*) AS n FROM documents),
idf AS (SELECT term, ln((1 + n) / (1 + count(*))) + 1 AS idf FROM tf, ndocs GROUP BY term, n),
w AS (SELECT tf.document_id, tf.term, tf.tf * idf.idf AS raw, idf.idf FROM tf JOIN idf USING (term)),
tfidf AS (
  SELECT document_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY document_id)) AS weight, idf FROM w
)"""

def _ranking_cte(requests: str) -> str:
    """CTEs ranking every document for every request of ``requests`` (query_id, query_text, subject_id, k)."""
    return f"""{_INDEX_CTE},
checked AS ({QUERY_INPUT_VALIDATE_SQL}),
req AS ({requests}),
qtoks AS (SELECT query_id, regexp_extract_all(lower(query_text), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS t FROM req),
qterms AS (
  SELECT query_id, unnest(t) AS term FROM qtoks
  UNION ALL
  SELECT query_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) FROM qtoks
),
qraw AS (SELECT query_id, term, count(*) * any_value(idf.idf) AS raw FROM qterms JOIN idf USING (term) GROUP BY ALL),
qw AS (SELECT query_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY query_id)) AS wq FROM qraw),
scores AS (
  SELECT q.query_id, t.document_id, sum(q.wq * t.weight) AS score FROM qw q JOIN tfidf t USING (term) GROUP BY ALL
),
allpairs AS (
  SELECT r.query_id, d.document_id, d.subject_id AS doc_subject, r.subject_id, r.k, coalesce(s.score, 0.0) AS score
  FROM req r CROSS JOIN documents d
  LEFT JOIN scores s ON s.query_id = r.query_id AND s.document_id = d.document_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, document_id) AS rank
  FROM allpairs
),
evidence AS (
  SELECT query_id, rank, document_id, score FROM ranked WHERE subject_id IS NULL AND rank <= k
  UNION ALL
  SELECT query_id, r AS rank, document_id, score FROM (
    SELECT query_id, document_id, score, k, row_number() OVER (PARTITION BY query_id ORDER BY rank) AS r
    FROM ranked WHERE subject_id IS NOT NULL AND rank <= 10 * k AND doc_subject = subject_id
  ) WHERE r <= k
)"""


def _accepted_requests(endpoint: str, limit: str = "c.effective_limit") -> str:
    return f"""
  SELECT s.query_id, s.query_text, s.subject_id, {limit} AS k
  FROM search_requests s JOIN checked c USING (query_id)
  WHERE c.valid AND s.endpoint = '{endpoint}'"""


_REQUESTS_CTE = _ranking_cte(_accepted_requests("search"))


TFIDF_INDEX_SQL = f"""
WITH {_INDEX_CTE}
SELECT document_id, term, weight, idf FROM tfidf
"""

LEXICAL_SEARCH_SQL = f"""
WITH {_REQUESTS_CTE}
SELECT query_id, CAST(rank AS INTEGER) AS rank, document_id, score FROM ranked WHERE rank <= k
"""

PATIENT_SCOPED_SEARCH_SQL = f"""
WITH {_REQUESTS_CTE},
kept AS (
  SELECT query_id, rank, document_id, score, k,
         row_number() OVER (PARTITION BY query_id ORDER BY rank) AS r
  FROM ranked WHERE subject_id IS NOT NULL AND rank <= 10 * k AND doc_subject = subject_id
)
SELECT query_id, CAST(r AS INTEGER) AS rank, document_id, score FROM kept WHERE r <= k
"""

PREFILTERED_PATIENT_SEARCH_SQL = f"""
WITH {_REQUESTS_CTE},
own AS (
  SELECT query_id, document_id, score, k,
         row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, document_id) AS r
  FROM allpairs WHERE subject_id IS NOT NULL AND doc_subject = subject_id
)
SELECT query_id, CAST(r AS INTEGER) AS rank, document_id, score FROM own WHERE r <= k
"""

BATCH_SEARCH_SQL = f"""
WITH {_REQUESTS_CTE}
SELECT e.query_id, CAST(e.rank AS INTEGER) AS rank, e.document_id, e.score, d.text, d.source,
       d.subject_id AS hit_subject_id, d.hadm_id AS hit_hadm_id, d.admission_type AS hit_admission_type
FROM evidence e JOIN documents d USING (document_id)
"""

GROUNDED_ANSWER_SQL = f"""
WITH {_ranking_cte(_accepted_requests("answer"))},
kept AS (
  SELECT e.query_id, e.rank, e.document_id, d.text,
         row_number() OVER (PARTITION BY e.query_id ORDER BY e.rank) AS kr
  FROM evidence e JOIN documents d USING (document_id) WHERE e.score >= 0.2
),
per_q AS (
  SELECT query_id, list(document_id ORDER BY rank) AS citation_ids,
         string_agg(text, ' ' ORDER BY rank) FILTER (WHERE kr <= 3) AS texts
  FROM kept GROUP BY query_id
)
SELECT r.query_id,
       CASE WHEN p.query_id IS NULL THEN 'Insufficient indexed evidence to answer this question.'
            ELSE 'Relevant indexed evidence: ' || p.texts END AS answer,
       coalesce(p.citation_ids, []) AS citation_ids,
       p.query_id IS NOT NULL AS grounded,
       CASE WHEN p.query_id IS NOT NULL THEN r.query_text END AS query
FROM req r LEFT JOIN per_q p USING (query_id)
"""

_EVALUATION_REQUESTS = """
  SELECT hash(admission_type) AS query_id, 'hospital admissions with admission type ' || admission_type AS query_text,
         CAST(NULL AS BIGINT) AS subject_id, 5 AS k, admission_type
  FROM (SELECT DISTINCT admission_type FROM documents)"""

RETRIEVAL_EVALUATION_SQL = f"""
WITH {_ranking_cte(_EVALUATION_REQUESTS)},
rel AS (SELECT admission_type, count(*) AS relevant FROM documents GROUP BY admission_type),
hits AS (
  SELECT r.query_id, r.rank, (d.admission_type = q.admission_type) AS is_rel
  FROM ranked r JOIN documents d USING (document_id) JOIN req q USING (query_id)
  WHERE r.rank <= 5
),
per_q AS (
  SELECT q.admission_type, rel.relevant,
         coalesce(sum(CASE WHEN h.is_rel THEN 1 ELSE 0 END), 0) AS hits,
         min(CASE WHEN h.is_rel THEN h.rank END) AS first_rank,
         coalesce(sum(CASE WHEN h.is_rel THEN 1.0 / log2(h.rank + 1) ELSE 0 END), 0) AS dcg
  FROM req q JOIN rel USING (admission_type) LEFT JOIN hits h USING (query_id)
  GROUP BY q.admission_type, rel.relevant
),
ideal AS (
  SELECT admission_type, (SELECT sum(1.0 / log2(i + 1)) FROM range(1, least(5, relevant) + 1) t(i)) AS idcg
  FROM per_q
)
SELECT p.admission_type, p.relevant, CAST(p.hits AS BIGINT) AS hits, p.hits / 5.0 AS precision_at_5,
       CASE WHEN p.relevant > 0 THEN p.hits / p.relevant ELSE 0.0 END AS recall_at_5,
       coalesce(1.0 / p.first_rank, 0.0) AS reciprocal_rank,
       CASE WHEN i.idcg > 0 THEN p.dcg / i.idcg ELSE 0.0 END AS ndcg_at_5
FROM per_q p JOIN ideal i USING (admission_type)
"""

# Agent answers over top-5 evidence, without the audit id (its value is open).
PATIENT_CONTEXT_ANSWER_SQL = f"""
WITH {_ranking_cte(_accepted_requests("agent", "5"))},
kept AS (
  SELECT e.query_id, e.rank, e.document_id, d.text,
         row_number() OVER (PARTITION BY e.query_id ORDER BY e.rank) AS kr
  FROM evidence e JOIN documents d USING (document_id) WHERE e.score >= 0.2
),
per_q AS (
  SELECT query_id, list(document_id ORDER BY rank) AS citation_ids,
         string_agg(text, ' ' ORDER BY rank) FILTER (WHERE kr <= 3) AS texts
  FROM kept GROUP BY query_id
),
summary AS (SELECT subject_id, count(DISTINCT hadm_id) AS n FROM silver_admissions GROUP BY subject_id),
p360 AS (SELECT p.subject_id, s.n FROM silver_patients p LEFT JOIN summary s USING (subject_id))
SELECT r.query_id,
       CASE WHEN p.query_id IS NULL THEN 'Insufficient indexed evidence to answer this question.'
            ELSE 'Relevant indexed evidence: ' || p.texts END AS answer,
       coalesce(p.citation_ids, []) AS citation_ids,
       p.query_id IS NOT NULL AS grounded,
       CASE WHEN r.subject_id IS NOT NULL THEN ['get_patient_context', 'retrieve_clinical_context']
            ELSE ['retrieve_clinical_context'] END AS tools_executed,
       CASE WHEN r.subject_id IS NOT NULL THEN x.subject_id IS NOT NULL END AS patient_found,
       x.n AS patient_admission_count,
       1 AS iterations
FROM req r LEFT JOIN per_q p USING (query_id) LEFT JOIN p360 x ON x.subject_id = r.subject_id
"""
