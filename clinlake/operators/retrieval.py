"""Evidence retrieval: admission documents, TF-IDF index, batch search, cited answers.

Search is batch: a table of queries is answered in one job, over an index
packed by blocks of documents (see ``clinlake.operators.block_index``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.text import none_text, terms

DOCUMENT_SOURCE = "silver.admissions"
# Six sentences of an admission document; values are inserted as Python prints them.
DOCUMENT_TEMPLATE = (
    "Hospital admission type {admission_type}. Admission location {admission_location}. "
    "Discharge location {discharge_location}. Insurance {insurance}. Race {race}. "
    "Admitted {admittime} and discharged {dischtime}."
)
EVALUATION_QUERY_PREFIX = "hospital admissions with admission type "
ANSWER_PREFIX = "Relevant indexed evidence: "
REFUSAL = "Insufficient indexed evidence to answer this question."
MIN_EVIDENCE_SCORE = 0.2
MAX_LIMIT = 20
CANDIDATE_FACTOR = 10
MAX_DEPTH = MAX_LIMIT * CANDIDATE_FACTOR
# Characters of text whose terms one task counts, about.
TASK_CHARACTERS = 4_000_000
# Term counts that one task sorts by document, about.
TASK_COUNTS = 1_000_000
# Terms below this idf are in more than about one of 200 documents; a document has few of them.
COMMON_IDF = math.log(200) + 1
# Silver admission columns a document is rendered from.
DOCUMENT_INPUT_COLUMNS = (
    "subject_id",
    "hadm_id",
    "admittime",
    "dischtime",
    "admission_type",
    "admission_location",
    "discharge_location",
    "insurance",
    "race",
)


def admission_documents(silver_admissions: DataFrame, template: str = DOCUMENT_TEMPLATE) -> DataFrame:
    """One document per Silver admission with provenance."""
    fields = {
        "admission_type": none_text(F.col("admission_type")),
        "admission_location": none_text(F.col("admission_location")),
        "discharge_location": none_text(F.col("discharge_location")),
        "insurance": none_text(F.col("insurance")),
        "race": none_text(F.col("race")),
        "admittime": none_text(F.col("admittime").cast("string")),
        "dischtime": none_text(F.col("dischtime").cast("string")),
    }
    order = []
    fmt = template
    for name in sorted(fields, key=lambda n: template.find("{" + n + "}")):
        if "{" + name + "}" in fmt:
            fmt = fmt.replace("{" + name + "}", "%s", 1)
            order.append(fields[name])
    text = F.format_string(fmt.replace("%", "%%").replace("%%s", "%s"), *order)
    return silver_admissions.select(
        F.concat(F.lit("admission-"), F.col("hadm_id").cast("string")).alias("document_id"),
        text.alias("text"),
        F.lit(DOCUMENT_SOURCE).alias("source"),
        "subject_id",
        "hadm_id",
        none_text(F.col("admission_type")).alias("admission_type"),
    )


def term_counts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, term, tf) for every distinct term of every text (a partial aggregate)."""
    exploded = df.select(F.col(id_col), F.explode(terms(F.col(text_col))).alias("term"))
    return exploded.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def document_term_counts(documents: DataFrame) -> DataFrame:
    """(document_id, term, tf) of every document.

    Documents are hash-partitioned by id first: tokenising spreads over all
    tasks, and the per-document aggregates that follow need no further
    exchange. The number of tasks follows the length of all texts, so the counts
    that one task holds do not grow with the corpus.
    """
    length = documents.agg(F.sum(F.char_length("text"))).first()[0] or 0
    tasks = max(documents.sparkSession.sparkContext.defaultParallelism, math.ceil(length / TASK_CHARACTERS))
    return term_counts(documents.repartition(tasks, "document_id"), "document_id", "text")


def vocabulary(tf: DataFrame, n_docs: int) -> DataFrame:
    """(term, df, idf) with idf = ln((1 + N) / (1 + df)) + 1."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).withColumn(
        "idf", F.log((F.lit(1.0) + F.lit(n_docs)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    )


def postings_from(tf: DataFrame, vocab: DataFrame) -> DataFrame:
    """L2-normalised tf-idf weight of every (document, term), with the term's idf and the document's norm.

    The norm is a per-document window over the document-partitioned counts. The
    number of its tasks follows the number of counts, so what one task sorts does
    not grow with the corpus.
    Terms that many documents share are few; they are sent to the counts, so that
    no task gets all documents of such a term.
    """
    tasks = max(tf.sparkSession.sparkContext.defaultParallelism, math.ceil(tf.count() / TASK_COUNTS))
    idf = vocab.select("term", "idf")
    common = F.broadcast(idf.where(F.col("idf") < COMMON_IDF))
    rare = tf.join(common, "term", "left_anti").join(idf.where(F.col("idf") >= COMMON_IDF), "term")
    weighted = tf.join(common, "term").unionByName(rare).withColumn("raw", F.col("tf") * F.col("idf"))
    weighted = weighted.repartition(tasks, "document_id")
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("document_id")))
    return weighted.withColumn("norm", norm).select("document_id", "term", (F.col("raw") / F.col("norm")).alias("weight"), "idf", "norm")


def tfidf_index(documents: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Unigram+bigram TF-IDF postings, L2-normalised per document.

    Returns (postings(document_id, term, weight, idf, norm), vocabulary(term,
    df, idf), N).
    """
    n_docs = documents.count()
    if n_docs == 0:
        raise ValueError("cannot index an empty corpus")
    tf = document_term_counts(documents)
    vocab = vocabulary(tf, n_docs)
    return postings_from(tf, vocab), vocab, n_docs


def query_vectors(queries: DataFrame, vocab: DataFrame) -> DataFrame:
    """(query_id, term, wq, idf): corpus-idf weighted, L2-normalised query terms; unknown terms dropped."""
    tf = term_counts(queries, "query_id", "query_text")
    known = tf.join(vocab.select("term", "idf"), "term").withColumn("raw", F.col("tf") * F.col("idf"))
    w = Window.partitionBy("query_id")
    return known.select(
        "query_id", "term", (F.col("raw") / F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(w))).alias("wq"), "idf"
    )


def _rank_order() -> list[Column]:
    return [F.round(F.col("score"), 6).desc(), F.col("document_id").asc()]


def top_k(ranked: DataFrame, limits: DataFrame) -> DataFrame:
    """Cut each query's ranking to its own limit (``limits``: query_id, k)."""
    return ranked.join(limits, "query_id").where(F.col("rank") <= F.col("k")).select(
        "query_id", "rank", "document_id", "score"
    )


def patient_scoped(ranked_deep: DataFrame, requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Filter each query's global top ``10 * k`` to the requested patient; renumber; cut to k.

    ``requests``: query_id, k, subject_id. ``ranked_deep`` must reach depth
    ``10 * max(k)``.
    """
    cand = ranked_deep.join(requests.select("query_id", "k", "subject_id"), "query_id").where(
        F.col("rank") <= CANDIDATE_FACTOR * F.col("k")
    )
    owned = cand.join(documents.select("document_id", F.col("subject_id").alias("doc_subject")), "document_id").where(
        F.col("doc_subject") == F.col("subject_id")
    )
    w = Window.partitionBy("query_id").orderBy("rank")
    renum = owned.withColumn("r", F.row_number().over(w)).where(F.col("r") <= F.col("k"))
    return renum.select("query_id", F.col("r").cast("int").alias("rank"), "document_id", "score")


def prefiltered_search(
    requests: DataFrame,
    postings: DataFrame,
    vocab: DataFrame,
    documents: DataFrame,
) -> DataFrame:
    """Rank only the requested patient's documents (corpus idf), top k per query.

    ``requests``: query_id, query_text, k, subject_id. Query terms are joined
    with the postings of documents of the same patient - an equi-join on
    (term, subject_id) - and the patient's lowest document ids fill ranks
    when fewer documents match.
    """
    qv = query_vectors(requests.select("query_id", "query_text"), vocab).join(
        requests.select("query_id", "subject_id", "k"), "query_id"
    )
    owned = postings.join(documents.select("document_id", "subject_id"), "document_id")
    scored = qv.join(owned, ["term", "subject_id"]).groupBy("query_id", "document_id").agg(
        F.sum(F.col("wq") * F.col("weight")).alias("score")
    )
    wd = Window.partitionBy("subject_id").orderBy("document_id")
    first_docs = (
        documents.select("subject_id", "document_id")
        .withColumn("n", F.row_number().over(wd))
        .where(F.col("n") <= MAX_LIMIT)
    )
    fill = requests.select("query_id", "subject_id", "k").join(first_docs, "subject_id").where(
        F.col("n") <= F.col("k")
    ).select("query_id", "document_id", F.lit(0.0).alias("score"))
    candidates = scored.unionByName(fill).groupBy("query_id", "document_id").agg(F.max("score").alias("score"))
    w = Window.partitionBy("query_id").orderBy(*_rank_order())
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= MAX_LIMIT)
    return top_k(ranked.select("query_id", F.col("rank").cast("int"), "document_id", "score"), requests.select("query_id", "k"))


# --- request validation -------------------------------------------------------------


def query_violations() -> Column:
    """Failing fields among endpoint, query_text, result_limit, in that order."""
    endpoint = F.col("endpoint")
    text = F.col("query_text")
    limit = F.col("result_limit")
    known = endpoint.isin("search", "answer", "agent")
    max_len = F.when(endpoint == "agent", F.lit(2000)).otherwise(F.lit(1000))
    blank = text.rlike(r"(?U)\A\s*\z")
    bad_text = F.coalesce(~F.char_length(text).between(F.lit(2), max_len) | blank, F.lit(True))
    bad_limit = (endpoint != "agent") & limit.isNotNull() & ~limit.between(1, MAX_LIMIT)
    return F.array_compact(
        F.array(
            F.when(~F.coalesce(known, F.lit(False)), F.lit("endpoint")),
            F.when(F.coalesce(known, F.lit(False)) & bad_text, F.lit("query_text")),
            F.when(F.coalesce(known, F.lit(False)) & F.coalesce(bad_limit, F.lit(False)), F.lit("result_limit")),
        )
    )


def validate_queries(requests: DataFrame) -> DataFrame:
    """Every request with valid, violations and the effective limit (NULL when invalid)."""
    v = query_violations()
    checked = requests.withColumns({"violations": v, "valid": F.size(v) == 0})
    effective = F.when(
        F.col("valid"),
        F.when(F.col("endpoint") == "agent", F.lit(5)).otherwise(F.coalesce(F.col("result_limit"), F.lit(5))),
    ).cast("int")
    return checked.withColumn("effective_limit", effective)


# --- answers ---------------------------------------------------------------------------


def grounded_answers(hits: DataFrame, requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Extractive answer per request from its hits; refusal when no hit scores >= 0.2.

    ``hits``: query_id, rank, document_id, score. ``requests``: query_id,
    query_text. Hits per request are at most 20, so collecting them per
    request is bounded.
    """
    kept = hits.where(F.col("score") >= MIN_EVIDENCE_SCORE).join(
        documents.select("document_id", "text"), "document_id"
    )
    per_q = kept.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "document_id", "text"))).alias("ev")
    )
    joined = requests.select("query_id", "query_text").join(per_q, "query_id", "left")
    has = F.coalesce(F.size("ev"), F.lit(0)) > 0
    answer = F.concat(
        F.lit(ANSWER_PREFIX),
        F.array_join(F.transform(F.slice(F.col("ev"), 1, 3), lambda e: e["text"]), " "),
    )
    return joined.select(
        "query_id",
        F.when(has, answer).otherwise(F.lit(REFUSAL)).alias("answer"),
        F.when(has, F.transform("ev", lambda e: e["document_id"])).otherwise(F.array().cast("array<string>")).alias(
            "citation_ids"
        ),
        has.alias("grounded"),
        F.when(has, F.col("query_text")).alias("query"),
    )
