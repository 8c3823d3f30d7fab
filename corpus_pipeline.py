"""From raw documents to training sequences: language, near duplicates, personal data, packing.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps,
in the columns of the documents table; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.languages import UNDETERMINED, predict_languages, train_word_tagger
from clinlake.llm.near_duplicates import near_duplicates
from clinlake.llm.packing import pack_documents
from clinlake.llm.pseudonyms import pseudonymize, session_key
from clinlake.llm.tables import read_table, saved
from clinlake.llm.tokens import tokenizer_file

#: Share of a text's letters that must look like those of some learned language.
FAMILIAR = 0.6


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts in none of the languages that the documents are labelled with, and texts without a letter.

    So letters at random, encoded data and other languages go, unless a text is
    too short to tell; texts that mix the labelled languages stay. Null texts
    go. Fills the language where it is missing. Without any label all texts go.
    """
    others = F.struct(*(f"`{c}`" for c in docs.columns if c != "text"))
    found = predict_languages(docs.select(others.alias("doc_id"), "text"), train_word_tagger(docs), keep_text=True)
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("familiarity") >= FAMILIAR))
    row = F.col("doc_id").withField("lang", F.coalesce("doc_id.lang", "lang_pred"))
    kept = kept.select(row.alias("row"), "text")
    return kept.select(*("text" if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate class.

    Documents without a doc_id are kept.
    """
    classes = near_duplicates(docs)
    first = classes.where("doc_id = class_id").select("doc_id")
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.union(docs.where("doc_id is null")).select(*(f"`{c}`" for c in docs.columns))


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data and secrets. Null texts stay null, with a null n_chars."""
    return pseudonymize(docs, session_key(spark)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences. A null text counts as empty."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages on the documents table, each result written before the next stage reads it."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, source_dir)
