"""From raw documents to token ids: keep readable text, drop copies and benchmark passages, mask, encode.

Each stage takes the table its predecessor wrote.  All but the last return the columns
of ``documents``; ``run`` applies them in order and keeps every result in the cluster's
shared checkpoint folder.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.llm.byte_bpe import RANKS_FILE, encode_texts, read_ranks
from vellum.llm.decontamination import find_benchmark_text
from vellum.llm.language_id import UNKNOWN, VOCABULARY_FILE, fit, identify, read_vocabulary
from vellum.llm.near_duplicates import near_duplicates
from vellum.llm.personal_data import find_personal_data
from vellum.llm.staging import Staging


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language; null texts and texts without letters go.

    If no document names its language, none can be told apart, and all texts with letters stay.
    """
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    model = fit(docs, vocabulary)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, model, vocabulary)
    return found.where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; documents without a key stay.

    Repeated rows of one document become a single row.
    """
    groups = near_duplicates(docs).where("doc_id is not null")
    copies = groups.where(~F.col("kept")).select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti")
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        single = left.join(repeated, "doc_id", "left_anti")
        left = single.unionByName(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return left.select(docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return find_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("n_hit = 0").select(docs.columns)


def masked_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    masked = find_personal_data(docs, mask=True)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the token ids of their texts, which take the texts' place."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return encode_texts(docs, ranks).drop("text", "n_chars")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark_text),
    ("personal_data", masked_personal_data),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage over the documents in ``sf_dir``."""
    stages = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        done = stages.save(stage(spark, docs, sf_dir))
        if place:
            stages.drop(docs)
        docs = done
    return docs
