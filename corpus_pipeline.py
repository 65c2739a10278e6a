"""From raw documents to training tokens: filter, deduplicate, decontaminate, mask and encode.

Each stage takes (spark, docs, folder) and returns what the next one works on. All but the last
return the columns of the documents; `folder` also holds the tables `labels` and `benchmark`. Document
ids are unique: rows that repeat an id stay or go together. Null and empty texts are clean, like no
other and without tokens, so their documents pass every stage. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.llm.byte_pairs import encode_texts, read_tokenizer
from airlag.llm.decontamination import find_benchmark_items
from airlag.llm.near_duplicates import near_duplicates
from airlag.llm.secrets import infer_formats, mask_secrets
from airlag.llm.tables import written
from airlag.llm.toxicity import learn_from_labels, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learned from the labelled ones finds toxic go."""
    return without_toxic(docs, learn_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group that shares four fifths of its five-word shingles, the document of the smallest id stays."""
    groups = near_duplicates(docs)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    found = written(find_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")), "contaminated")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def replace_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Credentials in the texts are replaced by notes of their kind; all documents stay."""
    masked = mask_secrets(docs, infer_formats(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of each document: (doc_id, token_ids, n_tokens)."""
    return encode_texts(docs, read_tokenizer()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", replace_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
