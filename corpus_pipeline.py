"""From raw documents to token ids for training.

Five stages, each on all that the one before kept: drop texts of low quality,
lines that other documents have already, and near duplicates; lift the smaller
languages; encode.  ``run`` writes each stage's result as Parquet below the
shared checkpoint folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneflow.llm import bpe, line_dedup, mixing, quality, simhash
from laneflow.llm.tables import read_table, tokenizer_file
from laneflow.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_column(F.col("text"), model) >= quality.THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier document."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of smaller languages enter more than once; none is lost."""
    return mixing.mixed_documents(docs, docs.select("text", F.col("lang").alias("domain")), least=1.0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    ids = bpe.encode_column(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return docs.select("doc_id", ids.alias("ids"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("mixing to target weights", mix_languages),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    path = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
