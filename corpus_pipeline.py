"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, sf_dir) and works on all documents that the stage before
it kept. ``run`` writes each stage's result as Parquet to the shared folder and reads it
again for the next one, so a lost executor costs a stage's tasks, never a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoal.llm import mixing, packing, quality, simhash, toxicity
from shoal.llm.tokens import tokenizer_file
from shoal.session import materialize


def keep_good_writing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, learnt from the labels of ``sf_dir``, let pass."""
    return toxicity.drop_toxic_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix uses them, in the order of its schedule."""
    return mixing.mixture(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as token sequences of full windows; one row for each piece, with its ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_writing),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
