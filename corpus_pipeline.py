"""A training corpus from raw documents, in five stages.

``run`` starts from ``documents.parquet`` and applies every stage to what the
one before it kept. Each stage is written as Parquet and read again, so a lost
executor or a stopped job costs one stage at most. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import bpe, mixing, near_duplicates, quality, repeats
from ebbtide.streaming.workdir import work_dir

#: Documents scored below this are dropped.
LEAST_QUALITY = 0.5
#: Repeated passages of so many bytes are cut out, about 35 words.
REPEATED_BYTES = 200
#: A small source is read at most so often for one reading of the largest.
MAX_REPEATS = 2.0


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labels, rejects."""
    return quality.accept(docs, quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), LEAST_QUALITY)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def cut_repeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out that occur more than once; a text may end up empty, its row stays."""
    return repeats.remove(docs, min_bytes=REPEATED_BYTES).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources as the mix asks for; every document is drawn once at least."""
    return mixing.mix_documents(docs, max_repeats=MAX_REPEATS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document drawn, with their number."""
    coded = bpe.encode(docs, bpe.tokenizer_file(), decoded=False)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("repeated passages", cut_repeated),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the tokens."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
