"""From raw documents to token ids for training, in stages.

Each stage works on the documents that the one before kept, written as Parquet
in between, so a lost executor or a stopped job costs one stage at most. A stage
begins by deleting what the one before stored for its own use; call it only when
that one's result is written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.llm.decontaminate import find_leaks
from lakeloader.llm.frames import drop_stored, stored, without
from lakeloader.llm.jobs import RANKS_FILE
from lakeloader.llm.line_dedup import remove_repeated_lines
from lakeloader.llm.near_duplicates import drop_near_duplicates
from lakeloader.llm.quality import keep_good_documents
from lakeloader.llm.tokens import encode_documents
from lakeloader.sinks.lake import scratch_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules, without the lines that their host repeats."""
    return keep_good_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that stand in an earlier one; documents of which nothing is left go."""
    drop_stored(spark)
    cut = remove_repeated_lines(docs).where("n_removed < n_lines or n_removed = 0")
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    drop_stored(spark)
    return drop_near_duplicates(docs)


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    drop_stored(spark)
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = stored(leaks.select("doc_id", "text_key").distinct(), "leaks").toDF("leak_id", "leak_key")
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leak_id"]) & (F.xxhash64(docs["text"]) == leaks["leak_key"]), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids (``input_ids``)."""
    drop_stored(spark)
    return without(encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)), ["decoded"])


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_documents),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the result is the last stage's."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
