"""Corpus jobs over a folder of tables: each reads its whole table and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.llm.chat import rotate_perspectives
from lakeloader.llm.decontaminate import find_leaks
from lakeloader.llm.line_dedup import remove_repeated_lines
from lakeloader.llm.near_duplicates import near_duplicates
from lakeloader.llm.neighbours import build_graph, nearest
from lakeloader.llm.private_terms import KINDS, find_private_spans, listed
from lakeloader.llm.quality import judge_documents
from lakeloader.llm.repeated_spans import remove_repeated_spans
from lakeloader.llm.tokens import encode_documents
from lakeloader.llm.url_filter import build_cascade, judge_urls, unwanted_hosts, url_host
from lakeloader.llm.whitening import fit_whitening, identity_error, whiten

RANKS_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the group of near-duplicates it belongs to (4-word shingles, 80 % in common), and whether it stays."""
    found = near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=4)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: measures of the whole text, whether it fails the basic rules, whether it stays, and its text without the lines its host repeats."""
    judged = judge_documents(_table(spark, sf_dir, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "text", "boilerplate_chars")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document and benchmark item it holds, with the share of the item's words found."""
    return find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark")).select("doc_id", "item_id", "common")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, exactly or within an edit."""
    found = remove_repeated_lines(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "text", "n_lines", "n_removed", "n_links", "class_id")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the sentences that repeat an earlier run of sentences, and how many those were."""
    return remove_repeated_spans(_table(spark, sf_dir, "documents")).select("doc_id", "text", "n_sentences", "n_removed")


def private_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, a digest of its places, and all spans to mask."""
    found = find_private_spans(_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    term = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lit(KINDS.index("term")).alias("kind")))
    by_start = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    every = F.sort_array(F.transform(F.concat("spans", term), by_start))
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(listed(F.col("spans")), 256).alias("base_sha256"), listed(every).alias("spans"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its token ids and of the text decoded from them."""
    encoded = encode_documents(_table(spark, sf_dir, "documents").select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    ids = F.array_join(F.col("input_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("input_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page: its host and path, the path rule that fits, and whether the page is allowed or blocked."""
    pages = _table(spark, sf_dir, "pages")
    hosts = pages.select(url_host(F.col("url")).alias("host")).distinct()
    cascade = build_cascade(unwanted_hosts(hosts), "host", "listed")
    return judge_urls(pages.select("page_id", "url"), cascade).select("page_id", "host", "path", "rule", "verdict")


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation rendered once per participant, with the spans to learn."""
    return rotate_perspectives(_table(spark, sf_dir, "conversations"))


WHITENED_SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable embedding in whitened coordinates, one row a component, with the component's share of the variance."""
    rows = _table(spark, sf_dir, "embeddings")
    model = fit_whitening(rows)
    if model is None:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    explained = F.element_at(F.array(*[F.lit(float(share)) for share in model.explained]), F.col("component"))
    found = whiten(rows.select("vec_id", "embedding"), model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.withColumn("component", F.col("at") + 1).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(identity_error(rows, model)).alias("identity_error")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    rows = _table(spark, sf_dir, "embeddings")
    graph = build_graph(rows)
    if graph is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return nearest(graph, rows.where("vec_id % 20 = 0"))
