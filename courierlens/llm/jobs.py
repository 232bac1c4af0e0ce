"""Corpus jobs: each reads its tables from a folder and returns one result row per input row or query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.llm.html_text import extract_text, train_labeller
from courierlens.llm.language import identify_languages, learn_languages
from courierlens.llm.line_dedup import drop_repeated_lines
from courierlens.llm.minhash import near_duplicates
from courierlens.llm.mixing import mixing_plan, word_count
from courierlens.llm.one_bit_search import nearest_products
from courierlens.llm.packing import pack_documents
from courierlens.llm.tables import new_folder
from courierlens.llm.token_files import token_starts, write_token_files
from courierlens.llm.topk import top_products
from courierlens.llm.url_filter import Rule, judge_urls
from courierlens.llm.vector_dedup import near_vectors
from courierlens.llm.vectors import usable
from courierlens.sources.tables import read_table

URL_RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"),
             Rule("org", "/fr/", "allow")]
END_ID = 1


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to crawl: the listed rule for each url, or the verdict of the link graph."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, by its source's weight."""
    plan = mixing_plan(read_table(spark, folder, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, with a quarter of the documents held out of the training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(docs, learn_languages(docs.where(~held_out)),
                              {"doc_id": F.col("doc_id"), "held_out": held_out})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, folder, "pages")
    return extract_text(pages, train_labeller(pages))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences of 1,024 to 8,192 words."""
    return pack_documents(read_table(spark, folder, "documents"), word_count(F.col("text")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because a later one holds them too, and the rest's digest."""
    cleaned = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "utf-8"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the highest product for every fiftieth embedding, in steps of 1/256."""
    rows = read_table(spark, folder, "embeddings").where(usable(F.col("embedding")))
    steps = rows.withColumn("vector", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))
    return top_products(steps, F.col("vec_id") % 50 == 0)


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty rows with the highest inner product for every twentieth embedding."""
    return nearest_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def token_table(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids, and report from the files where each stands and its checksum."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = new_folder(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), path, definition, END_ID)
    return token_starts(spark, path, checksums=True)
