"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as Parquet and
read back as the next stage's ``docs``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.llm.language import UNDETERMINED, identify_languages, learn_languages
from courierlens.llm.line_dedup import drop_repeated_lines
from courierlens.llm.minhash import near_duplicates
from courierlens.llm.mixing import mix_sources, word_count
from courierlens.llm.packing import pack_documents
from courierlens.llm.tables import store
from courierlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without a letter."""
    found = identify_languages(docs, learn_languages(docs), {"row": F.struct(*docs.columns)})
    return found.where(F.col("lang_pred") != UNDETERMINED).select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop long lines that five or more documents hold, except from the last of them."""
    cleaned = drop_repeated_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until each source has its share of the words."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences; a row says which part of a document stands in which."""
    return pack_documents(docs, word_count(F.col("text")))


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
