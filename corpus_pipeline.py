"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result is
written to shared storage and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.language import UNKNOWN, identify_language, train_language_model
from strata.llm.lines import drop_repeated_lines
from strata.llm.mixing import mix_sources
from strata.llm.neardup import near_duplicates
from strata.llm.packing import default_tokenizer, pack_documents
from strata.llm.storage import read_table, stored

# How certain a prediction must be to replace the language that a document came with.
CLEAR_LANGUAGE = 0.95


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter in their text, and give the others their language.

    A given language stays unless the text clearly shows another one.  Where no document has
    a language to learn from, it stays NULL.
    """
    readable = docs.where(F.col("text").rlike(r"\p{L}")).select("text", F.struct(*docs.columns).alias("row"))
    found = identify_language(readable, train_language_model(docs))
    named = F.nullif("lang_pred", F.lit(UNKNOWN))
    clear = named.isNotNull() & (F.col("score") >= CLEAR_LANGUAGE)
    lang = F.when(clear, named).otherwise(F.coalesce("row.lang", named))
    return found.select(F.col("row").withField("lang", lang).alias("row")).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take repeated lines out of every text; documents with nothing left go."""
    cleaned = drop_repeated_lines(docs).where("trim(text) != ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents, so that sources come near their target words.

    A document appears as often as the mix takes its words, rounded; only those at the
    edge of a shard's quota are taken in part.
    """
    taken = mix_sources(docs).groupBy("doc_id").agg(
        F.expr("int(round(sum(taken) / greatest(sum(size), 1)))").alias("_times")
    )
    times = docs.join(taken, "doc_id").where("_times > 0")
    return times.withColumn("_copy", F.explode(F.expr("sequence(1, _times)"))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language ID", with_known_language),
    ("line dedup", without_repeated_lines),
    ("near-dedup", without_near_duplicates),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents of ``folder``; the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
