"""Turn raw documents into token ids for training: a chain of stages, each stored before the next one reads it.

    from corpus_pipeline import run
    run(spark, "/shared/corpus")

The folder holds the Parquet tables ``documents`` and ``benchmark``. Every stage but the last returns the columns of
``documents``; extra columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.bpe_trie import bpe_encoded
from tickcast.llm.decontamination import is_contaminated, with_benchmark_hits
from tickcast.llm.quality import fit_quality, quality
from tickcast.llm.secret_scan import redact_secrets
from tickcast.llm.simhash import near_duplicates
from tickcast.llm.stored import stored
from tickcast.sources import table_path


def keep_sound_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model takes for junk, and those without text."""
    return docs.where(quality(F.col("text"), fit_quality(docs)) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once if its text is repeated under that id.

    Where one id stands on different texts, all of these stay if one does. Documents without an id cannot be told apart,
    so they stay and push no other document out.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    kept = near_duplicates(named, shingle=4, most_bits=4).where("doc_id = component_id").select("doc_id")
    left = named.join(kept, "doc_id", "left_semi").withColumn("_text_hash", F.sha2("text", 256))
    return left.dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns).union(docs.where(F.col("doc_id").isNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = with_benchmark_hits(docs, benchmark, "_benchmark_hits")
    return found.where(~is_contaminated(F.col("_benchmark_hits"))).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in texts by a mark; ``n_chars`` follows the new text."""
    hidden = docs.withColumn("text", redact_secrets(F.col("text")))
    return hidden.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else hidden


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit), their number and the text they decode to.

    They stand in place of the text, behind the other columns; a column that already has such a name is replaced.
    """
    coded = docs.withColumn("text", bpe_encoded(F.col("text")))
    new = coded.select("text.*").columns
    return coded.select(*[c for c in docs.columns if c.lower() not in {"text", *new}], "text.*")


STAGES = [
    ("quality classifier", keep_sound_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", hide_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written as Parquet and read back."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
