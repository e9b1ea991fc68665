"""Jobs over the corpus tables ``documents``, ``embeddings``, ``benchmark`` and ``labels`` of a data folder.

Each job applies one operator of this package with its production settings to the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.bpe_trie import bpe_digests
from tickcast.llm.decontamination import is_contaminated, n_hit, with_benchmark_hits
from tickcast.llm.embedding_forest import near_duplicate_vectors
from tickcast.llm.language_id import fit_languages, language
from tickcast.llm.phrases import collocations
from tickcast.llm.piece_counts import with_token_counts
from tickcast.llm.quality import with_quality
from tickcast.llm.repeated_passages import without_repeats
from tickcast.llm.secret_scan import find_secrets
from tickcast.llm.simhash import hex_digits, near_duplicates
from tickcast.llm.toxicity import fit_toxicity, toxicity
from tickcast.llm.whitening import with_whitened
from tickcast.sources import table_path

MOST_TOKENS = 4096


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(of: int) -> Column:
    """Which of ``of`` folds a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    found = near_duplicates(read(spark, data_dir, "documents"), shingle=4, most_bits=4)
    return found.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is sound text, and whether to keep it."""
    scored = with_quality(read(spark, data_dir, "documents").select("doc_id", "text"), "score")
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("keep"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"), least_cosine=0.95)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context length."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    counted = with_token_counts(read(spark, data_dir, "documents").select("doc_id", "text", n_bytes))
    return counted.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of the training."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(3) == 1
    net = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), net).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = with_benchmark_hits(docs, read(spark, data_dir, "benchmark"), "hits")
    hits = F.col("hits")
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        n_hit(hits).alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(hits).alias("contaminated"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text they decode to."""
    return read(spark, data_dir, "documents").select("doc_id", bpe_digests(F.col("text")).alias("coded")).select("doc_id", "coded.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of the training."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(5) == 0
    model = fit_toxicity(docs, read(spark, data_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(spark, F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials in every document."""
    return read(spark, data_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("found")).select("doc_id", "found.*")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that also stand elsewhere."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    left = without_repeats(docs, length=400, keep_first=False, into="left", texts=False)
    return left.select("doc_id", "left.n_bytes", "left.n_removed", "left.n_spans", "left.kept_sha256")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two or three words in every language."""
    return collocations(read(spark, data_dir, "documents"), longest=3, least=10, top=2000)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, counted in steps of 1/1024, and how well they fit."""
    # An entry that is no finite number becomes null, which rules its vector out.
    steps = F.transform("embedding", lambda c: F.floor(F.when(F.abs(c) < float("inf"), c.cast("double")) * 1024).cast("double") + 100_000.0)
    found = with_whitened(read(spark, data_dir, "embeddings").select("vec_id", steps.alias("steps")), "steps", components=8, into="fit")

    def square(step: Column, total: Column) -> Column:
        off = (F.col("fit.n").cast("decimal(18,0)") * step.cast("decimal(18,0)") - total.cast("decimal(18,0)")).cast("decimal(19,0)")
        return off * off

    squares = F.zip_with("steps", "fit.sums", square)
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda total, s: (total + s).cast("decimal(38,0)"))
    per_row = found.select("vec_id", "fit", deviation.cast("bigint").alias("deviation"))
    return per_row.select("vec_id", "fit", "deviation", F.posexplode("fit.components").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "fit.n",
        "deviation",
        "whitened",
        F.get("fit.explained", F.col("place")).alias("explained"),
        "fit.identity_error",
    )
