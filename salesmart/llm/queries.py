"""One function per text job: it reads the tables of ``data_dir`` and applies an operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.brown import fit_brown
from salesmart.llm.conversations import check_messages, repair_plans, repaired_messages
from salesmart.llm.decontaminate import benchmark_matches
from salesmart.llm.html import extract_text, learn_tag_weights
from salesmart.llm.labels import is_held_out
from salesmart.llm.neighbours import nearest_neighbours
from salesmart.llm.packing import pack_pieces, token_pieces
from salesmart.llm.quality import fit_quality
from salesmart.llm.secrets import secret_spans, span_list
from salesmart.llm.sentencepiece import PieceCodec
from salesmart.llm.simhash import near_duplicate_groups
from salesmart.llm.toxicity import fit_toxicity
from salesmart.sources.tables import read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document.  Labels of held-out documents are never learnt from."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels"))
    return documents.select(
        "doc_id",
        is_held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the least document id of its group of near copies."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of ten words shared with a benchmark item."""
    found = benchmark_matches(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"), window=10
    )
    hits = F.col("matches.hits")
    n_hit = F.aggregate(
        F.transform(hits, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x).cast("long")),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return found.select(
        "doc_id",
        F.col("matches.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("matches.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.col("matches.longest").alias("longest_match"),
        F.col("matches.longest_at").alias("longest_match_at"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by known pattern, a digest of their spans, and all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = documents.select("doc_id", secret_spans(documents).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def piece_model_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    codec = PieceCodec(spark, model_path or piece_model_path())
    encoded = read_table(spark, data_dir, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("both"))
    return encoded.select(
        "doc_id",
        F.size("both.pieces").cast("long").alias("n_pieces"),
        F.col("both.restored").alias("restored"),
        F.col("both.pieces").alias("pieces"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a class-based model and a plain unigram model.

    Documents whose id has CRC-32 remainder 2 modulo 7 are held out from training.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = is_held_out(F.col("doc_id"), 7, 2)
    model = fit_brown(documents.where(~held_out))
    scored = model.score(documents, [F.col("doc_id"), held_out.alias("held_out")])
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document.  Labels of held-out documents are never learnt from."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, read_table(spark, data_dir, "labels"))
    return documents.select(
        "doc_id",
        is_held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        model.score(spark, F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    weights = learn_tag_weights(pages)
    return pages.select("page_id", "url", extract_text(F.col("html"), weights).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def conversation_repairs(messages: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of every conversation in ``messages``."""
    checked = check_messages(messages)
    plans = repair_plans(checked)
    line = F.struct("position", F.concat_ws(":", "role", "text").alias("line"))
    lines = F.transform(F.array_sort(F.collect_list(line)), lambda m: m["line"])
    digests = repaired_messages(checked, plans).groupBy("conv_id").agg(F.sha2(F.array_join(lines, "\n"), 256).alias("sha256"))
    return plans.drop("places", "roles").join(
        digests.withColumnRenamed("conv_id", "_conv_id"), F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left"
    ).select("*", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")).drop("_conv_id", "sha256")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_table(spark, data_dir, "documents"), path)
    digested = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(digested)
