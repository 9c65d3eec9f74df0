"""From raw documents to token ids, in stages that each hand a table to the next.

Every stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run`` writes each
result as Parquet in the session's shared folder and reads it back for the next stage,
so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontaminate import without_benchmark
from salesmart.llm.queries import piece_model_path
from salesmart.llm.secrets import without_secrets
from salesmart.llm.sentencepiece import PieceCodec
from salesmart.llm.simhash import keep_one_per_group
from salesmart.llm.toxicity import fit_toxicity
from salesmart.sources.tables import read_table
from salesmart.workspace import job_root, new_run_id


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id."""
    return keep_one_per_group(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage of ten words with the benchmark."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"), window=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their text replaced by a mark."""
    return without_secrets(docs)


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with its id, language and source."""
    codec = PieceCodec(spark, piece_model_path())
    encoded = docs.select("doc_id", "lang", "source", codec.encode(F.col("text")).alias("pieces"))
    return encoded.withColumn("n_pieces", F.size("pieces").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    root = f"{job_root(spark, 'corpus_pipeline')}/{new_run_id()}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
