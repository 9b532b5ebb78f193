"""Predefined corpus queries over a data directory. Each query takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.llm.decontamination import Benchmark
from txnmill.llm.embedding_dedup import find_near_duplicate_vectors
from txnmill.llm.language import LanguageModel
from txnmill.llm.mixing import Mix
from txnmill.llm.near_dedup import NearDuplicates
from txnmill.llm.pieces import PieceModel, encode_pieces
from txnmill.llm.substring_dedup import SubstringDeduplicator
from txnmill.llm.tasks import resolve_tokenizer_path
from txnmill.llm.token_counts import with_token_counts
from txnmill.llm.token_files import read_token_files, write_token_files
from txnmill.llm.toxicity import ToxicityModel
from txnmill.plans.scratch import new_scratch_path
from txnmill.sources.parquet import load_table

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 512
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return load_table(spark, data_dir, "documents")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns a row to ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and return document offsets and checksums."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        documents(spark, data_dir), path, resolve_tokenizer_path(WORD_BPE), EOS_TOKEN_ID
    )
    stored = read_token_files(spark, path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages, holding out a quarter of the corpus from training."""
    docs = documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    predictions = LanguageModel.fit(docs.filter(~F.col("held_out"))).predict(docs)
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's used word count and slots in a mix 1.5 times the corpus size."""
    return Mix.plan(
        documents(spark, data_dir), SOURCE_WEIGHTS, BUDGET_RATIO, MAX_EPOCHS
    ).usage()


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(
        load_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and the output text's hash."""
    deduped = SubstringDeduplicator(window=13).remove(
        documents(spark, data_dir), keep_spacing=False
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at Jaccard similarity >= 0.85 over 3-word shingles."""
    return NearDuplicates(shingle_words=3, threshold=0.85).groups(
        documents(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = ToxicityModel.fit(
        docs, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context length."""
    counts = with_token_counts(
        documents(spark, data_dir), resolve_tokenizer_path(BYTE_BPE)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    model = PieceModel(resolve_tokenizer_path(PIECES))
    encoded = encode_pieces(documents(spark, data_dir), model, verify=True)
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: contaminated words and matching items."""
    benchmark = Benchmark(load_table(spark, data_dir, "benchmark"), window=10)
    return benchmark.scan(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
