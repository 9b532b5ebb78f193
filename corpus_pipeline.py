"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written to shared storage and read back, so executor loss never recomputes an earlier
stage. All stages except the last return the five document columns and drop any extra columns,
regardless of name. From source mixing onward, rows also carry ``slot`` and ``place``, which define
the training order. Empty input produces empty output, and input texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.llm import queries
from txnmill.llm.language import UNDETERMINED, LanguageModel
from txnmill.llm.mixing import Mix
from txnmill.llm.near_dedup import NearDuplicates
from txnmill.llm.pieces import PieceModel, encode_pieces
from txnmill.llm.storage import store
from txnmill.llm.substring_dedup import SubstringDeduplicator
from txnmill.llm.tasks import resolve_tokenizer_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
READ_ORDER_COLUMNS = ("slot", "place")
MIN_LANGUAGE_SCORE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or no dominant language, and fill in null ``lang`` values.

    The model is trained on the labelled documents. If there are none, only documents without
    letters are dropped. Null ids and duplicate rows get no special handling.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    predictions_df = model.predict(docs)
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    labelled_df = predictions_df.filter(is_confident).withColumn(
        "lang", F.coalesce("lang", "lang_pred")
    )
    return labelled_df.select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing at least 80% of their five-word shingles, keeping the lowest id.

    Duplicate rows are reduced to one. All rows with a null id or no words are kept.
    """
    return NearDuplicates(shingle_words=5, threshold=0.8).drop(
        docs.select(*DOCUMENT_COLUMNS)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 or more words from all but the first document containing them.

    Documents left empty are dropped. Rows with a null id or no words are unchanged, as are
    duplicate rows of the first document.
    """
    deduped_df = SubstringDeduplicator(window=50).remove(docs)
    is_modified = F.col("n_removed") > 0
    n_chars = F.when(is_modified, F.length("kept_text")).otherwise(F.col("n_chars"))
    retained_df = deduped_df.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    retained_df = retained_df.withColumns(
        {"text": F.col("kept_text"), "n_chars": n_chars}
    )
    return retained_df.select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words, and assign the read order.

    A null source is treated as its own source, and null ids and duplicate rows are included. Rows
    with no words are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    mix = Mix.plan(
        docs, queries.SOURCE_WEIGHTS, queries.BUDGET_RATIO, queries.MAX_EPOCHS
    )
    return mix.documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and verify it with a round-trip decode. Null or empty text yields no ids."""
    encoded_df = encode_pieces(
        docs, PieceModel(resolve_tokenizer_path(queries.PIECES)), verify=True
    )
    order_columns = [name for name in READ_ORDER_COLUMNS if name in docs.columns]
    return encoded_df.select(
        "doc_id", "lang", "source", "ids", "n_tokens", "round_trip", *order_columns
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
