"""Measure how much an edit changes a document's fingerprint, with an unrelated one as baseline.

The gap between the two similarities shows which thresholds separate near-duplicates from unrelated
texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnmill.functions.columns import alias_columns
from txnmill.llm.fingerprints import compute_fingerprints, estimate_similarity
from txnmill.llm.storage import store


def compare_edit_fingerprints(edited_docs: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with those of its edited text and the next document.

    The input is the output of ``ranges.with_next_document`` plus an ``edited_text`` column.
    The result has ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` and the similarities to the edited and the next text, ``near_edited``
    and ``near_next``. Each text is fingerprinted once, in full, and all empty texts match. Null
    ids and duplicate rows each produce an output row, empty input gives empty output, and other
    columns are ignored.
    """
    metadata = {
        "doc_id": F.col("doc_id"),
        "n_chars": F.length("text").cast("long"),
        "edited_sha256": F.sha2("edited_text", 256),
        "row": F.xxhash64("doc_id", "text"),
        "next_row": F.xxhash64("next_doc_id", "next_text"),
    }
    texts = edited_docs.select(
        *alias_columns(metadata), F.array("text", "edited_text").alias("texts")
    )
    texts = texts.select(
        *metadata, F.posexplode_outer("texts").alias("is_edited", "text")
    )
    fingerprinted = store(compute_fingerprints(texts, [*metadata, "is_edited"]))

    fingerprint = F.col("fingerprint")
    is_edited = F.col("is_edited") == 1
    next_fingerprints = fingerprinted.filter(~is_edited).select(
        F.col("row").alias("next_row"), fingerprint.alias("next")
    )
    pairs = fingerprinted.groupBy(*metadata, "copies").agg(
        F.max(F.when(~is_edited, fingerprint)).alias("fingerprint"),
        F.max(F.when(is_edited, fingerprint)).alias("edited_fingerprint"),
    )
    pairs = pairs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return pairs.join(next_fingerprints.distinct(), "next_row").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint,
        "edited_fingerprint",
        estimate_similarity(fingerprint, F.col("edited_fingerprint")).alias(
            "near_edited"
        ),
        estimate_similarity(fingerprint, F.col("next")).alias("near_next"),
    )
