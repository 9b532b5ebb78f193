"""Document fingerprints using improved consistent weighted sampling (Ioffe, 2010), in Spark SQL.

A text is a bag of terms weighted by term frequency. For each sample, a term's hash yields two
Gamma(2, 1) variables and a uniform one, which map its weight to a quantisation step and a hash
value. The minimum hash value is selected. Two bags select the same term and step with probability
sum(min weight) / sum(max weight), their generalised Jaccard similarity.

Two lookup tables avoid computing three logarithms per term and sample. All samples are aggregated
in a single pass over the terms, which runs as generated code and completes before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnmill.functions.columns import column
from txnmill.llm.words import WORD_PATTERN

SAMPLE_DIGITS = 6

# A single 64-bit hash supplies both the lookup table indices and the uniform variable.
_TABLE_BITS = 12
_TABLE_SIZE = 1 << _TABLE_BITS
_GRID = 1 << _TABLE_BITS // 2


def _build_lookup_tables(spark: SparkSession) -> list[Column]:
    """Build tables of evenly spaced exponential quantiles and of the logs of their pairwise sums.

    As scalar subqueries, they are computed once rather than inlined into every expression.
    """

    def exponential_quantile(index: Column, n_quantiles: int) -> Column:
        return -F.log((index + 0.5) / n_quantiles)

    def log_gamma(index: Column) -> Column:
        return F.log(
            exponential_quantile(F.floor(index / _GRID), _GRID)
            + exponential_quantile(index % _GRID, _GRID)
        )

    distributions = {
        "_exponentials": lambda index: exponential_quantile(index, _TABLE_SIZE),
        "_log_gammas": log_gamma,
    }
    indices = F.sequence(F.lit(0), F.lit(_TABLE_SIZE - 1))
    return [
        spark.range(1).select(F.transform(indices, distribution)).scalar().alias(name)
        for name, distribution in distributions.items()
    ]


def _sample_hash_value(sample_idx: int) -> Column:
    """Return the term's hash value for one sample. Equal values imply the same term and step."""
    random_bits = f"xxhash64(_term ^ {sample_idx})"
    exp_idx1, exp_idx2, gamma_idx, tail_idx = (
        f"int(shiftright({random_bits}, {i * _TABLE_BITS}) & {_TABLE_SIZE - 1})"
        for i in range(4)
    )
    # Minima for long texts come from the far tail. Exponentials are memoryless, so resample there.
    tail = f"if({exp_idx1} * {exp_idx2} = 0, _exponentials[{tail_idx}] - ln(2), 0)"
    width = f"(_exponentials[{exp_idx1}] + _exponentials[{exp_idx2}] + {tail})"
    offset = f"(shiftrightunsigned({random_bits}, {3 * _TABLE_BITS}) * {2.0 ** (3 * _TABLE_BITS - 64)}D)"
    step = f"floor(_log_weight / {width} + {offset})"
    return F.expr(f"_log_gammas[{gamma_idx}] - {width} * ({step} - {offset} + 1)")


def _weighted_terms(
    docs_df: DataFrame, keys: Sequence[str], text_col: str, term_words: int
) -> DataFrame:
    """Return one row per text and distinct term. Terms are counted by sorting within each row."""
    text = F.coalesce(column(text_col).cast("string"), F.lit(""))
    words, terms, run_ends, run_end = map(F.col, ("_words", "_terms", "_ends", "_end"))
    id_cols = [*map(column, keys), "_version"]

    def hash_term(start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words, start + offset) for offset in range(term_words))
        )

    def is_run_end(index: Column) -> Column:
        return ~F.get(terms, index).eqNullSafe(terms[index - 1])

    tokens = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("_words")
    term_starts = F.sequence(F.lit(0), F.greatest(F.size(words) - term_words, F.lit(0)))
    weight = run_end - F.coalesce(F.get(run_ends, F.col("_run") - 1), F.lit(0))
    return (
        docs_df.select(*map(column, keys), F.xxhash64(text).alias("_version"), tokens)
        .select(
            *id_cols, F.sort_array(F.transform(term_starts, hash_term)).alias("_terms")
        )
        .withColumn("_ends", F.filter(F.sequence(F.lit(1), F.size(terms)), is_run_end))
        # With a non-outer explode, Spark would infer a filter that recomputes everything above.
        .select("*", F.posexplode_outer(run_ends).alias("_run", "_end"))
        .select(
            *id_cols,
            "_run",
            terms[run_end - 1].alias("_term"),
            F.log(weight).alias("_log_weight"),
        )
    )


def compute_fingerprints(
    docs_df: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    term_words: int = 2,
    samples: int = 48,
) -> DataFrame:
    """Return the ``keys``, a hex ``fingerprint`` of the full text, and a ``copies`` count.

    Terms are shingles of ``term_words`` words. A shorter text is a single term, so null, empty and
    blank texts share a fingerprint. Rows with the same keys and text are deduplicated and counted
    in ``copies``; null keys are grouped like any other value. Tied hash values give the same sample.
    Empty input produces no rows, and other columns are ignored. Only fingerprints are shuffled.
    Keys are compared once per term, so they should be short.
    """
    terms_df = _weighted_terms(docs_df, keys, text_col, term_words).select(
        "*", *_build_lookup_tables(docs_df.sparkSession)
    )
    min_hashes = F.array(
        *(F.min(_sample_hash_value(sample_idx)) for sample_idx in range(samples))
    )

    def to_hex(value: Column) -> Column:
        return F.lpad(
            F.hex(F.pmod(F.xxhash64(value), 16**SAMPLE_DIGITS)), SAMPLE_DIGITS, "0"
        )

    fingerprints_df = terms_df.groupBy(*map(column, keys), "_version").agg(
        F.array_join(F.transform(min_hashes, to_hex), "").alias("fingerprint"),
        F.count_if(F.col("_run") == 0).alias("copies"),
    )
    return fingerprints_df.drop("_version")


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate text similarity as the fraction of matching samples in two fingerprints."""
    sample_pattern = F.lit(f".{{{SAMPLE_DIGITS}}}")
    left_samples, right_samples = (
        F.regexp_extract_all(side, sample_pattern, 0) for side in (left, right)
    )
    matches = F.filter(
        F.zip_with(left_samples, right_samples, lambda x, y: x == y),
        lambda is_match: is_match,
    )
    return F.size(matches) * SAMPLE_DIGITS / F.length(left)
