"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er ing ed ly ou wh sh and tion".split(),
    "de": "sch ei ung keit ü pf ch ver ö lich".split(),
    "fr": "eau oi é è ment ç ier aux que ê".split(),
}
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "a",
        "  two  spaces ",
        "12 345 !?",
        "nul\x00byte \x1c\x85",
    ),
    *("no\xa0break　space", "日本語のテキスト 😀", "café İ ΟΔΟΣ", "▁marker ▁ ▁▁"),
    *("it's we'll 're''s ' s", "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>"),
    *("jekyll and Jekyll.", "x" * 3000, "la " * 2000, "\n" * 300 + "end"),
]
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score ids n_tokens n_words kept kept_text component_id node parent count version start length "
    "anchors block identity size taken part fingerprint label terms shard a.b"
).split()


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents, filling omitted trailing columns with nulls."""
    records = [dict(zip(SCHEMA.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, SCHEMA)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    docs = spark.createDataFrame(table(rows)).repartition(3)
    return (
        docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
        if clashing
        else docs
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case texts, a very long text, null ids, duplicates and an id collision."""
    rng = random.Random(0)
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 200_000)]))
    duplicate = (100, generate_text(rng, 30))
    return [
        *rows,
        duplicate,
        duplicate,
        (100, generate_text(rng, 30)),
        (None, duplicate[1]),
        (None, None),
        (-5, "low"),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of rows, converting lists to tuples."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[pos : pos + shingle_size])
        for pos in range(max(len(words) - shingle_size, 0) + bool(words))
    }


def reference_near_duplicate_groups(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> Counter:
    shingle_sets = [
        (doc_id, get_shingles(text, shingle_size)) for doc_id, text, *_ in rows
    ]
    nodes = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(nodes, 2)
        if a
        and b
        and 100 * (n_shared := len(a & b))
        >= threshold_pct * (len(a) + len(b) - n_shared)
    ]
    roots = reference_connected_components(dict(nodes), edges)
    return Counter(
        (doc_id, len(shingles), roots.get(doc_id), roots.get(doc_id) == doc_id)
        for doc_id, shingles in shingle_sets
    )


def reference_substring_dedup(rows: list[tuple], window: int) -> Counter:
    """Return a multiset of (id, word count, removed word count, retained text), one per input row."""
    first_doc_ids, result = {}, Counter()
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = split_words(text), set()
        for pos in range(len(words) - window + 1 if doc_id is not None else 0):
            if (
                first_doc_ids.setdefault(tuple(words[pos : pos + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(pos, pos + window))
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), kept_text] += 1
    return result
