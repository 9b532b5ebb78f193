"""Test near-duplicate, substring and embedding deduplication against brute-force references."""

import hashlib
import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import (
    apply_random_edits,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)
from tests.plans import get_partition_sizes
from txnmill.llm import (
    balls,
    embedding_dedup,
    near_dedup,
    queries,
    storage,
    substring_dedup,
)
from txnmill.llm.arrays import mix64
from txnmill.llm.components import EDGES_SCHEMA, connected_components
from txnmill.llm.embedding_dedup import find_near_duplicate_vectors
from txnmill.llm.near_dedup import NearDuplicates
from txnmill.llm.prefixes import build_prefix_buckets
from txnmill.llm.quantiser import learn_rotation
from txnmill.llm.substring_dedup import SubstringDeduplicator
from txnmill.llm.superminhash import compute_signatures
from txnmill.llm.tasks import map_groups
from txnmill.llm.tiles import BOTH, replicate_to_cells
from txnmill.plans.settings import session_settings
from txnmill.sources.parquet import load_table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, node string, n_links string"


@pytest.fixture
def spread(spark):
    """Simulate a large table with small Arrow batches, multiple partitions and no broadcasts."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        "spark.sql.shuffle.partitions": 4,
    }
    with session_settings(spark, settings):
        yield spark


@pytest.fixture
def compared_rows(monkeypatch) -> list[int]:
    """Record the input row count of each per-cell set or vector comparison step."""
    counts = []

    def map_groups_spy(cells, *args):
        counts.append((cells := storage.store(cells)).count())
        return map_groups(cells, *args)

    for module in (near_dedup, embedding_dedup, balls):
        monkeypatch.setattr(module, "map_groups", map_groups_spy)
    return counts


def test_join_groups_does_not_shuffle_skewed_keys(spread, monkeypatch):
    monkeypatch.setattr(storage, "MAX_GROUP_ROWS", 100)
    df = spread.range(1200, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, id, -1) AS key"
    )
    groups = storage.store(df.groupBy("key").count().toDF("key", "members"))
    joined = storage.join_groups(df, groups, ["key"])
    expected = Counter((n, 800 if n % 3 else 1) for n in range(1200))
    assert collect_row_counts(joined, "id", "members") == expected
    assert max(get_partition_sizes(joined)) == 200


def test_each_candidate_pair_is_compared_in_exactly_one_cell(spark):
    roles = list(product([False, True], repeat=2)) * 10
    rows = [(7, node, 1, *role) for node, role in enumerate(roles)] + [
        (8, 99, 1, True, True)
    ]
    schema = "bucket bigint, node bigint, load int, is_open boolean, is_host boolean"
    replicas = replicate_to_cells(
        spark.createDataFrame(rows, schema), tile_load=4
    ).collect()
    pair_counts = Counter(
        (min(a.node, b.node), max(a.node, b.node))
        for a, b in combinations(replicas, 2)
        if a.cell == b.cell and (a.side != b.side or a.side == BOTH)
    )
    pairs = combinations(range(len(roles)), 2)
    assert pair_counts == Counter(
        (a, b) for a, b in pairs if all(map(max, roles[a], roles[b]))
    )


def test_connected_components_of_shuffled_chain_and_star(spread):
    chain = random.Random(0).sample(range(-100, 200), 300)
    edges = [*zip(chain, chain[1:]), *((n, 1000) for n in range(900, 1100))]
    roots = corpus.reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spread.createDataFrame(edges, EDGES_SCHEMA), at_once=70
    )
    assert sorted(actual.collect()) == sorted(
        (n, root) for n, root in roots.items() if n != root
    )


def test_superminhash_is_unbiased_with_less_variance_than_minhash():
    trials, signature_size = 400, 64
    hashes = mix64(np.arange(trials * 30, dtype=np.uint64)).reshape(trials, 30)
    offsets = np.arange(trials + 1) * 20
    left, right = (
        compute_signatures(offsets, subset.ravel(), signature_size)
        for subset in (hashes[:, :20], hashes[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.var() < 0.7 * (1 / 3) * (2 / 3) / signature_size


def test_single_element_signature_contains_each_rank_once():
    (signature,) = compute_signatures(np.array([0, 1]), np.array([7], np.uint64), 192)
    assert sorted(signature >> np.uint64(48)) == list(range(192))


def make_near_duplicate_rows() -> list[tuple]:
    """Build a near-threshold cluster, an edit chain, exact duplicates and a pair at Jaccard 0.85."""
    rng = random.Random(4)
    base = generate_text(rng, 100)
    texts = [generate_text(rng, 150)]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts += [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(70)] + [
        base.upper(),
        "A",
        "a ",
    ]
    words = [f"w{n}" for n in range(22)]
    texts += [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    rng.shuffle(texts)
    return list(enumerate(texts, 1000))


@pytest.mark.parametrize(("bucket_docs", "group_rows"), [(1000, 1000), (3, 20)])
def test_near_duplicates_match_brute_force(
    spread, monkeypatch, bucket_docs, group_rows
):
    monkeypatch.setattr(storage, "MAX_GROUP_ROWS", group_rows)
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    deduplicator = NearDuplicates(
        3, 0.85, tile_shingles=10 * 512, bucket_docs=bucket_docs
    )
    actual = deduplicator.groups(make_documents_df(spread, rows))
    assert collect_row_counts(actual, "*") == corpus.reference_near_duplicate_groups(
        rows, 3, 85
    )


def test_similar_sets_share_a_prefix_bucket(spark):
    rng, threshold = random.Random(2), Fraction(3, 5)
    sets = [
        set(rng.choices(range(25), range(1, 26), k=rng.randint(1, 20)))
        for _ in range(200)
    ]
    table = pa.table(
        {"node": range(len(sets)), "shingles": [sorted(shingles) for shingles in sets]}
    )
    entries = build_prefix_buckets(spark.createDataFrame(table), threshold)
    entries = collect_row_counts(entries, "bucket", "node", "is_host")
    candidate_pairs = {
        frozenset((a[1], b[1]))
        for a in entries
        if a[2]
        for b in entries
        if a[0] == b[0]
    }
    similar_pairs = {
        frozenset((i, j))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) >= threshold * len(a | b)
    }
    assert len(similar_pairs) > 50 and similar_pairs <= candidate_pairs


def test_shared_template_does_not_cause_all_pairs_comparison(spark, compared_rows):
    """Pages with 30 unique words have similarity 0.77; a page with only 4 matches all others."""
    rng = random.Random(3)
    template = " ".join(f"t{n}" for n in range(200))
    for n_docs in (1000, 2000):
        unique_word_counts = [30] * n_docs + [4] * (n_docs == 2000)
        texts = (
            " ".join([template, *(f"{rng.random()}" for _ in range(n))])
            for n in unique_word_counts
        )
        actual = NearDuplicates(3, 0.85).groups(
            make_documents_df(spark, enumerate(texts), clashing=False)
        )
        assert actual.where("kept").count() == (1 if n_docs == 2000 else n_docs)
        assert compared_rows.pop() <= n_docs


def test_near_duplicates_match_brute_force_on_sample_data(spark, sample_dir):
    rows = queries.documents(spark, sample_dir).collect()
    actual = queries.near_duplicate_groups(spark, sample_dir)
    assert collect_row_counts(actual, "*") == corpus.reference_near_duplicate_groups(
        rows, 3, 85
    )


def test_drop_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(random.Random(5), 90)
    rows = [
        (3, text),
        (3, text),
        (7, f"{text} more"),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated = NearDuplicates().drop(docs)
    assert deduplicated.columns == docs.columns
    assert collect_row_counts(deduplicated, "doc_id") == Counter(
        [(3,), (None,), (8,), (9,)]
    )


def make_repeated_passage_rows() -> list[tuple]:
    """Build texts from shared passages, plus small-vocabulary texts with repeated windows."""
    rng = random.Random(6)
    passages = [generate_text(rng, 70).split() for _ in range(4)]

    def sample_fragment() -> str:
        words = rng.choice(passages)[rng.randrange(10) :][: rng.randint(5, 70)]
        return rng.choice([" ", "\n", " \t"]).join(
            [*words, generate_text(rng, rng.randrange(3))]
        )

    texts = [" ".join(sample_fragment() for _ in range(3)) for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=200)) for _ in range(20)] + ["la " * 60]
    return list(zip(rng.sample(range(1000, 2000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("window", "frequent_docs"), [(13, 500), (13, 3), (50, 10), (1, 3)]
)
def test_substring_dedup_matches_brute_force(spread, window, frequent_docs):
    rows = make_repeated_passage_rows() + make_edge_case_rows()
    deduplicator = SubstringDeduplicator(window, frequent_docs=frequent_docs)
    deduplicated = deduplicator.remove(
        make_documents_df(spread, rows), keep_spacing=False
    )
    actual = collect_row_counts(
        deduplicated, "doc_id", "n_words", "n_removed", "kept_text"
    )
    assert actual == corpus.reference_substring_dedup(rows, window)


def test_removes_repeat_starting_inside_a_factor_and_preserves_whitespace(spark):
    rows = [
        (1, "a b c x"),
        (2, "y b c d"),
        (3, " keep\ta b c d\n\nthis "),
        (4, "q\na b c"),
        (5, None),
    ]
    actual = (
        SubstringDeduplicator(window=3)
        .remove(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in actual] == [
        "a b c x",
        "y b c d",
        " keep\tthis ",
        "q\n",
        None,
    ]
    assert [row.removed_spans for row in actual] == [[], [], [(1, 4)], [(1, 3)], []]


def test_substring_dedup_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = corpus.reference_substring_dedup(
        queries.documents(spark, sample_dir).collect(), 13
    )
    actual = queries.without_repeated_passages(spark, sample_dir)
    digests = (
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    )
    assert collect_row_counts(actual, "*") == Counter(digests)


def test_blocks_are_partitioned_by_byte_size(spark, monkeypatch):
    rng, max_partition_bytes = random.Random(7), []

    def map_groups_spy(df, keys, function, schema, partitions):
        if "phrase" in df.columns:
            sizes = df.groupBy(df.block % partitions).agg(F.sum(F.length("phrase")))
            max_partition_bytes.append(max(size or 0 for _, size in sizes.collect()))
        return map_groups(df, keys, function, schema, partitions)

    monkeypatch.setattr(substring_dedup, "map_groups", map_groups_spy)
    texts = [generate_text(rng, 4000) for _ in range(60)]
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        SubstringDeduplicator(window=13).factors(
            make_documents_df(spark, enumerate(texts * 2), clashing=False)
        )
    assert 0 < max_partition_bytes[0] < 1024**2


def test_rotation_lowers_the_quantisation_error():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2000, 16)) * np.linspace(0.1, 2, 16)
    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(16), abs=1e-9)
    assert np.abs(points @ rotation).sum() > 1.1 * np.abs(points).sum()


@pytest.mark.parametrize("offset", [0.0, 2.0])
def test_embedding_dedup_meets_recall_target_without_false_positives(spread, offset):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((300, 64)) + offset
    noise = 0.23 * math.hypot(1, offset)
    vectors = np.repeat(centres, [200] + [3] * 299, axis=0)
    vectors = vectors + noise * rng.standard_normal(vectors.shape)
    vectors = np.vstack([vectors, vectors[:5], 2 * vectors[300:305]])
    table = pa.table({"vec_id": range(len(vectors)), "embedding": vectors.tolist()})
    actual = find_near_duplicate_vectors(spread.createDataFrame(table), tile_rows=16)
    actual = actual.toPandas().sort_values("vec_id")
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = corpus.reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    assert (actual.n_links <= adjacency.sum(axis=1) - 1).all()
    assert actual.n_links.sum() >= 0.97 * (adjacency.sum() - len(unit_vectors))
    assert all(roots[root] == roots[n] for n, root in enumerate(actual.component_id))
    assert (actual.component_id == list(roots.values())).mean() > 0.97


def reference_vector_groups(vectors: np.ndarray) -> Counter:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = np.arange(len(unit_vectors), dtype=np.int16)
    while (
        roots != (next_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
    ).any():
        roots = next_roots
    ids = np.arange(len(unit_vectors))
    return Counter(
        zip(ids, adjacency.sum(axis=1) - 1, roots, roots == ids, strict=True)
    )


def make_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    )


def test_embedding_groups_match_brute_force_on_sample_data(spark, sample_dir):
    rows = load_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    expected = reference_vector_groups(np.array([row.embedding for row in rows]))
    assert (
        collect_row_counts(queries.embedding_groups(spark, sample_dir), "*") == expected
    )


@pytest.mark.parametrize("exact", [False, True])
def test_overlapping_clusters_match_brute_force(spark, monkeypatch, exact):
    """Place dense and sparse clusters on a line so balls have core, boundary and external points."""
    monkeypatch.setattr(storage, "MAX_GROUP_ROWS", 1 if exact else 200)
    rng = np.random.default_rng(2)
    start, direction = rng.standard_normal((2, 32))
    cluster_specs = [
        (0, 0.03),
        (0, 0.2),
        (0.3, 0.1),
        (0.65, 0.05),
        (0.9, 0.12),
        (1.4, 0.02),
    ]
    clusters = [
        start + offset * direction + rng.normal(0, noise, (150, 32))
        for offset, noise in cluster_specs
    ]
    vectors = rng.permutation(np.vstack([*clusters, clusters[1][:9], clusters[0][:9]]))
    embeddings = make_embeddings_df(spark, vectors.tolist())
    actual = find_near_duplicate_vectors(
        embeddings, tile_rows=16, crowd_rows=8, exact=exact
    )
    assert collect_row_counts(actual, "*") == reference_vector_groups(vectors)


def test_16_000_near_duplicates_are_counted_without_pairwise_comparison(
    spark, compared_rows
):
    rng = np.random.default_rng(3)
    near_duplicates = rng.standard_normal(64) + 0.09 * rng.standard_normal((16_000, 64))
    vectors = [*near_duplicates.tolist(), *rng.standard_normal((500, 64)).tolist()]
    actual = find_near_duplicate_vectors(make_embeddings_df(spark, vectors))
    expected = [(15_999, 0)] * 16_000 + [(0, n) for n in range(16_000, 16_500)]
    assert collect_row_counts(actual, "n_links", "component_id") == Counter(expected)
    assert sum(compared_rows) <= 2 * len(vectors)


@pytest.mark.parametrize("short_ones", [0, 5])
def test_embedding_dedup_scales_to_high_dimensional_vectors(spark, short_ones):
    base, other = np.random.default_rng(4).standard_normal((2, 50_000))
    vectors = [
        *np.stack([base, other, base + 0.1 * other]).tolist(),
        *np.eye(short_ones).tolist(),
    ]
    actual = find_near_duplicate_vectors(make_embeddings_df(spark, vectors)).where(
        "n_links > 0"
    )
    assert collect_row_counts(actual, "*") == Counter(
        [(0, 1, 0, True), (2, 1, 0, False)]
    )


def test_embedding_dedup_handles_edge_cases(spark):
    unmatched = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unmatched += [[1.0, 1.0, 0.0], [-1.0, -1.0], [5.0]]
    duplicates = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1.1e-300]),
    ]
    rows = [
        (*row, "a", "b")
        for row in [*enumerate(unmatched), *duplicates, (None, [1.0, 1.0])]
    ]
    actual = find_near_duplicate_vectors(spark.createDataFrame(rows, VECTORS_SCHEMA))
    expected = [(n, 0, n, True) for n in (*range(len(unmatched)), None)]
    assert collect_row_counts(actual, "*") == Counter(
        expected + [(n, 2, 20, n == 20) for n, _ in duplicates]
    )


def test_dedup_handles_single_distinct_vector_and_empty_input(spark):
    embeddings = spark.createDataFrame(
        [(n, [3.0], "a", "b") for n in (1, 2)], VECTORS_SCHEMA
    )
    assert collect_row_counts(find_near_duplicate_vectors(embeddings), "*") == Counter(
        [(1, 1, 1, True), (2, 1, 1, False)]
    )
    assert find_near_duplicate_vectors(embeddings.limit(0)).collect() == []
    assert NearDuplicates().groups(make_documents_df(spark, [])).collect() == []
    assert SubstringDeduplicator().remove(make_documents_df(spark, [])).collect() == []
