"""Test token files, token counts and piece encoding against the reference tokenizer libraries."""

import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    collect_row_counts,
)
from txnmill.llm import queries
from txnmill.llm.pieces import PieceModel, decode_pieces, encode_pieces
from txnmill.llm.rans import (
    EncodedBlock,
    CorruptBlockError,
    FrequencyTable,
    encode_block,
)
from txnmill.llm.tasks import resolve_tokenizer_path
from txnmill.llm.token_counts import TokenCounter, with_token_counts
from txnmill.llm.token_files import TextEncoder, read_token_files, write_token_files
from txnmill.llm.transducers import BpeTokenCounter
from txnmill.llm.trie import DoubleArrayTrie
from txnmill.llm.words import WordEncodingCache

EDGE_CASE_FRAGMENTS = [
    *"'stdm \n\t\xa0　\x1c\x85aé1٣!.=日😀▁",
    "re",
    "ll",
    "  ",
    "the",
    "<|endoftext|>",
    "<|",
]
text_lists = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(), min_size=1
)
hypothesis_settings = settings(max_examples=150, deadline=None, database=None)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder() -> TextEncoder:
    return TextEncoder(resolve_tokenizer_path(queries.WORD_BPE), end_id=2)


@cache
def counter() -> TokenCounter:
    return TokenCounter(resolve_tokenizer_path(queries.BYTE_BPE))


@cache
def piece_model() -> PieceModel:
    return PieceModel(resolve_tokenizer_path(queries.PIECES))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def load_sample_documents(sample_dir: str) -> list[tuple]:
    documents = pq.read_table(
        Path(sample_dir, "documents.parquet"), columns=["doc_id", "text"]
    )
    return sorted(zip(*documents.to_pydict().values(), strict=True))


@pytest.mark.parametrize("size", [0, 1, 255, 257, 70_001, 600_000])
def test_block_round_trips_and_compresses_close_to_entropy(size):
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, size), 70_000)
    counts = np.bincount(ids, minlength=1)
    table = FrequencyTable.from_counts(counts)
    data = encode_block(ids, table)
    assert EncodedBlock(data, table).ids().tolist() == ids.tolist()
    entropy_bytes = -np.log2(counts[ids] / max(size, 1)).sum() / 8
    assert len(data) <= 1.1 * entropy_bytes + 80


def test_block_decodes_segment_from_checkpoint_and_detects_corruption():
    ids = np.arange(2_500_000) % 7
    table = FrequencyTable.from_counts(np.bincount(ids))
    data = encode_block(ids, table)
    block = EncodedBlock(data, table)
    assert block.n_segments == 3
    assert (block.segment(2) == ids[2 * block.segment_size :]).all()
    # Deliberately corrupted blocks: truncated, bit-flipped and empty.
    for corrupted in (data[:-9], data[:500] + bytes([data[500] ^ 1]) + data[501:], b""):
        with pytest.raises(CorruptBlockError):
            EncodedBlock(corrupted, table)
    with pytest.raises(CorruptBlockError, match="frequency table"):
        EncodedBlock(data, FrequencyTable.from_counts(np.arange(7)))


def test_block_with_single_distinct_id_round_trips():
    table = FrequencyTable.from_counts(np.array([0, 9]))
    assert (
        EncodedBlock(encode_block(np.ones(900), table), table).ids().tolist()
        == [1] * 900
    )


@pytest.mark.parametrize("name", [queries.WORD_BPE, queries.BYTE_BPE])
def test_token_files_store_edge_case_rows_in_doc_id_order(spark, tmp_path, name):
    rows = make_edge_case_rows()
    path = str(tmp_path / "tokens")
    write_token_files(
        make_documents_df(spark, rows),
        path,
        resolve_tokenizer_path(name),
        end_id=2,
        block_tokens=50,
    )
    stored_rows = read_token_files(spark, path).orderBy("start").collect()
    expected = Counter(
        (doc_id, (*reference_token_ids(name, text), 2)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored_rows) == expected
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_doc_ids]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]


def test_stored_tokens_match_reference_on_sample(spark, sample_dir):
    expected, offset = Counter(), 0
    for doc_id, text in load_sample_documents(sample_dir):
        ids = np.array([*reference_token_ids(queries.WORD_BPE, text), 2], "<u4")
        expected[doc_id, offset, len(ids), zlib.crc32(ids)] += 1
        offset += len(ids)
    assert collect_row_counts(queries.stored_tokens(spark, sample_dir), "*") == expected


@settings(hypothesis_settings, max_examples=500)
@given(text_lists | st.lists(st.text("ASstaΣσİ.,' \n\u0301\u0307<|>1"), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(batch):
    packed_ids = encoder()(pa.array(batch, pa.string()))["ids"].to_pylist()
    actual = [np.frombuffer(ids, encoder().id_type).tolist() for ids in packed_ids]
    assert actual == [
        [*reference_token_ids(queries.WORD_BPE, text), 2] for text in batch
    ]


def test_word_cache_is_correct_after_eviction():
    def encode_as_lengths(words: pa.Array) -> pa.ListArray:
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    word_cache = WordEncodingCache(encode_as_lengths, capacity=2)
    for words in ([b"a", b"bb", b"a", b"ccc"], [], [b"dddd", b"ccc", b"bb", b"a"]):
        assert word_cache(pa.array(words, pa.binary())).to_pylist() == [
            [len(w)] for w in words
        ]


@hypothesis_settings
@given(text_lists)
def test_transducer_counts_match_reference(batch):
    counts = counter()(pa.array(batch, pa.string()))["n_tokens"]
    assert counts.tolist() == [
        len(reference_token_ids(queries.BYTE_BPE, text)) for text in batch
    ]


def test_token_counts_match_reference_on_edge_cases_and_sample(spark, sample_dir):
    def compute_expected_counts(rows: list[tuple]) -> Counter:
        tokenized_rows = (
            (
                doc_id,
                len((text or "").encode()),
                reference_token_ids(queries.BYTE_BPE, text),
            )
            for doc_id, text in rows
        )
        return Counter(
            (doc_id, n_bytes, len(ids)) for doc_id, n_bytes, ids in tokenized_rows
        )

    counts_df = with_token_counts(
        make_documents_df(spark, make_edge_case_rows()),
        resolve_tokenizer_path(queries.BYTE_BPE),
    )
    assert collect_row_counts(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == compute_expected_counts(make_edge_case_rows())
    counts_df = queries.token_counts(spark, sample_dir).filter(
        "over_limit = (n_tokens > 512)"
    )
    assert collect_row_counts(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == compute_expected_counts(load_sample_documents(sample_dir))


@pytest.mark.parametrize(
    "text", ["x" * 300_000, "the" * 100_000, " " * 50_000 + "a"], ids=len
)
def test_counts_and_round_trips_very_long_word(text):
    texts = pa.array([text, "short"])
    assert counter()(texts)["n_tokens"][0] == len(
        reference_token_ids(queries.BYTE_BPE, text)
    )
    assert piece_model().decode(piece_model().encode(texts)) == texts


@hypothesis_settings
@given(st.lists(st.tuples(st.sampled_from([*"=-x0é ", "ab"]), st.integers(1, 300))))
def test_chunk_maps_compose_when_entry_state_is_unpredictable(runs):
    """Tokenization of a long repeated run depends on its start, which can be arbitrarily far back."""
    text = "".join(fragment * repeats for fragment, repeats in runs)
    assert counter()(pa.array([text]))["n_tokens"][0] == len(
        reference_token_ids(queries.BYTE_BPE, text)
    )


@pytest.mark.parametrize(
    ("letters", "size"), [("acgt", 3_000_000), (ascii_lowercase, 60_000)]
)
def test_counting_random_word_stays_within_cache_capacity(monkeypatch, letters, size):
    text = "".join(random.Random(0).choices(letters, k=size))
    cache_sizes = []
    original_compile = BpeTokenCounter._compile

    def compile_spy(self, key: int) -> int:
        cache_sizes.append(max(len(self._transitions), len(self._states)))
        return original_compile(self, key)

    monkeypatch.setattr(BpeTokenCounter, "_compile", compile_spy)
    counts = TokenCounter(resolve_tokenizer_path(queries.BYTE_BPE), capacity=20_000)(
        pa.array([text])
    )
    assert counts["n_tokens"][0] == len(reference_token_ids(queries.BYTE_BPE, text))
    assert max(cache_sizes) <= 20_000


def test_token_counter_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(resolve_tokenizer_path(queries.WORD_BPE))


@hypothesis_settings
@given(st.sets(st.binary(min_size=1, max_size=3), max_size=40), st.data())
def test_trie_finds_every_key(keys, data):
    key_to_id = {key: key_id for key_id, key in enumerate(keys)}
    text = b"".join(data.draw(st.lists(st.sampled_from([b"\x00", b"\xff", *keys]))))
    matches = DoubleArrayTrie(key_to_id).matches(
        np.frombuffer(text, np.uint8), np.full(len(text), len(text))
    )
    occurrences = (
        (start, key)
        for start in range(len(text))
        for key in keys
        if text.startswith(key, start)
    )
    assert set(zip(*matches, strict=True)) == {
        (start, start + len(key), key_to_id[key]) for start, key in occurrences
    }


@cache
def piece_scores() -> tuple[SentencePieceProcessor, dict[str, float]]:
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECES)
    )
    normal_piece_ids = range(processor.piece_to_id("<0xFF>") + 1, len(processor))
    return processor, {
        processor.id_to_piece(n).replace("▁", " "): processor.get_score(n)
        for n in normal_piece_ids
    }


@hypothesis_settings
@given(text_lists)
def test_piece_encoding_maximizes_score_and_round_trips(batch):
    (processor, scores), encoded = piece_scores(), piece_model().encode(
        pa.array(batch, pa.string())
    )
    assert piece_model().decode(encoded).to_pylist() == batch
    fallback_score = min(scores.values()) - 10
    for text, ids in zip(batch, encoded.to_pylist(), strict=True):
        assert processor.decode(ids) == text
        prefixed, best_scores = f" {text}" if text else "", [0.0]
        for end in range(1, len(prefixed) + 1):
            starts = (
                start
                for start in range(max(end - 16, 0), end)
                if prefixed[start:end] in scores
            )
            candidates = [
                best_scores[start] + scores[prefixed[start:end]] for start in starts
            ]
            best_scores.append(
                max(
                    candidates
                    + [best_scores[-1] + fallback_score]
                    * (prefixed[end - 1] not in scores)
                )
            )
        fallback_bytes = bytes(
            int(processor.id_to_piece(n)[3:5], 16) for n in ids if processor.is_byte(n)
        )
        assert (
            sum(map(processor.get_score, ids))
            + fallback_score * len(fallback_bytes.decode())
            == best_scores[-1]
        )


def test_pieces_match_sentencepiece_for_unigram_model(sample_dir, tmp_path):
    """Compare using a model with the same pieces and an appended field setting its type to unigram.

    Scores of -1e9 are raised to avoid precision loss in SentencePiece's float32 arithmetic.
    """
    model_bytes = Path(resolve_tokenizer_path(queries.PIECES)).read_bytes()
    path = tmp_path / "unigram.model"
    patched_bytes = model_bytes.replace(
        np.float32(-1e9).tobytes(), np.float32(-40_000).tobytes()
    )
    path.write_bytes(patched_bytes + b"\x12\x02\x18\x01")
    texts = [text for _, text in load_sample_documents(sample_dir)]
    texts += [text for text in EDGE_CASE_TEXTS if text and "▁" not in text]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert PieceModel(str(path)).encode(pa.array(texts)).to_pylist() == expected


def test_sample_pieces_decode_with_sentencepiece(spark, sample_dir):
    processor = piece_scores()[0]
    encoded_rows = queries.encoded_pieces(spark, sample_dir).collect()
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in encoded_rows)
    assert sorted(
        (r.doc_id, processor.decode(r.ids)) for r in encoded_rows
    ) == load_sample_documents(sample_dir)


def test_piece_encoding_round_trips_edge_case_rows(spark):
    encoded_df = encode_pieces(
        make_documents_df(spark, make_edge_case_rows()), piece_model(), verify=True
    )
    decoded_df = decode_pieces(
        encoded_df.filter("round_trip AND n_tokens = size(ids)"), piece_model()
    )
    assert collect_row_counts(decoded_df, "doc_id", "text") == Counter(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )


def test_decode_pieces_accepts_externally_encoded_ids(spark):
    processor = piece_scores()[0]
    texts = [text for text in EDGE_CASE_TEXTS if text and "▁" not in text]
    id_lists = [[1, *processor.encode(text), 2] for text in texts] + [
        None,
        [None],
        [3 + 0xFF],
    ]
    encoded_df = spark.createDataFrame(
        [(token_ids,) for token_ids in id_lists], "ids array<bigint>"
    )
    decoded_texts = [
        row.text for row in decode_pieces(encoded_df, piece_model()).collect()
    ]
    assert decoded_texts == [*texts, "", "", "\ufffd"]


def test_empty_input_produces_empty_output(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    path = str(tmp_path / "tokens")
    write_token_files(
        empty_df, path, resolve_tokenizer_path(queries.WORD_BPE), end_id=2
    )
    assert read_token_files(spark, path).collect() == []
    assert (
        with_token_counts(empty_df, resolve_tokenizer_path(queries.BYTE_BPE)).collect()
        == []
    )
    assert (
        decode_pieces(encode_pieces(empty_df, piece_model()), piece_model()).collect()
        == []
    )
