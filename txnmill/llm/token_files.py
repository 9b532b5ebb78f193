"""Read and write a tokenized corpus as entropy-coded blocks, ordered by ``doc_id``.

A token directory contains ``blocks/shard=N/``, where each row is an independent rANS block of whole
documents with its corpus offset, and ``frequencies/``, the frequency table shared by all blocks.
The table is written last, so a directory without it is incomplete. Parquet is only the container
format: it lets Spark commit the files to any storage system and split them across tasks.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from txnmill.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    to_binary,
    to_lists,
)
from txnmill.llm.ranges import IdRanges, array_literal
from txnmill.llm.rans import (
    EncodedBlock,
    CorruptBlockError,
    FrequencyTable,
    encode_block,
)
from txnmill.llm.storage import store
from txnmill.llm.tasks import CHUNK_BYTES, with_batch_columns, map_batches
from txnmill.llm.words import WordEncodingCache, Words
from txnmill.sources.files import escape_glob, join

BLOCK_TOKENS = 2 * 1024**2
SHARD_TEXT_BYTES = 64 * 1024**2

_INDEX_SCHEMA = "shard int, start bigint, doc_ids array<bigint>, lengths array<int>"
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 16 * 1024**2,
    "parquet.enable.dictionary": False,
}
_WORDS_PER_CALL, _WORDS_PER_LINE = 2048, 32
_ID_LIST_TYPE = pa.list_(pa.int32())

# Config of a tokenizer that normalizes case and whitespace and splits at word boundaries.
_CASELESS_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_SPLIT_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}


def _find_last_single_token_word(tokenizer: Tokenizer) -> tuple[bytes, int] | None:
    """Return the last vocabulary word that encodes to a single token, and its id."""
    for token_id in reversed(range(tokenizer.get_vocab_size())):
        word = re.match("[a-z]*", tokenizer.id_to_token(token_id) or "")[0]
        if tokenizer.encode(word, add_special_tokens=False).ids == [token_id]:
            return word.encode(), token_id
    return None


def _split_normalized_words(texts: pa.Array) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return per-text offsets and the words, normalized to improve the cache hit rate.

    An initial capital followed by a lowercase letter is lowercased, and a period or comma after a
    lowercase letter starts a new word.
    """
    words = Words(texts)
    offsets, data = from_binary(words.values())
    data = data.copy()
    starts = offsets[:-1][words.lengths > 1]
    starts = starts[data[starts] - ord("A") < 26]
    data[starts[data[starts + 1] - ord("a") < 26]] += ord("a") - ord("A")
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        data[:-1] - ord("a") < 26
    )
    is_split[offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return np.searchsorted(split_offsets, offsets[words.offsets]), to_binary(
        split_offsets, data
    )


def _supports_word_caching(config: dict) -> bool:
    """Check whether encoding ``_split_normalized_words`` word by word preserves a text's ids.

    If so, each distinct word only needs to be encoded once.
    """
    added_tokens = (token["content"] for token in config["added_tokens"])
    return (
        config["normalizer"] == _CASELESS_NORMALIZER
        and config["pre_tokenizer"] == _WORD_PRE_TOKENIZER
        and not config["model"].get("dropout")
        and not any(re.search(r"^\w|[\s.,]", token) for token in added_tokens)
    )


class TextEncoder:
    """Encodes batches of texts with a tokenizer file, returning each text's ids as packed bytes."""

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text("utf-8")
        self._end_id = end_id
        tokenizer = Tokenizer.from_str(self._definition)
        self.n_ids = max(end_id, *tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        self._separator = _find_last_single_token_word(tokenizer)
        self._by_word = bool(self._separator) and _supports_word_caching(
            json.loads(self._definition)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = json.loads(self._definition)["model"]
        if self._by_word and model.pop("type") == "BPE":
            # Disable the BPE cache: each word is encoded only once, so it would just add overhead.
            pairs = (
                pair.split(" ") if isinstance(pair, str) else pair
                for pair in model["merges"]
            )
            options = {
                name: value for name, value in model.items() if value is not None
            }
            tokenizer.model = BPE(
                **options | {"merges": [*map(tuple, pairs)]}, cache_capacity=0
            )
        return tokenizer

    @cached_property
    def _memo(self) -> WordEncodingCache:
        return WordEncodingCache(self._encode_words, capacity=1_200_000)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in bulk by joining them into lines, with a rare word as the delimiter."""
        separator, separator_id = self._separator
        parts = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            delimited = pc.binary_join_element_wise(batch, separator, b"", b" ")
            offsets, data = from_binary(delimited)
            lines = to_binary(
                np.append(offsets[:-1:_WORDS_PER_LINE], offsets[-1]), data
            )
            ids = self._encode_each(lines).flatten().to_numpy()
            ends = np.flatnonzero(ids == separator_id)
            if len(ends) == len(batch):
                offsets = np.append(0, ends - np.arange(len(ends)))
                parts.append(to_lists(offsets, np.delete(ids, ends)))
            else:
                parts.append(self._encode_each(batch))
        return pa.concat_arrays(parts)

    def __call__(self, texts: pa.Array) -> dict:
        if self._by_word:
            text_offsets, words = _split_normalized_words(texts)
            offsets, ids = from_lists(self._memo(words))
            offsets = offsets[text_offsets]
        else:
            offsets, ids = from_lists(self._encode_each(texts.fill_null("")))
        ids = np.insert(ids.astype(self.id_type), offsets[1:], self._end_id)
        offsets = (offsets + np.arange(len(offsets))) * self.id_type.itemsize
        return {"ids": to_binary(offsets, ids)}


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Group sorted documents into raw blocks, each with its offset in the shard and id counts."""
    rows = chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    )
    current_shard, start, size, doc_ids, parts = None, 0, 0, [], []
    for shard, doc_id, ids in chain(rows, [(None, None, b"")]):
        if parts and (shard != current_shard or size >= block_tokens):
            raw = b"".join(parts)
            counts = np.bincount(np.frombuffer(raw, id_type))
            used_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "shard": pa.array([current_shard], pa.int32()),
                    "start": pa.array([start], pa.int64()),
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "lengths": pa.array(
                        [[len(part) // id_type.itemsize for part in parts]],
                        pa.list_(pa.int32()),
                    ),
                    "n_tokens": [size],
                    "used": to_lists([0, len(used_ids)], used_ids),
                    "counts": to_lists([0, len(used_ids)], counts[used_ids]),
                    "block": [raw],
                }
            )
            start, size, doc_ids, parts = (
                (start + size if shard == current_shard else 0),
                0,
                [],
                [],
            )
        current_shard = shard
        size = size + len(ids) // id_type.itemsize
        doc_ids.append(doc_id)
        parts.append(ids)


def _compress_blocks(raw: pa.Array, table: FrequencyTable, id_type: np.dtype) -> dict:
    offsets, data = from_binary(raw)
    blocks = np.split(data, offsets[1:-1])
    return {
        "block": pa.array(
            [encode_block(block.view(id_type), table) for block in blocks]
        )
    }


def _to_dense_array(pairs: DataFrame, min_size: int) -> np.ndarray:
    """Collect an (index, value) DataFrame with unique indexes into a dense array."""
    indexes, values = (column.to_numpy() for column in pairs.toArrow().columns)
    dense = np.zeros(max(min_size, indexes.max(initial=0) + 1), np.int64)
    dense[indexes] = values
    return dense


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids to a new token directory.

    Texts are tokenized once and only their ids are shuffled. The frequency table covers the full
    corpus. A null or empty text encodes to just the end id, and a text longer than a block extends
    that block. Rows with a null ``doc_id`` sort first; rows with a duplicate ``doc_id`` are all
    written, ordered by their token ids. Empty input produces a directory with no blocks. Other
    columns are not stored.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_path, end_id)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    shards = IdRanges(docs, SHARD_TEXT_BYTES)
    sorted_docs = (
        with_batch_columns(
            docs, encoder, "ids binary", size=4 * CHUNK_BYTES, release=False
        )
        .select(shards.number().alias("shard"), "doc_id", "ids")
        .repartitionById(len(shards), "shard")
        .sortWithinPartitions("shard", "doc_id", "ids")
    )
    split = partial(
        _split_into_blocks, id_type=encoder.id_type, block_tokens=block_tokens
    )
    schema = f"{_INDEX_SCHEMA}, n_tokens bigint, used array<bigint>, counts array<bigint>, block binary"
    raw = store(
        map_batches(sorted_docs, split, schema, release=False), _LARGE_ROW_WRITE_OPTIONS
    )

    counts = (
        raw.select(F.inline(F.arrays_zip("used", "counts")))
        .groupBy("used")
        .sum("counts")
    )
    table = FrequencyTable.from_counts(_to_dense_array(counts, encoder.n_ids))
    shard_starts = lengths_to_offsets(
        _to_dense_array(raw.groupBy("shard").sum("n_tokens"), len(shards))
    )
    start = array_literal(shard_starts.tolist())[F.col("shard")] + F.col("start")
    indexed = raw.select("shard", start.alias("start"), "doc_ids", "lengths", "block")
    compress = partial(_compress_blocks, table=table, id_type=encoder.id_type)
    blocks = with_batch_columns(
        indexed, compress, "block binary", F.col("block"), release=False
    )
    writer = blocks.sortWithinPartitions("shard", "start").write.partitionBy("shard")
    writer.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(join(path, "blocks"))

    used_ids = np.flatnonzero(table.frequencies)
    rows = pa.table(
        {"id": used_ids, "frequency": table.frequencies[used_ids].astype(np.int64)}
    )
    spark.createDataFrame(rows).coalesce(1).write.parquet(join(path, "frequencies"))


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document in a token directory.

    ``start`` is the document's token offset in the corpus. ``ids`` is an array or, if ``packed``,
    a binary value of little-endian unsigned 32-bit integers. Blocks are decoded in parallel
    without a shuffle. A corrupt block fails the job.
    """
    frequencies = spark.read.parquet(escape_glob(join(path, "frequencies")))
    frequencies = _to_dense_array(frequencies.select("id", "frequency"), 1)
    table = spark.sparkContext.broadcast(FrequencyTable(frequencies))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, block in zip(*batch.columns, strict=True):
                ids = EncodedBlock(block.as_py(), table.value).ids()
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                if offsets[-1] != len(ids):
                    raise CorruptBlockError(
                        "the block does not match the lengths of its documents"
                    )
                ids = ids.view("<i4")
                values = (
                    to_binary(4 * offsets, ids) if packed else to_lists(offsets, ids)
                )
                columns = [
                    doc_ids.values,
                    start.as_py() + offsets[:-1],
                    np.diff(offsets),
                    values,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    reader = spark.read.schema(f"{_INDEX_SCHEMA}, block binary")
    blocks = reader.parquet(escape_glob(join(path, "blocks"))).drop("shard")
    ids_field = "ids binary" if packed else "ids array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, {ids_field}"
    return map_batches(blocks, decode, schema, release=False)
