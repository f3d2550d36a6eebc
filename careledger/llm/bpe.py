"""Byte-level BPE encoding and decoding of a corpus.

Documents are cut into words (an optional white-space character and the run of
other characters after it).  The tokenizer's split pattern never joins
characters across such a cut, so a word has the same ids wherever it stands.

Encoding runs in three steps that Spark shuffles between:

1. each document chunk lists its distinct words, dealt out by word;
2. each distinct word of the corpus is encoded once, in the one partition that
   gathers it, and its ids go back to the chunks that asked;
3. each chunk's documents are cut again and their ids put together in order.

A frequent word travels once per chunk, not once per occurrence.  Decoding
looks every id up in the table of token bytes, which is as large as the
vocabulary.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm.columns import schema_with

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORD = regex.compile(r"\s?\S+|\s+(?!\S)")
_SPACED_OUT = re.compile(r"\s\s|\s\Z|\0")
_BREAK, _NULL = b"\xff", b"\xfe"  # never part of UTF-8 text
PACKED_BYTES = 1 << 20
CHUNK_DOCUMENTS = 4096
DECODED_ROWS = 500  # documents that a task hands back at a time
WORD_LISTS = 64  # lists of words that a chunk sends out, at least
_SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACES = re.compile(f"[{_SPACES}]{{1000}}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def tokenizer(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def cut(text: str) -> list[str]:
    """The words of a text, which joined together are the text.

    Where no two white-space characters meet, cutting before each space is
    enough; other texts take the slower general pattern.
    """
    if _SPACED_OUT.search(text):
        return _WORD.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def word_ids(encoder: tiktoken.Encoding, word: str) -> list[int]:
    """The ids of one word.

    White space alone is one match of the split pattern.  It is encoded as
    such, since searching a very long run for matches makes the library fail.
    """
    return encoder.encode_ordinary(word) if word.strip(_SPACES) else encoder._encode_single_piece(word) if word else []


def text_length(encoder: tiktoken.Encoding, text: str) -> int:
    """The number of ids of a whole text."""
    if _LONG_SPACES.search(text):
        return sum(len(word_ids(encoder, word)) for word in cut(text))
    return len(encoder.encode_ordinary(text))


def lists_for(documents: int) -> int:
    """How many lists of words suit a corpus: the words of one list are encoded, and held, together."""
    return max(WORD_LISTS, documents // CHUNK_DOCUMENTS)


def encode(documents: DataFrame, ranks: dict[bytes, int], text: str = "text", id_column: str = "doc_id", word_lists: int = WORD_LISTS) -> DataFrame:
    """``documents`` with ``token_ids`` (array of int): the ids of each whole text.

    A null or empty text has no ids.  ``id_column`` only groups documents that
    stand together into chunks; it may be of any type, repeat or be null.  All
    columns stay, but a column named ``token_ids`` is replaced.  Pass
    :func:`lists_for` as ``word_lists`` for a large corpus: words are encoded in
    at most so many tasks.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    kept = documents.drop("token_ids")
    without_id = -1 - F.pmod(F.xxhash64(text), F.lit(16 * word_lists))
    number = F.col(id_column).cast("string").try_cast("long")
    chunk = F.coalesce(F.floor(number / CHUNK_DOCUMENTS).cast("long"), without_id)
    lists = kept.select(chunk.alias("chunk"), F.col(text).alias("text")).mapInArrow(
        _distinct_words(word_lists), "chunk long, bucket int, words binary"
    )
    encoded = lists.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _encode_words(shared), "chunk long, words binary, ids binary"
    )
    others = [F.col(f"`{c}`") for c in kept.columns if c != text]
    rows = kept.select(chunk.alias("chunk"), F.struct(*others or [F.lit(0).alias("none")]).alias("row"), F.col(text).alias("text"))
    row_type = rows.schema["row"].dataType.simpleString()
    packed = rows.mapInArrow(_pack_texts, f"chunk long, rows array<{row_type}>, texts binary")
    none = F.lit(None)
    both = encoded.select("chunk", F.lit(0).alias("kind"), "words", "ids", none.cast(f"array<{row_type}>").alias("rows")).union(
        packed.select("chunk", F.lit(1), "texts", none.cast("binary"), "rows")
    )
    out = both.repartition("chunk").sortWithinPartitions("chunk", "kind").mapInArrow(
        _assemble, f"row {row_type}, text string, token_ids array<int>"
    )
    fields = [F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in kept.columns]
    return out.select(*fields, "token_ids")


def _by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with the documents of each chunk together, whatever order the table has."""
    for batch in batches:
        yield batch.take(pa.array(np.argsort(batch["chunk"].to_numpy(), kind="stable")))


def _distinct_words(word_lists: int):
    """The distinct words of each run of documents of one chunk, in lists by word."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()
        current, size = None, 0

        def lists() -> pa.RecordBatch:
            by_bucket: dict[int, list[bytes]] = {}
            for word in seen:
                encoded = word.encode()
                by_bucket.setdefault(zlib.crc32(encoded) % word_lists, []).append(encoded)
            packer = zstandard.ZstdCompressor()
            return pa.record_batch(
                {
                    "chunk": pa.array([current] * len(by_bucket), pa.int64()),
                    "bucket": pa.array(list(by_bucket), pa.int32()),
                    "words": pa.array([packer.compress(_BREAK.join(sorted(x))) for x in by_bucket.values()], pa.binary()),
                }
            )

        for batch in _by_chunk(batches):
            for chunk, text in zip(batch["chunk"].to_pylist(), batch["text"], strict=True):
                if seen and (chunk != current or size > 2_000_000):
                    yield lists()
                    seen, size = set(), 0
                current = chunk
                found = cut(text.as_py() or "")
                before = len(seen)
                seen.update(found)
                size += len(seen) - before
        if seen:
            yield lists()

    return distinct


def _encode_words(ranks):
    def encode_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known, current = tokenizer(ranks.value), {}, None
        packer, reader = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()
        for batch in batches:
            replies = []
            for bucket, packed in zip(batch["bucket"].to_pylist(), batch["words"].to_pylist(), strict=True):
                if bucket != current:
                    current, known = bucket, {}  # no other list holds these words
                words = reader.decompress(packed).split(_BREAK)
                for word in words:
                    if word not in known:
                        known[word] = array("I", word_ids(encoder, word.decode())).tobytes()
                ids = [known[word] for word in words]
                lengths = np.fromiter(map(len, ids), np.uint32, len(ids))
                replies.append(packer.compress((lengths // 4).astype(np.uint32).tobytes() + b"".join(ids)))
            yield pa.record_batch({"chunk": batch["chunk"], "words": batch["words"], "ids": pa.array(replies, pa.binary())})

    return encode_lists


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of documents of one chunk, with their texts compressed together for the shuffle."""
    packer = zstandard.ZstdCompressor()
    for batch in _by_chunk(batches):
        chunks = batch["chunk"].to_numpy()
        starts, texts, packed, size = [0], [], [], 0
        for place, text in enumerate(batch["text"]):
            if texts and (chunks[place] != chunks[place - 1] or size > PACKED_BYTES):
                packed.append(packer.compress(_BREAK.join(texts)))
                starts.append(place)
                texts, size = [], 0
            texts.append(text.as_buffer().to_pybytes() if text.is_valid else _NULL)
            size += len(texts[-1])
        if texts:
            packed.append(packer.compress(_BREAK.join(texts)))
            rows = pa.ListArray.from_arrays(pa.array([*starts, len(batch)], pa.int32()), batch["row"])
            yield pa.record_batch({"chunk": pa.array(chunks[starts]), "rows": rows, "texts": pa.array(packed, pa.binary())})


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put documents' ids together; rows come by chunk, its words before its documents."""
    reader = zstandard.ZstdDecompressor()
    current, ids = None, {}
    for batch in batches:
        for i, (chunk, kind) in enumerate(zip(batch["chunk"].to_pylist(), batch["kind"].to_pylist(), strict=True)):
            if chunk != current:
                current, ids = chunk, {}
            parts = reader.decompress(batch["words"][i].as_buffer()).split(_BREAK)
            if kind == 0:
                raw = reader.decompress(batch["ids"][i].as_buffer())
                ends = (np.cumsum(np.frombuffer(raw, np.uint32, len(parts)), dtype=np.int64) * 4 + 4 * len(parts)).tolist()
                starts = itertools.chain((4 * len(parts),), ends)
                ids.update(zip(map(bytes.decode, parts), (raw[a:b] for a, b in zip(starts, ends, strict=False)), strict=True))
                continue
            texts = [None if x == _NULL else x.decode() for x in parts]
            tokens = [np.frombuffer(b"".join(map(ids.__getitem__, cut(x or ""))), np.int32) for x in texts]
            yield pa.record_batch({"row": batch["rows"][i].values, "text": pa.array(texts, pa.string()), "token_ids": _lists(tokens)})


def _lists(tokens: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in tokens], dtype=np.int64))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(tokens) if tokens else np.zeros(0, np.int32)))


class TokenBytes:
    """The table of token bytes, laid end to end."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(x) for x in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def join(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.bytes[shift + np.arange(len(shift))].tobytes()


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded`` (binary): the bytes its ``token_ids`` stand for.

    Each id is looked up in the table of token bytes.  Null ids give null; an
    id outside the vocabulary fails the job.  A column named ``decoded`` is
    replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TokenBytes(shared.value)
        for batch in batches:
            for first in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(first, DECODED_ROWS)
                out = [table.join(x.values.to_numpy()) if x.is_valid else None for x in part["token_ids"]]
                yield part.append_column("decoded", pa.array(out, pa.binary()))

    kept = encoded.drop("decoded")
    return kept.mapInArrow(joined, schema_with(kept, "decoded binary"))


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
