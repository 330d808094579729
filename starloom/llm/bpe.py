"""Byte-level BPE with sentencepiece: encode texts to token ids and decode them again.

A ``.tiktoken`` rank file lists byte strings by merge rank.  The same
vocabulary is written here as a sentencepiece BPE model: each byte becomes one
printable character, each entry one piece whose score is its negative rank, and
normalisation is switched off.  Merging the best-scored pair first is then
merging the lowest rank first.  Texts are split into pre-tokens by ``PATTERN``
before merging, so no token crosses a pre-token.

Null texts count as empty and give no ids.  Special tokens never occur.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How texts split into pre-tokens.  White space is spelled out because ``\s``
#: also takes the separators U+001C to U+001F in Python.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

#: A blank between white space, or between white space and the end: it may lie within a pre-token.
AMBIGUOUS_BLANK = re.compile(rf"[{SPACE}] (?:[{SPACE}]|\Z)")

#: Chunks of text whose ids a worker remembers.
REMEMBERED = 400_000

#: Texts encoded together, so that their new chunks take one call.
TEXTS_AT_ONCE = 200

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_ranks(data: bytes) -> list[bytes]:
    """Vocabulary entries of a ``.tiktoken`` file by rank."""
    ranks = dict((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, data.splitlines()))
    return [ranks[i] for i in range(len(ranks))]


def byte_characters() -> list[str]:
    """One printable character for each byte, none of them white space."""
    return [chr(b) if 33 <= b <= 126 else chr(0x100 + b) for b in range(256)]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field; lengths and numbers below 2**28."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model; the id of a piece is its rank plus one."""
    chars = byte_characters()
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    pieces = b"".join(
        _field(1, _field(1, "".join(chars[b] for b in token).encode()) + _field(2, float(-rank)) + _field(3, 1))
        for rank, token in enumerate(vocabulary)
    )
    # Trainer: BPE, vocabulary size, unknown piece 0, no begin, end or padding pieces.
    absent = 2**64 - 1
    trainer = _field(3, 2) + _field(4, len(vocabulary) + 1) + _field(40, 0)
    trainer += b"".join(_field(n, absent) for n in (41, 42, 43))
    # Normaliser: identity, no dummy prefix, no change of white space.
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return unknown + pieces + _field(2, trainer) + _field(3, normaliser)


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: list[bytes]):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(vocabulary))
        self.split = regex.compile(PATTERN).findall
        self.characters = dict(enumerate(byte_characters()))
        self.known: dict[str, bytes] = {}
        self.flat = np.frombuffer(b"".join(vocabulary), dtype=np.uint8)
        self.sizes = np.array([len(token) for token in vocabulary])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def chunks(self, text: str) -> list[str]:
        """Parts of a text that hold whole pre-tokens: what lies between blanks, with the blank before it.

        A pre-token starts at every blank next to something else than white
        space.  Texts with other blanks are split into single pre-tokens.
        """
        if AMBIGUOUS_BLANK.search(text):
            return self.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + part for part in rest]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        chunks = [self.chunks(text) for text in texts]
        new = list(set().union(*chunks).difference(self.known))
        self.known.update(zip(new, self._merge(new), strict=True))
        ids = [b"".join(map(self.known.__getitem__, own)) for own in chunks]
        if len(self.known) > REMEMBERED:
            for chunk in new:
                del self.known[chunk]
        return ids

    def _merge(self, chunks: list[str]) -> list[bytes]:
        if not chunks:
            return []
        tokens = [self.split(chunk) for chunk in chunks]
        # No UTF-8 text holds the byte 255, so it can separate pre-tokens while all are mapped at once.
        mapped = b"\xff".join(map(str.encode, chain.from_iterable(tokens))).decode("latin-1").translate(self.characters)
        pieces = self.model.encode(mapped.split(self.characters[255]), num_threads=1)
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        ids = (np.fromiter(chain.from_iterable(pieces), dtype="<u4", count=sizes.sum()) - np.uint32(1)).tobytes()
        last = np.cumsum([len(own) for own in tokens])
        ends = [0, *(4 * np.append(0, np.cumsum(sizes))[last]).tolist()]
        return [ids[a:b] for a, b in zip(ends, ends[1:], strict=False)]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        ranks = np.frombuffer(ids, dtype="<u4")
        sizes = self.sizes[ranks]
        shift = self.starts[ranks] - (np.cumsum(sizes) - sizes)
        return self.flat[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> ByteBpe:
    return ByteBpe(read_ranks(ranks))


def encode_documents(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit) and ``decoded`` bytes of every text.

    ``ranks`` is the content of a ``.tiktoken`` file.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(shared.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = bpe.encode([text or "" for text in part.column(1).to_pylist()])
                decoded = pa.array(map(bpe.decode, ids), pa.binary())
                columns = [part.column(0), pa.array(ids, pa.binary()), decoded]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def vocabulary_file(folder: str | None = None) -> bytes:
    """The multilingual rank file in a folder of tokenizers, by default ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


def token_digests(encoded: DataFrame) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded bytes, from :func:`encode_documents`."""
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def bpe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document in ``documents.parquet``."""
    return token_digests(encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary_file()))
