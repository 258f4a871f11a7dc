"""Byte-pair encoding and decoding with a given vocabulary file.

Texts are cut into pieces; the pieces not met before are encoded together.
Their symbols lie in one flat array, and each round merges, in every piece at
once, the pair of neighbours with the lowest rank, found by binary search in
the sorted keys of all known pairs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The public split pattern of byte-level vocabularies.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_PIECES = 300_000
SLICE_CHARS = 1 << 20          # text cut into pieces at once
NO_RANK = np.iinfo(np.int64).max


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    itself where printable, else the next one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a byte-level tokenizer file, given its content."""

    def __init__(self, content: bytes):
        parsed = json.loads(content)
        ids = parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        to_byte = _byte_characters()
        self.tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for text, token in ids.items():
            self.tokens[token] = bytes(to_byte[c] for c in text)
        for text, token in self.special.items():
            self.tokens[token] = text.encode()
        self.size = len(self.tokens)
        self.of_byte = np.zeros(256, dtype=np.int64)
        for char, byte in to_byte.items():
            self.of_byte[byte] = ids[char]
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], dtype=np.int64)
        self.order = np.argsort(keys)          # the rank of each sorted key
        self.keys = keys[self.order]
        self.merged = np.array([ids[a + b] for a, b in merges], dtype=np.int64)[self.order]


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """The ids of each piece, as little-endian unsigned 32-bit integers."""
    out = [b""] * len(pieces)
    alive = np.array([k for k, p in enumerate(pieces) if p], dtype=np.int64)
    symbols = vocabulary.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    lengths = np.array([len(pieces[k]) for k in alive], dtype=np.int64)
    while len(alive):
        starts = np.cumsum(lengths) - lengths
        keys = np.append(symbols[:-1] * vocabulary.size + symbols[1:], -1)
        keys[starts[1:] - 1] = -1              # no pair across pieces
        near = np.minimum(np.searchsorted(vocabulary.keys, keys), len(vocabulary.keys) - 1)
        ranks = np.where(vocabulary.keys[near] == keys, vocabulary.order[near], NO_RANK)
        lowest = np.minimum.reduceat(ranks, starts)
        done = lowest == NO_RANK
        for k, a, n in zip(alive[done].tolist(), starts[done].tolist(), lengths[done].tolist()):
            out[k] = symbols[a:a + n].astype("<u4").tobytes()
        at = np.flatnonzero((ranks == np.repeat(lowest, lengths)) & (ranks != NO_RANK))
        # Of overlapping equal pairs (aaa), take every other one from the left.
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
        symbols[at] = vocabulary.merged[near[at]]
        keep = np.repeat(~done, lengths)
        keep[at + 1] = False
        lengths = np.add.reduceat(keep.astype(np.int64), starts)[~done]
        symbols, alive = symbols[keep], alive[~done]
    return out


class Encoder:
    """Encodes texts and remembers the pieces it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.cut = regex.compile(PIECES).findall
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """Special tokens in the text stay whole."""
        out, at = [], 0
        for m in self.special.finditer(text):
            out += self.cut(text[at:m.start()])
            out.append(m[0])
            at = m.end()
        return out + self.cut(text[at:]) if at else self.cut(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self.pieces(t) for t in texts]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        if not self.known:
            self.known |= {t: np.array([k], "<u4").tobytes() for t, k in self.vocabulary.special.items()}
        new = list(set().union(*cut).difference(self.known))
        self.known.update(zip(new, encode_pieces([p.encode() for p in new], self.vocabulary)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


def decode(ids: bytes, vocabulary: Vocabulary) -> str:
    """Text of the ids; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about SLICE_CHARS, with the index of the first."""
    first, run, held = 0, [], 0
    for k, text in enumerate(texts):
        run.append(text.as_py() or "")
        held += len(run[-1])
        if held >= SLICE_CHARS:
            yield first, run
            first, run, held = k + 1, [], 0
    if run:
        yield first, run


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """(doc_id, text) to (doc_id, ids); ids as in ``encode_pieces``, empty for
    null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(shared.value))
        for batch in batches:
            for first, texts in _slices(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)),
                                                  pa.array(encoder.encode(texts), pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """(doc_id, ids) with the decoded text added."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(shared.value)
        for batch in batches:
            texts = [decode(ids.as_py(), known) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def vocabulary_file(folder: str | None = None) -> bytes:
    """The content of the byte-level tokenizer file in ``folder``, by default
    the folder that the environment variable TOKENIZER_DIR names.  Only the
    driver reads it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token counts and digests."""
    vocabulary = vocabulary_file()
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
    return decode_documents(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
