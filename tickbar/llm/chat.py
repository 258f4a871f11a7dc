"""Chat formatting: conversations to token sequences with a loss mask.

Every role and text is encoded by itself and set between reserved ids, so
nothing that a user writes can become a turn mark.  The same holds for the
formatted text: control strings inside a text are escaped, and can be read
back.  The mask comes from a running sum over the edges of assistant texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbar.llm.bpe import Encoder, Vocabulary, decode

# Before the role, between role and text, and after the text.  Their ids
# follow those of the vocabulary.
CONTROLS = ("### ", ": ", "</turn>\n")
ESCAPED = re.compile(r"(\\*)(### |</turn>)")
READ_BACK = re.compile(r"\\(\\*)(### |</turn>)")


def escape(text: str) -> str:
    """One more backslash before every control string."""
    return ESCAPED.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return READ_BACK.sub(r"\1\2", text)


def _ties_by_text(turns: list[dict], vocabulary: Vocabulary) -> Iterator[dict]:
    """Sorted turns with those of equal turn and role put in the order of
    their texts.  Texts are decoded for such ties only, so that they needn't be
    shuffled beside their tokens."""
    for _, tied in groupby(turns, key=itemgetter("turn", "role")):
        tied = list(tied)
        if len(tied) > 1:
            tied.sort(key=lambda turn: unescape(decode(turn["text_ids"], vocabulary)))
        yield from tied


def format_conversations(turns: DataFrame, vocabulary: bytes) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) to one row (conv_id, ids, loss)
    per conversation: token ids (unsigned 32-bit, little-endian) and one byte
    for each, 1 where an assistant's text is to be learnt.

    Turns follow ``turn``, null first; equal ones their role and text, and
    repeated rows stay.  Null roles and texts count as empty.  A conversation
    is one sequence, so it has to fit into one task's memory.
    """
    shared = turns.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(shared.value))
        # Contents are plain text: a special token spelled out in one stays text.
        encoder.pieces = encoder.cut
        for batch in batches:
            roles, texts = ([escape(t.as_py() or "") for t in batch[name]] for name in ("role", "text"))
            ids = [pa.array(encoder.encode(t), pa.binary()) for t in (roles, texts)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], batch["role"], *ids],
                                             ["conv_id", "turn", "role", "role_ids", "text_ids"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(shared.value)
        first = known.size
        before, between, after = (np.array([first + k], "<u4") for k in range(len(CONTROLS)))
        for batch in batches:
            sequences, masks = [], []
            for turns in batch["turns"].to_pylist():
                parts, edges, at = [], [], 0
                for turn in _ties_by_text(turns, known):
                    role, text = (np.frombuffer(turn[k], "<u4") for k in ("role_ids", "text_ids"))
                    parts += [before, role, between, text, after]
                    if turn["role"] == "assistant":
                        edges.append((at + len(role) + 2, at + len(role) + 2 + len(text)))
                    at += len(role) + len(text) + 3
                steps = np.zeros(at + 1, dtype=np.int8)
                for a, z in edges:
                    steps[a] += 1
                    steps[z] -= 1
                sequences.append(np.concatenate(parts).tobytes())
                masks.append(np.cumsum(steps[:-1], dtype=np.int8).tobytes())
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(sequences, pa.binary()),
                                              pa.array(masks, pa.binary())], ["conv_id", "ids", "loss"])

    encoded = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                           "role", "text").mapInArrow(
        encode, "conv_id long, turn long, role string, role_ids binary, text_ids binary")
    whole = encoded.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "role_ids", "text_ids"))).alias("turns"))
    return whole.mapInArrow(assemble, "conv_id long, ids binary, loss binary")


def read_conversations(formatted: DataFrame, vocabulary: bytes) -> DataFrame:
    """Formatted conversations read back: conv_id, turns (role, text), learnt
    (the texts under the loss mask) and formatted (the sequence as text)."""
    shared = formatted.sparkSession.sparkContext.broadcast(vocabulary)
    kinds = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(shared.value)
        first = known.size
        known.tokens += [c.encode() for c in CONTROLS]
        for batch in batches:
            turns, learnt, texts = [], [], []
            for ids, loss in zip(batch["ids"], batch["loss"]):
                ids, loss = np.frombuffer(ids.as_py(), "<u4"), np.frombuffer(loss.as_py(), np.int8)
                marks = [np.flatnonzero(ids == first + k) for k in range(len(CONTROLS))]
                turns.append([{"role": unescape(decode(ids[a + 1:b].tobytes(), known)),
                               "text": unescape(decode(ids[b + 1:c].tobytes(), known))} for a, b, c in zip(*marks)])
                edges = np.flatnonzero(np.diff(loss, prepend=0, append=0))
                learnt.append([unescape(decode(ids[a:z].tobytes(), known)) for a, z in zip(edges[::2], edges[1::2])])
                texts.append(decode(ids.tobytes(), known))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(turns, kinds), pa.array(learnt, pa.list_(pa.string())),
                 pa.array(texts, pa.string())], ["conv_id", "turns", "learnt", "formatted"])

    return formatted.mapInArrow(
        read, "conv_id long, turns array<struct<role: string, text: string>>, learnt array<string>, formatted string")


def conversation_digests(turns: DataFrame, vocabulary: bytes) -> DataFrame:
    """Format all conversations, read them back, and digest what was read."""
    back = read_conversations(format_conversations(turns, vocabulary), vocabulary)
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
