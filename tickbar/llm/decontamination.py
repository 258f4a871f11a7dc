"""Benchmark decontamination: find test items inside training documents.

Every run of ten consecutive words of a benchmark item is a window.  The
windows' hashes are broadcast as a sorted set, with the items' words; each
document's own windows are looked up there, and a hit counts once its words
equal the item's.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbar.llm.words import ALNUM_WORDS, Words, split_words, window_hashes

WINDOW = 10
# Largest window table broadcast at once; a larger benchmark takes several
# scans.  A byte of item text takes up to 11 bytes there: itself, and half a
# word's share of hashes and positions.  An item is never cut.
BROADCAST_BYTES = 64 << 20
BYTES_PER_TEXT_BYTE = 11

MARKED = "doc_id long, text string, n_words long, spans array<int>, items array<string>"

# Item ids, the fields of their ``Words``, and by window length the sorted hashes and first words of all windows.
Windows = tuple[list[str | None], tuple[np.ndarray, ...], dict[int, tuple[np.ndarray, np.ndarray]]]


def item_windows(rows: list[tuple[str | None, str | None]], length: int) -> Windows:
    """The windows of some items (id, text).  An item with fewer words than a
    window is one window by itself."""
    none = np.zeros(0, dtype=np.int32)
    data, starts, ends, first = [none.astype(np.uint8)], [none], [none], [none]
    hashes, places = defaultdict(list), defaultdict(list)
    n_words = n_bytes = 0
    for _, words in split_words(pa.array([text for _, text in rows], pa.string()), ALNUM_WORDS):
        for a, z in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            size = min(length, z - a)
            if size:
                hashes[size].append(window_hashes(words.hashes[a:z], size))
                places[size].append(np.arange(a, z - size + 1, dtype=np.int32) + n_words)
        data.append(words.data)
        starts.append((words.starts + n_bytes).astype(np.int32))
        ends.append((words.ends + n_bytes).astype(np.int32))
        first.append((words.first[:-1] + n_words).astype(np.int32))
        n_words, n_bytes = n_words + len(words.starts), n_bytes + len(words.data)
    windows = {}
    for size in hashes:
        codes = np.concatenate(hashes[size])
        order = np.argsort(codes, kind="stable")
        windows[size] = codes[order], np.concatenate(places[size])[order]
    fields = *map(np.concatenate, (data, starts, ends)), none, np.concatenate(first), none
    return [item for item, _ in rows], fields, windows


def _benchmark_blocks(benchmark: DataFrame, length: int) -> Iterator[Windows]:
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        size = len((row["text"] or "").encode()) * BYTES_PER_TEXT_BYTE
        if block and held + size > BROADCAST_BYTES:
            yield item_windows(block, length)
            block, held = [], 0
        block.append(tuple(row))
        held += size
    yield item_windows(block, length)


def mark_windows(batch: pa.RecordBatch, windows: Windows) -> pa.RecordBatch:
    """Add the hits of these windows to a batch of MARKED rows.  ``spans``
    lists the first word of each hit run and the word after it, in turn."""
    names, fields, known_windows = windows
    item_words = Words(*fields)
    old_spans, old_items = batch["spans"].to_pylist(), batch["items"].to_pylist()
    counts, spans, items = [], [], []
    for at, words in split_words(batch["text"], ALNUM_WORDS):
        # Word k of text t has slot k + t, so that each text ends with a slot of its own.
        edges = np.zeros(len(words.hashes) + len(words.first) - 1, dtype=np.int64)
        found: dict[int, set] = defaultdict(set)
        for size, (known, places) in known_windows.items():
            codes = window_hashes(words.hashes, size)
            low = np.searchsorted(known, codes)
            hits = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == codes)
            high = np.searchsorted(known, codes[hits], side="right")
            texts = np.searchsorted(words.first, hits, side="right") - 1
            for k, text, a, z in zip(hits.tolist(), texts.tolist(), low[hits].tolist(), high.tolist()):
                if k + size <= words.first[text + 1]:
                    window = words.text(k, size)
                    same = [p for p in places[a:z].tolist() if item_words.text(p, size) == window]
                    if same:
                        edges[k + text] += 1
                        edges[k + text + size] -= 1
                        found[text].update(names[i] for i in np.searchsorted(item_words.first, same, side="right") - 1)
        for text, (a, z) in enumerate(zip(words.first[:-1], words.first[1:])):
            counts.append(z - a)
            before = old_spans[at + text]
            if text not in found:
                spans.append(before)
                items.append(old_items[at + text])
                continue
            own = edges[a + text:z + text + 1]
            np.add.at(own, before[::2], 1)
            np.add.at(own, before[1::2], -1)
            covered = np.concatenate([[False], np.cumsum(own)[:-1] > 0, [False]])
            spans.append(np.flatnonzero(covered[1:] != covered[:-1]).tolist())
            items.append(sorted({*old_items[at + text], *(i for i in found[text] if i is not None)}))
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], batch["text"], pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.int32())),
         pa.array(items, pa.list_(pa.string()))], ["doc_id", "text", "n_words", "spans", "items"])


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text) with n_words, spans (word positions of the hit
    runs) and items (sorted ids of the items found, as strings).

    Words are runs of digits, ASCII letters in either case and non-ASCII
    characters.  Null texts have no words and hit nothing; an empty benchmark
    marks nothing; items that share an id count as one.
    """
    spark = docs.sparkSession
    marked = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                         F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for block in _benchmark_blocks(benchmark, length):
        shared = spark.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield mark_windows(batch, shared.value)

        marked = marked.mapInArrow(scan, MARKED)
    return marked


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """The rows, with all their columns, whose text holds no benchmark window."""
    for block in _benchmark_blocks(benchmark, length):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                none = pa.array([[]] * len(batch), pa.list_(pa.int32()))
                marked = mark_windows(pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text"], none, none], ["doc_id", "text", "spans", "items"]), shared.value)
                yield batch.filter(pc.equal(pc.list_value_length(marked["spans"]), 0))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def remove_spans(marked: DataFrame) -> DataFrame:
    """(doc_id, text) of ``contamination`` with the hit words cut out of the texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch["text"].to_pylist(), batch["spans"].to_pylist()
            for at, words in split_words(batch["text"], ALNUM_WORDS):
                for k, first in enumerate(words.first[:-1]):
                    if spans[at + k]:
                        edges = [0]
                        for a, z in zip(spans[at + k][::2], spans[at + k][1::2]):
                            edges += [words.starts[first + a] - words.offsets[k], words.ends[first + z - 1] - words.offsets[k]]
                        data = texts[at + k].encode()
                        edges.append(len(data))
                        texts[at + k] = b"".join(data[a:z] for a, z in zip(edges[::2], edges[1::2])).decode()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return marked.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, text string")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    marked = contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.expr("aggregate(spans, 0L, (n, x) -> x - n)")  # ends minus starts
    return marked.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                         (F.size("spans") > 0).alias("contaminated"))
