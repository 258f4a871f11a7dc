"""Secret scan: fixed patterns, and strings that nothing around them explains.

Passwords and keys assigned to a name, access key ids and long hex strings
are found by pattern.  Other secrets have no fixed form, but they are random:
a compressor that has just read the surrounding text and a dictionary of
common identifiers still needs nearly a byte for each of their characters,
while a name or a path costs little.  So every long token in a sensitive
context is compressed with zstandard, primed with that dictionary, and
reported if its marginal bytes come near those of a random string of its
length and alphabet.  A private key between its BEGIN and END lines is one
secret; other wrapped keys are found line by line.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")      # a run's leftmost match is the whole run
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
CONTEXT = re.compile(
    r"auth|bearer|cert|cookie|cred|jwt|key|login|pass|private|pwd|secret|session|signature|token", re.ASCII | re.IGNORECASE)
# Between the lines of a wrapped key, also one quoted in code.
LINE_GAP = re.compile(r"""[\s\\"']*""")
PRIVATE_KEY = re.compile(
    r"""-----BEGIN\x20[A-Z0-9\x20]*PRIVATE\x20KEY[A-Z\x20]*-----"""
    r"""(?:[\s\\"']*+[A-Za-z-]++:\x20[^\n\\]*+)*+"""        # header lines
    r"""[\s\\"']*+((?=[A-Za-z0-9+/=]{16})[A-Za-z0-9+/=\s\\"']++)-----END\x20""")
# Narrow alphabets first.
ALPHABETS = (string.digits, "0123456789abcdef", "0123456789ABCDEF", string.ascii_uppercase + "234567",
             string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase,
             string.digits + string.ascii_letters + "+/_=-")
KINDS = ("assign", "access", "hex", "novel")

# Words that names in code are made of.
IDENTIFIERS = (
    "access account address admin api app application auth authorization aws backend bearer bucket cache callback "
    "certificate class client cloud config connection const container context controller cookie credential customer "
    "database default delete description development directory document email enable endpoint environment error event "
    "export false file filter format function gateway github google handler header host https http identifier import "
    "index instance integration interface internal invalid item json key language length library list local login "
    "manager master message method middleware model module name namespace network null number object option order "
    "organization output parameter password path permission placeholder policy port private process production profile "
    "project property provider proxy public query queue reference region register release repository request resource "
    "response result return role route schema script search secret security select server service session setting "
    "signature source staging static status storage string struct subscription system table target template test "
    "timeout token transaction true type undefined update upload user username utils validation value variable version "
    "webhook window workspace 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 00000000 xxxxxxxx")


def _added_bytes(text: str, known: str) -> int:
    """Compressed bytes of the text for a reader of ``known``."""
    primer = zstandard.ZstdCompressionDict(known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False, write_dict_id=False)
    return len(packer.compress(text.encode())) - len(packer.compress(b""))


# What ``_random_bytes`` has measured.  A plain dict goes to the executors with
# the functions that use it; a cached function would need this package there.
_MEASURED: dict[tuple[str, int], int] = {}


def _random_bytes(alphabet: str, length: int) -> int:
    """Compressed bytes of a random string: one per character in short ones,
    down to the alphabet's entropy in long ones."""
    if (alphabet, length) not in _MEASURED:
        _MEASURED[alphabet, length] = _added_bytes("".join(random.Random(7).choices(alphabet, k=length)), IDENTIFIERS)
    return _MEASURED[alphabet, length]


def is_novel(text: str, start: int, end: int, least_novelty: float, least_share: float = 0.9, around: int = 400) -> bool:
    """Whether the string adds that many compressed bytes per character to its
    surroundings, or that share of what a random string of its alphabet adds."""
    found = text[start:end]
    added = _added_bytes(found, f"{IDENTIFIERS} {text[max(0, start - around):start]} {text[end:end + around]}")
    if added >= least_novelty * len(found):
        return True
    alphabet = next((a for a in ALPHABETS if set(found) <= set(a)), ALPHABETS[-1])
    return added >= least_share * _random_bytes(alphabet, len(found))


def secret_spans(text: str | None, least_novelty: float = 0.8) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in order; positions count characters."""
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("novel", *m.span(1)) for m in PRIVATE_KEY.finditer(text) if is_novel(text, *m.span(1), least_novelty)]
    taken = sorted((a, z) for _, a, z in found)
    starts, reach = [a for a, _ in taken], [0, *accumulate((z for _, z in taken), max)]
    sensitive, last = False, 0
    for m in TOKEN.finditer(text):
        a, z = m.span()
        # What is said before a token also holds for those that directly follow it.
        sensitive = bool(sensitive and LINE_GAP.fullmatch(text, last, a) or CONTEXT.search(text, max(0, a - 40), a))
        if (sensitive and any(c.isdigit() for c in m[0])
                and reach[bisect_left(starts, z)] <= a and is_novel(text, a, z, least_novelty)):
            found.append(("novel", a, z))
        sensitive, last = sensitive or bool(CONTEXT.search(m[0])), z
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) to one row (doc_id, secrets) each; secrets is an
    array of (kind, start, end) in text order.  Null texts hold none."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, SPANS)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def redact(text: str | None, mark: str = "<secret>") -> str | None:
    """The text with every secret replaced by ``mark``; touching or
    overlapping ones by a single mark."""
    parts, at = [], 0
    for _, a, z in secret_spans(text):
        if a > at or not parts:
            parts += [text[at:a], mark]
        at = max(at, z)
    return "".join([*parts, text[at:]]) if parts else text


def redact_secrets(texts: DataFrame) -> DataFrame:
    """The same rows with secrets in ``text`` replaced."""
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            clean = pa.array([redact(t.as_py()) for t in batch["text"]], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), clean)

    return texts.mapInArrow(mask, texts.schema)


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document: counts by pattern, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *[count(k) for k in KINDS if k != "novel"], F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("secrets")).alias("spans"), count("novel"))
