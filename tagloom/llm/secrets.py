"""Secrets in texts: known key formats, and strings of high entropy.

Known formats are credential assignments, access keys and long hexadecimal runs. Other
candidates are unbroken strings of key characters. A window slides over each candidate, and
its Shannon entropy is kept up to date from the counts of the character that enters and the
one that leaves. A string is reported when any window passes its character class's limit.
Each unbroken run of letters and digits in it counts by its own class too, so a name before
a key doesn't raise the key's limit. Strings of allow-listed forms are left out, as are those
that lie inside a known format.

Offsets count code points; ends are exclusive. A null text counts as empty. Every row gives
one result, repeated rows and ids included. Other columns are passed over or kept as they are.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log2
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.store import by_batch
from tagloom.llm.text import column_values

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "entropy")
#: Strings long enough for the sliding window; only those with a digit can be keys.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
DIGIT = re.compile(r"[0-9]")
WINDOW = 20
#: Bits a character that 99 of 100 random windows reach, by class: hexadecimal digits, digits with letters of one case, and of both cases.
HEX_BITS, ONE_CASE_BITS, MIXED_CASE_BITS = 2.87, 3.38, 3.64
HEX_ONLY = re.compile(r"[0-9A-Fa-f+/_=-]+")
RUN = re.compile(r"[A-Za-z0-9]{20,}")
#: Characters in alphabetical order, as in tables of an encoding's digits. What stands around them can still be a key.
ORDERED = re.compile("0123456789|" + "|".join(a[:10] + "".join(f"{c}?" for c in a[10:]) for a in (ascii_lowercase, ascii_uppercase)))
#: Not secrets: numbers, UUIDs, dates and times, paths of plain words.
ALLOWED = re.compile(
    r"[0-9_=+/-]+|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|[A-Za-z]*[0-9]{1,4}|(?:[A-Za-z]+|[0-9]{1,4})(?:[/_=+-]+(?:[A-Za-z]+|[0-9]{1,4}))*"
)

Span = tuple[int, int, int]


def top_entropy(string: str, window: int = WINDOW) -> float:
    """The greatest Shannon entropy, in bits a character, of any ``window`` characters in a row.

    With counts c in a window of w characters the entropy is log2(w) - sum(c * log2(c)) / w, so
    one step changes the terms of two characters only.
    """
    window = min(window, len(string))
    if not window:
        return 0.0
    terms = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    counts = Counter(string[:window])
    total = least = sum(terms[c] for c in counts.values())
    for gone, new in zip(string, string[window:]):
        if gone != new:
            total += terms[counts[gone] - 1] - terms[counts[gone]] + terms[counts[new] + 1] - terms[counts[new]]
            counts[gone] -= 1
            counts[new] += 1
            least = min(least, total)
    return log2(window) - least / window


def _random(string: str) -> bool:
    if len(string) < WINDOW or not DIGIT.search(string) or ALLOWED.fullmatch(string):
        return False
    mixed = string.lower() != string and string.upper() != string
    return top_entropy(string) >= (HEX_BITS if HEX_ONLY.fullmatch(string) else MIXED_CASE_BITS if mixed else ONE_CASE_BITS)


def high_entropy(string: str) -> bool:
    if not DIGIT.search(string) or ALLOWED.fullmatch(string):
        return False
    return any(_random(part) or any(map(_random, RUN.findall(part))) for part in ORDERED.split(string))


def secret_spans(text: str | None) -> list[Span]:
    """(start, kind, end) of every secret in a text, in order; ``kind`` is a place in ``KINDS``."""
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    known, at, covered = sorted(spans), 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] <= m.start():
            covered, at = max(covered, known[at][2]), at + 1
        if m.end() > covered and high_entropy(m[0]):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _redacted(text: str, spans: list[Span], mark: str) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _scan(batches):
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        found = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in secret_spans(text)] for text in column_values(batch, "text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))], ["doc_id", "secrets"])


def find_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, secrets): the kind, start and end of each secret, by start, then kind."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return by_batch(texts, _scan, "doc_id long, secrets array<struct<kind string, start long, end long>>")


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mark``; null texts stay null."""

    def redact(batches):
        for batch in batches:
            texts = [None if t is None else _redacted(t, secret_spans(t), mark) for t in column_values(batch, "text")]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return by_batch(documents, redact, documents.schema)


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many secrets of each known format, a digest of their places, and all places as text."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(line(known), 256).alias("base_sha256"),
        line("secrets").alias("spans"),
    )
