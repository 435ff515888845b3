"""Find credentials in documents."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.session import table

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def crc_suffix_valid(token: str) -> bool:
    """Whether the last 6 characters are the base-62 CRC-32 of the 30 before them, as in forge tokens."""
    body, check = token[-36:-6], token[-6:]
    value = 0
    for c in check:
        value = value * 62 + _BASE62.index(c)
    return value == zlib.crc32(body.encode())


def web_token_valid(token: str) -> bool:
    """Whether the first part of a signed web token is JSON that names an algorithm."""
    head = token.partition(".")[0]
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, TypeError):
        return False


#: Kind: keywords (lower case), the expression that must match where a keyword
#: begins, and a check of the match. Spans that begin together go in this order.
KINDS = {
    "assign": (
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        lambda m: len(m[1]) >= 6,
    ),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": ((), re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    "forge": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: crc_suffix_valid(m[0])),
    "jwt": (("eyj",), re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"), lambda m: web_token_valid(m[0])),
    "key_block": (("-----begin ",), re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"), lambda m: True),
}
BASE_KINDS = ("assign", "access", "hex")
_HEX_RUN = 24


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, (keywords, _, _) in KINDS.items():
        for word in keywords:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


_HEX_BYTE = np.zeros(256, bool)
_HEX_BYTE[[*b"0123456789abcdef"]] = True


def _hex_runs(data: bytes) -> np.ndarray:
    """Where runs of hexadecimal digits begin that are long enough."""
    edges = np.diff(_HEX_BYTE[np.frombuffer(data, np.uint8)].astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return starts[ends - starts >= _HEX_RUN]


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of all secrets in a text, in code points, ordered by start and kind.

    One Aho-Corasick pass finds the keywords of all kinds, and a byte scan the
    long hexadecimal runs; expressions run only there, anchored. Matches of a
    kind do not overlap: the leftmost wins, even where its check then fails.
    """
    data = text.encode("utf-8", "surrogatepass")
    flat = text if len(data) == len(text) else data.decode("latin-1")
    hits = [(end - length + 1, kind) for end, (kind, length) in automaton.iter(data.lower().decode("latin-1"))]
    hits += [(int(start), "hex") for start in _hex_runs(data)]
    if not hits:
        return []
    free, spans = dict.fromkeys(KINDS, 0), []
    for start, kind in sorted(hits):
        if start >= free[kind] and (match := KINDS[kind][1].match(flat, start)):
            free[kind] = match.end()
            if KINDS[kind][2](match):
                spans.append((start, match.end(), kind))
    if flat is not text and spans:
        points = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        place = lambda k: int(points[k - 1]) if k else 0
        spans = [(place(a), place(b), kind) for a, b, kind in spans]
    order = {kind: k for k, kind in enumerate(KINDS)}
    return sorted(spans, key=lambda s: (s[0], order[s[2]]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the secrets in every text.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of
    (start, end, kind) in code points, end exclusive. The kinds are passwords
    and keys assigned to a name, cloud access keys, long hexadecimal strings,
    forge tokens with a valid checksum, signed web tokens with a readable
    header and private-key blocks. A null text counts as empty; other columns
    are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t.as_py() or "", automaton)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``, how many secrets of each basic kind it holds, a digest of their spans, and all spans."""
    found = scan_secrets(table(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
