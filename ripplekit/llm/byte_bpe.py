"""Byte-level BPE: encode texts to token ids and decode ids to texts.

The merges are compiled into a transducer that reads a piece of text byte by
byte and emits tokens as soon as they are certain. Its states are made when a
text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
import re
import struct
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplekit.llm.wordhash import slices
from ripplekit.session import table

#: How a text is cut into pieces, which are encoded one by one: endings after
#: an apostrophe, letters, numbers and symbols with a space before them, white space.
SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")

#: States and pieces that a worker remembers at most; beyond, it starts afresh.
MOST_STATES = 200_000
MOST_PIECES = 300_000

_LONG_PIECE = 64
_AT_ONCE = 65_536
_NEVER = 1 << 62
_ROOT = 0


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: each line a token in base 64 and its rank, which is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _packed(ids: tuple[int, ...]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Transducer:
    """Encodes one piece of text, byte by byte, as merging by rank would.

    Merging leaves exactly one way to cut a piece into tokens in which no merge
    crosses a border between two neighbours. So the machine follows every way
    to cut the bytes read so far that may still become it: a *thread* is the
    tokens completed on that way and a place in the tree of token bytes. What
    all threads begin with is certain and is emitted. A thread ends when no
    token continues it, thus none waits longer than the longest token.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.parts: dict[int, tuple[int, int]] = {}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.tree: dict[int, int] = {}
        self.complete: dict[int, int] = {}
        for token, rank in ranks.items():
            if len(token) == 1 or self._take_apart(token, rank):
                node = _ROOT
                for byte in token:
                    node = self.tree.setdefault(node << 8 | byte, len(self.tree) + 1)
                self.complete[node] = rank
        self.inner = {step >> 8 for step in self.tree}
        self._forget()

    def _forget(self) -> None:
        """Start afresh, with the state before the first byte as number 0."""
        self.states: dict[tuple, int] = {(-1, ((), _ROOT)): 0}
        self.known, self.ends = [*self.states], [b""]
        self.steps: dict[int, tuple[bytes, int]] = {}
        self.pairs: dict[int, bool] = {}

    def _take_apart(self, token: bytes, rank: int) -> bool:
        """Find the two tokens whose merge makes ``token``; false if merging never makes it."""
        parts = [token[k : k + 1] for k in range(len(token))]
        while len(parts) > 2:
            found = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:], strict=False)]
            least = min(found)
            if least >= rank:
                return False
            at = found.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        self.parts[rank] = self.ranks[parts[0]], self.ranks[parts[1]]
        return True

    def _edge(self, token: int, side: int) -> list[int]:
        """The tokens that stand at one edge of ``token`` while it is merged, the first byte first."""
        grown = [token]
        while grown[-1] in self.parts:
            grown.append(self.parts[grown[-1]][side])
        return grown[::-1]

    def _apart(self, left: int, right: int) -> bool:
        """Whether two neighbours stay apart, as no merge across their border comes before those within them."""
        pair = left << 32 | right
        if pair not in self.pairs:
            self.pairs[pair] = self._stay_apart(left, right)
        return self.pairs[pair]

    def _stay_apart(self, left: int, right: int) -> bool:
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            across = self.ranks.get(self.tokens[a[i]] + self.tokens[b[j]], _NEVER)
            next_a = a[i + 1] if i + 1 < len(a) else _NEVER
            next_b = b[j + 1] if j + 1 < len(b) else _NEVER
            # Of equal merges the leftmost comes first.
            if across < next_a and across <= next_b and across < _NEVER:
                return False
            if next_a == next_b == _NEVER:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int) -> tuple[bytes, int]:
        """Follow every thread by one byte and keep what that emits and where it leads."""
        threads, whole, emitted = [], None, b""
        last, *before = self.known[state]
        for done, node in before:
            node = self.tree.get(node << 8 | byte)
            if node is None:
                continue
            if node in self.inner:
                threads.append((done, node))
            if whole is None and (token := self.complete.get(node)) is not None:
                neighbour = done[-1] if done else last
                if neighbour < 0 or self._apart(neighbour, token):
                    whole = (*done, token)
        threads.append((whole, _ROOT))
        # The first thread has the fewest tokens.
        if threads[0][0]:
            certain = len(os.path.commonprefix([done for done, _ in threads]))
            if certain:
                last, emitted = whole[certain - 1], _packed(whole[:certain])
                threads = [(done[certain:], node) for done, node in threads]
            if threads[0][0]:
                last = -1
        key = last, *threads
        following = self.states.setdefault(key, len(self.known))
        if following == len(self.known):
            self.known.append(key)
            self.ends.append(_packed(threads[-1][0]))
        self.steps[state << 8 | byte] = found = emitted, following
        return found

    def encode(self, piece: bytes) -> bytes:
        """Token ids of a piece, as little-endian unsigned 32-bit integers."""
        if len(self.known) > MOST_STATES:
            self._forget()
        state, out = 0, []
        for byte in piece:
            emitted, state = self.steps.get(state << 8 | byte) or self._step(state, byte)
            if emitted:
                out.append(emitted)
        out.append(self.ends[state])
        return b"".join(out)


class _Pieces(dict):
    """Ids of the pieces met so far; a new piece goes through the transducer."""

    def __init__(self, machine: Transducer):
        super().__init__()
        self.machine = machine

    def __missing__(self, piece: str) -> bytes:
        ids = self.machine.encode(piece.encode())
        if len(piece) <= _LONG_PIECE:
            if len(self) >= MOST_PIECES:
                self.clear()
            self[piece] = ids
        return ids


#: The classes that split patterns tell apart, a plain member of each, and how ``re`` writes it.
_CLASSES = {r"\p{L}": ("a", r"[^\W\d_]"), r"\p{N}": ("1", r"\d"), r"\s": (" ", r"\s"), r"[^\s\p{L}\p{N}]": ("!", r"(?:[^\w\s]|_)")}


def _stand_ins() -> dict[int, str]:
    """Characters that ``re`` puts in another class than the tokenizer library does, with a member of the right class."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found = {}
    for name, (member, own) in _CLASSES.items():
        theirs = tiktoken.Encoding("class", pat_str=name, mergeable_ranks={bytes([k]): k for k in range(256)}, special_tokens={})
        missed = set(theirs.decode(theirs.encode_ordinary(every))).difference(re.findall(own, every))
        found |= dict.fromkeys(map(ord, missed), member)
    return found


class Vocabulary:
    """A vocabulary on its way to the workers. Each builds its transducer once and keeps it for later tasks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.stand_ins, self.pieces = ranks, _stand_ins(), None
        self.strange = frozenset(map(chr, self.stand_ins))

    def __getstate__(self):
        return self.__dict__ | {"pieces": None}

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, as little-endian unsigned 32-bit integers."""
        if self.pieces is None:
            self.pieces = _Pieces(Transducer(self.ranks))
        if self.strange.isdisjoint(text):
            found = (m[0] for m in SPLIT.finditer(text))
        else:
            found = (text[m.start() : m.end()] for m in SPLIT.finditer(text.translate(self.stand_ins)))
        out = bytearray()
        while some := list(islice(found, _AT_ONCE)):
            out += b"".join(map(self.pieces.__getitem__, some))
        return bytes(out)


def decoded(parts: Iterator[np.ndarray], tokens: dict[int, bytes]) -> Iterator[str]:
    """Decode ids that arrive part by part.

    A character whose bytes are spread over parts appears with the part that
    completes it; bytes that form none become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in parts:
        yield machine.decode(b"".join(map(tokens.__getitem__, ids.tolist())))
    yield machine.decode(b"", final=True)


def _text(packed: bytes, tokens: dict[int, bytes]) -> str:
    ids = np.frombuffer(packed, "<u4")
    return "".join(decoded((ids[k : k + _AT_ONCE] for k in range(0, len(ids), _AT_ONCE)), tokens))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """Encode every text, without special tokens.

    ``ranks`` holds every single byte and the merged tokens, see
    :func:`read_ranks`. Returns one row per input row, repeated ones too:
    ``doc_id`` and ``ids``, the token ids packed as little-endian unsigned
    32-bit integers; with ``decode`` also ``decoded``, the text that these ids
    give again, so that a run can be verified in one pass. Null and empty texts
    have no ids; bytes that are not UTF-8 count as U+FFFD. Other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        gc.disable()  # the growing tables hold no cycles, and searching them for some takes a third of the time
        for batch in batches:
            for first, end in slices(batch.column(1)):
                part = batch.slice(first, end - first)
                ids = [vocabulary.encode((text.as_py() or b"").decode("utf-8", "replace")) for text in part.column(1)]
                columns = {"doc_id": part.column(0), "ids": pa.array(ids, pa.binary())}
                if decode:
                    columns["decoded"] = pa.array([_text(packed, vocabulary.pieces.machine.tokens) if packed else "" for packed in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary" + ", decoded string" * decode)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Turn the ``ids`` of :func:`encode_texts` back into texts.

    Adds the column ``text`` to ``doc_id`` and ``ids``. Null ids give an empty
    text; an id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_text(packed.as_py() or b"", shared.value) for packed in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all ``documents`` and decode them again: number of ids per document, digests of the ids and of the decoded text."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode_texts(table(spark, data_dir, "documents"), ranks, decode=True).select(
        "doc_id",
        F.floor(F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
