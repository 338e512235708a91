"""Byte-level BPE as a finite-state transducer, and the way back to text.

The merges decide which token may follow which: a split of a word is the BPE split
exactly when each pair of neighbours stays apart if encoded together. So the encoder can
read bytes once, left to right. Its state is the last token it is sure of and the bytes
after it that are still open; each byte leads to a next state and emits the tokens that
no later byte can change. States and transitions are made when first met and kept, which
spares the table of all states. How far the encoder must look ahead is bounded by the
longest token.

Encoded texts are byte strings of little-endian unsigned 32-bit ids.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import small_batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Sizes at which a task forgets what it has kept and starts anew.
MAX_WORDS = 200_000
MAX_STATES = 220_000
NONE = 1 << 40
BYTES = [bytes([byte]) for byte in range(256)]
DECODE_TOKENS = 1 << 16
#: Marks cuts in texts that do not hold it themselves.
CUT = "\x01"


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of base64 tokens; any path that Spark can read."""
    lines = spark.read.text(path).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (line.value.split(" ") for line in lines if line.value)}


class State(dict):
    """A state; its items are the transitions made so far: byte to (next state, ids).

    ``last`` is the last sure token and ``tail`` the open bytes after it. ``live`` has the
    places in the tail where a token can begin that later bytes complete, each with the
    tokens that lead there; the last one is the end, and its tokens are what remains to be
    emitted if the text ends here."""

    __slots__ = ("machine", "last", "tail", "live", "final")

    def __init__(self, machine: Transducer, last: bytes, tail: bytes, live: list[tuple[int, tuple[bytes, ...]]]):
        self.machine, self.last, self.tail, self.live = machine, last, tail, live
        self.final = machine.ids(live[-1][1])

    def __missing__(self, byte: int) -> tuple[State, bytes]:
        machine, tail = self.machine, self.tail + BYTES[byte]
        live, end = [], None
        for place in self.live:
            at, tokens = place
            token = tail[at:]
            if end is None and token in machine.ranks and machine.apart(tokens[-1] if tokens else self.last, token):
                end = (*tokens, token)
            if token in machine.starts:
                live.append(place)
        live.append((len(tail), end))
        sure = 0
        shortest = live[0][1]
        while sure < len(shortest) and all(len(t) > sure and t[sure] == shortest[sure] for _, t in live):
            sure += 1
        last = self.last
        if sure:
            last, gone = shortest[sure - 1], sum(map(len, shortest[:sure]))
            tail, live = tail[gone:], [(at - gone, tokens[sure:]) for at, tokens in live]
        made = self[byte] = (machine.state(last, tail, live), machine.ids(shortest[:sure]))
        return made


class Transducer:
    """Encodes one piece of text at a time; makes states when they are first reached."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        #: Bytes that a longer token begins with.
        self.starts = {token[:k] for token in ranks for k in range(1, len(token))}
        self.ends: dict[bytes, list[tuple[bytes, int]] | None] = {}
        self.begins: dict[bytes, list[tuple[bytes, int]] | None] = {}
        self.forget()

    def forget(self) -> None:
        self.states: dict[tuple[bytes, bytes], State] = {}
        self.first = State(self, b"", b"", [(0, ())])

    def state(self, last: bytes, tail: bytes, live: list) -> State:
        found = self.states.get((last, tail))
        if found is None:
            found = self.states[last, tail] = State(self, last, tail, live)
        return found

    def ids(self, tokens: tuple[bytes, ...]) -> bytes:
        return b"".join([self.packed[t] for t in tokens]) if tokens else b""

    def merged(self, piece: bytes) -> list[bytes]:
        """The plain definition: join the neighbours of lowest rank until none joins."""
        parts = [BYTES[byte] for byte in piece]
        rank = self.ranks.get
        while len(parts) > 1:
            ranks = [rank(a + b, NONE) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == NONE:
                break
            i = ranks.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def growth(self, token: bytes, side: int) -> list[tuple[bytes, int]] | None:
        """The parts that stand at one edge of a token (0: its start, -1: its end) while it
        is joined, each with the rank of the join that ends it. None if the joins do not
        come in order of rank, or end in more than this token."""
        parts, edge, before = [BYTES[byte] for byte in token], [], -1
        rank = self.ranks.get
        while len(parts) > 1:
            ranks = [rank(a + b, NONE) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == NONE or lowest < before:
                return None
            i, before = ranks.index(lowest), lowest
            if i == (0 if side == 0 else len(ranks) - 1):
                edge.append((parts[side], lowest))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*edge, (token, NONE)]

    def apart(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens stay as they are when they are neighbours.

        Both grow by joins of ascending rank; they fail to stay apart if the parts that meet
        at some moment join before either of them grows on."""
        if not left:
            return True
        if left not in self.ends:
            self.ends[left] = self.growth(left, -1)
        if right not in self.begins:
            self.begins[right] = self.growth(right, 0)
        ends, begins = self.ends[left], self.begins[right]
        if ends is None or begins is None:
            return self.merged(left + right) == [left, right]
        i = j = 0
        rank = self.ranks.get
        while True:
            a, until_a = ends[i]
            b, until_b = begins[j]
            joined = rank(a + b)
            if joined is not None:
                if joined == until_a or joined == until_b:
                    return self.merged(left + right) == [left, right]
                if joined < until_a and joined < until_b:
                    return False
            if until_a <= until_b:
                if until_a == NONE:
                    return True
                i += 1
            else:
                j += 1

    def encode(self, piece: bytes) -> bytes:
        """Ids of one match of the split pattern."""
        whole = self.packed.get(piece)
        if whole is not None:
            return whole
        if len(self.states) > MAX_STATES:
            self.forget()
        state, out = self.first, b""
        for byte in piece:
            state, ids = state[byte]
            out += ids
        return out + state.final


class Encoder(dict):
    """Whole texts to ids. The split pattern never matches across the place before a space
    that a visible character follows, so texts are cut there and the parts met are kept
    with their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.piece = Transducer(ranks).encode
        self.split = regex.compile(PATTERN).findall
        self.simple = regex.compile(r" ?\p{L}+").fullmatch
        self.wide = re.compile(r" \s").search
        self.cut = re.compile(r" (?=\S)").split

    def __missing__(self, part: str) -> bytes:
        if self.simple(part):
            ids = self.piece(part.encode())
        else:
            ids = b"".join([self.piece(p.encode()) for p in self.split(part)])
        if len(part) < 40:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if CUT in text or self.wide(text):
            first, *rest = self.cut(text)
            parts = [first, *[" " + part for part in rest]]
        else:
            parts = text.replace(" ", CUT + " ").split(CUT)
        return b"".join(map(self.__getitem__, parts))


class Decoder:
    """Ids back to text as they arrive.

    ``feed`` gives the text that is complete; a character whose bytes are still coming is
    held back. Bytes that are no UTF-8 become replacement characters."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = np.empty(max(ranks.values(), default=-1) + 1, object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.held = b""

    @staticmethod
    def open_bytes(data: bytes) -> int:
        """How many bytes at the end begin a character that is not complete yet."""
        for back in range(1, min(4, len(data) + 1)):
            byte = data[-back]
            if byte >= 0xC0:
                needs = 2 + (byte >= 0xE0) + (byte >= 0xF0)
                return back if back < needs and byte < 0xF8 else 0
            if byte < 0x80:
                return 0
        return 0

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        data = self.held + b"".join(self.tokens[ids])
        keep = 0 if last else self.open_bytes(data)
        self.held = data[len(data) - keep :]
        return data[: len(data) - keep].decode("utf-8", "replace")


#: What a worker process has learned of a vocabulary serves its later tasks too.
_encoders: dict[str, tuple[Encoder, Decoder]] = {}


def encode_documents(documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every whole text as token ids, and the digest of what they decode to.

    Returns the id, ids (binary, little-endian unsigned 32-bit), n_tokens and
    decoded_sha256. A null or empty text has no tokens. Other input columns are not read.
    The vocabulary is a table of fixed size, so it travels to the tasks whole."""
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(documents.sparkSession, ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if ranks_path not in _encoders:
            _encoders.clear()
            _encoders[ranks_path] = Encoder(ranks.value), Decoder(ranks.value)
        encoder, decoder = _encoders[ranks_path]
        for batch in small_batches(batches):
            ids, counts, digests = [], [], []
            for text in batch.column(1).to_pylist():
                encoded = encoder.encode(text or "")
                numbers = np.frombuffer(encoded, np.uint32)
                digest = hashlib.sha256()
                for at in range(0, len(numbers), DECODE_TOKENS):
                    digest.update(decoder.feed(numbers[at : at + DECODE_TOKENS], at + DECODE_TOKENS >= len(numbers)).encode())
                ids.append(encoded)
                counts.append(len(numbers))
                digests.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(counts, pa.int64()), pa.array(digests)],
                names=[id_column, "ids", "n_tokens", "decoded_sha256"],
            )

    rows = documents.select(F.col(id_column), F.col(text_column).cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{id_column}` {kind}, ids binary, n_tokens long, decoded_sha256 string")
