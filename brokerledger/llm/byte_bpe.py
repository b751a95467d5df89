"""Byte-level BPE encoding and decoding with a transducer.

A text is split by a pattern, and each piece is tokenised by itself. Merging pairs by
rank until none is left has a useful property: a row of tokens is the result exactly if
every two neighbours, merged by themselves, come out as the same two tokens. So the
bytes can be read once from left to right. The transducer's state holds every way in
which the last bytes may still grow into a longer token, with the tokens before it.
Tokens that all those ways share are put out at once, which is after no more bytes than
the longest token has. States and steps are worked out when a text first needs them;
a worker that remembers enough of them works out further ones each time.

Token ids travel as unsigned 32-bit little-endian integers in one binary value. Decoding
reads them in blocks; an incremental UTF-8 decoder holds back the bytes of a character
that the next block completes.

Defined results: a null text reads as empty and has no tokens; null ids decode to an
empty text; ids whose bytes are no valid UTF-8 decode to replacement characters.
"""

from __future__ import annotations

import base64
import codecs
import gc
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 1 << 20  # characters or ids worked on at once
KNOWN = 3 << 16  # states and pairs of tokens that a worker remembers
PIECES = 1 << 16  # tokenised pieces that a worker remembers


def merge(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Tokens left after merging neighbours by rank, lowest and leftmost first."""
    none, parts = len(ranks), [data[i : i + 1] for i in range(len(data))]
    pairs = [ranks.get(data[i : i + 2], none) for i in range(len(data) - 1)]
    while pairs and (rank := min(pairs)) < none:
        at = pairs.index(rank)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        for i in (at - 1, at):
            if 0 <= i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[part] for part in parts]


class Transducer:
    """Steps from (state, byte) to the next state and the tokens put out, built as needed.

    A state is a tuple of ways; a way is the node of the growing token in the tree of all
    tokens and the tokens before it, of which the first is already put out.
    """

    START = ((0, (-1,)),)

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int | None] = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token_at.append(None)
                node = self.children[node][byte]
            self.token_at[node] = rank
        self.states, self.numbers = [self.START], {self.START: 0}
        self.steps: dict[int, tuple[int | tuple, tuple[int, ...]]] = {}
        self.pairs: dict[int, bool] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}

    def follows(self, before: int, token: int) -> bool:
        """Whether two tokens stay as they are when their bytes are merged; -1 stands for the start."""
        known = self.pairs.get(before << 32 | token)
        if known is None:
            pair = [token] if before < 0 else [before, token]
            known = merge(b"".join(map(self.tokens.get, pair)), self.ranks) == pair
            if len(self.pairs) < KNOWN:
                self.pairs[before << 32 | token] = known
        return known

    def step(self, state: tuple, byte: int) -> tuple[int | tuple, tuple[int, ...]]:
        """The next state, by its number if it is remembered, and the tokens put out."""
        ways, whole, children = [], None, self.children
        for node, before in state:
            node = children[node].get(byte)
            if node is None:
                continue
            if whole is None:
                token = self.token_at[node]
                if token is not None and self.follows(before[-1], token):
                    whole = (*before, token)
            if children[node]:
                ways.append((node, before))
        ways.append((0, whole))
        low, high = min(before for _, before in ways), max(before for _, before in ways)
        shared, most = 1, min(len(low), len(high))
        while shared < most and low[shared] == high[shared]:
            shared += 1
        if shared > 1:
            ways = [(node, before[shared - 1 :]) for node, before in ways]
        ways = tuple(ways)
        number = self.numbers.get(ways)
        if number is None:
            if len(self.states) >= KNOWN:
                return ways, low[1:shared]
            number = self.numbers[ways] = len(self.states)
            self.states.append(ways)
        return number, low[1:shared]

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        if data in self.ranks:
            return (self.ranks[data],)
        state, out, steps, states = 0, [], self.steps, self.states
        for byte in data:
            if type(state) is tuple:
                state, ready = self.step(state, byte)
            else:
                key = state << 8 | byte
                found = steps.get(key)
                if found is None:
                    found = self.step(states[state], byte)
                    if type(found[0]) is int:
                        steps[key] = found
                state, ready = found
            if ready:
                out += ready
        last = state if type(state) is tuple else states[state]
        return (*out, *last[-1][1][1:])

    def encode(self, text: str) -> np.ndarray:
        out, pieces = [], self.pieces
        for part in _parts(text):
            ids = []
            for piece in _split().findall(part):
                found = pieces.get(piece)
                if found is None:
                    found = self.encode_piece(piece)
                    if len(pieces) < PIECES and len(piece) < 64:
                        pieces[piece] = found
                ids += found
            out.append(np.array(ids, "<u4"))
        return np.concatenate(out) if out else np.zeros(0, "<u4")

    def decode(self, ids: np.ndarray) -> str:
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        blocks = (ids[at : at + PIECE].tolist() for at in range(0, len(ids), PIECE))
        return "".join(reader.decode(b"".join(map(self.tokens.__getitem__, block))) for block in blocks) + reader.decode(b"", True)


@lru_cache(maxsize=1)
def _split() -> regex.Pattern:
    return regex.compile(SPLIT)


def _parts(text: str) -> Iterator[str]:
    """A long text in parts; no piece reaches from a visible character into the white space after it."""
    at = 0
    while at < len(text):
        edge = regex.search(r"(?<=\S)\s", text, pos=at + PIECE)
        to = edge.start() if edge else len(text)
        yield text[at:to]
        at = to


def read_ranks(path: str) -> bytes:
    """A rank file: one token in base64 and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def transducer(rank_file: bytes) -> Transducer:
    """The transducer of a rank file, built once per worker."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return Transducer({base64.b64decode(token): int(rank) for token, rank in lines})


def _column(kind: str, work, rank_file: bytes, column: Column | str) -> Column:
    """A column that ``work`` makes from the transducer and each batch of values; a struct comes as a data frame."""
    shared = SparkSession.active().sparkContext.broadcast(rank_file)

    def values(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = transducer(shared.value)
        gc.disable()  # it would go through all remembered steps again and again, and they hold no cycles
        try:
            for batch in batches:
                yield work(machine, batch)
        finally:
            gc.enable()

    return F.pandas_udf(values, kind).asNondeterministic()(column)


def _encoded(machine: Transducer, texts: pd.Series) -> pd.Series:
    return pd.Series([machine.encode(text or "").tobytes() for text in texts], dtype=object)


def _decoded(machine: Transducer, ids: pd.Series) -> pd.Series:
    return pd.Series([machine.decode(np.frombuffer(row or b"", "<u4")) for row in ids], dtype=object)


def _both(machine: Transducer, texts: pd.Series) -> pd.DataFrame:
    ids = _encoded(machine, texts)
    return pd.DataFrame({"ids": ids, "text": _decoded(machine, ids)})


def encode(text: Column | str, rank_file: bytes) -> Column:
    """Token ids of each text."""
    return _column("binary", _encoded, rank_file, text)


def decode(ids: Column | str, rank_file: bytes) -> Column:
    """The text that token ids stand for."""
    return _column("string", _decoded, rank_file, ids)


def round_trip(text: Column | str, rank_file: bytes) -> Column:
    """Struct of the token ids of each text and the text that they decode to, from one worker."""
    return _column("ids binary, text string", _both, rank_file, text)
