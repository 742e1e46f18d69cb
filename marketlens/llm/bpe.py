"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding replays a list of merges. The same result can be found without replaying it: the
encoding of every prefix of a piece of text ends in exactly one token, and a token may follow another
only if no merge would ever have crossed the boundary between the two. One pass over all vocabulary
entries that end at each position therefore fixes the last token of every prefix, and the chain of last
tokens, followed backwards, is the encoding.

Texts are split into pieces as byte-level vocabularies expect; pieces repeat, so each worker remembers
those it has encoded. A null text has no tokens. Special tokens found in a text get their own ids.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketlens.llm.common import map_batches, schema_with

# How byte-level vocabularies split a text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
REMEMBERED_PIECES, REMEMBERED_PAIRS = 400_000, 500_000
LONGEST_REMEMBERED = 64
NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder(dict):
    """Token ids, as the bytes of 32-bit integers, by piece of text; a missing piece is encoded on first use."""

    def __init__(self, vocabulary_json: str):
        super().__init__()
        spec = json.loads(vocabulary_json)
        model, letters = spec["model"], _byte_letters()
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("a byte-level BPE vocabulary without a normalizer is needed")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        text_of = {i: bytes(letters[c] for c in s) for s, i in model["vocab"].items() if s not in special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = model["vocab"]
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(pairs)}
        self.halves = {ids[a + b]: (r, ids[a], ids[b]) for r, (a, b) in reversed([*enumerate(pairs)])}
        self.special = special
        self.followed: dict[int, bool] = {}
        self.split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        spelled = text_of | {i: s.encode() for s, i in special.items()}
        self.bytes_of = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.matches = ahocorasick.Automaton()
        for i, text in text_of.items():
            rank, left, right = self.halves.get(i, (-1, None, None))
            if len(text) == 1 or rank >= 0 and self.may_follow(left, right, rank):
                self.matches.add_word(text.decode("latin-1"), (i, len(text)))
        self.matches.make_automaton()

    def may_follow(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether no merge ranked under ``before`` crosses the boundary between two tokens.

        Undo the merges next to the boundary, latest first. Each state met this way once stood at the
        boundary; if its two tokens have a merge that came before the one that consumed either of them,
        that merge would have won. Of equal merges the leftmost is done first.
        """
        left_used = right_used = before
        made = self.halves
        while True:
            crossing = self.rank.get((left, right))
            if crossing is not None and crossing < left_used and crossing <= right_used and crossing < before:
                return False
            a, b = made.get(left), made.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[0] > b[0]:
                left_used, left = a[0], a[2]
            else:
                right_used, right = b[0], b[1]

    def encode_piece(self, piece: str) -> bytes:
        text = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        last: list = [None] * (len(text) + 1)
        last[0] = (-1, 0)
        followed = self.followed
        for end, (token, size) in self.matches.iter(text):
            end += 1
            if last[end] is None and (before := last[end - size]) is not None:
                if size == end:
                    last[end] = (token, 0)
                    continue
                pair = before[0] << 32 | token
                fits = followed.get(pair)
                if fits is None:
                    if len(followed) >= REMEMBERED_PAIRS:
                        followed.clear()
                    fits = followed[pair] = self.may_follow(before[0], token)
                if fits:
                    last[end] = (token, end - size)
        out, at = array("i"), len(text)
        while at:
            token, at = last[at]
            out.append(token)
        out.reverse()
        return out.tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode_piece(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.split is None or not self.split.search(text):
            return b"".join(map(self.__getitem__, PIECES.findall(text)))
        return b"".join(array("i", [self.special[part]]).tobytes() if part in self.special
                        else b"".join(map(self.__getitem__, PIECES.findall(part))) for part in self.split.split(text))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(vocabulary_json: str) -> Encoder:
    return Encoder(vocabulary_json)


def encode(docs: DataFrame, vocabulary_json: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, as ``array<int>`` in the column ``to``.

    ``vocabulary_json`` is the content of a vocabulary file of the tokenizers library. A column already
    named ``to`` is replaced.
    """
    kept = docs.drop(to)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)
    at = kept.columns.index(text)

    def add(batch: pa.RecordBatch):
        tool = encoder(shared.value)
        step = 256
        for first in range(0, batch.num_rows, step):
            part = batch.slice(first, step)
            ids = [tool.encode(value.as_py() or "") for value in part.column(at)]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, to])

    return map_batches(kept, add, schema_with(kept, **{to: T.ArrayType(T.IntegerType())}))


def decode(docs: DataFrame, vocabulary_json: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``docs`` with the text that the token ids spell, in the column ``to``; no ids give an empty text."""
    kept = docs.drop(to)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)
    at = kept.columns.index(ids)

    def add(batch: pa.RecordBatch):
        tool = encoder(shared.value)
        lists = (value.values.to_numpy().tolist() if value.is_valid else [] for value in batch.column(at))
        texts = pa.array(map(tool.decode, lists), pa.string())
        return pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, to])

    return map_batches(kept, add, schema_with(kept, **{to: T.StringType()}))
