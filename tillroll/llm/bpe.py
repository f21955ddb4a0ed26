"""Byte-level BPE encoding and decoding with a local rank file.

The ranks travel to the tasks as one broadcast value; a vocabulary has a fixed
size that does not follow the data.  A long text is cut at safe boundaries
before it is encoded, which bounds the memory and time of one call: a cut lies
between a character that is not white space and a space or line feed.  No
match of the split pattern crosses such a place and no match depends on what
follows it, so the pieces have the same tokens as the whole text.

A long run of white space has no such place, and the pattern, which looks back
from its end, overruns the stack of the regex engine there.  Its match is known
without the pattern: all of the run, less the last character if text follows.
"""

from __future__ import annotations

import base64
import hashlib
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from .texts import text_slices

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \n]")
PIECE_CHARS = 100_000
# White space as the split pattern sees it, in runs too long to leave to the pattern.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line.strip())}


def pieces(text: str, size: int = PIECE_CHARS):
    """The text in pieces of about ``size`` characters, cut at safe boundaries only."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_BOUNDARY.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class Codec:
    """Ids of a text and bytes of ids, without special tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._own = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks,
                                      special_tokens={})
        self._ranks = ranks

    @cached_property
    def _one_match(self) -> tiktoken.Encoding:
        """Takes every text as a single match of the pattern."""
        return tiktoken.Encoding("match", pat_str="(?s:.+)", mergeable_ranks=self._ranks,
                                 special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        parts, start = [], 0

        def add(part: str, codec: tiktoken.Encoding) -> None:
            parts.append(codec.encode_to_numpy(part, disallowed_special=()))

        for run in LONG_SPACE.finditer(text):
            for piece in pieces(text[start:run.start()]):
                add(piece, self._own)
            start = run.end() - (run.end() < len(text))
            add(text[run.start():start], self._one_match)
        for piece in pieces(text[start:] if start else text):
            add(piece, self._own)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> bytes:
        return self._own.decode_bytes(ids.tolist())


def token_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """n_tokens, ids_sha256 and decoded_sha256 of every row, beside its id.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit numbers,
    ``decoded_sha256`` the bytes that the ids decode to.  A null text is
    encoded as an empty one: no tokens.  Repeated rows and null ids stay.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches):
        codec = Codec(ranks.value)
        for rows, texts in text_slices(batches):
            found = []
            for text in texts:
                ids = codec.encode(text.decode("utf-8", "replace")).astype("<u4")
                found.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                              hashlib.sha256(codec.decode(ids)).hexdigest()))
            n, ids_sha, decoded_sha = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(n, pa.int64()), pa.array(ids_sha), pa.array(decoded_sha)],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInArrow(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("id", id_col))


def tokenized(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``token_ids``: the ids of its text as an array.

    A column of that name in ``docs`` is replaced.
    """
    from pyspark.sql.types import ArrayType, IntegerType, StructType

    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    rest = docs.drop("token_ids")

    def run(batches):
        codec = Codec(ranks.value)
        for rows, texts in text_slices(batches, text_col):
            ids = [codec.encode(t.decode("utf-8", "replace")).astype(np.int32) for t in texts]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*rows.columns, column],
                                             names=[*rows.schema.names, "token_ids"])

    schema = StructType([*rest.schema.fields]).add("token_ids", ArrayType(IntegerType()))
    return rest.mapInArrow(run, schema)
