"""Byte-level BPE encoding and decoding with a local rank file and the tiktoken library."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text is cut before merging: contractions, words, numbers, other symbols and white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_50k.tiktoken"

#: Texts longer than this many characters are encoded piece by piece.
PIECE_CHARS = 1 << 16
#: White-space runs longer than this are merged on their own: the split pattern needs a stack as deep as the run.
LONG_SPACE = 1 << 12


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@lru_cache(2)
def _encoding(rank_file: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoder, and the bytes of every token by its id."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), tokens


_LONG_SPACES = re.compile(r"\s{%d,}" % LONG_SPACE)
_CUT = re.compile(r"(?<=\S) (?=\S)")


def _pieces(text: str) -> Iterator[tuple[str, bool]]:
    """Cut a long text where the split pattern cuts it too; True marks a white-space run that is one match.

    A match never goes on across a single space between two other characters, and a run of white space
    before a word is one match up to its last character.
    """
    start = 0
    for run in [*_LONG_SPACES.finditer(text), None]:
        stop = run.start() if run else len(text)
        while start < stop:
            cut = _CUT.search(text, start + PIECE_CHARS, stop) if stop - start > PIECE_CHARS else None
            end = cut.start() if cut else stop
            yield text[start:end], False
            start = end
        if run:
            start = run.end() - (run.end() < len(text))
            yield text[run.start():start], True


def encode(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """The token ids of a whole text, as if it were encoded at once."""
    if len(text) <= PIECE_CHARS:
        if len(text) < LONG_SPACE or not _LONG_SPACES.search(text):
            return encoding.encode_ordinary(text)
    ids: list[int] = []
    for piece, is_space in _pieces(text):
        ids += encoding._encode_single_piece(piece) if is_space else encoding.encode_ordinary(piece)
    return ids


def encode_documents(docs: DataFrame, rank_path: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text", digests_only: bool = False) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Columns: ``doc_id``, ``n_tokens``, ``token_ids`` (little-endian unsigned 32-bit integers),
    ``decoded`` (the bytes that the ids stand for), ``ids_sha256`` and ``decoded_sha256``. NULL and empty
    texts have no tokens. ``digests_only`` leaves out the two payload columns. The rank file (under
    1 MB) is read once by the caller; ``rank_path`` defaults to the file in the folder TOKENIZER_DIR.
    """
    rank_file = read_ranks(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, tokens = _encoding(shared.value)
        lookup = tokens.__getitem__
        for batch in batches:
            for first in range(0, batch.num_rows, 512):  # bounds the rows whose ids are held at once
                part = batch.slice(first, 512)
                n, ids_out, decoded_out, ids_hash, decoded_hash = [], [], [], [], []
                for text in part.column("text"):
                    ids = encode(text.as_py() or "", encoding)
                    packed, decoded = np.array(ids, dtype="<u4").tobytes(), b"".join(map(lookup, ids))
                    n.append(len(ids))
                    ids_hash.append(hashlib.sha256(packed).hexdigest())
                    decoded_hash.append(hashlib.sha256(decoded).hexdigest())
                    if not digests_only:
                        ids_out.append(packed)
                        decoded_out.append(decoded)
                payload = [] if digests_only else [pa.array(ids_out, pa.binary()), pa.array(decoded_out, pa.binary())]
                columns = [part.column("doc_id"), pa.array(n, pa.int64()), *payload,
                           pa.array(ids_hash, pa.string()), pa.array(decoded_hash, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    payload = "" if digests_only else "token_ids binary, decoded binary, "
    schema = f"doc_id long, n_tokens long, {payload}ids_sha256 string, decoded_sha256 string"
    names = [c.split()[0] for c in schema.split(", ")]
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(run, schema)
