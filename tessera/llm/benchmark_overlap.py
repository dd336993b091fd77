"""Passages of benchmark items in training documents: found by hashed word windows, then removed.

The windows of a benchmark are few beside a corpus, so a sorted set of their hashes is broadcast and every
document is scanned where it lies, with no shuffle. A larger benchmark is broadcast in pieces of bounded
size, each in a scan of its own. A window whose hash occurs in the set counts only after its words have been
compared with those of the item, letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import fresh_name
from tessera.llm.word_hashes import located_words, mix, text_slices
from tessera.session import run_dir

#: Text of benchmark items that is broadcast at once; their windows take about five times as much memory.
PIECE_BYTES = 1 << 24
#: Digits, letters and everything beyond ASCII make up words.
_LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_LOWER = bytes(b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256))
_HITS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("word", "end_word", "start", "stop")]))
_STEPS = np.random.default_rng(13).integers(1, 2**63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _windows(row: np.ndarray, word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(position, hash)`` of all runs of ``width`` words that lie in one text."""
    n = len(word) - width + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total += word[i:n + i] * _STEPS[i]
    at = np.flatnonzero(row[:n] == row[width - 1:])
    return at, mix(total[at])


@dataclass(frozen=True)
class WindowSet:
    """Windows of some benchmark items: for each width their sorted hashes, a place of each, and its items."""

    words: np.ndarray
    letters: dict[int, bytes]
    by_width: dict[int, tuple[np.ndarray, ...]]
    items: list[str]

    @classmethod
    def of(cls, ids: list[str], texts: list[str], width: int) -> WindowSet:
        column = pa.array(texts, pa.large_string())
        raw = b"".join(t.encode() for t in texts).translate(_LOWER)
        row, word, first, end = located_words(column, _LETTERS)
        letters = {h: raw[a:b] for h, a, b in zip(word.tolist(), first.tolist(), end.tolist())}
        sizes = np.bincount(row, minlength=len(texts))
        by_width = {}
        for own in np.unique(np.minimum(sizes[sizes > 0], width)).tolist():
            at, key = _windows(row, word, own)
            chosen = (sizes[row[at]] == own) | (own == width)
            at, key = at[chosen], key[chosen]
            order = np.lexsort((row[at], key))
            at, key = at[order], key[order]
            fresh = np.concatenate([[True], key[1:] != key[:-1]])
            starts = np.flatnonzero(fresh)
            # Items of the windows lie behind each other; window w has those from starts[w] to starts[w + 1].
            by_width[own] = (key[fresh], at[fresh], np.append(starts, len(key)), row[at])
        return cls(word, letters, by_width, ids)

    def find(self, row: np.ndarray, word: np.ndarray, first: np.ndarray, end: np.ndarray, raw: bytes
             ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each width: the positions of verified windows in the scanned words, and the numbers of these windows."""
        for width, (keys, places, _, _) in self.by_width.items():
            at, key = _windows(row, word, width)
            coarse = np.zeros(1 << 20, dtype=bool)  # most windows are ruled out by a look at 20 bits
            coarse[keys >> np.uint64(44)] = True
            maybe = coarse[key >> np.uint64(44)]
            at, key = at[maybe], key[maybe]
            number = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            same = keys[number] == key
            at, number = at[same], number[same]
            covered = np.unique(at[:, None] + np.arange(width))
            wrong = np.zeros(len(word) + 1, dtype=np.int64)
            for i, h, a, b in zip(covered.tolist(), word[covered].tolist(), first[covered].tolist(), end[covered].tolist()):
                wrong[i + 1] = self.letters.get(h) != raw[a:b]
            wrong = np.cumsum(wrong)
            equal = wrong[at + width] == wrong[at]
            for i in range(width):
                equal &= word[at + i] == self.words[places[number] + i]
            yield width, at[equal], number[equal]

    def items_of(self, width: int, numbers: np.ndarray) -> np.ndarray:
        """The distinct items in which any of the windows occurs."""
        _, _, starts, rows = self.by_width[width]
        return np.unique(np.concatenate([rows[starts[n]:starts[n + 1]] for n in np.unique(numbers)]))


def _scan(windows: Broadcast, text_col: str, names: dict[str, str], seen: bool):
    """Adds counts, hit passages and items to each row; with ``seen``, to those that an earlier scan found."""
    def passages(covered: np.ndarray, begin: int, first: np.ndarray, end: np.ndarray, chars: np.ndarray, origin: int) -> list[dict]:
        """Runs of covered words of one text that starts with word ``begin``, with their places in characters."""
        edge = np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))
        return [{"word": int(a), "end_word": int(b), "start": int(chars[first[begin + a]] - origin),
                 "stop": int(chars[end[begin + b - 1]] - origin)}
                for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: WindowSet = windows.value
        for batch in batches:
            for start, texts in text_slices(batch.column(text_col)):
                n = len(texts)
                row, word, first, end = located_words(texts, _LETTERS)
                old = batch.slice(start, n)
                hits = old.column(names["hits"]).to_pylist() if seen else [[] for _ in range(n)]
                items = old.column(names["items"]).to_pylist() if seen else [[] for _ in range(n)]
                begins = np.searchsorted(row, np.arange(n + 1))
                found: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
                if len(word):
                    raw = b"".join(t.as_py().encode() for t in texts).translate(_LOWER)
                    for width, at, number in known.find(row, word, first, end, raw):
                        cuts = np.flatnonzero(np.diff(row[at])) + 1
                        for places, numbers in zip(np.split(at, cuts), np.split(number, cuts)):
                            if len(places):
                                found.setdefault(int(row[places[0]]), []).append((width, places, numbers))
                if found:
                    chars = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
                    offsets = np.concatenate([[0], np.cumsum([len(t.as_py().encode()) for t in texts])])
                for r, windows_here in found.items():
                    covered = np.zeros(begins[r + 1] - begins[r] + 1, dtype=np.int64)
                    for width, places, _ in windows_here:
                        np.add.at(covered, places - begins[r], 1)
                        np.add.at(covered, places - begins[r] + width, -1)
                    covered = np.cumsum(covered)[:-1] > 0
                    for hit in hits[r]:
                        covered[hit["word"]:hit["end_word"]] = True
                    hits[r] = passages(covered, begins[r], first, end, chars, int(chars[offsets[r]]))
                    new = {known.items[i] for width, _, numbers in windows_here for i in known.items_of(width, numbers)}
                    items[r] = sorted(new.union(items[r]))
                values = {"n_words": pa.array(np.diff(begins)),
                          "n_hit": pa.array([sum(h["end_word"] - h["word"] for h in own) for own in hits], pa.int64()),
                          "hits": pa.array(hits, pa.list_(pa.struct([(f, pa.int64()) for f in ("word", "end_word", "start", "stop")]))),
                          "items": pa.array(items, pa.list_(pa.string()))}
                kept = [c for c in old.schema.names if c not in names.values()]
                yield pa.RecordBatch.from_arrays([old.column(c) for c in kept] + list(values.values()),
                                                 names=kept + [names[v] for v in values])
    return run


def _pieces(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list[str], list[str]]]:
    """Ids and texts of the items, in pieces of bounded size; one partition at a time comes to the driver."""
    rows = benchmark.select(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")).alias("id"), F.col(f"`{text_col}`").alias("text"))
    ids, texts, size = [], [], 0
    for item in rows.where("text is not null").toLocalIterator():
        if texts and size + len(item.text) > PIECE_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item.id)
        texts.append(item.text)
        size += len(item.text)
    yield ids, texts


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", width: int = 10) -> DataFrame:
    """The rows of ``docs`` with ``n_words, n_hit, hits, items`` added (underscores in front where a name is taken).

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as lower case. A word is hit where it
    lies in ``width`` consecutive words of an item, or in all words of a shorter item. ``hits`` lists the runs of hit
    words by word number and by character (ends exclusive), ``items`` the ids of the items found, as sorted
    texts without repeats; an item without an id has the empty one. NULL texts have no words. Repeated rows stay.
    """
    spark = docs.sparkSession
    names: dict[str, str] = {}
    for name in ("n_words", "n_hit", "hits", "items"):
        names[name] = fresh_name(docs, name)
    types = {"n_words": T.LongType(), "n_hit": T.LongType(), "hits": _HITS, "items": T.ArrayType(T.StringType())}
    schema = T.StructType([*docs.schema.fields, *[T.StructField(names[n], t) for n, t in types.items()]])
    found, root = docs, run_dir(spark, "benchmark_overlap")
    for turn, (ids, texts) in enumerate(_pieces(benchmark, item_id_col, item_text_col)):
        if turn:  # stored, so that one piece at a time is in memory
            found.write.parquet(f"{root}/{turn}")
            found = spark.read.schema(schema).parquet(f"{root}/{turn}")
        windows = spark.sparkContext.broadcast(WindowSet.of(ids, texts, width))
        found = found.mapInArrow(_scan(windows, text_col, names, seen=turn > 0), schema)
    return found


def _cut(text_col: str, hits: str):
    """The text without its hit passages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, own in zip(batch.column(text_col).to_pylist(), batch.column(hits).to_pylist()):
                if own:
                    starts, stops = [0, *[h["stop"] for h in own]], [*[h["start"] for h in own], len(text)]
                    text = "".join(text[a:b] for a, b in zip(starts, stops))
                texts.append(text)
            at = batch.schema.get_field_index(text_col)
            yield batch.set_column(at, text_col, pa.array(texts, pa.string()))
    return run


def remove_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                    item_text_col: str = "text", width: int = 10, whole_documents: bool = False) -> DataFrame:
    """``docs`` without the passages that :func:`find_overlaps` hits, or without the documents that hold any."""
    found = find_overlaps(docs, benchmark, text_col, item_id_col, item_text_col, width)
    n_hit, hits = found.columns[-3], found.columns[-2]
    if whole_documents:
        return found.where(F.col(f"`{n_hit}`") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])
    return found.mapInArrow(_cut(text_col, hits), found.schema).select(*[F.col(f"`{c}`") for c in docs.columns])
