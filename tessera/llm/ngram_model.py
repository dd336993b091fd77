"""Bigram language model held in a log-frequency Bloom filter.

Words are counted exactly. Counts of word pairs are quantised to levels that grow by about the square
root of two: a pair of level q is stored as q entries (pair, 1) ... (pair, q), so its count is read back
by probing level after level until one is missing. Probabilities are those of a word pair smoothed by
the word's own, which is discounted in favour of unseen words.

The filter holds every pair, also those seen once, and so grows with the corpus. It is cut into segments
by the pairs' hashes, and no process ever holds more than one of them: texts are cut into chunks, each
chunk sends its distinct words and pairs to their segments, and gets back how often each occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.word_hashes import mix, text_slices, word_hashes
from tessera.session import run_dir

#: Tokens of a chunk, at least, unless its task has no more; bytes of text whose n-grams share a segment, at least.
CHUNK_TOKENS, SEGMENT_BYTES = 1 << 20, 1 << 24
BITS_PER_ENTRY, PROBES = 10, 7
#: Weight of the word's own probability, in occurrences of the word before it.
PRIOR = 1000.0
DISCOUNT = 0.75

END = np.uint64(0x5EED0E7D)  # stands for the end of a text, and for what precedes its first word
#: Lowest count of each level, and the mean of the counts that it covers; level 0 is an unknown pair.
LEVELS = np.unique(np.round(2.0 ** (np.arange(0, 90) / 2))).astype(np.int64)
LEVEL_MEANS = np.concatenate([[0.0], (LEVELS[:-1] + LEVELS[1:] - 1) / 2])
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_LOW = np.uint64(0xFFFFFFFF)


def is_held_out(key: Column, folds: int = 7, fold: int = 2) -> Column:
    """True for ids whose CRC-32, taken as decimal text, leaves ``fold`` modulo ``folds``; NULL ids are trained on."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and its end, text after text, and how many these are per text."""
    row, word = word_hashes(texts)
    ends = np.searchsorted(row, np.arange(len(texts)), "right")
    return np.insert(word, ends, END), np.diff(ends, prepend=0) + 1


def _pairs(words: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(before, pairs, back)`` of the tokens ``words[which]``: the word before each, the sorted distinct pairs, its own."""
    before = np.concatenate([[np.searchsorted(words, END)], which[:-1]])  # the text before ends with END too
    return before, *np.unique(mix(words[before] * _PAIR + words[which]), return_inverse=True)


_CHUNKS = ("chunk long, place long, doc_id long, held_out boolean, which binary, which_high binary, "
           "segment long, words binary, word_counts binary, pairs binary, pair_counts binary")


def _chunk_rows(**columns: pa.Array) -> pa.RecordBatch:
    kinds = dict(item.split() for item in _CHUNKS.split(", "))
    types = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    size = len(columns["chunk"])
    return pa.RecordBatch.from_arrays([columns.get(n, pa.nulls(size, types[k])) for n, k in kinds.items()], names=list(kinds))


def _cut_chunks(segment_bits: int):
    """Per chunk, a row for each text with its tokens, and one per segment in use with distinct n-grams and their training counts."""
    def rows(chunk: int, held: list[tuple]) -> Iterator[pa.RecordBatch]:
        ids, held_out, token, lengths = zip(*held)
        held_out, lengths = pa.concat_arrays(held_out), np.concatenate(lengths)
        words, which = np.unique(np.concatenate(token), return_inverse=True)
        _, pairs, back = _pairs(words, which)
        ends = pa.py_buffer(np.concatenate([[0], np.cumsum(2 * lengths)]).astype(np.int32))

        def by_text(values: np.ndarray) -> pa.Array:
            return pa.Array.from_buffers(pa.binary(), len(lengths), [None, ends, pa.py_buffer(values.astype(np.uint16))])

        yield _chunk_rows(
            chunk=pa.array(np.full(len(lengths), chunk)), place=pa.array(np.arange(len(lengths))), doc_id=pa.concat_arrays(ids), held_out=held_out,
            which=by_text(which & 0xFFFF), which_high=by_text(which >> 16))  # the upper halves, nearly all alike, compress well
        trained = np.repeat(~held_out.to_numpy(zero_copy_only=False), lengths)
        word_counts = np.bincount(which[trained], minlength=len(words)).astype(np.uint32)
        pair_counts = np.bincount(back[trained], minlength=len(pairs)).astype(np.uint32)
        shift = np.uint64(64 - segment_bits)
        used = np.union1d(words >> shift, pairs >> shift)  # so there are never more rows than n-grams

        def cut(keys: np.ndarray, values: np.ndarray) -> pa.Array:
            return pa.array([part.tobytes() for part in np.split(values, np.searchsorted(keys >> shift, used[1:]))], pa.binary())

        yield _chunk_rows(
            chunk=pa.array(np.full(len(used), chunk)), segment=pa.array(used.astype(np.int64)), words=cut(words, words),
            word_counts=cut(words, word_counts), pairs=cut(pairs, (pairs & _LOW).astype(np.uint32)), pair_counts=cut(pairs, pair_counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, size = TaskContext.get().partitionId() << 33, [], 0
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                held.append((*(batch.column(c).slice(start, len(texts)) for c in ("doc_id", "held_out")), *tokens(texts)))
                size += len(held[-1][2])
                if size >= CHUNK_TOKENS:
                    yield from rows(chunk, held)
                    chunk, held, size = chunk + 1, [], 0
        if held:
            yield from rows(chunk, held)
    return run


def _entry_cells(low: np.ndarray, level: int, cells: int) -> Iterator[np.ndarray]:
    """The cells, one per probe, of entries (pair, level) in a segment of ``cells`` bits."""
    seed = mix(low.astype(np.uint64) + (np.uint64(level + 1) << np.uint64(32)))
    start, step = seed & _LOW, (seed >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield (((start + np.uint64(i) * step) & _LOW) * np.uint64(cells)) >> np.uint64(32)


def build_segment(low: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of a segment that holds each pair with its count, as many as its entries need."""
    levels = np.searchsorted(LEVELS, counts, "right")
    bits = np.zeros(max(64, BITS_PER_ENTRY * int(levels.sum())), dtype=bool)
    for level in range(int(levels.max(initial=0))):
        for cell in _entry_cells(low[levels > level], level, len(bits)):
            bits[cell] = True
    return bits


def read_levels(bits: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The level of each pair as the segment's bits have it; 0 where it is unknown."""
    level, left = np.zeros(len(low), dtype=np.uint8), np.arange(len(low))
    for step in range(len(LEVELS) - 1):
        asked = low[left]
        found = np.ones(len(left), dtype=bool)
        for cell in _entry_cells(asked, step, len(bits)):
            found &= bits[cell]
        left = left[found]
        if not len(left):
            break
        level[left] = step + 1
    return level


_ANSWERS = "chunk long, segment long, words binary, word_counts binary, pair_levels binary, distinct long"


def _answer_segment(rows: pa.Table) -> pa.Table:
    """For each chunk, the counts of its words and the levels of its pairs in one segment, in the order it sent them."""
    def totals(keys: str, counts: str, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        sent = rows.column(keys).to_pylist()
        each, back = np.unique(np.frombuffer(b"".join(sent), kind), return_inverse=True)
        n = np.frombuffer(b"".join(rows.column(counts).to_pylist()), np.uint32)
        ends = np.cumsum([len(s) // np.dtype(kind).itemsize for s in sent])
        return each, np.bincount(back, weights=n, minlength=len(each)).astype(np.int64), back, ends[:-1]

    _, word_counts, word_back, word_cuts = totals("words", "word_counts", np.uint64)
    low, pair_counts, pair_back, pair_cuts = totals("pairs", "pair_counts", np.uint32)
    seen = pair_counts > 0
    levels = read_levels(build_segment(low[seen], pair_counts[seen]), low)
    distinct = np.zeros(rows.num_rows, np.int64)
    distinct[0] = np.count_nonzero(word_counts)
    return pa.table({
        "chunk": rows.column("chunk"), "segment": rows.column("segment"), "words": rows.column("words"),
        "word_counts": pa.array([n.tobytes() for n in np.split(word_counts[word_back], word_cuts)], pa.binary()),
        "pair_levels": pa.array([n.tobytes() for n in np.split(levels[pair_back], pair_cuts)], pa.binary()),
        "distinct": pa.array(distinct)})


_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _score_chunk(total: int, distinct: int):
    """Scores of a chunk's texts from its tokens and the answers of all segments."""
    unseen = (DISCOUNT * distinct + 1) / (total + 1)  # what the discount takes from the words seen

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        def joined(rows: pa.Table, name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)

        texts, answers = texts.sort_by("place"), answers.sort_by("segment")  # segments follow the order of the hashes
        words, count = joined(answers, "words", np.uint64), joined(answers, "word_counts", np.int64)
        which = joined(texts, "which", np.uint16).astype(np.int64) | joined(texts, "which_high", np.uint16).astype(np.int64) << 16
        before, _, back = _pairs(words, which)
        alone = np.where(count > 0, np.maximum(count - DISCOUNT, 0.25) / max(total, 1), unseen)
        own, context = count[which], count[before]
        together = np.minimum(LEVEL_MEANS[joined(answers, "pair_levels", np.uint8)][back], np.minimum(own, context))
        p = (together + PRIOR * alone[which]) / (context + PRIOR)
        n = pc.binary_length(texts.column("which")).to_numpy().astype(np.int64) // 2
        starts = np.cumsum(n) - n  # every text has at least its end
        base = np.add.reduceat(np.log10(count + 1.0)[which], starts) - n * np.log10(total + distinct + 1)
        return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": pa.array(n),
                         "n_known": pa.array(np.add.reduceat((own > 0).astype(np.int64), starts)),
                         "train_tokens": pa.array(np.full(len(n), total, np.int64)), "base_score": pa.array(base),
                         "score": pa.array(np.add.reduceat(np.log10(p), starts))})
    return run


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model learned from the texts that are not held out.

    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the
    words (A-Z lowered) and one end per text, so NULL and empty texts have one token. ``base_score`` is the
    log10 probability under exact word counts with one added to each; ``score`` is the model's, which
    treats all unseen words as one. With nothing to learn from, all words are unseen.
    """
    spark = docs.sparkSession
    root = run_dir(spark, "ngram_model")
    key = F.col(f"`{id_col}`").cast("long")
    texts = docs.select(key.alias("doc_id"), F.col(f"`{text_col}`").alias("text"), is_held_out(key).alias("held_out"))

    size = texts.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
    segment_bits = max(4, (size // SEGMENT_BYTES).bit_length() - 1)
    texts.mapInArrow(_cut_chunks(segment_bits), _CHUNKS).write.parquet(f"{root}/chunks", compression="zstd")
    stored = spark.read.schema(_CHUNKS).parquet(f"{root}/chunks")
    (stored.where(F.col("segment").isNotNull()).select("chunk", "segment", "words", "word_counts", "pairs", "pair_counts")
     .groupBy("segment").applyInArrow(_answer_segment, _ANSWERS).write.parquet(f"{root}/answers", compression="zstd"))
    answers = spark.read.schema(_ANSWERS).parquet(f"{root}/answers")
    tokenised = stored.where(F.col("segment").isNull()).select("chunk", "place", "doc_id", "held_out", "which", "which_high")
    total = tokenised.where(~F.col("held_out")).agg(F.coalesce(F.sum(F.octet_length("which").cast("long")), F.lit(0))).first()[0] // 2
    distinct = answers.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    return (tokenised.groupBy("chunk").cogroup(answers.drop("distinct").groupBy("chunk"))
            .applyInArrow(_score_chunk(total, distinct), _SCORED))
