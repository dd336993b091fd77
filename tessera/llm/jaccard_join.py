"""Join of documents whose sets of word n-grams have a high Jaccard similarity, by PartEnum signatures.

Two sets of similar size with a Jaccard similarity of at least g differ in at most k elements, where
k follows from g and the size band. If the hash domain is cut into more than k parts, the two sets
agree in at least one part. So each set sends one signature per part, a hash of its elements there,
and similar sets always share one. Unrelated sets share small parts by chance, so there are spare parts, and each
set leaves out its smallest ones.

The join then works on sets that share a signature. First each set is compared with the one that leads most of its
signatures, which links nearly all copies into groups. Then groups that share a signature are compared by
parity sketches, which never miss a similar pair; those that may hold one form a cluster, and inside it their
full sets decide. Comparisons happen in blocks that return only links between groups, so there are never more links
than sets. The result is exact up to collisions of 52-bit hashes. Equal sets are joined beforehand and count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.word_hashes import mix, text_slices, word_hashes
from tessera.session import run_dir

HASH_BITS = 52
#: A sketch has at least this many bits, and at least ``BITS_PER_GRAM`` for each element of its set.
LEAST_BITS, BITS_PER_GRAM = 128, 1
#: Parts that sets may leave out, as a share of the elements in which similar sets may differ.
SPARE = 0.5
#: Sets that share a signature are compared in blocks of this many.
BLOCK = 512
_HASH_MASK = np.uint64((1 << HASH_BITS) - 1)
_STEPS = np.random.default_rng(4).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of the distinct word n-grams of each text, sorted; at most 4096 texts.

    A text with fewer words than ``width`` has its whole sequence as its only n-gram, one without words none.
    """
    row, word = word_hashes(texts)
    if not len(row):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    gram = np.zeros(max(len(row) - width + 1, 0), dtype=np.uint64)
    for i in range(width):
        gram += word[i:len(word) - width + 1 + i] * _STEPS[i] if len(gram) else gram
    whole = row[:len(gram)] == row[width - 1:]
    rows, grams = [row[:len(gram)][whole]], [mix(gram[whole])]
    first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    counts = np.diff([*first, len(row)])
    for n in range(1, width):  # short texts, all of one length at a time
        short = first[counts == n]
        if len(short):
            total = np.full(len(short), n, dtype=np.uint64)
            for i in range(n):
                total += word[short + i] * _STEPS[i]
            rows.append(row[short])
            grams.append(mix(total * _STEPS[-1]))
    row, gram = np.concatenate(rows).astype(np.uint64), np.concatenate(grams)
    both = np.unique((row << np.uint64(HASH_BITS)) | (gram >> np.uint64(64 - HASH_BITS)))
    return (both >> np.uint64(HASH_BITS)).astype(np.int64), both & _HASH_MASK


def _set_keys(row: np.ndarray, gram: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and identity of each of ``n`` sets; the identity is a hash over all elements."""
    sizes = np.bincount(row, minlength=n)
    keys = np.zeros(n, dtype=np.uint64)
    if len(row):
        first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        keys[row[first]] = np.add.reduceat(mix(gram), first)
    return sizes, mix(keys + sizes.astype(np.uint64)).view(np.int64)


@lru_cache(8)
def _bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest size of each band, number of parts, and how many of these are spare."""
    low = [1]
    while low[-1] <= largest or len(low) < 3:
        low.append(low[-1] * 100 // percent + 1)
    low.append(low[-1] * 100 // percent + 1)
    most = np.array(low[1:]) - 1  # largest size in the band
    differ = (100 - percent) * 2 * most // (100 + percent)
    spare = (SPARE * differ).astype(np.int64)
    return np.array(low), differ + 1 + spare, spare


def signatures(row: np.ndarray, gram: np.ndarray, n: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, signature)`` of ``n`` sets for the band of their size and for the next one.

    Every set leaves out as many parts as its band has to spare, the first ones in one order of all possible parts: by
    number of elements, then by hash. Similar sets agree in one part more than that. Of the two, take
    the one that leaves out more of this order: it sends one of the parts they agree in, and so does the other.
    """
    sizes = np.bincount(row, minlength=n)
    if not len(row):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    low, all_parts, all_spare = _bands(percent, 1 << int(sizes.max()).bit_length())
    own_band = np.searchsorted(low, sizes, "right") - 1
    mixed, high = mix(gram), gram >> np.uint64(HASH_BITS - 32)
    out_rows, out_signs = [], []

    def sign(at: np.ndarray, band: np.ndarray, part: np.ndarray, content: np.ndarray) -> np.ndarray:
        return mix(content ^ mix((band[at].astype(np.uint64) << np.uint64(40)) + part.astype(np.uint64) + np.uint64(1)))

    for up in (0, 1):
        band = np.maximum(own_band, 0) + up
        parts, spare = all_parts[band], all_spare[band]
        part = ((high * parts[row].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (part[1:] != part[:-1])]))
        content, count = np.add.reduceat(mixed, first), np.diff([*first, len(row)])
        at, part = row[first], part[first]
        signs = sign(at, band, part, content)
        filled = np.bincount(at, minlength=n)
        begin = np.cumsum(filled) - filled
        place = (np.minimum(count, 255).astype(np.uint64) << np.uint64(56)) | (signs >> np.uint64(8))
        order = np.lexsort((place, at))
        rank = np.arange(len(at)) - begin[at]  # after sorting, rows still follow each other
        out_rows.append(at[order][rank >= (spare - (parts - filled))[at]])
        out_signs.append(signs[order][rank >= (spare - (parts - filled))[at]])
        for r in np.flatnonzero((parts - filled > spare) & (sizes > 0)):  # more empty parts than may be left out
            own = part[begin[r]:begin[r] + filled[r]]
            empty = np.setdiff1d(np.arange(parts[r]), own, assume_unique=True)
            signs_here = np.sort(sign(np.full(len(empty), r), band, empty, np.zeros(len(empty), np.uint64)))[spare[r]:]
            out_rows.append(np.full(len(signs_here), r))
            out_signs.append(signs_here)
    return np.concatenate(out_rows), np.concatenate(out_signs)


def _sketches(row: np.ndarray, gram: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Bits per set: the parity of its elements in each cell. Their number is a power of two that grows with the set."""
    widths = np.maximum(LEAST_BITS, 1 << np.ceil(np.log2(np.maximum(sizes, 1) * BITS_PER_GRAM)).astype(np.int64))
    starts = np.concatenate([[0], np.cumsum(widths)])
    cell = starts[row] + (gram.astype(np.int64) & (widths[row] - 1))
    bits = np.packbits((np.bincount(cell, minlength=int(starts[-1])) & 1).astype(bool))
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((starts // 8).astype(np.int32).tobytes()),
                                                                 pa.py_buffer(bits.tobytes())])


def _describe(width: int):
    """Size, identity and sketch of the n-gram set of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                row, gram = ngram_sets(texts, width)
                sizes, keys = _set_keys(row, gram, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(sizes), pa.array(keys, mask=sizes == 0),
                     _sketches(row, gram, sizes)], names=["doc_id", "n", "key", "sketch"])
    return run


def _sign(width: int, percent: int):
    """The signatures of every distinct set that a task meets, with the set's identity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.empty(0, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                row, gram = ngram_sets(texts, width)
                _, keys = _set_keys(row, gram, len(texts))
                new = np.zeros(len(texts), dtype=bool)
                new[np.unique(keys, return_index=True)[1]] = True
                new &= ~np.isin(keys, met)
                met = np.concatenate([met, keys[new]])
                chosen = new[row]
                at, signs = signatures(row[chosen], gram[chosen], len(texts), percent)
                yield pa.RecordBatch.from_arrays([pa.array(signs.view(np.int64)), pa.array(keys[at])], names=["sign", "key"])
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature and set, those whose signature belongs to two sets or more, each once.

    ``leader`` is the first set with the signature.
    """
    held = np.empty((0, 3), np.int64)  # the last row so far, with its leader, and whether it was passed on
    passed = False
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(1).to_numpy()])
        rows = np.concatenate([held, new])
        rows = rows[np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])]
        same = rows[1:, 0] == rows[:-1, 0]
        starts = np.flatnonzero(np.concatenate([[True], ~same]))
        rows[:, 2] = np.repeat(rows[starts, 2], np.diff([*starts, len(rows)]))
        send = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        last_sent = bool(send[-1]) or (passed and len(rows) == 1)
        if len(held) and passed:
            send[0] = False
        held, passed = rows[-1:], last_sent
        yield pa.RecordBatch.from_arrays([pa.array(rows[send, c]) for c in range(3)], names=["sign", "key", "leader"])


class _Sketches:
    """A column of sketches, compared pair by pair. A wide one is folded to the width of the other."""

    def __init__(self, column: pa.Array):
        values = column.to_pylist()
        self.words = np.frombuffer(b"".join(values), np.uint64)
        self.widths = np.fromiter(map(len, values), np.int64, len(values)) // 8
        self.starts = np.cumsum(self.widths) - self.widths

    def _folded(self, rows: np.ndarray, width: int, to: int) -> np.ndarray:
        bits = self.words[self.starts[rows][:, None] + np.arange(width)]
        return np.bitwise_xor.reduce(bits.reshape(len(rows), width // to, to), axis=1)

    def differ(self, rows: np.ndarray, other: _Sketches, other_rows: np.ndarray) -> np.ndarray:
        """At most as many elements as the sets of each pair of rows differ in."""
        out = np.zeros(len(rows), dtype=np.int64)
        widths = self.widths[rows] << 32 | other.widths[other_rows]
        for both in np.unique(widths):
            a, b = int(both) >> 32, int(both) & 0xFFFFFFFF
            chosen, step = np.flatnonzero(widths == both), max(1, (1 << 21) // max(a, b))
            for at in (chosen[i:i + step] for i in range(0, len(chosen), step)):
                mixed = self._folded(rows[at], a, min(a, b)) ^ other._folded(other_rows[at], b, min(a, b))
                out[at] = np.bitwise_count(mixed).sum(axis=1, dtype=np.int64)
        return out


def _may_link(size_a: np.ndarray, size_b: np.ndarray, differ, percent: int) -> np.ndarray:
    """False only for pairs of sets too unlike in size, or that differ in more elements than allowed.

    ``differ`` gives the lower bound for chosen pairs.
    """
    ok = 100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)
    at = np.flatnonzero(ok)
    ok[at] = (100 + percent) * differ(at) <= (100 - percent) * (size_a[at] + size_b[at])
    return ok


def _filter_pairs(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = _Sketches(batch.column("sa")), _Sketches(batch.column("sb"))
                keep = _may_link(batch.column("na").to_numpy(), batch.column("nb").to_numpy(),
                                 lambda at: a.differ(at, b, at), percent)
                yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two sorted sets share."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    return int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())


def _links_in_blocks(percent: int, exact: bool):
    """Links between groups among rows sorted by block; a block is held until it is complete.

    Sets of one group are not compared, and groups that a link joins count as one from then on, so there are
    fewer links than rows. With ``exact`` the rows carry full sets and a link is certain; otherwise they carry
    sketches, and groups without a link have no similar sets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compare(rows: pa.Table) -> pa.RecordBatch:
            spot, i, j, own, label = (rows.column(c).to_numpy() for c in ("spot", "i", "j", "own", "label"))
            if exact:
                sets = [np.frombuffer(g, np.uint64) for g in rows.column("grams").to_pylist()]
                n = np.array([len(g) for g in sets], dtype=np.int64)
                bits = _Sketches(_sketches(np.repeat(np.arange(len(n)), n), np.concatenate([np.empty(0, np.uint64), *sets]), n))
            else:
                n, bits = rows.column("n").to_numpy(), _Sketches(rows.column("sketch"))
            names, group = np.unique(label, return_inverse=True)
            links: list[tuple[int, int]] = []
            left, step = np.arange(len(spot)), 0
            while len(left):
                step += 1
                left = left[left + step < len(spot)]
                right = left + step
                same = (spot[left] == spot[right]) & (i[left] == i[right]) & (j[left] == j[right])
                left, right = left[same], right[same]  # a block is contiguous, so later steps only lose rows
                # Two rows of one sub-block meet in the block's own comparison alone.
                ask = (group[left] != group[right]) & ((own[left] != own[right]) | (i[left] == j[left]))
                a, b = left[ask], right[ask]
                ok = _may_link(n[a], n[b], lambda at: bits.differ(a[at], bits, b[at]), percent)
                for x, y in zip(a[ok].tolist(), b[ok].tolist()):
                    one, other = group[x], group[y]
                    if one == other:
                        continue
                    if exact:
                        common = _common(sets[x], sets[y])
                        if 100 * common < percent * (n[x] + n[y] - common):
                            continue
                    links.append((names[one], names[other]))
                    group[group == other] = one
            ends = np.array(links, dtype=np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            if not rows.num_rows:
                continue
            spot, i, j = (rows.column(c).to_numpy() for c in ("spot", "i", "j"))
            other = np.flatnonzero((spot != spot[-1]) | (i != i[-1]) | (j != j[-1]))
            cut = int(other[-1]) + 1 if len(other) else 0
            held = rows.slice(cut)
            yield compare(rows.slice(0, cut))
        if held is not None:
            yield compare(held)
    return run


def _in_blocks(members: DataFrame) -> DataFrame:
    """``members(spot, key, label, side)`` dealt into blocks, so that all sets of a spot meet but those of its main group.

    The main group, whose rows have ``side`` false, is often by far the largest. Its blocks only meet the
    blocks of the others.
    """
    blocks = members.groupBy("spot").agg(F.ceil(F.count_if("side") / BLOCK).cast("long").alias("sides"),
                                         F.ceil(F.count_if(~F.col("side")) / BLOCK).cast("long").alias("mains"))
    place = F.xxhash64("key")
    return (members.join(blocks, "spot")
            .withColumn("own", F.when(F.col("side"), F.pmod(place, "sides")).otherwise(F.col("sides") + F.pmod(place, "mains")))
            .withColumn("other", F.explode(F.sequence(
                F.lit(0), F.col("sides") - 1 + F.when(F.col("side"), F.col("mains")).otherwise(F.lit(0)))))
            .select("spot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "key", "label"))


def _full_sets(width: int):
    """The whole n-gram set of every document, by its identity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                row, gram = ngram_sets(texts, width)
                keys = _set_keys(row, gram, len(texts))[1]
                cuts = np.searchsorted(row, np.arange(len(texts) + 1))
                sets = [gram[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sets, pa.binary())], names=["key", "grams"])
    return run


def _confirm(percent: int):
    """The pairs whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, dtype=bool)
            for r, (a, b) in enumerate(zip(batch.column("ga"), batch.column("gb"))):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                common = _common(a, b)
                keep[r] = 100 * common >= percent * (len(a) + len(b) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents link when their sets of distinct word n-grams of ``width`` words have a Jaccard
    similarity of at least ``percent`` / 100; A-Z count as lower case. ``component_id`` is the smallest id that a
    document reaches over links, or its own. A document with fewer words has its whole sequence as its
    one n-gram; NULL, empty and blank texts have no n-grams and link with nothing. Repeated rows stay, and a row
    without an id links like any other.
    """
    spark = docs.sparkSession
    root = run_dir(spark, "jaccard_join")
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    rows = stored(texts.mapInArrow(_describe(width), "doc_id long, n long, key long, sketch binary"), "documents")
    sets = stored(rows.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "sets")
    shared = stored(texts.mapInArrow(_sign(width, percent), "sign long, key long").repartition("sign")
                    .sortWithinPartitions("sign", "key").mapInArrow(_shared, "sign long, key long, leader long"), "shared")

    def full_sets(keys: DataFrame, name: str) -> DataFrame:
        """``key, grams`` of the wanted sets, hashed anew from one document of each."""
        # Stored, so that Spark sees how large it is: few enough ids spare a shuffle of all texts.
        wanted = stored(keys.join(sets.select("key", "doc_id"), "key").select(F.col("doc_id").alias("wanted")).distinct(), f"{name}_ids")
        # Repeated or missing ids may carry other texts, so the set is looked up by its identity after hashing.
        found = (texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["wanted"]), "left_semi")
                 .mapInArrow(_full_sets(width), "key long, grams binary").dropDuplicates(["key"]))
        return stored(found, f"{name}_grams")

    # Each set with the one that leads most of its signatures: this links nearly all copies.
    facts = sets.select("key", "n", "sketch")
    first = (shared.where("key != leader").groupBy(F.col("key").alias("a"), "leader").count()
             .groupBy("a").agg(F.max_by("leader", F.struct("count", "leader")).alias("b")))
    first = (first.join(facts.toDF("a", "na", "sa"), "a").join(facts.toDF("b", "nb", "sb"), "b")
             .select("a", "b", "na", "nb", "sa", "sb").mapInArrow(_filter_pairs(percent), "a long, b long"))
    first = stored(first, "first_pairs")
    grams = full_sets(first.select(F.col("a").alias("key")).union(first.select("b")).distinct(), "first")
    links = stored(first.join(grams.toDF("a", "ga"), "a").join(grams.toDF("b", "gb"), "b").select("a", "b", "ga", "gb")
                   .mapInArrow(_confirm(percent), "a long, b long"), "first_links")

    # Groups that share a signature, and may hold similar sets by their sketches, form a cluster.
    groups = components(links).withColumnRenamed("node", "key")
    label = F.coalesce("root", "key").alias("label")
    members = shared.join(groups, "key", "left").select(F.col("sign").alias("spot"), "key", label)
    mixed = (members.groupBy("spot").agg(F.min_by("label", "key").alias("main"), F.min("label").alias("lo"),
                                         F.max("label").alias("hi")).where("lo != hi").select("spot", "main"))
    members = stored(members.join(mixed, "spot").withColumn("side", F.col("label") != F.col("main")).drop("main"), "mixed")
    order = ["spot", "i", "j"]
    near = (_in_blocks(members).join(facts, "key").repartition(*order).sortWithinPartitions(*order)
            .select(*order, "own", "label", "n", "sketch").mapInArrow(_links_in_blocks(percent, exact=False), "a long, b long"))
    clusters = components(stored(near.distinct(), "near_groups")).toDF("label", "spot")

    # Inside a cluster the groups are compared by their full sets.
    members = sets.select("key").join(groups, "key", "left").select("key", label).join(clusters, "label")
    main = (members.groupBy("spot", "label").count().groupBy("spot")
            .agg(F.max_by("label", F.struct("count", "label")).alias("main")))
    members = stored(members.join(main, "spot").select("spot", "key", "label", (F.col("label") != F.col("main")).alias("side")), "clusters")
    grams = full_sets(members.select("key"), "second")
    second = (_in_blocks(members).join(grams, "key").repartition(*order).sortWithinPartitions(*order)
              .select(*order, "own", "label", "grams").mapInArrow(_links_in_blocks(percent, exact=True), "a long, b long"))
    groups = components(links.unionByName(stored(second, "second_links")))
    ids = sets.select("key", "doc_id").join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "key", "doc_id", F.coalesce("root", "key").alias("root"))
    smallest = ids.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_key = ids.join(smallest, "root").select("key", "component_id")
    return rows.join(by_key, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                     percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group in :func:`near_copies`, columns unchanged.

    Rows that share an id stay together. Rows without an id or without words always stay.
    """
    groups = near_copies(docs.where(F.col(f"`{id_col}`").isNotNull()), id_col, text_col, width, percent)
    dropped = (groups.groupBy("doc_id").agg(F.min("component_id").alias("first")).where("first < doc_id")
               .select(F.col("doc_id").alias("dropped_id")))
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")
