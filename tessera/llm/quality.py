"""Quality rules: a threshold table compiled into one projection of text measures.

Everything is built from Spark's own expressions, so a document is judged where it is read,
without a shuffle and without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import fresh_name

#: Very frequent words of English, French, German and Spanish. Running text is full of them.
STOP_WORDS = (
    "the of and to a in is that for it with as be on are this by at from or was "
    "de la le les et des en un une que du qui est pour dans par sur au "
    "der die das und ist von mit den ein eine zu im auf sich nicht "
    "el los las y no se del con su una").split()

#: (measure, lowest, highest): a document is kept when every measure lies within its bounds.
RULES: list[tuple[str, float | None, float | None]] = [
    ("n_words", 50, None),
    ("word_length", 2.5, 12.0),        # mean code points per word
    ("symbol_ratio", None, 0.1),       # symbols per word
    ("stop_word_ratio", 0.04, None),   # stop words per word
    ("dup_line_ratio", None, 0.4),     # repeated lines per line
    ("repeat_word_ratio", None, 0.5),  # words inside a repeated three-word window per word
]


#: Characters that mark markup, tables and code rather than prose.
SYMBOLS = "#*$%&|<>"


def _replace_all(text: Column, characters: str, by: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _repeated_windows(marks: Column) -> Column:
    """Positions of the windows that occur twice or more, from the sorted (hash, position) pairs of all windows."""
    repeated = F.filter(marks, lambda m, i: (m["h"] == F.get(marks, i - 1)["h"]) | (m["h"] == F.get(marks, i + 1)["h"]))
    return F.sort_array(F.transform(repeated, lambda m: m["i"]))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add one struct column ``quality`` of text measures to ``docs``.

    NULL text counts as empty. A column of that name in ``docs`` is kept; the new one then gets an
    underscore in front (see :func:`fresh_name`). Windows of three words are compared by a 64-bit hash.
    """
    out = fresh_name(docs, "quality")
    kept = [F.col(f"`{c}`") for c in docs.columns]
    names = {n: fresh_name(docs, f"q_{n}") for n in ("flat", "words", "lines", "counts", "hashes", "windows", "marks", "at")}
    col = {n: F.col(name) for n, name in names.items()}
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Each projection drops what the next one no longer needs. Plain replacements and a split at
    # one character are several times faster than regular expressions.
    step = docs.select(*kept, _replace_all(text, "\t\n\x0b\x0c\r", " ").alias(names["flat"]), F.filter(
        F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias(names["lines"]))
    flat, lines = col["flat"], col["lines"]
    step = step.select(
        *kept, F.filter(F.split(flat, " "), lambda x: x != "").alias(names["words"]),
        F.struct(
            F.length(F.replace(flat, F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
            (F.length(flat) - F.length(_replace_all(flat, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines")).alias(names["counts"]))
    stop_words = STOP_WORDS + [w.capitalize() for w in STOP_WORDS]
    words = col["words"]
    step = step.select(
        *kept, F.transform(words, lambda x: F.xxhash64(x)).alias(names["hashes"]),
        F.struct(F.size(words).cast("long").alias("n_words"), F.col(f"{names['counts']}.*"),
                 F.size(F.filter(words, lambda x: x.isin(stop_words))).cast("long").alias("n_stop_words"),
                 ).alias(names["counts"]))
    h = col["hashes"]
    step = step.select(*kept, col["counts"], F.when(F.size(h) >= 3, F.slice(
        F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))),
        F.lit(1), F.greatest(F.size(h) - 2, F.lit(0)))).otherwise(F.array().cast("array<bigint>")).alias(names["windows"]))
    # Only texts with a repeated window pay for the sort that finds its words.
    tri = col["windows"]
    step = step.select(*kept, col["counts"], F.when(
        F.size(F.array_distinct(tri)) < F.size(tri),
        F.sort_array(F.transform(tri, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))).alias(names["marks"]))
    step = step.select(*kept, col["counts"], _repeated_windows(col["marks"]).alias(names["at"]))
    at = col["at"]
    covered = F.aggregate(
        F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))),
        F.lit(0), lambda total, x: total + x)
    return step.select(*kept, col["counts"].withField(
        "n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).alias(out))


def passes(quality: Column, rules: list[tuple[str, float | None, float | None]] | None = None) -> Column:
    """True when the measures of one document satisfy every rule of the table."""
    n = quality["n_words"]
    values = {
        "n_words": n, "word_length": _ratio(quality["word_chars"], n),
        "symbol_ratio": _ratio(quality["n_symbols"], n), "stop_word_ratio": _ratio(quality["n_stop_words"], n),
        "dup_line_ratio": _ratio(quality["n_dup_lines"], quality["n_lines"]),
        "repeat_word_ratio": _ratio(quality["n_repeat_words"], n)}
    ok = F.lit(True)
    for name, low, high in RULES if rules is None else rules:
        if low is not None:
            ok = ok & (values[name] >= low)
        if high is not None:
            ok = ok & (values[name] <= high)
    return ok


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its counts, whether the two hard rules reject it, and the verdict.

    The hard rules are fewer than 50 words, or more than half of the words inside repeated
    three-word windows. Empty and NULL texts have no words and are rejected.
    """
    q = F.col("quality")
    base_failed = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    rows = measure(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    return rows.select(
        "doc_id", *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed.alias("base_failed"), (~base_failed & passes(q)).alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that satisfy every rule, with their columns unchanged."""
    measured = measure(docs, text_col)
    verdict = fresh_name(measured, "verdict")
    # The optimizer would move a plain filter into the scan and copy all measures into it, where lambdas
    # compute them again for every word. It leaves a condition on the partition number where it is.
    judged = measured.withColumn(verdict, passes(F.col(measured.columns[-1])) & (F.spark_partition_id() >= 0))
    return judged.where(F.col(verdict)).select(*[F.col(f"`{c}`") for c in docs.columns])
