"""Fixed phrases of a corpus by dynamic itemset counting.

Words are counted from the start, and a longer phrase only once both phrases
within it, without its last and without its first word, have been seen often
enough.  The corpus lies in shards that are scanned in a circle.  After every
shard the phrases that have become frequent so far are marked, and the next
shard is scanned for their extensions too, so all lengths are counted side by
side.  Every phrase goes once round the whole circle: when a scan comes back to
a shard, it counts there only what it hadn't counted the last time.  It ends
when a full circle has nothing new to count.

Phrases are counted by 64-bit keys in a table of counters, several rare phrases to
a counter.  Nearly all phrases are rare, so a row for each would be most of the work.  A
counter is never less than the count of any of its phrases, so no frequent phrase is
missed; a rare one that shares a full counter only makes a scan count more than it
needs.  A last scan gives the phrases on full counters their words and counts them as text, so the
result is exact.

Texts are split into pieces at ``.,;:!?`` and line ends, pieces into words at
spaces and tabs; only A-Z are lower-cased.  Null and empty texts have no words, a
null language is ``und``.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.storage import map_arrow, slices_of_words, stored
from tallyline.sources.tables import read_table

#: A-Z in lower case, a tab as space, and the ends of pieces as a byte that no UTF-8 text holds.
TO_PIECES = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in bytes(range(256)).lower())
SHARDS = 3
#: Counters in a row of their table, tasks that add such rows up, and the most counters (as a power of 2).
BLOCK, ADDING_TASKS, MOST_BITS = 1 << 16, 32, 28
SLICE_BYTES = 1_000_000
#: Words in a row of their table. Parquet holds a hundred rows in memory before it looks at their size.
ROW_WORDS = 1 << 14
LONGEST = 4
STEP = np.uint64(0x9E3779B97F4A7C15)


class WordKeys(dict):
    """A word's 64-bit key, 0 for the end of a piece; forgets all words beyond some hundred thousand."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 250_000:
            self.clear()
        key = self[word] = 0 if word == b"\xff" else xxhash.xxh64_intdigest(word, 7) | 1
        return key


def split_words(text: bytes):
    """The words of a text and the ends of its pieces, some at a time."""
    for part in slices_of_words(text.translate(TO_PIECES).replace(b"\xff", b" \xff ")):
        yield part.split()


def phrase_keys(words: np.ndarray, language: int) -> list[np.ndarray]:
    """Keys of the phrases of 1, 2, ... words that begin at each place, 0 where a piece ends before."""
    first = np.where(words != 0, (words ^ np.uint64(language)) * STEP | np.uint64(1), np.uint64(0))
    keys = [first]
    for size in range(1, LONGEST):
        before, added = keys[-1][:-1], first[size:]
        mixed = (before ^ before >> np.uint64(29)) * STEP + added
        mixed = (mixed ^ mixed >> np.uint64(32)) * STEP | np.uint64(1)
        keys.append(np.where((before != 0) & (added != 0), mixed, np.uint64(0)))
    return keys


def packed(table: np.ndarray) -> bytes:
    """A table as bytes, its size first; compressed, as most of its values are small."""
    return table.nbytes.to_bytes(8, "little") + pa.compress(table.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type = np.uint8) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd"), kind)


def places(keys: np.ndarray, size: int) -> np.ndarray:
    """Where the keys stand in a table of ``size``, a power of 2."""
    return (keys >> np.uint64(65 - size.bit_length())).astype(np.uint32)


def marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = places(keys, 8 * marks.size)
    return (marks[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool) & (keys != 0)


def frequent_places(marks: np.ndarray, keys: list[np.ndarray]) -> list[np.ndarray]:
    """For each size, whether a phrase begins at a place that is marked and holds only marked phrases.

    A frequent phrase holds only frequent ones, so a mark without theirs belongs to another phrase on its counter.
    """
    found = [marked(marks, keys[0])]
    for of_size in keys[1:]:
        here = found[-1][:-1] & found[-1][1:]
        here[here] = marked(marks, of_size[here])
        found.append(here)
    return found


def whole_pieces(words: np.ndarray, size: int = ROW_WORDS):
    """Keys of words in parts of up to ``size``, or of one longer piece, so that no phrase is cut."""
    ends, start = np.flatnonzero(words == 0) + 1, 0
    while start < words.size:
        first, after = np.searchsorted(ends, [start, start + size], side="right")
        end = ends[max(first, after - 1)]
        yield words[start:end]
        start = end


def read_words(documents: DataFrame) -> DataFrame:
    """``shard, lang, n, words``: the keys of ``n`` words of one language, from one or many texts, in a row.

    A task's rows are all in one shard, so a scan of a shard skips the files of the others.
    """
    def read(batches):
        keys, shard = WordKeys(), TaskContext.get().partitionId() % SHARDS
        for batch in batches:
            by_language = defaultdict(list)
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(),
                                      strict=True):
                for words in split_words(text):
                    by_language[language].append(np.fromiter(map(keys.__getitem__, words), "<u8", len(words)))
                by_language[language].append(np.zeros(1, "<u8"))
            for language, words in by_language.items():
                parts = list(whole_pieces(np.concatenate(words)))
                yield pa.RecordBatch.from_pydict({"shard": pa.array([shard] * len(parts), pa.int32()), "lang": [language] * len(parts),
                                                  "n": pa.array([np.count_nonzero(p) for p in parts], pa.int64()),
                                                  "words": pa.array([p.tobytes() for p in parts], pa.binary())})

    return map_arrow(documents, read, "shard int, lang string, n bigint, words binary", SLICE_BYTES)


def count_phrases(words: DataFrame, now: bytes, before: bytes, first_visit: bool, size: int, threshold: int) -> DataFrame:
    """``block, counts`` of the phrases that ``now`` makes worth counting and ``before`` didn't; words at the first visit.

    ``now`` has all marks of ``before``, so only phrases next to a new mark are looked at.
    Every task counts in a table of ``size`` counters that stop at ``threshold``, and hands on its blocks.
    """
    def count(batches):
        marks = unpacked(now)
        new_marks = marks & ~unpacked(before)
        counts = np.zeros(size, np.min_scalar_type(threshold))
        for batch in batches:
            found = []
            for language, data in zip(batch.column("lang").to_pylist(), batch.column("words"), strict=True):
                keys = phrase_keys(np.frombuffer(data.as_buffer(), "<u8"), xxhash.xxh64_intdigest(language.encode()))
                if first_visit:
                    found.append(places(keys[0][keys[0] != 0], size))
                for shorter, longer in zip(keys, keys[1:], strict=False):
                    new = marked(new_marks, shorter)
                    starts = np.flatnonzero((new[:-1] | new[1:]) & (longer != 0))
                    starts = starts[marked(marks, shorter[starts]) & marked(marks, shorter[starts + 1])]
                    found.append(places(longer[starts], size))
            place, n = np.unique(np.concatenate(found), return_counts=True)
            counts[place] = np.minimum(counts[place] + n, threshold)
        for start in range(0, size, BLOCK):
            block = counts[start:start + BLOCK]
            if block.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([start // BLOCK], pa.int32()), "counts": [packed(block)]})

    return map_arrow(words.select("lang", "words"), count, "block int, counts binary", SLICE_BYTES)


def add_counts(blocks: DataFrame, threshold: int) -> DataFrame:
    """``block, counts, marks``: the sums of equal blocks up to ``threshold``, and a bit for each counter that has reached it."""
    def add(batches):
        sums, kind = {}, np.min_scalar_type(threshold)
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                counts = unpacked(data, kind)
                sums[block] = np.minimum(sums[block].astype(np.int64) + counts, threshold).astype(kind) if block in sums else counts
        for block, counts in sums.items():
            marks = np.packbits(counts >= threshold, bitorder="little")
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": [packed(counts)],
                                              "marks": [packed(marks)]})

    return map_arrow(blocks.repartition(ADDING_TASKS, "block"), add, "block int, counts binary, marks binary")


def table_size(words: int) -> int:
    """Counters for a corpus of so many words: a few phrases share one, far fewer than make a phrase frequent.

    A task's table takes 256 MB at most.  That is enough for some billion words; with more, rare phrases fill
    counters too, and the last scan has more to count.
    """
    return 1 << min(max(words.bit_length() - 2, BLOCK.bit_length() - 1), MOST_BITS)


def frequent_keys(words: DataFrame, threshold: int) -> bytes:
    """Marks of all words and phrases that occur ``threshold`` times, found by scanning the shards in a circle.

    After the first circle all frequent words are marked, after the next all frequent pairs, and so on, so it
    ends after ``LONGEST`` circles at the latest.  The marks are a bit for each counter, 32 MB at most.
    """
    size = table_size(words.agg(F.sum("n")).first()[0] or 0)
    table = np.zeros(size // 8, np.uint8)
    marks = nothing = packed(table)
    counts, seen, step = None, {}, 0
    while step < SHARDS or step < LONGEST * SHARDS and any(seen[k] != marks for k in range(SHARDS)):
        shard = step % SHARDS
        if seen.get(shard) != marks:
            new = count_phrases(words.where(F.col("shard") == shard), marks, seen.get(shard, nothing), shard not in seen,
                                size, threshold)
            counts = stored(add_counts(new if counts is None else new.unionAll(counts.select("block", "counts")), threshold),
                            "counts")
            seen[shard] = marks
            for row in counts.select("block", "marks").collect():
                start = row["block"] * BLOCK // 8
                table[start:start + BLOCK // 8] = unpacked(row["marks"])
            marks = packed(table)
        step += 1
    return marks


def name_phrases(documents: DataFrame, marks: bytes, threshold: int) -> DataFrame:
    """``lang, phrase, size, n`` of the words and phrases in ``marks`` that occur ``threshold`` times, counted by their text."""
    def name(batches):
        word_keys, frequent = WordKeys(), unpacked(marks)
        for batch in batches:
            by_language = defaultdict(list)
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(),
                                      strict=True):
                for words in split_words(text):
                    by_language[language] += words
                by_language[language].append(b"\xff")
            for language, words in by_language.items():
                keys = phrase_keys(np.fromiter(map(word_keys.__getitem__, words), "<u8", len(words)),
                                   xxhash.xxh64_intdigest(language.encode()))
                for size, (of_size, here) in enumerate(zip(keys, frequent_places(frequent, keys), strict=True), 1):
                    starts = np.flatnonzero(here)
                    _, first, n = np.unique(of_size[starts], return_index=True, return_counts=True)
                    phrases = [b" ".join(words[p:p + size]) for p in starts[first].tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(n), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(n)],
                        ["lang", "phrase", "n"])

    return (map_arrow(documents, name, "lang string, phrase string, n bigint", SLICE_BYTES)
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= threshold)
            .select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "n"))


def part_of(phrase: str, start: int | Column, size: int | Column) -> Column:
    """``size`` words of a phrase from word ``start`` (from 0)."""
    return F.array_join(F.slice(F.split(phrase, " "), F.lit(start) + 1, F.lit(size)), " ")


def score_phrases(frequent: DataFrame, dominance: int) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the phrases of 2 words or more that no longer phrase stands for."""
    phrases = frequent.where("size > 1").withColumnRenamed("n", "a")
    counts = frequent.select("lang", "phrase", "n")
    cuts = phrases.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part_of("phrase", 0, F.col("k")).alias("first"),
                       part_of("phrase", F.col("k"), F.col("size") - F.col("k")).alias("rest"))
    cuts = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = F.expr("cast((cast(a as decimal(30, 0)) * 2000000) div (cast(l as decimal(30, 0)) + r) as bigint)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = [(start, size) for size in range(2, LONGEST) for start in range(LONGEST - size + 1)]
    within = phrases.where("size > 2").select("lang", "a", F.explode(F.array_distinct(F.filter(F.array(*[
        F.when((F.col("size") > size) & (F.col("size") >= start + size), part_of("phrase", start, size))
        for start, size in inner]), lambda part: part.isNotNull()))).alias("phrase"))
    longer = within.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    stands = F.expr(f"cast(longer as decimal(30, 0)) * 100 >= cast(a as decimal(30, 0)) * {dominance}")
    return (scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~stands)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def mine_phrases(documents: DataFrame, threshold: int = 30, dominance: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of every language in ``documents`` (``lang, text``).

    ``a`` occurrences, at least ``threshold``; ``l`` and ``r`` of the two parts at the
    weakest cut; ``n`` words of the language; ``score = 2000000 a div (l + r)``.  A phrase
    is left out if a longer one that holds it occurs ``dominance`` percent as often.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text != ''")
    words = stored(read_words(texts), "words")
    marks = frequent_keys(words, threshold)
    frequent = stored(name_phrases(texts, marks, threshold), "phrases")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = score_phrases(frequent, dominance).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of two to four words of each language in the documents."""
    return mine_phrases(read_table(spark, tables_dir, "documents"), threshold=30, dominance=80, most=2000)
