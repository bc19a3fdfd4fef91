"""Finding benchmark texts in a corpus with suffix arrays, one for each shard of the corpus.

A shard is a batch of documents.  Its suffix array orders every place where a
known word begins by the words that follow; equal beginnings then lie side by
side, and a binary search with each suffix of each benchmark item gives all
places that go on like it.  Beginnings are compared by number: doubling the
length again and again, each place gets a number for its first 1, 2, 4, ...
words, equal exactly if the words are.

A window is ``window`` consecutive words of an item; an item with fewer words
is one window.  A document's word is hit if it stands in an occurrence of any
window.  Only runs of words that the benchmark has can hold one, so all else
is left out of the suffix arrays.

Words are runs of ASCII letters (A-Z as a-z), digits and non-ASCII characters.
Null texts have none; items without words match nothing.  An item without an id
counts for the words hit; it has no name to list, and its matches have a null id.

The benchmark is sent to the tasks in blocks of bounded size, one pass over the
documents for each; what the passes find is put together by document.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.storage import map_arrow, matching, stored, text_digest
from tallyline.sources.tables import read_table

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
WINDOW = 10
BLOCK_CHARACTERS = 64_000_000
SPAN = "struct<start: bigint, n_words: bigint>"
MATCH = "struct<start: bigint, n_words: bigint, item_id: string, item_start: bigint>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


def doubled(numbers: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each place of ``numbers``, a number for its next 1, 2, 4, ... up to ``longest`` entries."""
    levels = [numbers]
    while 2 << len(levels) - 1 <= longest:
        now, step = levels[-1], 1 << len(levels) - 1
        levels.append(np.unique(now * (now.max(initial=0) + 1) + ahead(now, step), return_inverse=True)[1])
    return levels


def ahead(numbers: np.ndarray, step: int) -> np.ndarray:
    """The numbers ``step`` places further on, 0 beyond the end."""
    return np.concatenate([numbers[step:], np.zeros(min(step, len(numbers)), numbers.dtype)])


def beginnings(levels: list[np.ndarray], length: int) -> np.ndarray:
    """A number for the next ``length`` entries of each place, equal exactly if these are."""
    key, done = np.zeros_like(levels[0]), 0
    for k in range(len(levels) - 1, -1, -1):
        while length - done >= 1 << k:
            part = ahead(levels[k], done)
            key = np.unique(key, return_inverse=True)[1] * (part.max(initial=0) + 1) + part if done else part
            done += 1 << k
    return key


def room(numbers: np.ndarray) -> np.ndarray:
    """Entries from each place up to the next 0."""
    stops = np.append(np.flatnonzero(numbers == 0), len(numbers))
    places = np.arange(len(numbers))
    return stops[np.searchsorted(stops, places)] - places


def digests(numbers: np.ndarray, length: int) -> np.ndarray:
    """A digest of the next ``length`` entries of each place."""
    mixed = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    total = np.zeros_like(mixed)
    for k in range(length):
        total = total * np.uint64(0xBF58476D1CE4E5B9) + ahead(mixed, k)
    return total


class TestItems:
    """A block of benchmark items as one array of word numbers, with a 0 after each item."""

    __test__ = False  # not a test case

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.number: dict[bytes, int] = {}
        texts = [(name, [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)])
                 for name, text in items]
        texts = [(name, words) for name, words in texts if words]
        self.names = [name for name, _ in texts]
        sizes = np.array([len(words) for _, words in texts], dtype=np.int64)
        self.numbers = np.array([n for _, words in texts for n in (*words, 0)], dtype=np.int64)
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self.item = np.repeat(np.arange(len(texts)), sizes + 1)
        self.room = room(self.numbers)
        self.needed = np.minimum(window, np.repeat(sizes, sizes + 1))  # words of a window that starts here
        self.longest = int(sizes.max(initial=0))
        self.windows = {}  # by length: digests of all windows in order, and the item of each
        for length in np.unique(self.needed).tolist():
            at = np.flatnonzero((self.needed == length) & (self.room >= length))
            keys = digests(self.numbers, length)[at]
            order = np.argsort(keys)
            self.windows[length] = keys[order], self.item[at[order]]

    def sharing(self, numbers: np.ndarray, left: np.ndarray) -> TestItems:
        """Only the items with a window in ``numbers``, by its digest; ``left`` is the room at each place.

        So the sorting that follows grows with what the documents share with the benchmark, not with the benchmark.
        """
        shared = np.zeros(len(self.names), dtype=bool)
        for length, (known, items) in self.windows.items():
            here = np.unique(digests(numbers, length)[left >= length])
            low, high = (np.searchsorted(known, here, side) for side in ("left", "right"))
            for a, b in zip(low[low < high].tolist(), high[low < high].tolist(), strict=True):
                shared[items[a:b]] = True
        part, places = copy(self), shared[self.item]
        part.names = [name for name, s in zip(self.names, shared, strict=True) if s]
        part.numbers, part.room, part.needed = self.numbers[places], self.room[places], self.needed[places]
        part.item = (np.cumsum(shared) - 1)[self.item[places]]
        sizes = np.bincount(part.item)
        part.starts, part.longest = np.cumsum(sizes) - sizes, int(sizes.max(initial=1)) - 1
        return part

    def find(self, documents: list[list[bytes]]) -> list[tuple[list[dict], list[str], list[dict]]]:
        """For each document: the spans of words hit, the items with occurring windows, and the longest matches."""
        out = [([], [], []) for _ in documents]
        if not self.names or not documents:
            return out
        known = self.number.get
        flat = np.array([known(w, 0) for words in documents for w in (*words, b"")], dtype=np.int64)
        sizes = np.array([len(words) + 1 for words in documents])
        first = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(documents)), sizes)
        # Keep the runs of known words that a window fits in, and the 0 after each.
        space, begins = room(flat), np.append(0, flat[:-1]) == 0
        kept = np.flatnonzero((space[begins] >= self.needed.min())[np.cumsum(begins) - 1])
        part = self.sharing(flat[kept], space[kept])
        if part.names:
            part.match(out, flat, kept, space[kept], first, owner)
        return out

    def match(self, out: list[tuple[list[dict], list[str], list[dict]]], flat: np.ndarray, kept: np.ndarray,
              left: np.ndarray, first: np.ndarray, owner: np.ndarray) -> None:
        """Put what the documents in ``flat`` have in common with the items into ``out``.

        ``kept`` are the places to look at and ``left`` the room at each; ``owner`` is the document of a place
        and ``first`` where each document begins.
        """
        own = len(self.numbers)
        numbers = np.concatenate([self.numbers, flat[kept]])
        levels = doubled(numbers, int(self.needed.max()))
        covered, pairs = np.zeros(len(kept) + 1, dtype=np.int64), []
        for length in np.unique(self.needed):
            keys = beginnings(levels, int(length))
            places = np.flatnonzero(left >= length)
            places = places[np.argsort(keys[own:][places], kind="stable")]  # the suffix array
            tests = np.flatnonzero((self.needed == length) & (self.room >= length))
            wanted, which = np.unique(keys[tests], return_inverse=True)
            low, high = (np.searchsorted(keys[own:][places], wanted, side) for side in ("left", "right"))
            found = high - low
            at = places[np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())]
            np.add.at(covered, at, 1)
            np.add.at(covered, at + length, -1)
            # Places by window, then windows by item.
            window_at = np.repeat(np.arange(len(wanted)), found)
            by_item = np.unique(which * len(self.names) + self.item[tests])
            begin, end = (np.searchsorted(by_item // len(self.names), window_at, side) for side in ("left", "right"))
            some = end - begin
            items = by_item[np.repeat(begin - np.cumsum(some) + some, some) + np.arange(some.sum())] % len(self.names)
            pairs.append(items * len(kept) + np.repeat(at, some))
        hit = kept[np.cumsum(covered[:-1]) > 0]
        if not len(hit):
            return
        for span in np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1):
            d = owner[span[0]]
            out[d][0].append({"start": int(span[0] - first[d]), "n_words": len(span)})
        items, places = np.divmod(np.sort(np.concatenate(pairs)), len(kept))  # by item, then place
        places = kept[places]
        for pair in np.unique(owner[places] * len(self.names) + items).tolist():
            if (name := self.names[pair % len(self.names)]) is not None:
                out[pair // len(self.names)][1].append(name)
        for start, match in self.longest_matches(flat, hit, places, items):
            d = owner[start]
            out[d][2].append({"start": int(start - first[d]), **match})

    def longest_matches(self, flat: np.ndarray, hit: np.ndarray, begins: np.ndarray,
                        items: np.ndarray) -> Iterator[tuple[int, dict]]:
        """How long ``flat`` goes on like an item, for each place in ``begins`` and the item beside it in ``items``.

        These are ordered by item and place, and a window of the item occurs at each.  Continuations of a match
        that began one place earlier are left out.  Of equal places in an item, the first is given.
        """
        breaks = np.flatnonzero(np.diff(hit) > 1) + 1
        places = np.append(np.insert(hit, breaks, -1), -1)  # a stop after each run of hits
        numbers = np.concatenate([self.numbers, np.where(places < 0, 0, flat[places])])
        levels, left, own = doubled(numbers, 2 * self.longest), room(numbers), len(self.numbers)
        order = np.argsort(levels[-1], kind="stable")  # the suffix array of items and hits together
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        tests = self.item * len(order) + rank[:own]  # a suffix array of each item, one after another
        by_item = np.argsort(tests)
        here = (np.flatnonzero(places >= 0) + own)[np.searchsorted(hit, begins)]
        near = np.searchsorted(tests[by_item], items * len(order) + rank[here])
        low, high = self.starts[items], np.append(self.starts[1:], own)[items]
        best = np.zeros(len(here), dtype=np.int64)
        for neighbour in (np.maximum(near - 1, low), np.minimum(near, high - 1)):
            other, same = by_item[neighbour], np.zeros(len(here), dtype=np.int64)
            for k in range(len(levels) - 1, -1, -1):
                a, b = (np.minimum(x + same, len(numbers) - 1) for x in (here, other))
                same += np.where(levels[k][a] == levels[k][b], 1 << k, 0)
            best = np.maximum(best, np.minimum(same, np.minimum(left[here], left[other])))
        follows = np.append(False, (np.diff(here) == 1) & (np.diff(items) == 0) & (best[1:] == best[:-1] - 1))
        text, width = self.numbers.tobytes(), self.numbers.itemsize
        for k in np.flatnonzero(~follows):
            words = flat[begins[k]:begins[k] + best[k]].tobytes()
            at = text.find(words, low[k] * width)
            while at % width:  # not where a number begins
                at = text.find(words, at + 1)
            yield begins[k], {"item_id": self.names[items[k]], "n_words": int(best[k]),
                              "item_start": int(at // width - low[k])}


def blocks_of(benchmark: DataFrame, most: int) -> Iterator[list[tuple[str | None, str]]]:
    """The items, some at a time: each block ends with the item that takes it to ``most`` characters."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").dropna(subset="text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= most:
            yield block
            block, size = [], 0
    yield block


def find_block(documents: DataFrame, items: list[tuple[str | None, str]], window: int) -> DataFrame:
    """What one block of the benchmark has in common with each document."""
    def search(batches):
        tests = TestItems(items, window)
        for batch in batches:
            words = [words_of(t) for t in batch.column("text").to_pylist()]
            spans, names, matches = zip(*tests.find(words), strict=True) if words else ([], [], [])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("digest"), pa.array([len(w) for w in words], pa.int64()),
                pa.array(spans, SPANS), pa.array(names, pa.list_(pa.string())), pa.array(matches, MATCHES)],
                ["doc_id", "digest", "n_words", "spans", "items", "matches"])

    return map_arrow(documents.select("doc_id", "text", text_digest().alias("digest")), search,
                     f"doc_id bigint, digest bigint, n_words bigint, spans array<{SPAN}>, items array<string>, "
                     f"matches array<{MATCH}>")


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("n_words", pa.int64())]))
MATCHES = pa.list_(pa.struct([("start", pa.int64()), ("n_words", pa.int64()), ("item_id", pa.string()),
                              ("item_start", pa.int64())]))


def find_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """What each row of ``documents`` (``doc_id, text``) has in common with ``benchmark`` (``item_id, text``).

    Returns ``doc_id, digest`` (of the text) ``, n_words``; ``n_hit``, the words inside an occurrence of a
    window; ``items``, those with occurring windows; and ``matches``, the longest verbatim
    matches with each of these, with their places in document and item, counted in words.
    """
    blocks = blocks_of(benchmark, block_characters)
    found = find_block(documents, next(blocks), window)
    passes = [found]
    for items in blocks:  # more than one: keep what each pass finds, and let go of its block
        if items:
            passes = [stored(passes[0], "matches")] if len(passes) == 1 else passes
            passes.append(stored(find_block(documents, items, window), "matches"))
    if len(passes) > 1:
        grouped = reduce(DataFrame.unionAll, passes).groupBy("doc_id", "digest", "n_words").agg(
            F.count("*").alias("rows"), *[F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "matches")])
        # Repeated rows met in one group; each comes back with the same findings.
        found = grouped.withColumn("copy", F.explode(F.sequence(F.lit(1), F.expr(f"int(rows / {len(passes)})"))))

    def add(seen, span):
        end = span["start"] + span["n_words"]
        return F.struct(F.greatest(seen["end"], end).alias("end"), (
            seen["total"] + F.greatest(F.lit(0), end - F.greatest(seen["end"], span["start"]))).alias("total"))

    zero = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("total"))
    n_hit = F.aggregate(F.array_sort("spans"), zero, add, lambda seen: seen["total"])
    return found.select("doc_id", "digest", "n_words", n_hit.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"),
                        F.array_sort(F.array_distinct("matches")).alias("matches"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no window of the benchmark occurs."""
    found = find_benchmark(documents, benchmark, window).where("n_hit > 0").select("doc_id", "digest")
    return matching(documents, stored(found, "contaminated"), "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every document with the benchmark; ``items_sha256`` covers the ids of the items found, by comma."""
    found = find_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "matches")
