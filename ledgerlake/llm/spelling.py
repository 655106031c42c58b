"""Grouping the spellings of a word, by trees over letter counts.

A word is a point: how often it has each letter. Replacing a letter moves it by one
up on one axis and one down on another, inserting one only up, deleting one only
down. So for each pair of lengths, words one edit apart lie in a small box around
each other, and a k-d tree finds them: a search enters only the halves that its box
reaches. What it finds there is verified letter by letter.

The work is spread by trees of the same kind. They are built on a bounded sample of
words, which decides only where the cells are cut; every word is put into its cell
and looks for others in all cells that its box reaches. A task holds the words of
one cell and streams those that search in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import ship_package
from ledgerlake.staging import staged

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AXES = 32
# The axis of each Latin-1 letter: a-z have their own, all others share six.
AXIS = np.array([b - 97 if 97 <= b <= 122 else 26 + b % 6 for b in range(256)])
# A searched word may be longer by this, with so many letters more and so many fewer.
REACH = {0: (1, 1), 1: (1, 0), -1: (0, 1)}
# Words in a cell, about, and in the sample that places the cells.
CELL, SAMPLE = 50_000, 100_000
LEAF = 16
# Pairs, or letters of pairs, that are compared at once.
COMPARED = 1 << 22


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row of AXES counts for each word."""
    rows = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    letters = AXIS[np.frombuffer(b"".join(words), np.uint8)]
    return np.bincount(rows * AXES + letters, minlength=len(words) * AXES).reshape(-1, AXES).astype(np.int32)


def parity_bits(counts: np.ndarray) -> np.ndarray:
    """64 bits for each row of counts, of which one changes when a count changes by one."""
    bits = np.zeros(len(counts), np.uint64)
    for axis in range(AXES):
        low = counts[:, axis] & 3
        bits |= (low ^ (low >> 1)).astype(np.uint64) << np.uint64(2 * axis)
    return bits


class Tree:
    """A k-d tree over rows of counts; ``members[first[i]:first[i + 1]]`` are the rows of leaf i."""

    def __init__(self, counts: np.ndarray, leaf: int):
        self.axis, self.cut, self.below = [], [], []
        leaves = []

        def grow(rows: np.ndarray) -> int:
            """Adds a subtree and returns its number: of a node, or -1 - that of a leaf."""
            if len(rows) > leaf:
                own = counts[rows]
                axis = int(own.var(0).argmax())
                values = own[:, axis]
                cut = min(int(np.median(values)), int(values.max()) - 1)
                low = values <= cut
                if low.any() and not low.all():
                    node = len(self.axis)
                    self.axis.append(axis)
                    self.cut.append(cut)
                    self.below.append(None)
                    self.below[node] = (grow(rows[low]), grow(rows[~low]))
                    return node
            leaves.append(rows)
            return -len(leaves)

        self.root = grow(np.arange(len(counts)))
        self.axis, self.cut = np.array(self.axis, int), np.array(self.cut, int)
        self.below = np.array(self.below, int).reshape(-1, 2)
        self.members = np.concatenate(leaves)
        self.first = np.cumsum([0, *map(len, leaves)])

    def search(self, counts: np.ndarray, more: int, fewer: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``counts`` and a leaf that may hold rows with up to ``more``
        letters more on one axis and up to ``fewer`` fewer on another."""
        row, node = np.arange(len(counts)), np.full(len(counts), self.root)
        more, fewer = np.full(len(counts), more), np.full(len(counts), fewer)
        rows, leaves = [], []
        while len(row):
            done = node < 0
            rows.append(row[done])
            leaves.append(-1 - node[done])
            row, node, more, fewer = row[~done], node[~done], more[~done], fewer[~done]
            above = counts[row, self.axis[node]] - self.cut[node]
            up, down = (above == 0) & (more > 0), (above == 1) & (fewer > 0)
            own = (above > 0).astype(int)
            row, node, more, fewer = (
                np.r_[row, row[up], row[down]],
                np.r_[self.below[node, own], self.below[node[up], 1], self.below[node[down], 0]],
                np.r_[more, more[up] - 1, more[down]], np.r_[fewer, fewer[up], fewer[down] - 1])
        return np.concatenate(rows), np.concatenate(leaves)


def one_edit_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether rows of letters, of equal length or one apart, differ by exactly one edit."""
    if left.shape[1] == right.shape[1]:
        return (left != right).sum(1) == 1
    if left.shape[1] > right.shape[1]:
        left, right = right, left
    width = left.shape[1]
    same = np.c_[left == right[:, :-1], np.zeros(len(left), bool)].argmin(1)
    same_back = np.c_[(left == right[:, 1:])[:, ::-1], np.zeros(len(left), bool)].argmin(1)
    return same + same_back >= width


class Cell:
    """Words of one length, ready to be searched."""

    def __init__(self, words: list[bytes], n: np.ndarray):
        order = sorted(range(len(words)), key=words.__getitem__)
        self.words, self.n = [words[i] for i in order], n[order]
        self.letters = np.frombuffer(b"".join(self.words), np.uint8).reshape(len(words), -1)
        counts = letter_counts(self.words)
        self.tree, self.bits = Tree(counts, LEAF), parity_bits(counts)

    def near(self, words: list[bytes], longer: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of one of ``words``, to which this cell's are ``longer``, and a word of the cell one edit away."""
        counts = letter_counts(words)
        letters = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
        bits, far = parity_bits(counts), 1 if longer else 2
        rows, leaves = self.tree.search(counts, *REACH[longer])
        sizes = np.diff(self.tree.first)[leaves]
        found = [(np.zeros(0, int), np.zeros(0, int))]
        total = np.cumsum(sizes)
        low = 0
        while low < len(rows):
            before = total[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(total, before + COMPARED, "right")))
            size = sizes[low:high]
            at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(self.tree.first[leaves[low:high]], size)
            left, right = np.repeat(rows[low:high], size), self.tree.members[at]
            close = np.bitwise_count(bits[left] ^ self.bits[right]) <= far
            left, right = left[close], right[close]
            step = max(1, COMPARED // letters.shape[1])
            for some in range(0, len(left), step):
                a, b = left[some:some + step], right[some:some + step]
                near = one_edit_apart(letters[a], self.letters[b])
                found.append((a[near], b[near]))
            low = high
        return tuple(np.concatenate(x) for x in zip(*found))


FOUND = "word string, near long, most struct<n long, word string>"


def _encoded(words: pa.Array) -> list[bytes]:
    return [w.encode("latin-1") for w in words.to_pylist()]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by cell, and in it the words that it holds before those that search it:
    length, cell, role, word, n. The cell's size bounds what is held at once."""
    held, cell, key = [], None, None
    for batch in batches:
        columns = np.stack([batch[name].to_numpy() for name in ("length", "cell", "role")])
        cuts = np.flatnonzero(np.r_[True, (np.diff(columns) != 0).any(0), True])
        for low, high in zip(cuts[:-1], cuts[1:]):
            part, role = batch[low:high], int(columns[2, low])
            if key != tuple(columns[:2, low]):
                held, cell, key = [], None, tuple(columns[:2, low])
            if role == 0:
                held.append(part)
                continue
            if not held:
                continue
            if cell is None:
                cell = Cell([w for p in held for w in _encoded(p["word"])], np.concatenate([p["n"].to_numpy() for p in held]))
            words = _encoded(part["word"])
            a, b = cell.near(words, role - 2)
            if not len(a):
                continue
            order = np.lexsort((b, -cell.n[b], a))  # the cell's words are in order
            a, b = a[order], b[order]
            new = np.flatnonzero(np.r_[True, np.diff(a) != 0])
            best = pa.StructArray.from_arrays([pa.array(cell.n[b[new]]), pa.array([cell.words[i].decode("latin-1") for i in b[new]])], ["n", "word"])
            yield pa.RecordBatch.from_arrays([part["word"].take(pa.array(a[new])), pa.array(np.diff(np.r_[new, len(a)])), best],
                                             ["word", "near", "most"])


def _cells(words: DataFrame) -> dict[int, Tree | None]:
    """For each length, the tree that places its cells: none where one cell holds all."""
    sizes = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}
    every = -(-sum(sizes.values()) // SAMPLE)
    large = [length for length, size in sizes.items() if size > CELL]
    trees: dict[int, Tree | None] = dict.fromkeys(sizes)
    if large:
        sample = words.where(F.col("length").isin(large) & (F.pmod(F.xxhash64("word"), F.lit(every)) == 0)).select("length", "word").toPandas()
        for length, some in sample.groupby("length"):
            trees[length] = Tree(letter_counts([w.encode("latin-1") for w in some["word"].sort_values()]), max(1, CELL // every))
    return trees


def _dealer(trees: dict[int, Tree | None]):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word for the cell that holds it (role 0), and for all in which it looks
        for words as long (role 2), longer (3) and shorter (1)."""
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                counts = letter_counts(_encoded(part["word"]))
                for role, longer, reach in ((0, 0, (0, 0)), *((2 + longer, longer, reach) for longer, reach in REACH.items())):
                    if length + longer not in trees:
                        continue
                    tree = trees[length + longer]
                    rows, cells = tree.search(counts, *reach) if tree else (np.arange(len(part)), np.zeros(len(part), int))
                    some = part.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), length + longer)), pa.array(cells), pa.array(np.full(len(rows), role)), some["word"], some["n"]],
                        ["length", "cell", "role", "word", "n"])

    return deal


def count_words(docs: DataFrame, least_letters: int = 7, least: int = 2) -> DataFrame:
    """word and n: how often it stands in the texts of ``docs``. Words are runs of Latin
    letters, only A-Z in lower case; shorter and rarer ones are left out."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).groupBy(F.translate("word", UPPER, LOWER).alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least))


def group_spellings(docs: DataFrame, least_letters: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """Each word of ``docs`` (text) and the common word that it is a rare spelling of.

    Words are those of ``count_words``. Two are near if one inserted, deleted or
    replaced letter tells them apart. Returns word; form, its most frequent near word
    (of equals the first in code-point order) if that is at least ``times`` as
    frequent, else null; root, the word reached by following forms; n, how often the
    word occurs; n_near, how many words are near it; and form_n, how often form occurs.
    Null and empty texts have no words, repeated rows count each time, and an empty
    table gives no rows. Other columns are ignored.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its spellings")
    ship_package(docs.sparkSession)
    words = staged(count_words(docs, least_letters, least).withColumn("length", F.length("word").cast("long")), "words")
    dealt = words.select("word", "n", "length").mapInArrow(_dealer(_cells(words)), "length long, cell long, role long, word string, n long")
    found = dealt.repartition("length", "cell").sortWithinPartitions("length", "cell", "role").mapInArrow(_search, FOUND)
    first = F.min(F.struct((-F.col("most.n")).alias("less"), F.col("most.word").alias("word")))
    near = found.groupBy(F.col("word").alias("near_word")).agg(F.sum("near").alias("n_near"), first.alias("best"))
    rare = -F.col("best.less") >= times * F.col("n")
    forms = staged(words.join(near, F.col("word") == F.col("near_word"), "left")
                   .select("word", F.when(rare, F.col("best.word")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(rare, -F.col("best.less")).alias("form_n")), "forms")

    # Each step doubles how many forms have been followed; each form is ``times`` as frequent as the last.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    most, followed = forms.agg(F.max("n")).first()[0] or 1, 1
    while times ** followed < most:
        on = roots.select(F.col("word").alias("from"), F.col("root").alias("on"))
        roots = staged(roots.join(on, F.col("root") == F.col("from"), "left").select("word", F.coalesce("on", "root").alias("root")), "roots")
        followed *= 2
    roots = roots.select(F.col("word").alias("rooted"), "root")
    return (forms.join(roots, F.col("word") == F.col("rooted"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
