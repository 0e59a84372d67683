"""Scoring texts with an interpolated modified Kneser-Ney model of word sequences.

Spark counts words and sequences of up to ``order`` words; the counts lie in shared storage as sorted
arrays of hashes that workers map into memory, so the model may outgrow any worker's memory. Sequences
are dealt by the hash of all their words, so those after a common word spread over all ranges; what
follows a context is added up from there.

A text's tokens are its words, blanks apart and A-Z in lower case, then one end token. As many start
marks as a sequence has words before its last stand before the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.llm.shared import KeyStore, Workspace, gathered, pack, range_bits, save_arrays, unpack
from billsift.llm.words import BLANKS, Texts, mixed, text_slices, words_of
from billsift.sources.tables import read_table

#: Stand for the start of a text (never predicted) and its end (a token).
BEGIN, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: Bytes of text scored at a time, and tokens that a task counts before it sends their counts.
SLICE, COUNTED_TOKENS = 2 << 20, 4_000_000
#: Words in the longest sequences counted, unless the caller names another number.
ORDER = 2
_FACTOR = np.uint64(0xD6E8FEB86659FD93)

#: Arrays of one range of keys. ``part`` says what they hold; ``having`` is set where ``part`` is "sizes".
_SENT = "part string, range int, arrays array<binary>, size long, having array<long>"
_SENT_ARROW = pa.schema(
    [
        ("part", pa.string()),
        ("range", pa.int32()),
        ("arrays", pa.list_(pa.binary())),
        ("size", pa.int64()),
        ("having", pa.list_(pa.int64())),
    ]
)


def sequences_of(texts: Texts, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the words of each token's sequence, the token's own last, and where each text's tokens begin."""
    words = words_of(texts, BLANKS)
    n = len(texts)
    firsts = words.firsts[:-1] + np.arange(n)
    tokens = np.empty(len(words.hashes) + n, np.uint64)
    ends = words.firsts[1:] + np.arange(n)
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner] = words.hashes
    tokens[ends] = END
    columns = [tokens]
    for _ in range(order - 1):
        before = np.empty_like(tokens)
        before[1:] = columns[0][:-1]
        before[firsts] = BEGIN
        columns.insert(0, before)
    return columns, firsts


def sequence_keys(words: list[np.ndarray]) -> np.ndarray:
    """A hash of each sequence; that of a single word is the word's own."""
    keys = words[0]
    for word in words[1:]:
        keys = mixed(keys * _FACTOR + word)
    return keys


def summed(keys: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, a place where each was, and the sums of its values in each column."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], order[first], [np.add.reduceat(column[order], first) for column in columns]


def sent(part: str, keys: np.ndarray, columns: list[np.ndarray], bits: int) -> pa.RecordBatch:
    """A row for each range of keys; in it, rows are in the order of the first column, which packs best."""
    shift = np.uint64(64 - bits)
    order = np.argsort((keys >> shift << shift) | (columns[0] >> np.uint64(bits)))
    ranges = (keys >> shift)[order].astype(np.int32)
    first = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]])
    ends = np.r_[first[1:], len(keys)]
    columns = [column[order] for column in columns]
    arrays = [[pack(column[a:b]) for column in columns] for a, b in zip(first, ends, strict=True)]
    n = len(first)
    return pa.record_batch([[part] * n, ranges[first], arrays, ends - first, [None] * n], schema=_SENT_ARROW)


def received(table: pa.Table, n_hashes: int) -> list[np.ndarray]:
    """The columns of a range's rows, joined: first hashes, then counts."""
    rows = list(zip(table["arrays"].to_pylist(), table["size"].to_pylist(), strict=True))
    kinds = [np.uint64 if k < n_hashes else np.int64 for k in range(len(rows[0][0]))]
    return [np.concatenate([unpack(arrays[k], n, kind) for arrays, n in rows]) for k, kind in enumerate(kinds)]


def having(counts: np.ndarray) -> list[int]:
    """How many counts there are, their sum, and how many are 1, 2, 3 and 4."""
    return [len(counts), int(counts.sum()), *(int((counts == k).sum()) for k in (1, 2, 3, 4))]


def discounts(having: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many have a count of 1, 2, 3 and 4 (Chen and Goodman)."""
    n1, n2, n3, n4 = np.maximum(having, 1e-9)
    y = n1 / (n1 + 2 * n2)
    off = [0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    usual = [0.0, 0.5, 1.0, 1.5]
    return np.array([x if 0 < x < k or k == 0 else usual[k] for k, x in enumerate(off)])


@dataclass
class Level:
    """Sequences of one length: their counts, and for each context the sum of counts and how many are 1, 2 and more."""

    sequences: KeyStore
    contexts: KeyStore
    off: np.ndarray


@dataclass
class NgramModel:
    """Counts in shared storage, and the few numbers that hold for all of them.

    ``words`` holds how many different tokens each word follows and how often it is there; ``levels``
    begin with word pairs.
    """

    words: KeyStore
    levels: list[Level]
    n_tokens: int
    n_words: int
    n_pairs: int
    word_off: np.ndarray
    word_rest: float

    @property
    def order(self) -> int:
        return len(self.levels) + 1

    def word_probability(self, preceded: np.ndarray) -> np.ndarray:
        """Of words by the number of different tokens they follow; 0 for unknown words."""
        n = max(1, self.n_pairs)
        return np.maximum(preceded - self.word_off[np.minimum(preceded, 3)], 0) / n + self.word_rest / (self.n_words + 1)

    def log10_probabilities(self, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Of the last word of each sequence after those before it; and that word's count in training."""
        words, token = np.unique(columns[-1], return_inverse=True)
        _, (preceded, times) = self.words.find(words)
        chance = self.word_probability(preceded)[token]
        for length, level in enumerate(self.levels, 2):
            keys = sequence_keys(columns[-length:-1])
            contexts, where = np.unique(keys, return_inverse=True)
            seen, (total, ones, twos, more) = level.contexts.find(contexts)
            rest = np.where(seen, level.off[1] * ones + level.off[2] * twos + level.off[3] * more, 1.0)
            total = np.where(seen, total, 1)
            count = level.sequences.find_any(sequence_keys([keys, columns[-1]]))[1][0].astype(np.int64)
            own = np.maximum(count - level.off[np.minimum(count, 3)], 0)
            chance = (own + rest[where] * chance) / total[where]
        return np.log10(chance), times[token]


def store(rows: DataFrame, folder: str, bits: int, n_counts: int) -> tuple[KeyStore, np.ndarray]:
    """Adds up the counts of each key and saves them; also returns ``having`` of each column of counts."""

    def merge(_key: tuple, table: pa.Table) -> pa.Table:
        number = table["range"][0].as_py()
        keys, *counts = received(table, 1)
        keys, _, counts = summed(keys, counts)
        save_arrays(folder, number, (keys, *counts))
        return pa.table({"range": pa.array([number], pa.int32()), "having": [[having(x) for x in counts]]})

    found = rows.groupBy("range").applyInArrow(merge, "range int, having array<array<long>>").collect()
    sizes = np.array([r["having"] for r in found], np.int64).reshape(-1, n_counts, 6).sum(0)
    return KeyStore(folder, bits, sorted(r["range"] for r in found), (np.int64,) * n_counts), sizes


def merging(length: int, folder: str, bits: int, kind: type) -> Callable[[tuple, pa.Table], pa.Table]:
    """Saves a range's sequences; returns what follows each context, and the sequences without their first words.

    A shorter sequence counts once for each different word before it; how often it is there stays beside that.
    """

    def merge(_key: tuple, table: pa.Table) -> pa.Table:
        number = table["range"][0].as_py()
        columns = received(table, length)
        words = columns[:length]
        keys, at, (counts, *times) = summed(sequence_keys(words), columns[length:])
        save_arrays(folder, number, (keys, counts.astype(kind)))
        words = [word[at] for word in words]
        follow = [counts, *(x.astype(np.int64) for x in (counts == 1, counts == 2, counts > 2))]
        contexts, _, follow = summed(sequence_keys(words[:-1]), follow)
        shorter, at, times = summed(sequence_keys(words[1:]), [np.ones(len(keys), np.int64), *(times or [counts])])
        sizes = pa.record_batch([["sizes"], [number], [[]], [0], [having(counts)]], schema=_SENT_ARROW)
        return pa.Table.from_batches(
            [
                sizes,
                sent("contexts", contexts, [contexts, *follow], bits),
                sent("shorter", shorter, [*(word[at] for word in words[1:]), *times], bits),
            ]
        )

    return merge


def train(docs: DataFrame, workspace: Workspace, order: int = ORDER) -> NgramModel:
    """The model of all rows of ``docs`` (column ``text``; null is an empty text), from sequences of ``order`` words.

    Each word more takes the room of all different sequences of that length, about as many as the
    corpus has words from triples on.
    """
    if order < 2:
        raise ValueError(f"A sequence has two words at least, not {order}")
    docs = docs.select(F.col("text").cast("string").alias("text"))
    bits = max(5, range_bits(docs) - 1)  # about a range for each partition: words repeat in every range that is sent

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (texts for batch in batches for texts in text_slices(batch.column(0)))
        for held in gathered((np.stack(sequences_of(texts, order)[0], 1) for texts in slices), COUNTED_TOKENS):
            words = list(np.ascontiguousarray(held.T))
            keys, at, times = summed(sequence_keys(words), [np.ones(len(held), np.int64)])
            yield sent("sequences", keys, [*(word[at] for word in words), *times], bits)

    most = docs.select(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) / 2 + 2)).first()[0] or 0
    kind = np.uint32 if most < 1 << 32 else np.int64  # no sequence is there more often than there are tokens
    levels = []
    rows = docs.mapInArrow(send, _SENT)
    for length in range(order, 1, -1):
        folder = workspace.path(f"sequences-{length}")
        merge = merging(length, folder, bits, kind)
        merged = workspace.table(rows.groupBy("range").applyInArrow(merge, _SENT), f"merged-{length}")
        found = merged.where("part = 'sizes'").select("range", "having").collect()
        sizes = np.array([r["having"] for r in found], np.int64).reshape(-1, 6).sum(0)
        contexts, _ = store(merged.where("part = 'contexts'"), workspace.path(f"contexts-{length}"), bits, 4)
        sequences = KeyStore(folder, bits, sorted(r["range"] for r in found), (kind,))
        levels.insert(0, Level(sequences, contexts, discounts(sizes[2:].astype(float))))
        rows = merged.where("part = 'shorter'")
    words, ((n_words, n_pairs, *low), (_, n_tokens, *_)) = store(rows, workspace.path("words"), bits, 2)
    word_off = discounts(np.array(low, float))
    rest = word_off[1] * low[0] + word_off[2] * low[1] + word_off[3] * (n_words - low[0] - low[1])
    return NgramModel(
        words, levels, int(n_tokens), int(n_words), int(n_pairs), word_off, rest / n_pairs if n_pairs else 1.0
    )


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Log10 probability of each text under the model, and under word frequencies plus one.

    Takes ``doc_id`` and ``text``, other columns are ignored; a null text is empty, and an empty one
    has the end token alone. Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_base = np.log10(model.n_tokens + model.n_words + 1)
        for batch in batches:
            for texts in text_slices(batch.column(1), SLICE):
                columns, firsts = sequences_of(texts, model.order)
                logs, counts = model.log10_probabilities(columns)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(texts.first_row, len(texts)),
                        pa.array(np.diff(np.r_[firsts, len(logs)])),
                        pa.array(np.add.reduceat((counts > 0).astype(np.int64), firsts)),
                        pa.array(np.add.reduceat(np.log10(counts + 1.0) - all_base, firsts)),
                        pa.array(np.add.reduceat(logs, firsts)),
                    ],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"],
                )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out(folds: int, fold: int) -> F.Column:
    """Whether a document is kept from training: a stable part of all ids; never so without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def score_documents_job(spark: SparkSession, tables_dir: str, order: int = ORDER) -> DataFrame:
    """Every document's log probability under a model of six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    workspace = Workspace(spark)
    model = train(docs.where(~held_out(7, 2)), workspace, order)
    return workspace.finish(
        score(docs, model).select(
            "doc_id",
            held_out(7, 2).alias("held_out"),
            "n_tokens",
            "n_known",
            F.lit(model.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )
    )
