"""How two tokenizers cut the same texts, and which of their tokens stand for one another.

A text's tokens under both vocabularies form one stream, ordered by the byte where each ends. Where two
end together, a group closes, and these two tokens are linked. A long text is cut into ranges that are
tokenised by different tasks. Each range gives a fragment: tokens up to its first common end, which may
belong to a group begun earlier; closed groups; and tokens after its last common end. Fragments are
joined side by side, in any grouping, so a tree of tasks puts a long text together again.

How often a pair of ids is linked in the whole corpus lies in shared storage, sorted by the second id,
and is looked up where the links are read.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.llm import tokens
from billsift.llm.shared import PACKED_SCHEMA, KeyStore, Workspace, combined, gathered, merge_ranges, packed_rows
from billsift.sources.tables import read_table

#: Characters from which on a text is cut, and the length of its ranges.
LONG_TEXT, RANGE = 1 << 20, 1 << 18
#: Characters of short texts that are aligned together.
SLICE = 1 << 19
#: Fragments that one task joins.
JOINED = 16
#: Links whose counts are looked up together.
LOOKED_UP = 1 << 19
#: Ranges of pairs by the top bits of the second id. An id has at most as many pairs as the first vocabulary has tokens.
RANGE_BITS = 8
_SIDE = 1 << 16

_NUMBERS = np.char.encode(np.arange(_SIDE).astype(str), "ascii")
_DIGITS = np.zeros((_SIDE, 6), np.uint8)
_DIGITS[:, :5] = _NUMBERS.astype("S5").view(np.uint8).reshape(-1, 5)
_SIZES = np.char.str_len(_NUMBERS)


def stream(first: np.ndarray, first_ends: np.ndarray, second: np.ndarray, second_ends: np.ndarray) -> np.ndarray:
    """Tokens of both vocabularies in the order of their ends, each as one number: end, vocabulary, id."""
    both = np.concatenate([first_ends << 17 | first, second_ends << 17 | _SIDE | second])
    both.sort(kind="stable")
    return both


def common_ends(both: np.ndarray) -> np.ndarray:
    """Places in the stream after which a new group begins."""
    return np.flatnonzero(both[1:] >> 17 == both[:-1] >> 17) + 2


def _written(both: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text, each closed by ``;``, and where each ends there. ``both`` ends with the last group."""
    group = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends]))
    second = both >> 16 & 1
    order = np.argsort(group * 2 + second, kind="stable")
    ids, second = (both & (_SIDE - 1))[order], second[order]
    text = _DIGITS[ids]
    sizes = _SIZES[ids]
    marks = np.full(len(ids), ord(","), np.uint8)
    marks[np.flatnonzero(second[1:] > second[:-1])] = ord("|")
    marks[ends - 1] = ord(";")
    text[np.arange(len(ids)), sizes] = marks
    return text[text != 0].tobytes(), np.cumsum(sizes + 1)[ends - 1]


class Fragment(NamedTuple):
    """A range of a text: open tokens before and after its common ends, and the groups between them.

    Without a common end all tokens are in ``head``, and ``cut`` is false. ``groups`` and ``links`` hold
    what lies between the first and the last common end; ``whole`` is false if the tokens do not give
    back the text.
    """

    whole: bool
    cut: bool
    head: np.ndarray
    groups: bytes
    links: np.ndarray
    tail: np.ndarray


def links_of(both: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The two ids that close each group, as one number."""
    return ((both[ends - 1] & (_SIDE - 1)) << 16 | both[ends - 2] & (_SIDE - 1)).astype(np.uint32)


def fragment(both: np.ndarray, whole: bool = True) -> Fragment:
    ends = common_ends(both)
    if not len(ends):
        return Fragment(whole, False, both, b"", np.zeros(0, np.uint32), both[:0])
    inner = both[ends[0] : ends[-1]]
    groups = _written(inner, ends[1:] - ends[0])[0] if len(ends) > 1 else b""
    return Fragment(whole, True, both[: ends[0]], groups, links_of(both, ends[1:]), both[ends[-1] :])


def joined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two ranges side by side."""
    open_tokens = np.sort(np.concatenate([left.tail if left.cut else left.head, right.head]), kind="stable")
    ends = common_ends(open_tokens)
    whole = left.whole and right.whole
    if left.cut:  # a common end lies before the open tokens, so their first group is closed as well
        last = ends[-1] if len(ends) else 0
        groups = _written(open_tokens[:last], ends)[0] if last else b""
        groups, links = left.groups + groups, np.r_[left.links, links_of(open_tokens, ends)]
        rest = open_tokens[last:]
        return Fragment(whole, True, left.head, groups + right.groups, np.r_[links, right.links], right.tail if right.cut else rest)
    middle = fragment(open_tokens, whole)
    if not right.cut:
        return middle
    return middle._replace(groups=middle.groups + right.groups, links=np.r_[middle.links, right.links], tail=right.tail)


def _tokenised(texts: list[str], folder: str, first: bool) -> tuple[np.ndarray, np.ndarray, list[bool]]:
    """Ids of one vocabulary for each text with a blank before it: all ids, how many each text has, which texts they give back."""
    if first:
        names = tokens.byte_tokens(folder)
        found = [tokens.byte_token_ids(" " + text, folder) for text in texts]
    else:
        names = tokens.piece_tokens(folder)
        found = tokens.pieces(folder).encode(texts, num_threads=1)
    whole = [b"".join(map(names.__getitem__, ids)) == b" " + text.encode() for ids, text in zip(found, texts, strict=True)]
    counts = np.array([len(ids) for ids in found], np.int64)
    return np.fromiter((x for ids in found for x in ids), np.int64, counts.sum()), counts, whole


@functools.cache
def _lengths(folder: str, first: bool) -> np.ndarray:
    return np.array([len(x) for x in (tokens.byte_tokens(folder) if first else tokens.piece_tokens(folder))])


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
_NAMES = [x.split()[0] for x in ALIGNED.split(", ")]


def _aligned(ids: pa.Array, texts: list[str | None], folder: str) -> pa.RecordBatch:
    """Rows of ``ALIGNED`` for some whole texts."""
    full = [k for k, text in enumerate(texts) if text]
    own = [texts[k] for k in full]
    (a, n_a, whole_a), (b, n_b, whole_b) = (_tokenised(own, folder, first) for first in (True, False))
    whole = np.array(whole_a, bool) & np.array(whole_b, bool)
    full = np.array(full, np.int64)[whole]
    a, b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)]
    columns = np.zeros((3, len(texts)), np.int64)
    digests, links = [""] * len(texts), [b""] * len(texts)
    if len(full):
        columns[0, full], columns[1, full] = n_a[whole], n_b[whole]
        both = stream(a, np.cumsum(_lengths(folder, True)[a]), b, np.cumsum(_lengths(folder, False)[b]))
        ends = common_ends(both)
        # A text ends where a group ends, after all of its tokens.
        last = np.searchsorted(ends, np.cumsum(n_a[whole] + n_b[whole])) + 1
        text, places = _written(both, ends)
        pairs = links_of(both, ends)
        start = begin = 0
        for k, stop in zip(full.tolist(), last.tolist(), strict=True):
            finish = int(places[stop - 1])
            digests[k], links[k] = hashlib.sha256(text[begin : finish - 1]).hexdigest(), pairs[start:stop].tobytes()
            columns[2, k] = stop - start
            start, begin = stop, finish
    return pa.record_batch([ids, *map(pa.array, columns), pa.array(digests, pa.string()), pa.array(links, pa.binary())], _NAMES)


def _short(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = size = 0
        texts: list[str | None] = []
        for text in batch["text"]:
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= SLICE:
                yield _aligned(batch["doc_id"].slice(start, len(texts)), texts, folder)
                start, size, texts = start + len(texts), 0, []
        if texts:
            yield _aligned(batch["doc_id"].slice(start, len(texts)), texts, folder)


#: Blanks that always begin a token of the first vocabulary, and of the second one: no token spans them.
_BLANKS = re.compile(r"(?<=\S) (?=[\s\S])"), re.compile(r"(?<=[^\s▁]) (?=[\s\S])")
RANGES = "text_id long, doc_id long, number long, start_a long, text_a string, start_b long, text_b string"
_RANGES = pa.schema([(x.split()[0], pa.string() if "string" in x else pa.int64()) for x in RANGES.split(", ")])


def cut_text(text: str, size: int, blank: re.Pattern) -> dict[int, tuple[int, str]]:
    """Parts of about ``size`` characters by their number: the byte where each begins, and its text after the blank there.

    Bytes are those of the text with a blank before it. A part runs on to the next ``blank``, if need be
    past the ranges of later numbers, which then have none.
    """
    cuts, at = {0: -1}, -1
    for number, goal in enumerate(range(size, len(text), size), 1):
        if goal > at:
            found = blank.search(text, goal)
            if not found:
                break
            cuts[number] = at = found.start()
    parts, start = {}, 0
    for (number, at), end in zip(cuts.items(), [*list(cuts.values())[1:], len(text)], strict=True):
        parts[number] = start, text[at + 1 : end]
        start += 1 + len(parts[number][1].encode())
    return parts


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    text_id = TaskContext.get().partitionId() << 33
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            first, second = (cut_text(text.as_py(), size, blank) for blank in _BLANKS)
            for number in sorted(first.keys() | second.keys()):
                row = text_id, doc_id, number, *first.get(number, (0, None)), *second.get(number, (0, None))
                yield pa.record_batch([[x] for x in row], schema=_RANGES)
            text_id += 1


FRAGMENTS = "text_id long, doc_id long, number long, n_a long, n_b long, whole boolean, cut boolean, head binary, groups binary, links binary, tail binary"
_FRAGMENTS = pa.schema([(x.split()[0], {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}[x.split()[1]]) for x in FRAGMENTS.split(", ")])


def _as_row(keys: list[int | None], own: Fragment) -> pa.RecordBatch:
    values = [x.tobytes() if isinstance(x, np.ndarray) else x for x in own]
    return pa.record_batch([[x] for x in (*keys, *values)], schema=_FRAGMENTS)


def _of_row(row: dict) -> Fragment:
    head, links, tail = (np.frombuffer(row[c], kind) for c, kind in (("head", np.int64), ("links", np.uint32), ("tail", np.int64)))
    return Fragment(row["whole"], row["cut"], head, row["groups"], links, tail)


def _fragments(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        sides, counts, whole = [], [], True
        for first, text, start in ((True, row["text_a"], row["start_a"]), (False, row["text_b"], row["start_b"])):
            ids, _, gives_back = _tokenised([text] if text is not None else [], folder, first)
            sides += [ids, start + np.cumsum(_lengths(folder, first)[ids])]
            counts.append(len(ids))
            whole &= all(gives_back)
        yield _as_row([row["text_id"], row["doc_id"], row["number"], *counts], fragment(stream(*sides), whole))


def _joined_rows(table: pa.Table) -> pa.Table:
    """One fragment for neighbouring ones of a text."""
    rows = table.sort_by("number").to_pylist()
    own = _of_row(rows[0])
    for row in rows[1:]:
        own = joined(own, _of_row(row))
    keys = [rows[0]["text_id"], rows[0]["doc_id"], rows[0]["number"] // JOINED, sum(r["n_a"] for r in rows), sum(r["n_b"] for r in rows)]
    return pa.Table.from_batches([_as_row(keys, own)])


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``ALIGNED`` for texts whose ranges are all joined; the first group is closed, as the text begins there."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        values = [0, 0, 0, "", b""]
        if row["whole"]:
            own = _of_row(row)
            end = np.array([len(own.head)])
            links = np.r_[links_of(own.head, end), own.links]
            digest = hashlib.sha256((_written(own.head, end)[0] + own.groups)[:-1]).hexdigest()
            values = [row["n_a"], row["n_b"], len(links), digest, links.tobytes()]
        yield pa.record_batch([pa.array([row["doc_id"]], pa.int64()), *([x] for x in values)], _NAMES)


def _long_texts(docs: DataFrame, workspace: Workspace, folder: str, size: int) -> DataFrame:
    ranges = workspace.table(docs.mapInArrow(lambda batches: _cut(batches, size), RANGES), "ranges")
    characters, last = ranges.agg(F.sum(F.length("text_a")), F.max("number")).first()
    found = ranges.repartition(1 + (characters or 0) // LONG_TEXT).mapInArrow(lambda batches: _fragments(batches, folder), FRAGMENTS)
    found = workspace.table(found, "fragments")
    while last:
        found = found.groupBy("text_id", F.floor(F.col("number") / JOINED)).applyInArrow(_joined_rows, FRAGMENTS)
        last //= JOINED
    return found.mapInArrow(_put_together, ALIGNED)


def _pair_keys(links: np.ndarray) -> np.ndarray:
    """Pairs as sorted storage keeps them: the second id in the top bits, so that its pairs lie in one range."""
    return links.astype(np.uint64) << np.uint64(32)


def count_links(aligned: DataFrame, folder: str) -> KeyStore:
    """How often each pair of ids is linked in all texts, and whether no other pair of its second id is linked more often."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for links in gathered(np.frombuffer(x.as_py(), np.uint32) for batch in batches for x in batch["links"]):
            keys, counts = combined(_pair_keys(links), None, np.add)
            yield packed_rows(keys, counts, RANGE_BITS)

    def merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        keys, counts = combined(keys, counts, np.add)
        second = keys >> np.uint64(48)
        first = np.flatnonzero(np.r_[True, second[1:] != second[:-1]])
        most = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.r_[first, len(keys)]))
        return keys, counts, (counts == most).astype(np.int64)

    ranges = merge_ranges(aligned.select("links").mapInArrow(send, PACKED_SCHEMA), folder, np.int64, merge)
    return KeyStore(folder, RANGE_BITS, [number for number, _ in ranges], (np.int64, np.int64))


def _with_counts(rows: pa.RecordBatch, store: KeyStore) -> pa.RecordBatch:
    """Some rows of ``ALIGNED`` with what the corpus says of their links."""
    links = np.frombuffer(b"".join(rows["links"].to_pylist()), np.uint32)
    distinct, at = np.unique(links, return_inverse=True)
    _, found = store.find(_pair_keys(distinct))
    ends = np.cumsum(rows["n_groups"].to_numpy())
    total, best = (np.diff(np.r_[0, np.r_[0, np.cumsum(values[at])][ends]]) for values in found)
    columns = [*(rows[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")), pa.array(best), pa.array(total), rows["groups_sha256"]]
    return pa.record_batch(columns, [x.split()[0] for x in COUNTED.split(", ")])


COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def aligned_tokens(docs: DataFrame, workspace: Workspace, tokenizer_dir: str, long_text: int = LONG_TEXT, size: int = RANGE) -> DataFrame:
    """For each document the groups of tokens that two vocabularies cut alike, and how usual its links are.

    Takes ``doc_id`` and ``text``; other columns are ignored. Both vocabularies encode the text with a
    blank before it. Returns how many tokens each gives (``n_a``, ``n_b``), the groups and links, the
    links that are the most frequent ones of their second token (``n_best``), and the sum of the links'
    counts in the whole corpus. ``groups_sha256`` is the digest of all groups, written as
    ``a1,a2|b1;a3|b2,b3``. Texts that are null, empty, or not given back by their tokens have no tokens,
    and an empty digest. Rows that share a ``doc_id`` each count.

    Texts of ``long_text`` characters and more are cut into ranges of ``size``; a stretch without blanks
    stays in one range.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    is_long = F.coalesce(F.length("text") >= long_text, F.lit(False))
    short = docs.where(~is_long).mapInArrow(lambda batches: _short(batches, tokenizer_dir), ALIGNED)
    parts = [workspace.table(short, "short"), workspace.table(_long_texts(docs.where(is_long), workspace, tokenizer_dir, size), "long")]
    aligned = parts[0].union(parts[1])
    store = count_links(aligned, workspace.path("pairs"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Some hundred thousand links are looked up at once: most of their pairs recur.
            ends = np.cumsum(batch["n_groups"].to_numpy())
            cuts = np.unique(np.r_[0, np.searchsorted(ends, np.arange(LOOKED_UP, ends[-1] if len(ends) else 0, LOOKED_UP)) + 1, len(ends)])
            for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                yield _with_counts(batch.slice(start, stop - start), store)

    return aligned.mapInArrow(look_up, COUNTED)


def alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents under both vocabularies in ``TOKENIZER_DIR``."""
    workspace = Workspace(spark)
    return workspace.finish(aligned_tokens(read_table(spark, tables_dir, "documents"), workspace, os.environ["TOKENIZER_DIR"]))
