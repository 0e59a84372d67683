"""Secrets in texts: known forms, and strings as random as a key, with DataFrame functions alone.

Known forms are found by their patterns. Beyond them, every long string of letters, digits and key
symbols is a candidate; a window slides over it, and the Shannon entropy of the characters in the
window is kept up to date from the counts of the one that enters and the one that leaves. A
candidate counts if the entropy reaches the bound of its character class and no allow-list pattern
fits it. All positions are code points, ends exclusive.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.sources.tables import read_table

#: Kind, pattern, the group whose length counts, and its least length.
KNOWN = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
RANDOM = "entropy"
#: Stands for each character of a known form while random strings are looked for.
COVER = "\x01"
#: Whole strings of 20 and more key characters with a digit or both cases among them; a known form ends a string.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9]|(?=[a-z+/_=-]*[A-Z])[A-Z+/_=-]*[a-z])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
#: Character classes, first match counts: all characters, and the bits of entropy that a window needs.
CLASSES = ((r"^[0-9+/_=-]+$", 9.0), (r"^([0-9a-f-]+|[0-9A-F-]+)$", 3.0), (r"^[A-Za-z0-9+/_=-]+$", 3.7))
#: Capitalised words in a row, with an abbreviation among them at most: ``parseHTTPResponse``.
_WORDS = r"[a-z]*+(?:[A-Z][a-z]{2,}+)*+(?:[A-Z]{1,6}(?:[a-z]{2,}+(?:[A-Z][a-z]{2,}+)*+)?)?"
#: Random-looking strings that are no secrets: ids with dashes, samples, paths and words joined by marks.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)example|sample|dummy|placeholder|changeme|x{6}|0123456789|abcdefgh",
    r"^(?=.*[0-9])(?!.*([A-Za-z][0-9]|[0-9][A-Za-z]))/?[A-Za-z0-9]+[/_=-][A-Za-z0-9/_=-]*[A-Za-z0-9]/?$",
    rf"^[+/_=-]*+(?:(?=[A-Za-z])(?:[A-Z]++|{_WORDS})(?:[+/_=-]++|$))++$",
)
#: Characters or matches, and characters of a whole text, that are worked on at a time.
PART, BLOCK = 256, 4096
MASK = "[SECRET]"


def _joined(blocks: Column, length: Column, start: Column, end: Column) -> Column:
    """Characters from ``start`` to ``end`` of a text that is cut into blocks of ``length``.

    Only the blocks around them are read, so many pieces of a long text take time linear in it.
    """
    first = F.floor(start / length).cast("int")
    count = F.floor(end / length).cast("int") - first + 1
    return F.substr(F.array_join(F.slice(blocks, first + 1, count), ""), start % length + 1, end - start)


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row; null for shorter strings."""
    weights = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    weight = F.array(*map(F.lit, weights))
    #: What one more of a character adds to the sum, by how many are there.
    gain = F.array(*(F.lit(more - less) for less, more in itertools.pairwise(weights)))

    def count(characters: Column, one: Column) -> Column:
        return F.length(characters) - F.length(F.replace(characters, one, F.lit("")))

    def least_sum(part: Column) -> Column:
        first = F.substring(part, 1, window)
        letters = F.filter(F.array_distinct(F.split(first, "")), lambda one: one != "")
        start = F.aggregate(letters, F.lit(0.0), lambda total, one: total + F.get(weight, count(first, one)))

        def slide(state: Column, at: Column) -> Column:
            shared = F.substr(part, at + 1, F.lit(window - 1))
            leaving = F.get(gain, count(shared, F.substr(part, at, F.lit(1))))
            entering = F.get(gain, count(shared, F.substr(part, at + window, F.lit(1))))
            total = state.total - leaving + entering
            return F.struct(total.alias("total"), F.least(state.least, total).alias("least"))

        places = F.sequence(F.lit(1), F.greatest(F.length(part) - window, F.lit(1)))
        steps = F.filter(places, lambda at: at + window <= F.length(part))
        return F.aggregate(steps, F.struct(start.alias("total"), start.alias("least")), slide, lambda state: state.least)

    # Parts overlap, so that each window lies whole in one of them.
    parts = F.regexp_extract_all(string, F.lit(f"(?s)(?=(.{{1,{PART + window - 1}}})).{{1,{PART}}}"), F.lit(1))
    sums = F.transform(F.filter(parts, lambda part: F.length(part) >= window), least_sum)
    return F.lit(math.log2(window)) - F.array_min(sums) / window


def _matches(text: Column, pattern: str, group: int) -> Column:
    """Every match with its start, end, text and the length of a group, from what lies between matches."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    sizes = F.arrays_zip(
        found.alias("match"),
        F.transform(between, F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("size"),
    )
    empty = F.array().cast("array<struct<start:int,end:int,match:string,size:int>>")

    def add(state: Column, x: Column) -> Column:
        start = state.at + x.gap
        end = start + F.length(x.match)
        span = F.struct(start.alias("start"), end.alias("end"), x.match.alias("match"), x["size"].alias("size"))
        return F.struct(end.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

    # Every step copies the spans that it has, so they are gathered a part at a time.
    def add_part(state: Column, part: Column) -> Column:
        own = F.aggregate(part, F.struct(state.at.alias("at"), empty.alias("spans")), add)
        return F.get(F.transform(F.array(own), lambda x: F.struct(x.at.alias("at"), F.concat(state.spans, x.spans).alias("spans"))), F.lit(0))

    def placed(whole: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(PART)), lambda first: F.slice(whole, first, F.lit(PART)))
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add_part, lambda state: state.spans)

    whole = F.filter(sizes, lambda x: x.match.isNotNull())
    return F.when(text.rlike(pattern), F.get(F.transform(F.array(whole), placed), F.lit(0))).otherwise(empty)


def _spans(matches: Column, order: int, kind: str) -> Column:
    return F.transform(matches, lambda x: F.struct(x.start.alias("start"), F.lit(order).alias("order"), x.end.alias("end"), F.lit(kind).alias("kind")))


def with_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: structs of ``start``, ``order``, ``end`` and ``kind``, by start and then kind.

    Only ``text`` is looked at; a null text has none. Known forms are all there; a random string is
    left out where it overlaps one. A column named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def of_form(order: int, kind: str, pattern: str, group: int, least: int) -> Column:
        return _spans(F.filter(_matches(text, pattern, group), lambda x: x["size"] >= least), order, kind)

    def random_enough(x: Column) -> Column:
        bound = F.lit(9.0)
        for characters, bits in reversed(CLASSES):
            bound = F.when(x.match.rlike(characters), bits).otherwise(bound)
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed |= x.match.rlike(pattern)
        return ~allowed & (window_entropy(x.match) >= bound)

    known = F.array_sort(F.concat(*(of_form(order, *form) for order, form in enumerate(KNOWN))))
    found = docs.withColumn("secrets", known)
    # Known forms are covered, character by character, before random strings are looked for.
    plain = F.translate(text, COVER, " ")
    cover = lambda at, x: F.repeat(F.lit(COVER), F.greatest(x.end - F.greatest(at, x.start), F.lit(0)))
    rest = F.when(plain.rlike(CANDIDATE), _replaced(plain, F.col("secrets"), cover)).otherwise("")
    found = found.withColumn("secrets", F.struct(F.col("secrets").alias("known"), rest.alias("rest")))
    more = F.filter(_matches(F.col("secrets.rest"), CANDIDATE, 0), random_enough)
    return found.withColumn("secrets", F.array_sort(F.concat("secrets.known", _spans(more, len(KNOWN), RANDOM))))


def _replaced(text: Column, spans: Column, by: Callable[[Column, Column], Column]) -> Column:
    """The text with other characters for each span: what ``by`` makes of the end reached so far and the span.

    Spans are in order of their starts and may overlap.
    """
    length = F.lit(BLOCK)
    # As an element of an array, so that the text is cut only once.
    cut = F.array(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))

    def rebuilt(blocks: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            before = F.when(x.start > state.at, _joined(blocks, length, state.at, x.start)).otherwise("")
            full = F.length(state.last) >= BLOCK
            piece = F.concat(before, by(state.at, x))
            return F.struct(
                F.greatest(state.at, x.end).alias("at"),
                F.when(full, piece).otherwise(F.concat(state.last, piece)).alias("last"),
                F.when(full, F.concat(state.done, F.array(state.last))).otherwise(state.done).alias("done"),
            )

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), F.array().cast("array<string>").alias("done"))
        rest = lambda state: F.concat(F.array_join(state.done, ""), state.last, F.substr(text, state.at + 1, F.length(text)))
        return F.aggregate(spans, start, step, rest)

    return F.when(F.size(spans) > 0, F.get(F.transform(cut, rebuilt), F.lit(0))).otherwise(text)


def masked(text: Column, spans: Column) -> Column:
    """The text with every span, overlapping ones together, replaced by a mark."""
    return _replaced(text, spans, lambda at, x: F.when(x.start >= at, F.lit(MASK)).otherwise(""))


def listed(spans: Column) -> Column:
    """Spans as text: kind, start and end with colons between, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known forms, and all spans."""
    found = with_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda x: x.kind != RANDOM)
    return found.select(
        "doc_id",
        *(count(kind) for kind, *_ in KNOWN),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
