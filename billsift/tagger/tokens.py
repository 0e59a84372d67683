"""Tokens with character offsets, and the lexical features the tagger sees.

A token is a maximal run of letters, marks and digits, optionally followed by groups of ``.`` or
``,`` plus ASCII digits (``2,256.50`` stays whole), else any single character; white-space tokens
are dropped. Offsets count code points, 0-based, end exclusive.

A document's tokens are an array in its row: one ``regexp_extract_all`` finds them, a running sum of
their lengths gives their offsets, and neighbours are elements next to one another. Tables of tokens
are these arrays exploded, so nothing is shuffled.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from billsift.functions import patterns
from billsift.tagger.arrays import elements, field, in_rows, numbers

# Neighbouring tokens seen on each side of a token.
WINDOW = 4

#: ``colon`` is the number in the array of the last ``:`` before the token, or -1.
TOKENS = ArrayType(
    StructType().add("token", StringType()).add("start_char", IntegerType()).add("end_char", IntegerType()).add("colon", IntegerType())
)
#: The characters that Unicode calls white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _placed(pieces: pa.Array) -> pa.Array:
    """Tokens with their offsets, from all pieces that make up each text."""
    rows, words = elements(pieces)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    ends -= np.r_[0, ends][np.searchsorted(rows, rows)]
    white = pc.is_in(words, value_set=pa.array(list(WHITE_SPACE), words.type)).to_numpy(zero_copy_only=False)
    rows, ends, starts, words = rows[~white], ends[~white], (ends - lengths)[~white], words.filter(pa.array(~white))
    first = np.searchsorted(rows, rows)
    colons = np.where(pc.equal(words, ":").to_numpy(zero_copy_only=False), np.arange(len(rows)), -1)
    colons = np.r_[-1, np.maximum.accumulate(colons)][: len(rows)]
    colons = np.where(colons >= first, colons - first, -1)
    columns = [words, *(pa.array(x.astype(np.int32)) for x in (starts, ends, colons))]
    return in_rows(rows, len(pieces), pa.StructArray.from_arrays(columns, ["token", "start_char", "end_char", "colon"]))


# Not deterministic for the optimizer, which else would run it once more for a filter of its own.
_place = F.arrow_udf(_placed, TOKENS).asNondeterministic()


def with_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, the array of each text's tokens; none for a NULL text."""
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(patterns.java(patterns.TOKEN)), F.lit(0))
    return docs.withColumn("tokens", _place(pieces))


def exploded(docs: DataFrame, key: str, *arrays: str) -> DataFrame:
    """``key``, ``token_no`` from 1, and the fields or values of arrays that have one element for each token."""
    rows = docs.select(key, F.posexplode(F.arrays_zip(*arrays)).alias("_pos", "_each"))
    return rows.select(key, (F.col("_pos") + 1).cast("int").alias("token_no"), *(F.col("_each")[a].alias(a) for a in arrays))


def tokenize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``key, token_no, token, start_char, end_char``; NULL text gives no tokens."""
    return exploded(with_tokens(docs, text_col), key, "tokens").select(
        key, "token_no", "tokens.token", "tokens.start_char", "tokens.end_char"
    )


class _Shapes(dict):
    """What each character becomes in a shape, found out when it is first met."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = {"Lu": "X", "Ll": "x", "Nd": "d"}.get(unicodedata.category(char), char)
        return self[code]


_SHAPES = _Shapes()
_LONG_RUN = re.compile(r"(.)\1{4,}", re.DOTALL)


def shape(token: str) -> str:
    """Upper-case letters ``X``, lower-case ``x``, digits ``d``, others kept; runs cut to 4."""
    return _LONG_RUN.sub(r"\1\1\1\1", token.translate(_SHAPES))


#: The forms of a token.
FORMS = {"norm": str.lower, "prefix": lambda token: token[:1], "suffix": lambda token: token[-3:], "shape": shape}


def _forms(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, dict[str, pa.Array]]:
    """The row of each token, the number of its word, and the forms of each distinct word, which are worked out once."""
    rows, found = elements(tokens)
    words = field(found, "token").dictionary_encode()
    texts = words.dictionary.to_pylist()
    return rows, words.indices.to_numpy(), {name: pa.array(map(form, texts), pa.string()) for name, form in FORMS.items()}


def _forms_in_rows(tokens: pa.Array) -> pa.Array:
    rows, word, forms = _forms(tokens)
    return in_rows(rows, len(tokens), pa.StructArray.from_arrays(list(forms.values()), list(forms)).take(pa.array(word)))


_forms_of = F.arrow_udf(_forms_in_rows, ArrayType(StructType([StructField(name, StringType()) for name in FORMS]))).asNondeterministic()


def with_forms(docs: DataFrame) -> DataFrame:
    """Documents with ``tokens`` and ``forms``: each token's ``norm``, ``prefix``, ``suffix`` and ``shape``."""
    return docs.withColumn("forms", _forms_of("tokens"))


def token_features(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Per token: ``norm``, ``prefix``, ``suffix``, ``shape`` and the norms of its neighbours."""
    known = with_forms(with_tokens(docs, text_col))

    def neighbours(_t: Column, i: Column) -> Column:
        return F.struct(_norm(i - 1).alias("prev_norm"), _norm(i + 1).alias("next_norm"))

    rows = exploded(known.withColumn("beside", F.transform("forms", neighbours)), key, "tokens", "forms", "beside")
    return rows.select(key, "token_no", "tokens.token", "tokens.start_char", "tokens.end_char", "forms.*", "beside.*")


def _norm(i: Column) -> Column:
    return F.get("forms", i)["norm"]


def context(tokens: pa.Array) -> tuple[np.ndarray, list[tuple[pa.Array, np.ndarray]]]:
    """The row of each token, and its features: for each kind the distinct strings, and which of them each token has.

    Besides the token's own form, affixes and shape, they hold the norms and shapes of up to
    ``WINDOW`` tokens each side, and the label words before the most recent ``:`` with the distance
    to it, so that a value several tokens long still knows which label it belongs to.
    """
    rows, word, forms = _forms(tokens)
    forms = {name: values.dictionary_encode() for name, values in forms.items()}
    own = {name: values.indices.to_numpy()[word] for name, values in forms.items()}
    each, kinds = np.arange(len(rows)), []

    def add(name: str, strings: pa.Array, found: np.ndarray) -> None:
        kinds.append((pc.binary_join_element_wise(name, strings, ""), found))

    def beside(name: str, at: np.ndarray) -> np.ndarray:
        """The form of the token at each place; the number of forms where that is not in the token's row."""
        inside = (at >= 0) & (at < len(rows))
        inside[inside] = rows[at[inside]] == rows[inside]
        found = np.full(len(rows), len(forms[name].dictionary))
        found[inside] = own[name][at[inside]]
        return found

    for short, name in {"w=": "norm", "p=": "prefix", "s=": "suffix", "sh=": "shape"}.items():
        add(short, forms[name].dictionary, own[name])
    add("bias", pa.array([""]), np.zeros(len(rows), int))
    ended = {name: pa.concat_arrays([forms[name].dictionary, pa.array(["<end>"])]) for name in ("norm", "shape")}
    for d in range(1, WINDOW + 1):
        for side, at in (("-", each - d), ("+", each + d)):
            add(f"w{side}{d}=", ended["norm"], beside("norm", at))
            add(f"sh{side}{d}=", ended["shape"], beside("shape", at))

    colon = numbers(field(elements(tokens)[1], "colon"))
    at = np.where(colon >= 0, np.searchsorted(rows, rows) + colon, -1)
    norms = len(ended["norm"])
    pairs = np.where(colon >= 0, beside("norm", at - 2) * norms + beside("norm", at - 1), -1)
    pairs, label = np.unique(pairs, return_inverse=True)
    names = [*forms["norm"].dictionary.to_pylist(), None]
    labels = pa.array(["<none>" if p < 0 else " ".join(n for n in (names[p // norms], names[p % norms]) if n is not None) for p in pairs], pa.string())
    distances = pa.array(["none", "1", "2", "3", "far"])
    add("key=", labels, label)
    for short, others, other in (("kd=", distances, np.where(colon >= 0, np.minimum(each - at, 4), 0)), ("kw=", forms["shape"].dictionary, own["shape"])):
        both, found = np.unique(label * len(others) + other, return_inverse=True)
        add(short, pc.binary_join_element_wise(labels.take(pa.array(both // len(others))), others.take(pa.array(both % len(others))), "|"), found)
    return rows, kinds


def _feature_strings(tokens: pa.Array) -> pa.Array:
    rows, kinds = context(tokens)
    before = np.cumsum([0, *(len(strings) for strings, _ in kinds)])
    found = np.stack([found + n for (_, found), n in zip(kinds, before, strict=False)], axis=1)
    strings = pa.concat_arrays([strings for strings, _ in kinds]).take(pa.array(found.ravel()))
    return in_rows(rows, len(tokens), pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(kinds)), strings))


_feats_of = F.arrow_udf(_feature_strings, ArrayType(ArrayType(StringType()))).asNondeterministic()


def with_context(docs: DataFrame) -> DataFrame:
    """Documents with ``tokens`` and ``feats``: for each token the feature strings of ``context``."""
    return docs.withColumn("feats", _feats_of("tokens"))


def vocabulary(features: DataFrame) -> DataFrame:
    """Distinct strings among token, norm, prefix, suffix and shape, with the tokens using each.

    A token counts once per string even when several of its roles give the same string.
    """
    roles = F.array_distinct(F.array("token", "norm", "prefix", "suffix", "shape"))
    return (
        features.select(F.explode(roles).alias("string"))
        .groupBy("string")
        .agg(F.count("*").cast("int").alias("n_tokens"))
    )
