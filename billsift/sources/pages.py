"""Page text of uploaded files, document text, and the fallback to recognised scans.

Files in the upload log carry their pages as UTF-8 JSON: an array of ``{"text": ..., "scan": ...}``
objects, where ``text`` is the page's text layer and ``scan`` what recognition of the page image
reads. That format is decoded inside the JVM (``from_json``), so decoding needs neither Python workers nor a shuffle, and the page array
stays on the file's row: joining pages into a document is an array expression, not a group-by.

Real PDFs need a PDF library and an OCR engine. ``decode_with`` and ``recognise_with`` run any
such callables on the executors with ``mapInPandas``; a failure becomes an ``error`` value on that
file's row, so one bad file never stops the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billsift.functions.text import is_blank

PAGE_TYPE = "array<struct<text:string,scan:string>>"

EMPTY = "empty content"
NOT_UTF8 = "content is not UTF-8 text"
NOT_PAGES = "content is not a JSON array of page objects"


def page_array(content: Column) -> Column:
    """The pages of a stand-in file, or NULL when the content is not one JSON array of objects.

    Pages of any length are read. The field after the pages shows that nothing followed the array,
    and the length of an array around the content that the content is a single value.
    """
    s = content.cast("string")
    wrapped = F.concat(F.lit('{"pages":'), s, F.lit(',"end":1}'))
    parsed = F.from_json(wrapped, f"pages {PAGE_TYPE}, end int", {"maxStringLen": str(2**31 - 1)})
    single = F.json_array_length(F.concat(F.lit("["), s, F.lit("]"))) == 1
    return F.when((parsed["end"] == 1) & single, parsed["pages"])


def decode_error(content: Column, pages: Column) -> Column:
    """Why a file's content is unreadable, NULL when it is a JSON array of page objects."""
    s = content.cast("string")
    shaped = s.rlike(r"\A[ \t\n\r]*\[") & s.rlike(r"\][ \t\n\r]*\z")
    objects = F.forall(pages, lambda p: p.isNotNull())
    return (
        F.when(content.isNull() | (F.octet_length(content) == 0), F.lit(EMPTY))
        .when(~F.is_valid_utf8(s), F.lit(NOT_UTF8))
        .when(~shaped | pages.isNull() | ~objects, F.lit(NOT_PAGES))
    )


def with_pages(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Add ``pages`` (NULL when unreadable) and ``error`` (NULL when readable); drop the bytes."""
    decoded = files.withColumn("_pages", page_array(F.col(content_col)))
    return decoded.select(
        *[c for c in files.columns if c != content_col],
        F.when(decode_error(F.col(content_col), F.col("_pages")).isNull(), F.col("_pages")).alias(
            "pages"
        ),
        decode_error(F.col(content_col), F.col("_pages")).alias("error"),
    )


def joined(pages: Column, field: str) -> Column:
    """One field of every page, absent or NULL as ``''``, concatenated with no separator."""
    return F.array_join(F.transform(pages, lambda p: F.coalesce(p[field], F.lit(""))), "")


def page_rows(decoded: DataFrame, keys: Sequence[str], field: str = "text") -> DataFrame:
    """One row per page (``page_no`` from 1); an unreadable file gives one row with its error.

    A readable file with an empty page array gives no row.
    """
    exploded = decoded.select(
        *keys,
        "error",
        F.posexplode_outer("pages").alias("_pos", "_page"),
    )
    return exploded.where(F.col("_pos").isNotNull() | F.col("error").isNotNull()).select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("page_no"),
        F.when(F.col("error").isNull(), F.coalesce(F.col("_page")[field], F.lit(""))).alias("text"),
        "error",
    )


def documents(decoded: DataFrame, keys: Sequence[str], fallback: bool = True) -> DataFrame:
    """Document text per file: the page text layers joined in order with nothing in between.

    With ``fallback`` the scans are used instead, joined the same way, when the whole text layer is
    blank (Unicode white space only); a partly scanned file keeps its text layer. The scans are
    read only for those files. Unreadable files get NULL text, ``used_ocr`` false and their error.
    """
    layer = joined(F.col("pages"), "text")
    with_layer = decoded.select(*keys, "pages", "error", layer.alias("_layer"))
    if fallback:
        blank = F.col("error").isNull() & is_blank(F.col("_layer"))
        text = F.when(blank, joined(F.col("pages"), "scan")).otherwise(F.col("_layer"))
    else:
        blank = F.lit(False)
        text = F.col("_layer")
    return with_layer.select(
        *keys,
        F.when(F.col("error").isNull(), text).alias("text"),
        blank.alias("used_ocr"),
        "error",
    )


def page_stats(decoded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per readable file: pages, pages whose text layer is blank, code points of all page texts."""
    pages = F.col("pages")
    return decoded.where(F.col("error").isNull()).select(
        *keys,
        F.size(pages).cast("int").alias("n_pages"),
        F.size(F.filter(pages, lambda p: is_blank(p["text"]))).cast("int").alias("n_blank"),
        F.coalesce(
            F.aggregate(
                pages,
                F.lit(0).cast("bigint"),
                lambda acc, p: acc + F.coalesce(F.length(p["text"]), F.lit(0)).cast("bigint"),
            ),
            F.lit(0).cast("bigint"),
        ).alias("n_chars"),
    )


def assemble_pages(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join page rows (``page_no``, ``text``) into one text per document, in page order.

    For page tables produced one row per page, e.g. by a PDF library. The pages of one document
    meet in one group, as they must to form one string.
    """
    page = F.struct(F.col("page_no"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_list(page))
    return pages.groupBy(*keys).agg(
        F.array_join(F.transform(ordered, lambda p: p["text"]), "").alias("text")
    )


def _apply_python(
    files: DataFrame,
    keys: Sequence[str],
    reader: Callable[[bytes], Sequence[str]],
    content_col: str,
) -> DataFrame:
    key_fields = [f for f in files.schema.fields if f.name in keys]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("texts", T.ArrayType(T.StringType())),
            T.StructField("error", T.StringType()),
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts: list[list[str] | None] = []
            errors: list[str | None] = []
            for content in batch[content_col]:
                try:
                    if content is None or len(content) == 0:
                        raise ValueError(EMPTY)
                    texts.append([t if t is not None else "" for t in reader(bytes(content))])
                    errors.append(None)
                except Exception as exc:
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = batch[list(keys)].copy()
            out["texts"] = texts
            out["error"] = errors
            yield out

    return files.select(*keys, content_col).mapInPandas(run, schema)


def decode_with(
    files: DataFrame,
    decoder: Callable[[bytes], Sequence[str]],
    keys: Sequence[str] = ("file_id",),
    content_col: str = "content",
) -> DataFrame:
    """Text layer of each file by a caller-supplied decoder (bytes to one string per page).

    Output: ``keys``, ``texts`` (one string per page, NULL when the decoder failed) and ``error``.
    """
    return _apply_python(files, keys, decoder, content_col)


def recognise_with(
    files: DataFrame,
    recogniser: Callable[[bytes], Sequence[str]],
    keys: Sequence[str] = ("file_id",),
    content_col: str = "content",
    partitions: int | None = None,
) -> DataFrame:
    """Recognised text of each file's page images by a caller-supplied recogniser.

    Recognition costs far more per byte than decoding, and scanned files tend to cluster (one
    folder, one supplier), so the input is first spread evenly over ``partitions`` tasks.
    """
    spread = files.repartition(partitions) if partitions else files
    return _apply_python(spread, keys, recogniser, content_col)


def documents_with_fallback_using(
    files: DataFrame,
    decoder: Callable[[bytes], Sequence[str]],
    recogniser: Callable[[bytes], Sequence[str]],
    keys: Sequence[str] = ("file_id",),
    content_col: str = "content",
    partitions: int | None = None,
) -> DataFrame:
    """Document text by ``decoder``, and by ``recogniser`` only for files whose text is blank.

    Output as ``documents``: ``keys``, ``text``, ``used_ocr``, ``error``. Only the blank files are
    joined back to their bytes and sent to the recogniser.
    """
    from billsift.plans.storage import checkpoint

    decoded = checkpoint(
        decode_with(files, decoder, keys, content_col).select(
            *keys, F.array_join("texts", "").alias("text"), "error"
        )
    )
    blank = F.col("error").isNull() & is_blank(F.col("text"))
    kept = decoded.where(~blank).select(*keys, "text", F.lit(False).alias("used_ocr"), "error")
    to_scan = files.join(decoded.where(blank).select(*keys), list(keys), "left_semi")
    scanned = recognise_with(to_scan, recogniser, keys, content_col, partitions).select(
        *keys, F.array_join("texts", "").alias("text"), F.lit(True).alias("used_ocr"), "error"
    )
    return kept.unionByName(scanned)
