"""Caller-supplied decoders and recognisers run on the executors; folder scans pick PDF names."""

import json

from billsift.sources import pages as P
from billsift.sources.files import scan_documents

SCHEMA = "file_id BIGINT, path STRING, content BINARY"


def stand_ins():
    """Made-up decoder and recogniser for the stand-in JSON pages. They are nested functions so
    that they are shipped to the executors by value."""
    import json as codec

    def decoder(content: bytes) -> list[str]:
        return [p.get("text") or "" for p in codec.loads(content.decode("utf-8"))]

    def recogniser(content: bytes) -> list[str]:
        pages = codec.loads(content.decode("utf-8"))
        if any((p.get("text") or "").strip() for p in pages):
            raise AssertionError("recognition asked for a file with a text layer")
        return ["OCR:" + (p.get("scan") or "") for p in pages]

    return decoder, recogniser


def files(spark):
    rows = [
        (1, "a.pdf", json.dumps([{"text": "T1", "scan": "s"}, {"text": "T2"}]).encode()),
        (2, "b.pdf", json.dumps([{"text": " ", "scan": "S1"}, {"text": "", "scan": "S2"}]).encode()),
        (3, "c.pdf", b"\x00 corrupt"),
        (4, "d.pdf", json.dumps([{"text": "T", "scan": "x"}, {"text": "\n", "scan": "y"}]).encode()),
        (5, "e.pdf", b""),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_decode_with_reports_failures_per_file(spark):
    decoder, _ = stand_ins()
    got = {r.file_id: (r.texts, r.error is not None) for r in P.decode_with(files(spark), decoder).collect()}
    assert got[1] == (["T1", "T2"], False)
    assert got[3][1] and got[3][0] is None
    assert got[5][1]


def test_fallback_recognises_only_blank_documents(spark):
    decoder, recogniser = stand_ins()
    docs = P.documents_with_fallback_using(files(spark), decoder, recogniser, partitions=3)
    got = {r.file_id: (r.text, r.used_ocr, r.error) for r in docs.collect()}
    assert got[1] == ("T1T2", False, None)
    assert got[2] == ("OCR:S1OCR:S2", True, None)
    assert got[4] == ("T\n", False, None)
    assert got[3][0] is None and got[3][2] is not None and not got[3][1]
    assert got[5][2] is not None


def test_assemble_page_rows_in_order(spark):
    rows = [(1, 2, "B"), (1, 1, "A"), (1, 3, None), (2, 1, "X")]
    pages = spark.createDataFrame(rows, "file_id BIGINT, page_no INT, text STRING")
    got = {r.file_id: r.text for r in P.assemble_pages(pages, ["file_id"]).collect()}
    assert got == {1: "AB", 2: "X"}


def test_scan_documents_picks_pdf_names(spark, tmp_path):
    for name in ("a.pdf", "b.PDF", "c.Pdf", "d.txt", "e.pdf.xlsx"):
        (tmp_path / name).write_bytes(b"%PDF-1.4 made up")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "f.pdf").write_bytes(b"%PDF-1.4 made up")
    names = sorted(r.path.rsplit("/", 1)[1] for r in scan_documents(spark, str(tmp_path)).collect())
    assert names == ["a.pdf", "b.PDF", "c.Pdf", "f.pdf"]
