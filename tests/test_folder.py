"""A folder of PDF files to billed lines, with stand-in libraries. All invoices are made up for the test."""

from billsift.plans.file_jobs import pdf_folder_to_lines

ITEM = "TAX INVOICE ASHA TRADERS\nInvoice No. {}\n1. TOOR DAL 07136000 10 0.50 5.00 {} 0"


def test_folder_with_an_unreadable_file(spark, tmp_path):
    def decode(content: bytes) -> list[str]:
        """Pages are parted by form feeds; a scan has only an image."""
        text = content.decode("utf-8")
        return ["", " "] if text.startswith("scan:") else text.split("\f")

    def recognise(content: bytes) -> list[str]:
        return [content.decode("utf-8").removeprefix("scan:")]

    folder = tmp_path / "in" / "supplier one"
    folder.mkdir(parents=True)
    files = {
        "a.pdf": ITEM.format(7, "5,500").replace("\n1.", "\f\n1."), "b.PDF": "scan:" + ITEM.format(8, "100"), "c.pdf": "no items",
        "notes.txt": ITEM.format(9, "1"),
    }
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8")
    (folder / "broken.pdf").write_bytes(b"\xff\xfe\x00")
    for _ in range(2):  # a second run replaces the first one's tables
        lines = pdf_folder_to_lines(spark, str(tmp_path / "in"), str(tmp_path / "out"), decode, recognise, partitions=2)
    found = sorted((r.path.rsplit("/", 1)[1], r.line_no, r.invoice_no, r.company_name, r.amount) for r in lines.collect())
    assert found == [("a.pdf", 1, "7", "ASHA TRADERS", 27500.0), ("b.PDF", 1, "8", "ASHA TRADERS", 500.0)]
    issues = spark.read.parquet(str(tmp_path / "out" / "issues")).collect()
    assert sorted((r.path.rsplit("/", 1)[1], r.issue) for r in issues) == [("b.PDF", "ocr_used"), ("broken.pdf", "decode_error"), ("c.pdf", "no_items")]
