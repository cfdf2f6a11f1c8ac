"""Archives read in small blocks, with headers longer than a block and text that looks like records."""

import pytest

from reelhouse.llm import archives


@pytest.mark.parametrize("header_bytes", [64 << 10, 50])
def test_records_are_found_across_blocks(spark, scratch, monkeypatch, header_bytes):
    """Pages made up for the test; one url is longer than any block."""
    monkeypatch.setattr(archives, "HEADER_BYTES", header_bytes)
    inside = archives.record(99, "http://made.up/", b"not a page", None).decode()
    pages = [(i, f"http://a/{i}", f"page {i} " * (i % 7) + inside * (i % 3)) for i in range(60)] + [(60, "http://a/" + "x" * 100_000, "long url")]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    files = archives.write_archives(docs, f"{scratch}/warc")
    found = {r.page_id: r for r in archives.read_archives(files, block_bytes=700).collect()}
    assert {i: r.url for i, r in found.items()} == {i: url for i, url, _ in pages}
    for i, _, html in pages:
        holder = found[found[i].refers_to] if found[i].record_type == "revisit" else found[i]
        assert bytes(holder.payload).decode() == html
