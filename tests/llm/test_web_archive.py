import gzip
import hashlib
import os

from auditlake.llm import web_archive as wa

LONG = "<p>é</p>" * 200


def test_pages_survive_the_archive(spark, tmp_dir):
    rows = [
        (1, "http://a.example/é x", LONG, "k"),
        (2, None, LONG, None),
        (3, "http://b.example/", LONG, "k"),
        (4, "http://c.example/", None, None),
        (5, "http://c.example/\r\nX: 1", "", None),
        (6, "http://d.example/", "short", None),
        (7, "http://d.example/", "short", None),
        (8, "http://e.example/", "\r\n\r\nWARC/1.1\r\n\r\n" * 9000, None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    index = wa.write_archives(wa.with_record_types(pages), f"{tmp_dir}/archive")
    found = {r["page_id"]: r for r in wa.read_records(index).collect()}
    assert len(found) == len(rows)
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        got = found[page_id]
        assert (got["payload_bytes"], got["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert got["payload"] == (None if page_id in (1, 2) else payload)
    assert [(i, found[i]["refers_to"]) for i in found if found[i]["record_type"] == "revisit"] in (
        [(1, 3), (2, 3)],
        [(2, 3), (1, 3)],
    )
    files = [f"{tmp_dir}/archive/records/{name}" for name in os.listdir(f"{tmp_dir}/archive/records")]
    whole = b"".join(gzip.open(name).read() for name in files)
    assert whole.count(b"WARC-Record-ID: ") == len(rows)  # plain readers can open the files as well

    chosen = wa.read_records(index.where("page_id in (3, 6)")).collect()
    assert sorted(r["page_id"] for r in chosen) == [3, 6]
    assert wa.read_records(index.limit(0)).count() == 0


def test_repeated_rows_of_the_largest_id_are_responses(spark):
    pages = spark.createDataFrame([(9, "u", LONG), (9, "u", LONG), (1, "u", LONG)], "page_id long, url string, html string")
    refers = [(r["page_id"], r["refers_to"]) for r in wa.with_record_types(pages).collect()]
    assert sorted(refers, key=str) == [(1, 9), (9, None), (9, None)]
    assert wa.read_records(wa.write_archives(wa.with_record_types(pages.limit(0)))).count() == 0


def test_near_records_are_read_together():
    place = lambda archive, offset, length: {"folder": "f", "archive": archive, "offset": offset, "length": length}
    places = [place("a", 0, 10), place("a", 10, 10), place("a", 20 + wa.GAP_BYTES, 10), place("b", 0, 10)]
    places.append(place("a", 21 + 2 * wa.GAP_BYTES, 5))
    assert [len(run) for run in wa.byte_ranges(places)] == [3, 1, 1]
    assert [len(run) for run in wa.byte_ranges([place("a", 0, wa.READ_BYTES), place("a", wa.READ_BYTES, 9)])] == [1, 1]
    assert list(wa.byte_ranges([])) == []
