"""The archive's exact round trip, and shards within their limit."""

import gzip
import hashlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from heatnet.llm import archive, sharding
from tests.llm.odd import odd_documents, odd_texts

COPY = "<p>é made-up page</p>\r\n\r\n" * 9
PAGES = [(7, "http://a/7", COPY), (3, "http://a/3\r\nX: 1", COPY), (3, "http://a/3\r\nX: 1", COPY), (None, None, COPY), (4, "u", "short"), (2, "u", "short"), (5, None, None), (6, "u", "x" * 200)]


def test_records_come_back_from_the_archive(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    archive.write_archive(pages, str(tmp_path / "store"))
    stored = archive.read_archive(spark, str(tmp_path / "store"))
    assert spark.read.parquet(str(tmp_path / "store/payloads")).count() == len({p[2] or "" for p in PAGES})
    found = Counter(map(tuple, archive.records(stored).collect()))
    kinds = [("revisit", 3), ("response", None), ("revisit", 3), ("revisit", 3), *[("response", None)] * 4]
    payloads = [(p[2] or "").encode() for p in PAGES]
    assert found == Counter((p[0], len(b), hashlib.sha256(b).hexdigest(), *k) for p, b, k in zip(PAGES, payloads, kinds))

    archive.export_warc(stored, str(tmp_path / "warc"))
    data, blocks = b"".join(gzip.decompress(f.read_bytes()) for f in Path(tmp_path / "warc").glob("*.gz")), []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
        blocks.append(rest[:size])
        data = rest[size + 4 :]
    assert sorted(blocks) == sorted(b if k[0] == "response" else b"" for b, k in zip(payloads, kinds))


def test_a_damaged_payload_stops_the_read(spark, tmp_path):
    archive.write_archive(spark.createDataFrame([PAGES[0]], "page_id long, url string, html string"), str(tmp_path / "a"))
    spark.read.parquet(str(tmp_path / "a/payloads")).selectExpr("digest", "cast('other' AS binary) AS payload").write.parquet(str(tmp_path / "b/payloads"))
    spark.read.parquet(str(tmp_path / "a/headers")).write.parquet(str(tmp_path / "b/headers"))
    with pytest.raises(Exception, match="damaged payload"):
        archive.records(archive.read_archive(spark, str(tmp_path / "b"))).collect()


def test_shards_keep_to_the_limit(spark):
    rows = odd_texts() + [(77, f"row {k} of one hot key") for k in range(300)]
    found = sharding.assign_shards(odd_documents(spark, rows), 2000).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in rows)
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r.n_bytes)
        assert r.shard_bytes == sum(x.n_bytes for x in found if x.shard == r.shard)
    assert all(sum(sizes) <= 2000 or len(sizes) == 1 for sizes in shards.values())
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # no shard lies within another
    assert sharding.assign_shards(odd_documents(spark, []), 2000).count() == 0


def test_shards_are_written_as_folders(spark, tmp_path):
    docs = odd_documents(spark)
    sharding.write_shards(docs, str(tmp_path / "shards"), 2000)
    found = spark.read.parquet(*map(str, (tmp_path / "shards").glob("__shard=*")))
    assert found.columns == docs.columns and found.count() == docs.count()
