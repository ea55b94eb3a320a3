"""Web archives: pages as WARC files, made readable record by record.

Spark writes each archive as one gzip stream, as many crawlers do; such a file can only be read from its start.
``normalise`` inflates every file once, writes each record as a gzip member of its own, and lays an index of the records'
offsets beside the archive, so that any record can be read alone and one archive by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, id string, type string, uri string, digest string"
#: Bytes of an archive that one task reads, about.
RANGE = 16 << 20


def write_archives(pages: DataFrame, path: str, date: str, key: str = "page_id", url: str = "url", payload: str = "html", least: int = 100) -> None:
    """Write one WARC record for each page to new gzip files at ``path``.

    Of pages with equal payloads of at least ``least`` bytes, that with the smallest key is a response, as are rows that repeat
    its key; the others are revisits of it, without the payload. A null payload is empty; a null URL is left out.
    """
    body = F.coalesce(payload, F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("body"))
    rows = rows.withColumn("size", F.octet_length("body")).withColumn("digest", F.sha2("body", 256))
    first = rows.filter(F.col("size") >= least).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
    rows = rows.join(first.filter("n > 1 AND first IS NOT NULL").drop("n"), "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=UTF-8{CRLF}Content-Length: "), "size", F.lit(CRLF * 2))
    block = F.concat("http", F.when(again, "").otherwise(F.col("body")))

    def field(name, value):
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))

    def urn(value):
        return F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))

    head = F.concat(
        F.lit(f"WARC/1.1{CRLF}"), field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", urn(F.col("key"))), field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(again, F.concat(field("WARC-Profile", F.lit(REVISIT)), field("WARC-Refers-To", urn(F.col("first"))))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", (F.octet_length("http") + F.when(again, 0).otherwise(F.col("size"))).cast("string")), F.lit(CRLF),
    )
    records = rows.withColumn("http", http).select(F.concat(head, block, F.lit(CRLF)).alias("value"))
    records.write.option("compression", "gzip").option("lineSep", CRLF).text(path)


def opened(path: str):
    """The pyarrow file system of a Spark path, and the path in it."""
    from pyarrow.fs import FileSystem

    if path.startswith("file:/") and not path.startswith("file://"):
        path = path.replace("file:", "file://", 1)
    return FileSystem.from_uri(path)


def fields(head: bytes) -> dict[str, str]:
    """The named fields of a WARC or HTTP header."""
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:] if line)
    return {name.decode().lower(): value.strip().decode() for name, _, value in lines}


def records(stream):
    """Yield each record of an inflated archive: its header's fields and its bytes."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        head = b"".join(head)
        about = fields(head)
        n = int(about["content-length"])
        block = stream.read(n)
        if len(block) < n:
            raise EOFError(f"record {about.get('warc-record-id')} ends early")
        yield about, b"".join((head, b"\r\n", block, b"\r\n\r\n"))


def normalise(spark: SparkSession, source: str, target: str) -> int:
    """Rewrite the archives ``source/*.gz`` with one gzip member for each record; returns the number of records.

    ``target`` gets an archive ``.warc.gz`` and its index ``.index`` (JSON lines) for every file. A task holds one record at a
    time, and a repeated task replaces what it wrote.
    """
    spark_files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")

    def rewrite(batches):
        import gzip
        import io
        import json
        import uuid

        import pandas as pd

        for batch in batches:
            for path in batch.path:
                (fs, here), (out_fs, out) = opened(path), opened(target)
                name, draft, offset, n = here.rsplit("/", 1)[-1].split(".")[0], f"{out}/_{uuid.uuid4().hex}", 0, 0
                out_fs.create_dir(out)
                with fs.open_input_stream(here, compression=None) as raw, out_fs.open_output_stream(f"{draft}.gz", compression=None) as to, out_fs.open_output_stream(f"{draft}.index") as index:
                    for about, record in records(io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)):
                        member = gzip.compress(record, 3, mtime=0)
                        entry = {
                            "file": f"{target}/{name}.warc.gz", "offset": offset, "length": len(member), "id": about["warc-record-id"],
                            "type": about["warc-type"], "uri": about.get("warc-target-uri"), "digest": about.get("warc-payload-digest"),
                        }
                        to.write(member)
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset, n = offset + len(member), n + 1
                out_fs.move(f"{draft}.gz", f"{out}/{name}.warc.gz")
                out_fs.move(f"{draft}.index", f"{out}/{name}.index")
                yield pd.DataFrame({"n": [n]})

    return spark_files.mapInPandas(rewrite, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Rows (page_id, uri, type, refers_to, payload, payload_bytes, digest) of every record of normalised archives at ``path``.

    Records are read by their offsets, ranges of an archive in parallel. Length and digest are those of the payload, and for
    a revisit, which has none, those that its headers state.
    """
    index = spark.read.schema(INDEX).option("pathGlobFilter", "*.index").json(path)
    ranges = index.repartition("file", F.floor(F.col("offset") / RANGE)).sortWithinPartitions("file", "offset")

    def read(batches):
        import gzip
        from hashlib import sha256

        import pandas as pd

        def number(urn: str | None):
            digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
            return int(digits) if digits else None

        def row(entry, member: bytes):
            head, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
            about = fields(head)
            http, _, payload = block[: int(about["content-length"])].partition(b"\r\n\r\n")
            full = entry.type == "response"
            size = len(payload) if full else int(fields(http)["content-length"])
            digest = sha256(payload).hexdigest() if full else about["warc-payload-digest"].removeprefix("sha256:")
            return number(entry.id), entry.uri, entry.type, number(about.get("warc-refers-to")), payload if full else None, size, digest

        for batch in batches:
            for file, entries in batch.groupby("file", sort=False):
                fs, here = opened(file)
                with fs.open_input_file(here) as archive:
                    for at in range(0, len(entries), 500):
                        out = [row(e, archive.read_at(e.length, e.offset)) for e in entries[at : at + 500].itertuples()]
                        out = pd.DataFrame(out, columns=["page_id", "uri", "type", "refers_to", "payload", "payload_bytes", "digest"])
                        yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return ranges.mapInPandas(read, "page_id long, uri string, type string, refers_to long, payload binary, payload_bytes long, digest string")
