"""Web archives (WARC) written from pages and read back by many tasks.

Tasks read splits of the archive files and take every record mark they meet
as a candidate, also one that a page merely quotes. Each candidate names where
its successor must begin. Following these jumps from the start of each file,
first within a split and then from split to split in doubling steps, keeps
exactly the records of the file and rejects marks inside payloads.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.common import bitmap, maybe_in, read_table, settled, surely_not_in
from basketlens.session import shared_dir

MARK = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_HEX5, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_ID = re.compile(rb"^<urn:page:(.*)>$", re.S)
# No file is longer than 18 digits can say, so a longer number is no length.
_LENGTH = re.compile(rb"0*[0-9]{1,18}")


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest in base 32, as archives write it."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), _HEX5, _BASE32)


def _records(pages: DataFrame, date: str) -> Column:
    """The text of one record without its mark and final line ends."""
    is_copy = F.col("refers_to").isNotNull()
    header = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    block = F.concat(F.lit(HTTP_HEAD), F.when(is_copy, "").otherwise(F.col("html")))
    uri = F.regexp_replace(F.trim("url"), r"[\x00-\x20]+", "%20")
    return F.concat(
        F.lit(MARK), header("WARC-Type", F.when(is_copy, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        header("WARC-Date", F.lit(date)), header("WARC-Target-URI", uri),
        header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
        header("WARC-Profile", F.when(is_copy, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def write_archive(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to the new folder ``path``.

    Of pages with equal html of at least ``min_revisit_bytes`` bytes, the one with
    the smallest page_id is a response and the others are revisits without a
    body. Null html is an empty body, a null url leaves its header out; a null
    page_id gets an empty id and is never a revisit. Other columns are not read.
    """
    html = F.coalesce("html", F.lit(""))
    source = pages.select("page_id", "url", html.alias("html"), sha1_base32(html.cast("binary")).alias("digest"))
    large = source.where((F.octet_length("html") >= min_revisit_bytes) & F.col("page_id").isNotNull())
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    copies = settled(large.select("page_id", "digest").join(firsts.where("n > 1"), "digest")
                     .where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct())
    marks = settled(bitmap(copies, "page_id"))
    perhaps = maybe_in(source, "page_id", marks).join(copies, ["page_id", "digest"], "left")
    columns = ["page_id", "url", "html", "digest", "refers_to"]
    others = surely_not_in(source, "page_id", marks).withColumn("refers_to", F.lit(None).cast(pages.schema["page_id"].dataType))
    every = others.select(columns).union(perhaps.select(columns))
    every = every.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    every = every.withColumn("page_id", F.coalesce("page_id", F.lit("")))
    every.select(_records(every, date).alias("value")).write.option("lineSep", RECORD_END).text(path)


def _headers(piece: bytes) -> tuple[dict[bytes, bytes], int]:
    """Header fields of a candidate, and where its block starts; -1 if the
    bytes after the mark are no record header."""
    end = piece.find(b"\r\n\r\n")
    fields = dict(line.partition(b":")[::2] for line in piece[:max(end, 0)].split(b"\r\n"))
    fields = {name.strip().lower(): value.strip() for name, value in fields.items()}
    return fields, end + 4 if end >= 0 and _LENGTH.fullmatch(fields.get(b"content-length", b"")) else -1


def _length(fields: dict[bytes, bytes]) -> int:
    return int(fields[b"content-length"].lstrip(b"0") or b"0")


def _page(fields: dict[bytes, bytes], name: bytes) -> str | None:
    found = _ID.match(fields.get(name, b""))
    return found[1].decode("utf-8", "replace") if found and found[1] else None


def _parsed(piece: bytes) -> dict:
    """What a whole record says: ids, type, target and payload."""
    fields, start = _headers(piece)
    block = piece[start:start + _length(fields)]
    payload = block[block.find(b"\r\n\r\n") + 4:] if fields.get(b"content-type", b"").startswith(b"application/http") else block
    return {"page_id": _page(fields, b"warc-record-id"), "refers_to": _page(fields, b"warc-refers-to"),
            "record_type": fields.get(b"warc-type", b"").decode("ascii", "replace"),
            "url": fields[b"warc-target-uri"].decode("utf-8", "replace") if b"warc-target-uri" in fields else None,
            "payload_bytes": len(payload), "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}


_FIELDS = "page_id string, refers_to string, record_type string, url string, payload_bytes long, payload_digest string"


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The files cut at every record mark, with the split each piece came from."""
    return (spark.read.option("lineSep", MARK).text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                    F.col("value").cast("binary").alias("piece")))


def _located(batch: pa.RecordBatch, state: dict) -> Iterator[tuple[str, int, int, bytes]]:
    """(file, split, at, piece) of a batch; ``at`` counts bytes from the first
    piece of the split, over the batches that share ``state``."""
    for file, split, piece in zip(*(batch.column(name).to_pylist() for name in ("file", "split", "piece"))):
        if state.get("split") != (file, split):
            state.update(split=(file, split), at=0)
        yield file, split, state["at"], piece
        state["at"] += len(piece) + len(MARK)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece: its place, where its successor must begin and, if the
    piece is as long as its header says, what the record holds."""
    state: dict = {}
    for batch in batches:
        rows = []
        for file, split, at, piece in _located(batch, state):
            fields, block = _headers(piece)
            jump = at + len(MARK) + block + _length(fields) + len(RECORD_END) if block >= 0 else None
            whole = jump == at + len(MARK) + len(piece)
            rows.append({"file": file, "split": split, "at": at, "size": len(piece) + len(MARK), "jump": jump,
                         "whole": whole, **(_parsed(piece) if whole else {})})
        yield pa.RecordBatch.from_pylist(rows, _CANDIDATE)


_NAMES = [field.split()[0] for field in _FIELDS.split(", ")]
_PLACES = "file string, split long, at long, size long, jump long, whole boolean"
_ARROW = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
_CANDIDATE = pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, f"{_PLACES}, {_FIELDS}".split(", "))])


def _exits(places: DataFrame) -> DataFrame:
    """For each candidate, where the chain that starts at it leaves its split."""
    def follow(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place", ascending=False)
        leaves: dict[int, int | None] = {}
        end = int((group["place"] + group["size"]).max())
        for place, jump in zip(group["place"], group["jump"]):
            known = not pd.isna(jump)
            leaves[place] = (int(jump) if jump >= end else leaves.get(int(jump))) if known else None
        return pd.DataFrame({"file": group["file"].tolist(), "place": group["place"].tolist(),
                             "leaves": pd.array([leaves[p] for p in group["place"]], dtype="Int64")})

    return (places.select("file", "split", "place", "size", "jump").groupBy("file", "split")
            .applyInPandas(follow, "file string, place long, leaves long"))


def _entries(places: DataFrame) -> DataFrame:
    """(file, place) of the first true record of every split, by pointer jumping."""
    jumps = settled(_exits(places))
    starts = jumps.groupBy("file").agg(F.min("place").alias("place"))
    ends = jumps.select("file", F.col("leaves").alias("place")).where("place is not null").distinct().union(starts).distinct()
    jumps = settled(jumps.join(ends, ["file", "place"]).where("leaves is not null"))
    reached, count = settled(starts), 0
    while reached.count() > count:
        count = reached.count()
        onward = reached.join(jumps, ["file", "place"]).select("file", F.col("leaves").alias("place"))
        reached = settled(reached.union(onward).distinct())
        after = jumps.select("file", F.col("place").alias("leaves"), F.col("leaves").alias("next"))
        jumps = settled(jumps.join(after, ["file", "leaves"]).select("file", "place", F.col("next").alias("leaves")))
    return reached


def _true_records(places: DataFrame) -> DataFrame:
    """(file, place, jump) of the records that the chains from the starts reach."""
    def walk(group: pd.DataFrame) -> pd.DataFrame:
        jumps, keep = dict(zip(group["place"], group["jump"])), []
        for place in group.loc[group["entry"], "place"]:
            while place in jumps and not pd.isna(jumps[place]):
                keep.append((group["file"].iloc[0], place, int(jumps[place])))
                place = int(jumps.pop(place))
        return pd.DataFrame(keep, columns=["file", "place", "jump"])

    entries = _entries(places).withColumn("entry", F.lit(True))
    marked = places.select("file", "split", "place", "jump").join(entries, ["file", "place"], "left")
    return (marked.withColumn("entry", F.coalesce("entry", F.lit(False))).groupBy("file", "split")
            .applyInPandas(walk, "file string, place long, jump long"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed archive files in ``path``: page_id, refers_to,
    record_type, url, payload_bytes, payload_digest (of the bytes in the record).

    Marks inside payloads are no records. A file cut short ends with its last
    whole record. An empty folder of files gives no rows.
    """
    found = settled(_pieces(spark, path).mapInArrow(_candidates, f"{_PLACES}, {_FIELDS}"))
    sizes = found.groupBy("file", "split").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("file", "split", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    based = found.join(bases, ["file", "split"])
    # The text before a file's first mark is an empty piece; a record's place is that of its mark.
    places = settled(based.withColumn("place", F.col("base") + F.col("at")).withColumn("jump", F.col("base") + F.col("jump"))
                     .where("not (place = 0 and jump is null)"))
    true = settled(_true_records(places))
    plain = places.where("whole").join(true.select("file", "place"), ["file", "place"], "left_semi").select(*_NAMES)
    return plain.union(_quoting_records(spark, path, places, true, bases))


def _quoting_records(spark: SparkSession, path: str, places: DataFrame, true: DataFrame, bases: DataFrame) -> DataFrame:
    """Records whose payload holds record marks, put together from their pieces."""
    broken = places.where("not whole").join(true, ["file", "place", "jump"], "left_semi").select("file", "place", "jump")
    parts = settled(places.select("file", "split", "at", F.col("place").alias("part")).join(broken, "file")
                    .where("part >= place and part < jump"))
    key = F.concat_ws(":", "file", "split", "at")

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict = {}
        for batch in batches:
            yield batch.append_column("at", pa.array([at for _, _, at, _ in _located(batch, state)], pa.int64()))

    pieces = (_pieces(spark, path).mapInArrow(located, "file string, split long, piece binary, at long").withColumn("key", key))
    pieces = maybe_in(pieces, "key", bitmap(parts.withColumn("key", key), "key")).drop("key")
    whole = (pieces.join(parts, ["file", "split", "at"]).groupBy("file", "place")
             .agg(F.sort_array(F.collect_list(F.struct("part", "piece"))).alias("parts")))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_parsed(MARK.encode().join(part["piece"] for part in parts)) for parts in batch["parts"]]
            yield pd.DataFrame(rows, columns=_NAMES)

    return whole.select("parts").mapInPandas(parse, _FIELDS)


def archive_report(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to an archive, read it back and report per page page_id,
    payload_bytes, payload_digest, record_type and refers_to. A revisit has the
    payload of the response that it refers to."""
    write_archive(pages, path)
    records = settled(read_archive(pages.sparkSession, path))
    bodies = (records.where("record_type = 'response' and page_id is not null").dropDuplicates(["page_id"])
              .select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("n"), F.col("payload_digest").alias("d")))
    of_copy = F.col("record_type") == "revisit"
    key = pages.schema["page_id"].dataType
    return (records.join(bodies, "refers_to", "left")
            .select(F.col("page_id").cast(key).alias("page_id"),
                    F.when(of_copy, F.col("n")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
                    F.when(of_copy, F.col("d")).otherwise(F.col("payload_digest")).alias("payload_digest"),
                    "record_type", F.col("refers_to").cast(key).alias("refers_to")))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages after a round trip through an archive in the shared folder."""
    return archive_report(read_table(spark, source_dir, "pages"), f"{shared_dir(spark)}/archive-{uuid.uuid4().hex}")
