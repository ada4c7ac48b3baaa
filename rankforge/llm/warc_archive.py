"""Write pages to WARC archives and read archives back.

Archives are plain files that Spark's text source writes and reads, so they can
lie in any store and large ones are read by many tasks. A task that starts in
the middle of a file cannot know whether ``WARC/1.0`` begins a record or stands
in a page. So every occurrence is taken for a candidate that names the offset
where its successor must begin, and only candidates that are reached from the
file's start are records. Chains are followed by pointer jumping: each round
doubles the distance, so a file takes few rounds however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.functions.storage import stored
from rankforge.llm.tables import new_folder, read_table

MAGIC = "WARC/1.0\r\n"
LEAST_SHARED_BYTES = 100
EPOCH = "1970-01-01T00:00:00Z"


def find_originals(pages: DataFrame) -> DataFrame:
    """(page_id, refers_to) of every page whose payload a page with a smaller id
    has too. Payloads under LEAST_SHARED_BYTES are never shared."""
    data = F.coalesce(F.col("html"), F.lit(""))
    digests = pages.where(F.octet_length(data) >= LEAST_SHARED_BYTES).select(
        "page_id", F.sha2(data, 256).alias("digest")
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")
    )
    return (
        digests.join(groups.where("n > 1"), "digest")
        .where("page_id <> refers_to")
        .select("page_id", "refers_to")
    )


def write_archives(pages: DataFrame, path: str, captured_at: str = EPOCH) -> None:
    """Write one WARC record per page (page_id, url, html) below path.

    Of pages with equal payloads the first is a response, the others revisit it
    and hold no payload. NULL html is an empty payload; a NULL url is left out.
    """
    originals = stored(find_originals(pages)).withColumnRenamed("page_id", "_copy")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).join(
        originals, F.col("page_id") == F.col("_copy"), "left"
    )
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html"), F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        line("WARC-Date", F.lit(captured_at)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x85\u2028\u2029]+", "%20")),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2("html", 256))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block)),
        F.lit("\r\n"), block, F.lit("\r\n"),
    )
    rows.select(record).write.option("lineSep", "\r\n").text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every MAGIC: file, split, place in the split and the
    bytes that follow the MAGIC."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("data"),
    )


def _head(data: Column) -> Column:
    return F.substring_index(data, "\r\n\r\n", 1)


def _body_length(head: Column) -> Column:
    return F.regexp_extract(head, r"(?imd)^Content-Length: *(\d{1,18}) *\r?$", 1).try_cast("long")


def _measures(data: Column) -> dict[str, Column]:
    """What the bytes after a MAGIC say if they are a record: its header, the
    bytes it needs, the payload size that its HTTP header tells, and the size
    and digest of the payload found."""
    head = _head(data)
    size = _body_length(head)
    used = F.octet_length(head) + 4
    # A page may quote a header that tells any length.
    most = F.least(size, F.octet_length(data)).cast("int")
    body = F.substring(data.cast("binary"), used + 1, most)
    http = _head(body.cast("string"))
    payload = F.substring(body, F.octet_length(http) + 5, most)
    return {
        "head": head,
        "needs": used + size + 4,
        "told_bytes": _body_length(http),
        "payload_bytes": F.octet_length(payload).cast("long"),
        "payload_digest": F.sha2(payload, 256),
    }


def find_candidates(pieces: DataFrame) -> DataFrame:
    """A row for every MAGIC: its offset ``at`` in the file, the offset ``next``
    where its successor would begin (NULL if it tells no length), whether that is
    the very next MAGIC (``adjacent``), and what the record would hold."""
    data = F.col("data")
    measured = stored(
        pieces.select(
            "file", "split", "place", F.octet_length(data).cast("long").alias("bytes"),
            *(column.alias(name) for name, column in _measures(data).items()),
        )
    )
    magic = len(MAGIC)
    splits = measured.groupBy("file", "split").agg(F.sum(F.col("bytes") + magic).alias("length"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "file", "split", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("file", "split").orderBy("place")
    # The first piece of a file is what stands before its first MAGIC.
    end = F.col("start") + F.sum(F.col("bytes") + magic).over(
        inside.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        measured.join(starts, ["file", "split"])
        .withColumn("end", end)
        .withColumn("at", F.col("end") - F.col("bytes") - 2 * magic)
        .where("at >= 0")
        .withColumn("next", F.col("at") + magic + F.col("needs"))
        .withColumn("adjacent", F.coalesce(F.col("needs") == F.col("bytes"), F.lit(False)))
        .drop("start", "end", "needs", "bytes")
    )


def reach(candidates: DataFrame) -> DataFrame:
    """The candidates that a chain from their file's start reaches.

    Neighbours that name each other are first joined to runs, within a split, so
    an archive without a MAGIC in its pages is one run for each split. Then each
    run points to the one it leads to, and pointers jump over pointers.
    """
    far = candidates.where("not adjacent and next is not null").select(
        "file", F.col("next").alias("at")
    ).distinct().withColumn("target", F.lit(True))
    order = Window.partitionBy("file", "split").orderBy("at")
    head = F.coalesce(F.col("target"), F.lit(False)) | ~F.coalesce(
        F.lag("adjacent").over(order), F.lit(False)
    )
    marked = stored(
        candidates.join(far, ["file", "at"], "left")
        .withColumn("run", F.max(F.when(head, F.col("at"))).over(order))
        .drop("target")
    )
    links = marked.groupBy("file", "run").agg(F.max_by("next", "at").alias("next"))
    jumps = stored(links.select("file", F.col("run").alias("at"), "next"))
    reached = jumps.where("at = 0").select("file", "at")
    while True:
        ahead = jumps.join(reached, ["file", "at"]).select("file", F.col("next").alias("at"))
        new = ahead.join(jumps.select("file", "at"), ["file", "at"], "left_semi").join(
            reached, ["file", "at"], "left_anti"
        )
        new = stored(new)
        if new.isEmpty():
            break
        reached = stored(reached.union(new))
        after = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        jumps = stored(jumps.join(after, ["file", "next"], "left").select("file", "at", F.col("after").alias("next")))
    return marked.join(reached.withColumnRenamed("at", "run"), ["file", "run"], "left_semi")


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", rf"(?imd)^{name}: *(.*?)\r?$", 1), F.lit(""))


def _rejoin(pieces: DataFrame, candidates: DataFrame, cut: DataFrame) -> DataFrame:
    """Measure the records in cut (file, at, next) again, whose payloads hold
    MAGICs and so were read in several pieces."""
    owner = cut.select("file", "at", F.struct("at", "next").alias("record"))
    before = Window.partitionBy("file").orderBy("at")
    parts = (
        candidates.join(cut.select("file").distinct(), "file", "left_semi")
        .select("file", "split", "place", "at")
        .join(owner, ["file", "at"], "left")
        .withColumn("record", F.last("record", ignorenulls=True).over(before))
        .where(F.col("at") < F.col("record.next"))
    )
    joined = (
        pieces.join(stored(parts), ["file", "split", "place"])
        .groupBy("file", F.col("record.at").alias("at"))
        .agg(F.sort_array(F.collect_list(F.struct("at", "data"))).alias("parts"))
        .select("file", "at", F.array_join(F.transform("parts", lambda p: p["data"]), MAGIC).alias("data"))
    )
    again = _measures(F.col("data"))
    return joined.select(
        "file", "at", again["payload_bytes"].alias("whole_bytes"),
        again["payload_digest"].alias("whole_digest"),
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per HTTP record of the archives below path: its file, offset and
    header fields, and the size and digest of its full payload.

    A response's payload is measured; a revisit's is what its headers say.
    """
    pieces = _pieces(spark, path)
    candidates = find_candidates(pieces)
    records = stored(reach(candidates))
    cut = stored(records.where("not adjacent and next is not null").select("file", "at", "next"))
    if not cut.isEmpty():
        records = (
            records.join(_rejoin(pieces, candidates, cut), ["file", "at"], "left")
            .withColumn("payload_bytes", F.coalesce("whole_bytes", "payload_bytes"))
            .withColumn("payload_digest", F.coalesce("whole_digest", "payload_digest"))
        )
    revisit = _field("WARC-Type") == "revisit"
    told = F.regexp_extract(_field("WARC-Payload-Digest"), r"^sha256:(\w+)$", 1)
    page = lambda name: F.regexp_extract(_field(name), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return records.select(
        "file", F.col("at").alias("offset"), page("WARC-Record-ID").alias("page_id"),
        F.when(revisit, F.col("told_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, told).otherwise(F.col("payload_digest")).alias("payload_digest"),
        _field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        _field("WARC-Target-URI").alias("url"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and report what the archives hold."""
    path = new_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).drop("file", "offset", "url")
