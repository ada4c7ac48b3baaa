"""Find near duplicates among documents with ProbMinHash.

A document is the bag of its five-word shingles, repeated ones weighing more.
Every shingle sends a Poisson stream of arrivals to the document's registers,
faster the more it weighs; a register keeps its earliest arrival, and a stream
ends once it is later than all of them. Two documents agree in a register with
the probability Jaccard similarity of their bags. Documents that agree in all
registers of a band are candidates, and candidates whose shingle sets overlap by
SIMILARITY or more are linked. Linked documents form a class.

Equal texts are joined first and compared once. Inside a band's bucket documents
are compared with a leader first. That joins most that are alike, however many,
and only what is then still in different classes is compared pair by pair.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.shipping import ship_by_value
from rankforge.functions.storage import stored
from rankforge.llm.tables import read_table, words_of

ship_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 4
WORDS_AT_ONCE = 400_000
#: Documents of a large bucket are compared in blocks of about this size.
BLOCK = 500
SHINGLES_AT_ONCE = 4096

U64 = np.uint64


def _scramble(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit number."""
    x = x * U64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


def shingle(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of several documents as (document, shingle, count).

    words holds the word hashes of all documents, ends where each one's end. A
    document of fewer than five words is one shingle.
    """
    begins = np.concatenate([[0], ends[:-1]])
    windows = np.where(ends > begins, np.maximum(ends - begins - SHINGLE_WORDS + 1, 1), 0)
    doc = np.repeat(np.arange(len(ends)), windows)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows) + begins[doc]
    mixed = np.zeros(len(doc), U64)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, U64)])
    for step in range(SHINGLE_WORDS):
        mixed = _scramble(mixed ^ np.where(at + step < ends[doc], padded[at + step], U64(0)))
    keys, counts = np.unique(
        (doc.astype(U64) << U64(32)) | (mixed >> U64(32)), return_counts=True
    )
    return (keys >> U64(32)).astype(np.int64), keys & U64(0xFFFFFFFF), counts


def sketch(doc: np.ndarray, item: np.ndarray, weight: np.ndarray, documents: int) -> np.ndarray:
    """The registers of each document: for each, the item that arrived first."""
    registers = BANDS * BAND_ROWS
    first = np.full(documents * registers, np.inf)
    winner = np.zeros(documents * registers, U64)
    time, turn = np.zeros(len(doc)), 0
    while len(doc):
        turn += 1
        bits = _scramble(item ^ _scramble(np.array([turn], U64)))
        uniform = ((bits >> U64(12)).astype(float) + 0.5) / 2.0**52
        time = time - np.log(uniform) / weight
        cell = doc * registers + (_scramble(bits) % U64(registers)).astype(np.int64)
        np.minimum.at(first, cell, time)
        won = first[cell] == time
        winner[cell[won]] = item[won]
        latest = first.reshape(documents, registers).max(axis=1)
        alive = time < latest[doc]
        doc, item, weight, time = doc[alive], item[alive], weight[alive], time[alive]
    return winner.reshape(documents, registers)


def band_keys(winners: np.ndarray) -> np.ndarray:
    """One 64-bit key per document and band."""
    rows = winners.reshape(len(winners), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=U64), rows.shape[:2])
    for row in range(BAND_ROWS):
        keys = _scramble(keys ^ rows[:, :, row])
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: adds shingles and bands to documents with hashed words."""
    for batch in batches:
        lengths = batch.column("words").value_lengths().to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // WORDS_AT_ONCE)) + 1
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            part = batch.slice(begin, end - begin)
            if not part.num_rows:
                continue
            words = part.column("words").flatten().to_numpy().view(U64)
            doc, item, counts = shingle(words, np.cumsum(lengths[begin:end]))
            winners = sketch(doc, item, 1 + np.log(counts), part.num_rows)
            sizes = np.bincount(doc, minlength=part.num_rows)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            bands = np.where(sizes > 0, BANDS, 0)
            band_ends = np.concatenate([[0], np.cumsum(bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), part.column("text_key"),
                    pa.ListArray.from_arrays(ends, item.astype(np.uint32).view(np.int32)),
                    pa.ListArray.from_arrays(band_ends, band_keys(winners)[sizes > 0].ravel()),
                ],
                names=["doc_id", "text_key", "shingles", "bands"],
            )


def sign(docs: DataFrame) -> DataFrame:
    """doc_id, text_key (equal for equal words), shingles and bands."""
    split = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    hashed = split.select(
        "doc_id",
        F.when(F.size("words") > 0, F.unhex(F.md5(F.array_join("words", " ")))).alias("text_key"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
    )
    return hashed.mapInArrow(
        _sign, "doc_id long, text_key binary, shingles array<int>, bands array<long>"
    )


def verify(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs (doc_id, leader) whose shingle sets have a Jaccard similarity of
    SIMILARITY or more."""
    sets = signed.select("doc_id", "shingles")
    both = pairs.join(sets, "doc_id").join(
        sets.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("others")), "leader"
    )
    common = F.size(F.array_intersect("shingles", "others"))
    united = F.size("shingles") + F.size("others") - common
    return both.where(common >= SIMILARITY * united).select("doc_id", "leader")


def _pairs(members: DataFrame) -> DataFrame:
    """Each member of a band's bucket with the least doc_id there."""
    leaders = members.groupBy("band").agg(F.min("doc_id").alias("leader"))
    return members.join(leaders, "band").where("doc_id <> leader").select("doc_id", "leader").distinct()


def _link_classes(table: pa.Table) -> pa.Table:
    """For applyInArrow: compares all documents of a table with each other and
    links each class to the least one that similar documents lead to."""
    classes = table.column("class_id").to_numpy()
    sets = table.column("shingles").combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    _, item, holders = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = holders > 1
    doc = np.repeat(np.arange(len(sizes)), sizes)[shared[item]]
    item = (np.cumsum(shared) - 1)[item[shared[item]]]
    order = np.argsort(item)
    doc, item = doc[order], item[order]
    common = np.zeros((len(sizes), len(sizes)))
    for begin in range(0, int(shared.sum()), SHINGLES_AT_ONCE):
        first, last = np.searchsorted(item, [begin, begin + SHINGLES_AT_ONCE])
        holds = np.zeros((len(sizes), item[last - 1] - begin + 1), np.float32)
        holds[doc[first:last], item[first:last] - begin] = 1
        common += holds @ holds.T
    united = sizes[:, None] + sizes - common
    linked = (common >= SIMILARITY * united) | (classes[:, None] == classes)
    least, last = classes, None
    while last is None or (least != last).any():
        last, least = least, np.where(linked, least, classes.max()).min(axis=1)
    links = np.unique(np.stack([classes, least])[:, least != classes], axis=1)
    return pa.table({"doc_id": links[0], "leader": links[1]})


def link_rest(members: DataFrame, signed: DataFrame) -> DataFrame:
    """Links (doc_id, leader) between the classes of members (band, doc_id,
    class_id), from comparing all pairs in a bucket that are in different classes.

    A bucket is cut into blocks, and every two blocks meet in a group of their
    own. Blocks of its largest class, which are the last ones, do not meet each
    other, so a few strangers among many copies cost little.
    """
    sizes = members.groupBy("band", "class_id").agg(F.count(F.lit(1)).alias("n"))
    blocks = lambda n: F.ceil(n / BLOCK)
    buckets = stored(
        sizes.groupBy("band")
        .agg(F.max(F.struct("n", "class_id")).alias("main"), F.sum("n").alias("n"))
        .where("n > main.n")
        .select(
            "band", F.col("main.class_id").alias("main"), blocks(F.col("main.n")).alias("mains"),
            blocks(F.col("n") - F.col("main.n")).alias("others"),
        )
    )
    in_main = F.col("class_id") == F.col("main")
    draw = F.xxhash64("doc_id")
    own = F.when(in_main, F.col("others") + F.pmod(draw, "mains")).otherwise(F.pmod(draw, "others"))
    most = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains"))
    placed = members.join(buckets, "band").select(
        "band", "doc_id", "class_id", own.alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), most - 1)).alias("met"),
    )
    return (
        placed.where("own <> met")
        .select("band", "doc_id", "class_id", F.least("own", "met").alias("a"), F.greatest("own", "met").alias("b"))
        .join(signed.select("doc_id", "shingles"), "doc_id")
        .groupBy("band", "a", "b")
        .applyInArrow(_link_classes, "doc_id long, leader long")
    )


def connect(links: DataFrame) -> DataFrame:
    """(doc_id, class_id) for every document in links (doc_id, leader): the
    least doc_id that links lead to.

    Each round hangs every document's larger neighbours on its least one and
    then the smaller ones, until each class is a star. Classes of any size stay
    spread over the tasks.
    """

    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        around = edges.union(turned) if larger else edges
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = around.join(least, "a")
        moved = hung.where("b > a" if larger else "b <> least").select(
            F.col("b").alias("a"), F.col("least").alias("b")
        )
        if not larger:
            moved = moved.union(least.select("a", F.col("least").alias("b")))
        return moved.where("a <> b").distinct()

    edges = stored(
        links.select(F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b"))
        .where("a <> b").distinct()
    )
    state = lambda e: e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
    last, now = None, state(edges)
    while now != last:
        edges = stored(hang(hang(edges, True), False))
        last, now = now, state(edges)
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id and class_id of every document: the least doc_id among its near
    duplicates, its own if it has none.

    Texts are compared by their words; a text without words, or NULL, has no
    duplicates. A first round compares each document with the least doc_id in
    each of its buckets. A second compares all documents that share a bucket and
    are still in different classes.
    """
    signed = stored(sign(docs))
    texts = stored(
        signed.where("text_key is not null").groupBy("text_key")
        .agg(F.min("doc_id").alias("doc_id"), F.min_by("bands", "doc_id").alias("bands"))
    )
    rows = texts.select("doc_id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = stored(rows.join(shared, "band"))
    links = stored(verify(_pairs(members), signed))
    regrouped = stored(_with_class(members, connect(links)))
    classes = connect(links.union(link_rest(regrouped, signed)))
    copies = signed.select("doc_id", "text_key").join(
        texts.select("text_key", F.col("doc_id").alias("first")), "text_key", "left"
    )
    first = copies.select(F.col("doc_id").alias("copy"), F.coalesce("first", "doc_id").alias("doc_id"))
    return _with_class(first, classes).select(F.col("copy").alias("doc_id"), "class_id")


def _with_class(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Adds class_id, which is doc_id where classes has none."""
    named = classes.select(F.col("doc_id").alias("_doc"), "class_id")
    return (
        rows.join(named, F.col("doc_id") == F.col("_doc"), "left")
        .withColumn("class_id", F.coalesce("class_id", "doc_id"))
        .drop("_doc")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """docs without near duplicates: of each class the least doc_id stays.

    Different texts with one doc_id, or none, are told apart; of a class with such
    a text any one document stays. Equal rows count as one document and stay all.
    """
    repeated = stored(
        docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1 or doc_id is null")
        .select(F.col("doc_id").alias("_again"), F.lit(True).alias("_shared"))
    )
    own = F.when(F.col("_shared"), F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id"))
    rows = docs.join(repeated, F.col("doc_id").eqNullSafe(F.col("_again")), "left").withColumn("_row", own)
    classes = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    extra = stored(classes.where("doc_id <> class_id").select(F.col("doc_id").alias("_row")).distinct())
    return rows.join(extra, "_row", "left_anti").select(docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
