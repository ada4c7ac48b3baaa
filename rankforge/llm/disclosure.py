"""Find personal data, and the words around it that give it away.

E-mail and IP addresses, card and phone numbers are found by pattern. Removing
them is not enough if a name or nickname beside them points to the same person.
How much a term reveals about an entity is estimated from the whole corpus: once
the term is known, how many bits are still missing to single out the entity?
Terms near an entity that leave hardly any are treated like personal data wherever
they stand, also far from the entity and in other documents.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from rankforge.functions.shipping import ship_by_value
from rankforge.functions.storage import stored
from rankforge.llm.tables import read_table
from rankforge.llm.term_fingerprints import TERM_BREAK, terms_of

ship_by_value(sys.modules[__name__])

KINDS = ["email", "ip", "card", "phone", "link"]
#: A term must stand near an entity in so many different contexts,
LEAST_CONTEXTS = 3
#: leave at most so many bits that single out the entity (1: it is in every second
#: document with the term),
MOST_BITS_LEFT = 1.0
#: and give at least so many, or else the entity is about as common everywhere.
LEAST_BITS_GIVEN = 1.0
NEAR_CHARS = 60

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(TERM_BREAK.replace("[", "[^", 1))

SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
CONTEXT = pa.struct([("entity", pa.int64()), ("context", pa.int64()), ("term", pa.string())])


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """As the pattern ``local@domain.domain``, leftmost first, in one pass: each @
    is looked at once, with the letters before it that no earlier match took."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all personal data, sorted."""
    found = [(start, 0, end) for start, end in find_emails(text)]
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m.groups()]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def find_contexts(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """(entity, context, term) for every whole term within NEAR_CHARS of personal
    data that is not itself part of any."""
    digest = lambda value: xxhash.xxh64_intdigest(value) - 2**63
    reach = list(accumulate((end for _, _, end in spans), max))
    found = []
    for start, kind, end in spans:
        low, high = max(0, start - NEAR_CHARS), min(len(text), end + NEAR_CHARS)
        near = spans[bisect_right(reach, low) : bisect_left(spans, (high,))]
        value = text[start:end].lower() if kind == 0 else re.sub("[^0-9.]", "", text[start:end])
        entity, context = digest(f"{kind}:{value}"), digest(text[low:high])
        for m in TERM.finditer(text, low, high):
            cut = m.start() == low > 0 or m.end() == high < len(text)
            if not cut and all(m.end() <= s[0] or m.start() >= s[2] for s in near):
                found.append((entity, context, m[0]))
    return found


def find_links(text: str, spans: list[tuple[int, int, int]], telling: set[str]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every telling term that is not part of personal data."""
    reach = list(accumulate((end for _, _, end in spans), max))
    return [
        (m.start(), KINDS.index("link"), m.end())
        for m in TERM.finditer(text)
        if m[0].lower() in telling
        and bisect_right(reach, m.start()) >= bisect_left(spans, (m.end(),))
    ]


def find_all(text: str | None, telling: list[str] | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of personal data and of the telling terms, sorted."""
    spans = find_spans(text or "")
    return sorted(spans + find_links(text, spans, set(telling))) if text and telling else spans


def _as_rows(lists: list[list[tuple]], kind: pa.StructType) -> pa.Array:
    return pa.array([[dict(zip(kind.names, row)) for row in rows] for rows in lists], pa.list_(kind))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = [text or "" for text in part.column("text").to_pylist()]
            contexts = [find_contexts(text, find_spans(text)) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), _as_rows(contexts, CONTEXT)], names=["doc_id", "contexts"]
            )


def scan(docs: DataFrame) -> DataFrame:
    """doc_id and the terms near personal data."""
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, contexts array<struct<entity:long,context:long,term:string>>"
    )


def find_telling(docs: DataFrame) -> DataFrame:
    """(term): the terms that disclose the personal data they stand near.

    Of the -log P(entity) bits that single out an entity, a term leaves
    -log P(entity | term), which doesn't depend on the size of the corpus, and gives
    the rest. All documents count for how common a term is. Copies of one text are
    one context, so a copied page does not make its words telling.
    """
    scanned = stored(scan(docs))
    near = scanned.select("doc_id", F.explode("contexts").alias("c")).select(
        "doc_id", "c.entity", "c.context", F.lower("c.term").alias("term")
    )
    together = stored(
        near.groupBy("entity", "term")
        .agg(F.count_distinct("context").alias("contexts"), F.count_distinct("doc_id").alias("both"))
        .where(F.col("contexts") >= LEAST_CONTEXTS)
    )
    entities = near.groupBy("entity").agg(F.count_distinct("doc_id").alias("with_entity"))
    with_term = (
        docs.select(F.explode(terms_of(F.col("text"))).alias("term"))
        .groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    )
    needed = F.log2(F.lit(scanned.count()) / F.col("with_entity"))
    left = F.log2(F.col("with_term") / F.col("both"))
    return stored(
        together.join(entities, "entity").join(with_term, "term")
        .where((left <= MOST_BITS_LEFT) & (needed - left >= LEAST_BITS_GIVEN))
        .select("term").distinct()
    )


def add_telling(docs: DataFrame) -> DataFrame:
    """Adds _telling: the terms of each text that disclose a person anywhere in
    docs, NULL if there are none."""
    text = F.xxhash64("text")
    held = docs.select(text.alias("_text"), F.explode(terms_of(F.col("text"))).alias("term"))
    telling = stored(
        held.join(find_telling(docs), "term").groupBy("_text").agg(F.collect_set("term").alias("_telling"))
    )
    return docs.join(telling, text == F.col("_text"), "left").drop("_text")


@F.arrow_udf(
    ArrayType(
        StructType().add("start", IntegerType()).add("kind", IntegerType()).add("end", IntegerType())
    )
)
def _spans(texts: pa.Array, telling: pa.Array) -> pa.Array:
    return _as_rows([find_all(*row) for row in zip(texts.to_pylist(), telling.to_pylist())], SPAN)


@F.arrow_udf(StringType())
def _redact(texts: pa.Array, telling: pa.Array) -> pa.Array:
    """Each text with its spans replaced by their kinds in brackets; of spans
    that overlap, the first names them all."""
    results = []
    for text, terms in zip(texts.to_pylist(), telling.to_pylist()):
        spans = find_all(text, terms)
        pieces, done = [], 0
        for start, kind, end in spans:
            if start >= done:
                pieces += [text[done:start], f"[{KINDS[kind]}]"]
            done = max(done, end)
        results.append("".join([*pieces, text[done:]]) if spans else text)
    return pa.array(results, pa.string())


def redact(docs: DataFrame) -> DataFrame:
    """docs with personal data and what discloses it generalised to its kind.
    NULL and clean texts stay as they are; n_chars follows the text."""
    clean = add_telling(docs).withColumn("text", _redact("text", "_telling")).select(docs.columns)
    return clean.withColumn("n_chars", F.char_length("text").cast("long"))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(
            F.sort_array(spans),
            lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]),
        ),
        ",",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document and what discloses it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = add_telling(docs).select("doc_id", _spans("text", "_telling").alias("every"))
    number = lambda kind: F.size(F.filter("every", lambda s: s["kind"] == KINDS.index(kind)))
    base = F.filter("every", lambda s: s["kind"] != KINDS.index("link"))
    return found.select(
        "doc_id", *(number(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]),
        F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("every")).alias("spans"),
    )
