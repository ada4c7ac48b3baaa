"""I-Match fingerprints: hashes of a document's telling terms.

Terms that many documents hold say little, and terms that hardly any other holds
are mostly typing errors. What remains, the terms whose inverse document
frequency lies in a band, is the lexicon. One hash of all of a document's
lexicon terms would change with any of them, so a fingerprint has one part for
each of several random subsets of the lexicon: a part survives an edit that
touches none of its terms. The subsets shrink from the whole lexicon to a small
fraction, so that short and long documents both have telling parts and every
text with a term has at least one.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

#: Share of all documents that may hold a lexicon term.
LEAST_SHARE, MOST_SHARE = 0.0005, 0.01
#: A subset holds 1 / 2**h of the lexicon: 1/8 to 1/1024, then half and all of it.
HALVINGS = [*np.linspace(3, 10, 32).tolist(), 1, 0]
SUBSETS = len(HALVINGS)
PART_CHARS = 8
NO_TERMS = "0" * PART_CHARS
#: Everything in ASCII that is neither a letter nor a digit ends a term.
TERM_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text: Column) -> Column:
    """The distinct terms of a text in lower case."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), TERM_BREAK))


def build_lexicon(docs: DataFrame) -> list[str]:
    """The terms whose document frequency over all docs lies in the band.

    Its size is bounded whatever the corpus: terms that at least a share s of the
    documents hold number at most the mean of distinct terms per document over s.
    """
    documents = docs.count()
    frequency = docs.select(F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").count()
    low, high = max(2, LEAST_SHARE * documents), max(2, MOST_SHARE * documents)
    chosen = frequency.where((F.col("term") != "") & F.col("count").between(low, high))
    return sorted(row.term for row in chosen.select("term").toLocalIterator())


def _parts(terms: np.ndarray, salts: np.ndarray, limits: np.ndarray) -> str:
    """A fingerprint from the sorted hashes of a document's distinct terms."""
    terms = np.sort(terms)
    draws = (terms[:, None] ^ salts) * np.uint64(0x9E3779B97F4A7C15)
    draws = (draws ^ (draws >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    subset, term = np.nonzero((draws <= limits).T)
    parts = [NO_TERMS] * SUBSETS
    data, ends = terms[term].tobytes(), np.cumsum(np.bincount(subset, minlength=SUBSETS)) * 8
    for k in np.unique(subset).tolist():
        parts[k] = "%08x" % zlib.crc32(data[ends[k - 1] if k else 0 : ends[k]])
    return "".join(parts)


def fingerprinter(docs: DataFrame) -> Callable[[Column], Column]:
    """A function from a text column to its fingerprint, with the lexicon of docs.

    A text without lexicon terms is fingerprinted by all its terms, so that such
    texts are alike only if they use the same ones. A NULL text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(build_lexicon(docs))
    salts = np.random.default_rng(2048).integers(0, 2**64, SUBSETS, np.uint64)
    limits = np.array([int(2.0**64 * 0.5**h) - 1 for h in HALVINGS], np.uint64)

    @F.arrow_udf("string")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = pa.array(shared.value, pa.string())
        digest = lambda words: np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
        known = digest(shared.value)
        for batch in batches:
            terms = batch.flatten()
            doc = np.repeat(np.arange(len(batch)), batch.value_lengths().to_numpy())
            place = pc.index_in(terms, lexicon).fill_null(-1).to_numpy()
            without = np.bincount(doc[place >= 0], minlength=len(batch)) == 0
            rest = without[doc] & pc.not_equal(terms, "").to_numpy(zero_copy_only=False)
            hashes = np.zeros(len(terms), np.uint64)
            hashes[place >= 0] = known[place[place >= 0]]
            hashes[rest] = digest(terms.filter(pa.array(rest)).to_pylist())
            used = rest | (place >= 0)
            cuts = np.cumsum(np.bincount(doc[used], minlength=len(batch)))[:-1]
            prints = [_parts(own, salts, limits) for own in np.split(hashes[used], cuts)]
            yield pa.array(prints, pa.string())

    return lambda text: fingerprint(terms_of(text))


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of equal parts
    among those for which either text has terms. Equal fingerprints are 1."""
    part = lambda text, k: F.substring(text, k * PART_CHARS + 1, F.lit(PART_CHARS))
    parts = F.transform(
        F.sequence(F.lit(0), F.lit(SUBSETS - 1)),
        lambda k: F.struct(part(one, k).alias("a"), part(other, k).alias("b")),
    )
    told = F.filter(parts, lambda p: (p["a"] != NO_TERMS) | (p["b"] != NO_TERMS))
    return F.when(one == other, 1.0).otherwise(
        F.aggregate(told, F.lit(0), lambda n, p: n + (p["a"] == p["b"]).cast("int")) / F.size(told)
    )
