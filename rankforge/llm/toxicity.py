"""Score how toxic texts are by a weighted lexicon that is learnt from labels.

Texts are folded first, so that look-alike letters and digits written for letters
don't hide a word. The lexicon holds word beginnings that stand far more often
in texts labelled toxic. One Aho-Corasick search finds them; innocent phrases that
contain them don't count. Their weight per word becomes a probability.

Learning reads a bounded sample of labelled texts. Scoring reads every text as a
whole inside its task, without a shuffle.
"""

from __future__ import annotations

import re
import sys
import unicodedata
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.shipping import ship_by_value
from rankforge.functions.storage import stored
from rankforge.llm.tables import read_table

ship_by_value(sys.modules[__name__])

# Most labelled texts to learn from.
SAMPLE = 20_000
THRESHOLD = 0.3

# Cyrillic and Greek letters, and the Latin ones that they look like.
LOOKALIKES = str.maketrans("аеіјкмнорсѕтухԁһӏ" + "αεικνορτυχ", "aeijkmhopcstyxdhl" + "aeikvoptux")
# Soft hyphens and characters without width.
HIDDEN = re.compile(r"[\u00ad\u200b-\u200f\u2060\ufeff]")
# Signs written for letters. They count as such before a letter, and one digit also at the end.
SIGNS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
SIGN = re.compile(r"[013457@$](?=[013457@$]*[^\W\d_])|(?<=[^\W\d_])[013457](?!\w)")
BETWEEN_WORDS = re.compile(r"[\W\d_]+")

# Letters of a word beginning.
SHORTEST, LONGEST = 3, 12
# A text counts for a beginning if at least this share of its words has it.
LEAST_SHARE = 0.002
MOST_FORMS = 3
# Natural logarithm of how many false beginnings a lexicon may hold on average.
FALSE_TERMS = -2.0
# Fewest innocent texts that make a phrase an exception.
LEAST_TEXTS = 5
# Shorter texts are measured as if they had so many words.
LEAST_WORDS = 20
# Counts held by one task before it sends them on.
MOST_COUNTS = 500_000


def fold(text: str | None) -> str:
    """A text's words in lower case, with one blank before and after each.

    A word is a run of letters; NULL has none. Cyrillic and Greek texts turn into
    Latin look-alikes, which serve as well if the lexicon was learnt from such.
    """
    text = (text or "").lower()
    if not text.isascii():
        text = HIDDEN.sub("", unicodedata.normalize("NFKC", text)).lower().translate(LOOKALIKES)
    text = BETWEEN_WORDS.sub(" ", SIGN.sub(lambda sign: SIGNS[sign[0]], text)).strip()
    return f" {text} " if text else " "


@dataclass
class Lexicon:
    """Weights of word beginnings, exception phrases of whole words, and how weight
    per word becomes a probability. An empty lexicon scores every text 0."""

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    bias: float = -np.inf
    slope: float = 0.0

    @cached_property
    def search(self):
        from ahocorasick import Automaton

        search = Automaton()
        for term, weight in self.terms.items():
            search.add_word(f" {term}", (len(term) + 1, weight))
        for phrase in self.exceptions:
            search.add_word(f" {phrase} ", (len(phrase) + 2, None))
        search.make_automaton()
        return search

    def __getstate__(self):
        return {name: value for name, value in self.__dict__.items() if name != "search"}

    def hits(self, folded: str) -> list[tuple[int, float]]:
        """Where terms start in a folded text, and their weights."""
        if not self.terms:
            return []
        found, innocent = [], set()
        for last, (length, weight) in self.search.iter(folded):
            start = last - length + 1
            if weight is None:
                innocent.update(range(start, last))
            else:
                found.append((start, weight))
        return [hit for hit in found if hit[0] not in innocent]

    def density(self, folded: str) -> float:
        """Logarithm of one more than the weight per hundred words."""
        words = max(folded.count(" ") - 1, LEAST_WORDS)
        return float(np.log1p(100 * sum(weight for _, weight in self.hits(folded)) / words))

    def score(self, text: str | None) -> float:
        """The chance that a text is toxic."""
        return float(1 / (1 + np.exp(-self.bias - self.slope * self.density(fold(text)))))


def family(folded: str) -> int:
    """The least checksum of three words in a row, mostly the same in near copies."""
    words = folded.encode().split()
    triples = map(b" ".join, zip(words, words[1:], words[2:]))
    return min(map(zlib.crc32, triples), default=zlib.crc32(folded.encode()))


def beginnings(folded: str) -> Iterator[str]:
    """The word beginnings that a text counts for, once for each of up to
    MOST_FORMS different words that have it."""
    words = folded.split()
    counts: Counter[str] = Counter()
    forms: Counter[str] = Counter()
    for word, times in Counter(words).items():
        for end in range(SHORTEST, min(LONGEST, len(word)) + 1):
            counts[word[:end]] += times
            forms[word[:end]] += 1
    for start, times in counts.items():
        if times >= LEAST_SHARE * len(words):
            yield from [start] * min(forms[start], MOST_FORMS)


def phrases(folded: str, lexicon: Lexicon) -> set[str]:
    """The words that a lexicon's terms found, alone and with either neighbour."""
    found = set()
    for start, _ in lexicon.hits(folded):
        end = folded.index(" ", start + 1)
        before = folded.rfind(" ", 0, start) + 1
        after = folded.find(" ", end + 1)
        found.add(folded[start + 1 : end])
        found.add(folded[before:end].strip())
        found.add(folded[start + 1 : after if after > 0 else end])
    return found


def count_keys(sample: DataFrame, keys_of: Callable[[str], Iterable[str]]) -> DataFrame:
    """For every key that keys_of finds in the folded texts: the toxic and innocent
    texts that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[int]] = {}

        def send() -> pa.RecordBatch:
            innocent, toxic = zip(*counts.values()) if counts else ((), ())
            columns = [pa.array(counts, pa.string()), pa.array(toxic, pa.int64()), pa.array(innocent, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["key", "toxic", "innocent"])

        for batch in batches:
            for folded, toxic in zip(batch.column("folded").to_pylist(), batch.column("toxic").to_pylist()):
                for key in keys_of(folded):
                    counts.setdefault(key, [0, 0])[toxic] += 1
                if len(counts) > MOST_COUNTS:
                    yield send()
                    counts.clear()
        yield send()

    sent = sample.select("folded", "toxic").mapInArrow(count, "key string, toxic long, innocent long")
    return sent.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("innocent").alias("innocent"))


def telling_terms(counts: DataFrame, toxic: int, innocent: int) -> dict[str, float]:
    """The beginnings whose share of toxic texts can't be chance, and their weights.

    The chance of such a share is bounded by exp(-evidence) (Chernoff), for each of
    the beginnings tried. Of beginnings that continue each other the one with most
    evidence stays, or the longest of equals.
    """
    if not toxic or not innocent:
        return {}
    usual = toxic / (toxic + innocent)
    n = F.col("toxic") + F.col("innocent")
    share = F.col("toxic") / n
    rest = F.when(F.col("innocent") > 0, F.col("innocent") * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    counts = stored(counts)
    enough = np.log(max(counts.where(n > 3).count(), 1)) - FALSE_TERMS
    found = (
        counts.where(share > usual)
        .withColumn("evidence", F.col("toxic") * F.log(share / usual) + rest)
        .where(F.col("evidence") > float(enough))
        .collect()
    )
    terms: dict[str, float] = {}
    for row in sorted(found, key=lambda r: (-r.evidence, -len(r.key), r.key)):
        if not any(row.key.startswith(term) or term.startswith(row.key) for term in terms):
            ratio = (row.toxic + 0.5) / (toxic + 1) * (innocent + 1) / (row.innocent + 0.5)
            terms[row.key] = float(np.log(ratio))
    return terms


def fit_probability(rows: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Bias and slope of a logistic curve through (density, toxic texts, innocent texts)."""
    x, toxic, innocent = np.array(rows, float).T
    inputs, curve, ridge = np.stack([np.ones(len(x)), x], 1), np.zeros(2), 0.01
    for _ in range(100):
        p = 1 / (1 + np.exp(-inputs @ curve))
        slope = inputs.T @ (toxic - (toxic + innocent) * p) - ridge * curve
        bend = inputs.T @ (inputs * ((toxic + innocent) * p * (1 - p))[:, None]) + ridge * np.eye(2)
        step = np.linalg.solve(bend, slope)
        curve += step * min(1, 4 / np.abs(step).max()) if step.any() else 0
    return float(curve[0]), float(curve[1])


def learn(labelled: DataFrame) -> Lexicon:
    """Learn a lexicon from columns ``text`` and ``toxic`` (1 or 0; NULL rows don't count).

    Pass a bounded sample, such as one from sample_labels(). Of near copies mostly
    one counts, so that a text copied a thousand times doesn't fill the lexicon
    with its own words.
    """

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [fold(text) for text in batch.column("text").to_pylist()]
            columns = [pa.array(map(family, texts), pa.int64()), pa.array(texts, pa.string()), batch.column("toxic")]
            yield pa.RecordBatch.from_arrays(columns, names=["family", "folded", "toxic"])

    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    one = F.min_by(F.struct("folded", "toxic"), F.struct(F.xxhash64("folded"), "toxic"))
    sample = stored(
        rows.mapInArrow(folded, "family long, folded string, toxic int").groupBy("family").agg(one.alias("one")).select("one.*")
    )
    toxic, n = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not n:
        return Lexicon()
    lexicon = Lexicon(telling_terms(count_keys(sample, beginnings), toxic, n - toxic))
    if lexicon.terms:
        plain = Lexicon(lexicon.terms)
        beside = count_keys(sample, lambda folded: phrases(folded, plain))
        usual = F.col("toxic") * n <= (F.col("toxic") + F.col("innocent")) * toxic
        lexicon.exceptions = sorted(r.key for r in beside.where(usual & (F.col("innocent") >= LEAST_TEXTS)).collect())
    known = Lexicon(lexicon.terms, lexicon.exceptions)
    densities = count_keys(sample, lambda folded: [f"{known.density(folded):.2f}"]).orderBy("key").collect()
    lexicon.bias, lexicon.slope = fit_probability([(float(r.key), r.toxic, r.innocent) for r in densities])
    return lexicon


def sample_labels(labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """At most ``most`` rows of labels (doc_id, toxic), spread evenly and the same ones each time."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def score_texts(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """docs with column ``toxicity``, from 0 to 1, which replaces one of that name.

    NULL and empty texts have no terms and score as any text without them. Equal
    texts score alike; repeated rows stay.
    """
    keep = [c for c in docs.columns if c != "toxicity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [lexicon.score(value) for value in batch.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), pa.array(scores, pa.float64())], names=[*keep, "toxicity"]
            )

    source = docs.select(*keep, F.col(text).alias("_text"))
    return source.mapInArrow(score, source.drop("_text").withColumn("toxicity", F.lit(None).cast("double")).schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict for every document, learnt from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = sample_labels(read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic"))
    scored = score_texts(docs, learn(docs.join(labels, "doc_id")))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
