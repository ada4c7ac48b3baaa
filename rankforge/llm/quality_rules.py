"""Quality rules whose limits follow each language and source.

A fixed cutoff that suits English prose rejects good German pages, and one that
suits a forum rejects a code site. Here every (language, source) group gets its
own limits from quantile sketches of its documents. The fewer documents a group
has, the more its quantiles lean on those of its language, and these on the whole
corpus's, so a new source can't set its own standards.

Everything is a built-in Spark function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.storage import stored
from rankforge.llm.tables import read_table, words_of

# Per measure: the distance from the median that is never unusual. It matters for
# measures that are 0 in nearly all documents of a group and so have no spread there.
ALWAYS_USUAL = {
    "symbols_per_word": 0.2,
    "duplicate_line_share": 0.4,
    "repeated_word_share": 0.35,
    "letters_per_word": 0.5,
}
# Quantiles between which documents are taken to be good,
USUAL = (0.15, 0.5, 0.85)
# and how many times their distance from the median a value may lie beyond them.
SPREADS = 6.0
# Documents that weigh as much as what a wider group says.
PRIOR_DOCS = 30
SKETCH_SIZE = 800
MIN_WORDS = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def count_repeated_words(rows: DataFrame) -> DataFrame:
    """Replaces column words by n_repeat_words: the words that lie in a 3-word
    window which the text holds at least twice.

    Windows are compared by 64-bit hash: sorted, equal ones are neighbours. Each
    array is a column of its own, so that it is computed once.
    """
    n = F.size("words")
    triples = F.slice(
        F.arrays_zip("words", F.slice("words", F.lit(2), n), F.slice("words", F.lit(3), n)),
        F.lit(1), F.greatest(n - 2, F.lit(0)),
    )
    rest = [c for c in rows.columns if c != "words"]
    hashed = rows.select(*rest, F.transform(triples, lambda t: F.xxhash64(t)).alias("_hashes"))
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    in_order = F.sort_array(
        F.transform("_hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    )
    sorted_rows = hashed.select(*rest, F.when(repeats, in_order).alias("_sorted"))
    beside = F.arrays_zip(
        F.col("_sorted").alias("this"),
        F.slice("_sorted", F.lit(2), F.size("_sorted")).alias("next"),
    )
    pairs = F.filter(beside, lambda x: x["this"]["hash"] == x["next"]["hash"])
    starts = F.sort_array(
        F.array_distinct(
            F.flatten(F.transform(pairs, lambda x: F.array(x["this"]["at"], x["next"]["at"])))
        )
    )
    found = sorted_rows.select(*rest, starts.alias("_starts"))
    steps = F.arrays_zip(
        F.col("_starts").alias("a"), F.slice("_starts", F.lit(2), F.size("_starts")).alias("b")
    )
    covered = F.aggregate(
        steps, F.lit(0).cast("long"),
        lambda total, s: total + F.least(F.lit(3), F.coalesce(s["b"] - s["a"], F.lit(3))),
    )
    return found.select(*rest, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def measure(docs: DataFrame) -> DataFrame:
    """Each document as struct ``row`` with lang, source and its counts.

    A NULL text counts as empty. Columns of docs stay inside ``row``, so none
    of their names can clash.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        F.struct("*").alias("row"), "lang", "source", text.alias("text"),
        words_of(F.col("text")).alias("words"),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "row", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        "words",
    )
    counted = count_repeated_words(counted)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    )
    per = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return counted.select(
        "*", failed.alias("base_failed"),
        per("n_symbols", "n_words").alias("symbols_per_word"),
        per("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        per("n_repeat_words", "n_words").alias("repeated_word_share"),
        per("word_chars", "n_words").alias("letters_per_word"),
    )


def sketch(measured: DataFrame) -> DataFrame:
    """One quantile sketch per measure for every (lang, source), over the
    documents that pass the base rules. Sketches of other runs can be added
    with union: limits() merges them.

    Failed documents are blanked rather than filtered out: Spark would compute a
    filter below the measures, and so compute their arrays many times over.
    """
    passed = lambda value: F.when(~F.col("base_failed"), value)
    sketches = measured.groupBy("lang", "source").agg(
        F.count(passed(F.lit(1))).alias("n_docs"),
        *(F.kll_sketch_agg_double(passed(F.col(m)), F.lit(SKETCH_SIZE)).alias(m) for m in ALWAYS_USUAL),
    )
    return sketches.where("n_docs > 0")


def _quantiles(sketches: DataFrame, *groups: str) -> DataFrame:
    """Number of documents and USUAL quantiles of each measure per group."""
    merged = sketches.groupBy(*groups).agg(
        F.sum("n_docs").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in ALWAYS_USUAL)
    )
    at = lambda m: F.array(*(F.kll_sketch_get_quantile_double(F.col(m), F.lit(q)) for q in USUAL))
    return merged.select(*groups, "n", *(at(m).alias(m) for m in ALWAYS_USUAL))


def limits(sketches: DataFrame) -> DataFrame:
    """Lowest and highest accepted value per (lang, source) and measure.

    A group's quantiles are averaged with its language's, which are averaged with the
    corpus's, each weighted by its documents against PRIOR_DOCS.
    """
    groups = _quantiles(sketches, "lang", "source").alias("g")
    languages = _quantiles(sketches, "lang").alias("l")
    corpus = _quantiles(sketches.withColumn("_all", F.lit(1)), "_all").alias("c")
    both = groups.join(languages, F.col("g.lang").eqNullSafe(F.col("l.lang"))).join(
        F.broadcast(corpus), F.col("c._all") == F.lit(1)
    )

    def blend(n: Column, own: Column, wider: Column) -> Column:
        return (n * own + PRIOR_DOCS * wider) / (n + PRIOR_DOCS)

    bounds = []
    for m, usual in ALWAYS_USUAL.items():
        low, middle, high = (
            blend(F.col("g.n"), F.col(f"g.{m}")[i], blend(F.col("l.n"), F.col(f"l.{m}")[i], F.col(f"c.{m}")[i]))
            for i in range(3)
        )
        least = F.least(low - SPREADS * (middle - low), middle - usual)
        most = F.greatest(high + SPREADS * (high - middle), middle + usual)
        bounds.append(F.struct(F.round(least, 3).alias("low"), F.round(most, 3).alias("high")).alias(m))
    return both.select("g.lang", "g.source", *bounds)


def judge(measured: DataFrame, accepted: DataFrame) -> DataFrame:
    """Adds ``kept``: the base rules hold and every measure lies within the
    limits of the document's language and source."""
    m, a = measured.alias("m"), accepted.alias("a")
    same = F.col("m.lang").eqNullSafe(F.col("a.lang")) & F.col("m.source").eqNullSafe(
        F.col("a.source")
    )
    broken = F.col("m.base_failed").cast("int")
    for name in ALWAYS_USUAL:
        inside = F.col(f"m.{name}").between(F.col(f"a.{name}.low"), F.col(f"a.{name}.high"))
        broken = broken + F.coalesce(~inside, F.lit(False)).cast("int")
    return m.join(a, same, "left").select("m.*", (broken == 0).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns of docs. An empty table stays empty."""
    measured = measure(docs)
    return judge(measured, stored(limits(sketch(measured)))).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    measured = measure(docs)
    keep = [c for c in measured.columns if c != "row"]
    measured = stored(measured.select(F.col("row.doc_id").alias("doc_id"), *keep))
    accepted = stored(limits(sketch(measured)))
    return judge(measured, accepted).select("doc_id", *COUNTS, "base_failed", "kept")
