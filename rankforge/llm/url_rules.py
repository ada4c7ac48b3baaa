"""Allow and block pages by their address.

Rules such as ``example.com/en/`` hold for a host with all its subdomains and
for paths that start alike; the longest rule that fits decides. Their 64-bit
digests lie sorted in a file that every Python worker maps into memory, so the
workers of a machine share one copy. Each batch of addresses is looked up with
one vectorised binary search, and a hit counts only if the rule's full text is
equal too.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.shipping import ship_by_value
from rankforge.llm.tables import read_table

ship_by_value(sys.modules[__name__])

#: True allows, False blocks.
RULES = {
    "com/": True,
    "example.com/en/": False,
    "www.example.com/en/": True,
    "net/es/": False,
    "net/fr/": False,
}
SPARK_SEED = 42
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty if it is NULL or
    has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


class RuleIndex:
    """The rules' digests and texts, sorted by digest, as files for the workers."""

    def __init__(self, spark: SparkSession, rules: Mapping[str, bool]):
        texts = [rule.encode() for rule in rules]
        digests = np.array([xxhash.xxh64_intdigest(t, SPARK_SEED) for t in texts], "u8")
        order = np.argsort(digests, kind="stable")
        width = max(map(len, texts), default=1)
        entries = np.array(list(zip(texts, rules.values())), [("rule", f"S{width}"), ("allow", "?")])
        folder, name = tempfile.mkdtemp(prefix="url-rules-"), uuid.uuid4().hex
        self.names = [f"{name}-digests.npy", f"{name}-entries.npy"]
        for file, values in zip(self.names, (digests, entries)):
            np.save(os.path.join(folder, file), values[order])
            spark.sparkContext.addFile(os.path.join(folder, file))
        self.most_labels = max((rule[: rule.index("/")].count(".") + 1 for rule in rules), default=1)
        self.path_lengths = sorted({len(rule[rule.index("/") :]) for rule in rules})

    def candidates(self, host: Column, path: Column) -> Column:
        """Every text that a fitting rule could have."""
        suffixes = F.transform(
            F.sequence(F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(self.most_labels))),
            lambda n: F.array_join(F.slice(F.split(host, r"\."), -n, n), "."),
        )
        lengths = F.filter(
            F.array(*map(F.lit, self.path_lengths)), lambda n: n <= F.char_length(path)
        )
        return F.flatten(
            F.transform(
                suffixes,
                lambda s: F.transform(lengths, lambda n: F.concat(s, F.substring(path, F.lit(1), n))),
            )
        )

    def find(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For mapInArrow: replaces candidates and hashes of each row by rule and
        allow of the longest candidate that is a rule, or NULLs."""
        digests, entries = (np.load(SparkFiles.get(n), mmap_mode="r") for n in self.names)
        for batch in batches:
            texts, hashes = batch.column("candidates"), batch.column("hashes")
            row = np.repeat(np.arange(len(texts)), texts.value_lengths().to_numpy())
            flat = texts.flatten()
            wanted = hashes.flatten().to_numpy().view("u8")
            first = np.searchsorted(digests, wanted, "left")
            last = np.searchsorted(digests, wanted, "right")
            best = [(0, None, None)] * len(texts)
            for hit in np.flatnonzero(last > first):
                text = flat[hit].as_py()
                for entry in entries[first[hit] : last[hit]]:
                    if entry["rule"] == text.encode() and len(text) > best[row[hit]][0]:
                        best[row[hit]] = (len(text), text, bool(entry["allow"]))
            _, rules, allowed = zip(*best) if best else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["page_id", "host", "path"]).columns,
                 pa.array(rules, pa.string()), pa.array(allowed, pa.bool_())],
                names=["page_id", "host", "path", "rule", "allow"],
            )


def judge_urls(pages: DataFrame, rules: Mapping[str, bool], default: bool = True) -> DataFrame:
    """One row per page (page_id, url): host, path, the longest rule that fits
    and the verdict, allow or block. Where no rule fits, default holds.

    rules maps ``host/path`` to True for allow. It is a list that an operator
    keeps, so it is held by the driver; the pages can be any number.
    """
    index = RuleIndex(pages.sparkSession, rules)
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    asked = split.withColumn("candidates", index.candidates(F.col("host"), F.col("path")))
    hashes = F.transform("candidates", lambda c: F.xxhash64(c))
    key = pages.schema["page_id"].dataType.simpleString()
    found = asked.withColumn("hashes", hashes).mapInArrow(
        index.find, f"page_id {key}, host string, path string, rule string, allow boolean"
    )
    verdict = F.when(F.coalesce("allow", F.lit(default)), "allow").otherwise("block")
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the address of every page."""
    return judge_urls(read_table(spark, folder, "pages"), RULES)
