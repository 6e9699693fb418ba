"""Allow and block rules for URLs: a sort-merge join of hosts with the intervals their rules span.

A rule holds for a host, all its subdomains, and the paths that start with the rule's path.  With a host's
labels reversed (``com.example.www.``), a host and its subdomains are one interval of the sort order, and rules
nest: a sweep over the sorted keys keeps the rules of the current host and its parents on a stack.

The keys are dealt out by ranges.  A host that fills several ranges is spread over all of them, and a rule is
sent to every range its interval touches, so neither a popular host nor a large rule table meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Keys sampled per range to place the borders; borders only balance the load.
SAMPLE_PER_RANGE = 20


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case (else empty)."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end (else empty)."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a dot: a parent's key starts its subdomains' keys."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class ActiveRules:
    """The rules of the current host and its parents, innermost last."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def leave(self, key: str) -> None:
        """Drop the rules of hosts that ``key`` does not lie under."""
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.leave(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        rules = self.stack[-1][1]
        rules[path] = (rule, min(verdict, rules.get(path, (rule, verdict))[1], key=lambda v: v != "block"))

    def best(self, key: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits; of equally long ones, that of the innermost host."""
        self.leave(key)
        found = None
        for _, rules in reversed(self.stack):
            fits = (rules[path[:n]] for n in {len(p) for p in rules} if path[:n] in rules and n <= len(path))
            longest = max(fits, key=lambda r: len(r[0]), default=None)
            if longest and (not found or len(longest[0]) > len(found[0])):
                found = longest
        return found


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, the longest fitting ``rule`` (host and path, else null) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A url that no rule fits gets
    ``default``.  Null urls and those without ``://`` have an empty host and path and fit no rule.  Rules with a
    null or empty host or a null path are void; of a rule given twice with both verdicts, ``block`` holds.
    Repeated urls each get their row; an empty table stays empty, and without rules all get ``default``.  Input
    columns named like a result are replaced.
    """
    spark = urls.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    urls = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}).drop("rule", "verdict")
    keyed = urls.select(host_key(F.col("host")).alias("_key"), F.struct("*").alias("_row"))

    sample = (
        keyed.select("_key", F.xxhash64("_row.url", F.monotonically_increasing_id()).alias("draw"))
        .orderBy("draw").limit(SAMPLE_PER_RANGE * ranges)
    )
    drawn = sorted(r[0] for r in sample.select("_key").collect())
    borders = [drawn[len(drawn) * k // ranges] for k in range(1, ranges)] if drawn else []
    borders = F.lit(borders).cast("array<string>") if borders else F.array().cast("array<string>")

    def below(key: Column, included: bool = False) -> Column:
        return F.size(F.filter(borders, lambda b: b <= key if included else b < key))

    first, last = below(F.col("_key")), below(F.col("_key"), included=True)
    placed = keyed.select(
        (first + F.floor(F.rand(7) * (last - first + 1)).cast("int")).alias("_range"), "_key",
        F.lit(1).alias("_kind"), F.col("_row.path").alias("_path"),
        F.lit(None).cast("string").alias("_rule"), F.lit(None).cast("string").alias("_verdict"), "_row")

    spans = rules.where((F.col("host") != "") & F.col("path").isNotNull() & F.col("verdict").isNotNull()).select(
        host_key(F.translate("host", UPPER, LOWER)).alias("_key"), F.col("path").alias("_path"),
        F.concat("host", "path").alias("_rule"), F.col("verdict").alias("_verdict"))
    # "/" is the character after ".": the first key past all subdomains.
    end = F.concat(F.expr("left(_key, length(_key) - 1)"), F.lit("/"))
    sent = spans.select(
        F.explode(F.sequence(below(F.col("_key")), below(end))).alias("_range"), "_key", F.lit(0).alias("_kind"),
        "_path", "_rule", "_verdict", F.lit(None).cast(placed.schema["_row"].dataType).alias("_row"))

    merged = (
        placed.unionByName(sent).repartitionById(ranges, "_range")
        .sortWithinPartitions("_range", "_key", "_kind")
    )
    out = T.StructType([
        *urls.schema.fields, T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])
    names = out.names

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        active, current = ActiveRules(), None
        for batch in batches:
            ranges_, keys, kinds, paths, texts, verdicts = (batch.column(k).to_pylist() for k in range(6))
            found = []
            for place, key, kind, path, text, verdict in zip(ranges_, keys, kinds, paths, texts, verdicts):
                if place != current:
                    active, current = ActiveRules(), place
                if kind:
                    found.append(active.best(key, path) or (None, default))
                else:
                    active.add(key, path, text, verdict)
            rows = batch.column(6).filter(pa.array([k == 1 for k in kinds], pa.bool_()))
            yield pa.RecordBatch.from_arrays(
                [*rows.flatten(), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.string())], names)

    return merged.mapInArrow(sweep, out)
