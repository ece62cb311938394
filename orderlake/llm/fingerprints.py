"""Order-independent document fingerprints that can be added and subtracted.

A fingerprint is a sum of wide vectors hashed from a text's paragraphs, modulo
powers of two. Its first part adds up 128-bit hashes of whole paragraphs, so equal
multisets of paragraphs, and only those, have equal fingerprints. In the second
part a paragraph's vector is itself the sum of 64 random bits for the run of up to
four words that starts at each of its words; how well two such sums agree tells how
many runs two texts share. A word more or less changes only the runs it stands in.
Adding or removing a paragraph adds or subtracts its vector, without the other paragraphs.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Matches before each word without using it up, so that runs overlap.
_RUNS = r"(?<!\S)(?=(\S++(?:[^\S\n]++\S++){0,3}+))"
_SUMS = 32
_LOW = 0xFFFFFFFF
_LANE = 1 << 16
_LAST = 2**63 - 1


def _whole_paragraphs(text: Column) -> Column:
    """Hex of the paragraphs' 128-bit hashes, added up in four words of 32 bits."""
    paragraphs = F.split(text, "\n")
    hashes = [F.transform(paragraphs, lambda p: F.xxhash64(p)), F.transform(paragraphs, lambda p: F.xxhash64(F.lit(1), p))]

    def added(hashed: Column, shift: int) -> Column:
        return F.aggregate(hashed, F.lit(0).cast("long"), lambda total, x: total + F.shiftrightunsigned(x, shift).bitwiseAND(F.lit(_LOW)))

    words = [added(hashed, shift) for hashed in hashes for shift in (0, 32)]
    return F.concat(*[F.lpad(F.hex(word.bitwiseAND(F.lit(_LOW))), 8, "0") for word in words])


def fingerprint_texts(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` with ``fingerprint`` and ``lanes`` for every row of ``texts`` (keys, text); a null text counts as empty.

    ``keys`` must tell rows apart. ``lanes`` holds the second part centred on zero, for ``likeness``.
    """
    text = F.coalesce("text", F.lit(""))
    # Computed before the explosion, or Spark would repeat it for every run.
    runs = F.transform(F.regexp_extract_all(text, F.lit(_RUNS), 1), lambda run: F.xxhash64(run))
    wholes = texts.select(*keys, _whole_paragraphs(text).alias("whole"), runs.alias("runs"))
    sums = (wholes.select(*keys, "whole", F.explode_outer("runs").alias("bits")).groupBy(*keys, "whole")
            .agg(F.count("bits").alias("n"), *[
                F.coalesce(F.sum(F.shiftrightunsigned("bits", i).bitwiseAND(F.lit((1 << 32) + 1))), F.lit(0)).alias(f"s{i}") for i in range(_SUMS)]))
    counts = F.array(*[part for i in range(_SUMS) for part in (F.col(f"s{i}").bitwiseAND(F.lit(_LOW)), F.shiftright(f"s{i}", 32))])
    return (sums.select(*keys, "whole", "n", counts.alias("counts"))
            .select(*keys,
                    F.concat("whole", F.array_join(F.transform("counts", lambda c: F.lpad(F.hex(F.pmod(c, F.lit(_LANE))), 4, "0")), "")).alias("fingerprint"),
                    F.transform("counts", lambda c: (2 * c - F.col("n")).cast("double")).alias("lanes")))


def add_fingerprints(a: str | Column, b: str | Column, times: int = 1) -> Column:
    """The fingerprint of a text to which the paragraphs of another are added, or from which they are taken with ``times=-1``."""
    def parts(first: int, count: int, digits: int) -> Column:
        def numbers(fingerprint: str | Column) -> Column:
            text = F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint
            return F.transform(F.sequence(F.lit(0), F.lit(count - 1)),
                               lambda i: F.conv(F.substring(text, i * digits + first, F.lit(digits)), 16, 10).cast("long"))

        added = F.zip_with(numbers(a), numbers(b), lambda x, y: F.pmod(x + times * y, F.lit(16**digits)))
        return F.array_join(F.transform(added, lambda x: F.lpad(F.hex(x), digits, "0")), "")

    return F.concat(parts(1, 4, 8), parts(33, 2 * _SUMS, 4))


def likeness(a: str, b: str) -> Column:
    """How alike two ``lanes`` columns are, from 0 to 1: an estimate of the share of runs in common."""
    def product(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    size = F.sqrt(product(a, a) * product(b, b))
    return (F.when(F.col(a) == F.col(b), 1.0).when(size == 0, 0.0)
            .otherwise(F.least(F.greatest(product(a, b) / size, F.lit(0.0)), F.lit(1.0))))


def with_next_text(docs: DataFrame, rows_per_bucket: int = 500, most_buckets: int = 10_000) -> DataFrame:
    """(bucket, row, doc_id, text, next_text): each of ``docs`` with the one that follows by ascending id.

    The first follows the last. Rows without an id come last; rows that share
    an id follow each other by a hash of their text, and equal rows count once
    per copy. The ids are split at their quantiles, so texts are shuffled once
    and no task holds more than a few buckets.
    """
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                         F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("place"))
    buckets = min(placed.count() // rows_per_bucket + 1, most_buckets)
    cuts = placed.agg(F.percentile_approx("place", [i / buckets for i in range(1, buckets)] or [0.5], 10 * buckets + 1000)).first()[0]
    splits = [-float("inf"), *sorted({float(cut) for cut in cuts or [0]}), float("inf")]
    split = Bucketizer(splits=splits, inputCol="_place", outputCol="bucket")

    def bucketed(rows: DataFrame) -> DataFrame:
        # A whole number, or Spark would not see that later groupings keep the rows together.
        return split.transform(rows.withColumn("_place", F.col("place").cast("double"))).drop("_place").withColumn("bucket", F.col("bucket").cast("int"))

    # One row per bucket, so this window is small.
    by_bucket = Window.orderBy("bucket")
    firsts = bucketed(placed.select("place")).groupBy("bucket").agg(F.min("place").alias("place"))
    firsts = firsts.select("place", F.coalesce(
        F.lag("bucket").over(by_bucket), F.last("bucket").over(by_bucket.rowsBetween(0, Window.unboundedFollowing))).alias("before"))
    rows = (bucketed(placed).join(F.broadcast(firsts), "place", "left")
            .withColumn("copy", F.explode(F.when(F.col("before").isNull(), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
            .withColumn("bucket", F.when(F.col("copy"), F.col("before")).otherwise(F.col("bucket"))))
    order = Window.partitionBy("bucket").orderBy("copy", "place", F.xxhash64("text"))
    return (rows.select("bucket", "copy", "doc_id", "text", F.row_number().over(order).alias("row"),
                        F.lead("text").over(order).alias("next_text"))
            .filter("NOT copy").drop("copy"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Each of ``docs`` with its fingerprint, that of an edited text, and how near the edited and the next text are.

    The edited text has its last quarter replaced by as many characters from
    the start of the next document. Null texts count as empty; two empty texts are
    alike. Equal rows come back once per copy.
    """
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter))
    versions = (with_next_text(docs).withColumn("edited", edited)
                .withColumns({"n_chars": size.cast("long"), "edited_sha256": F.sha2("edited", 256)})
                .select("bucket", "row", "doc_id", "n_chars", "edited_sha256",
                        F.posexplode(F.array("text", "edited", "next_text")).alias("version", "text")))
    # Rows already lie together by bucket, so neither grouping shuffles.
    keys = ["bucket", "row", "doc_id", "n_chars", "edited_sha256"]
    prints = fingerprint_texts(versions, [*keys, "version"])
    names = ["own", "edited", "next"]
    side_by_side = prints.groupBy(*keys).agg(*[
        F.max(F.when(F.col("version") == i, F.col(column))).alias(f"{name}_{column}")
        for i, name in enumerate(names) for column in ("fingerprint", "lanes")])
    return side_by_side.select(
        "doc_id", "n_chars", "edited_sha256", F.col("own_fingerprint").alias("fingerprint"), F.col("edited_fingerprint"),
        likeness("own_lanes", "edited_lanes").alias("near_edited"), likeness("own_lanes", "next_lanes").alias("near_next"))
