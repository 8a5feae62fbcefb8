"""Fingerprints of documents from closed syncmers, in Spark SQL expressions only.

A run of words is an anchor if the smallest hash among its inner pairs of words lies at one of its ends.
That depends on nothing outside the run, so equal passages have the same anchors wherever they stand.
Two documents are as alike as the share of their anchors that both have.  A fingerprint is a digest of all anchors
and their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.texts import read, whole

#: Words in a run.
RUN = 5


def anchors(text: str) -> Column:
    """Anchors of a text column as an array of ``at`` (the first word's number from 0) and ``hash``.  A
    text without any, such as one shorter than a run, is an anchor as a whole, even if empty."""
    def with_words(words):
        pairs = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i)))

        def with_pairs(own):
            def closed(i):
                least = F.array_min(F.slice(own, i + 1, RUN - 1))
                return (F.get(own, i) == least) | (F.get(own, i + RUN - 2) == least)
            starts = F.filter(F.sequence(F.lit(0), F.size(words) - RUN), closed)
            return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i + 1, RUN)).alias("hash")))

        found = F.when(F.size(words) >= RUN, _bind(pairs, with_pairs))
        return _bind(found, lambda own: F.when(F.size(own) > 0, own).otherwise(
            F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(words).alias("hash")))))

    return _bind(F.transform(F.filter(F.split(whole(text), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w)), with_words)


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def marks(text: str) -> Column:
    """``hashes``, the distinct hashes of all anchors, and ``print``, 32 hexadecimal digits that stand for all anchors with
    their places."""
    def both(own):
        digits = [F.lpad(F.lower(F.hex(F.xxhash64(F.lit(part), own))), 16, "0") for part in (0, 1)]
        return F.struct(F.array_distinct(own["hash"]).alias("hashes"), F.concat(*digits).alias("print"))

    return _bind(anchors(text), both)


def likeness(a: str, b: str) -> Column:
    """Share of the anchors of two documents that both have: 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def with_next(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``is_guest`` and ``bucket`` so that, ordered by guest and key, every row's successor by ascending
    ``key`` follows it in its bucket; the first row follows the last.  Buckets are ranges of keys with
    equally many rows; the first row of each also is a guest in the bucket before."""
    count = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bounds = df.agg(F.min(key), F.percentile_approx(key, [i / count for i in range(1, count)] or [0.5], 10_000)).first()
    starts = sorted({bounds[0], *(bounds[1] or [])} - {None})
    width = int(len(starts) ** 0.5) + 1
    rows = [starts[i:i + width] for i in range(0, len(starts), width)]
    if not starts:
        return df.select(key, *columns, F.lit(0).alias("bucket"), F.lit(False).alias("is_guest"))

    def before(values: Column) -> Column:
        return F.size(F.filter(values, lambda v: v <= F.col(key)))

    row = F.greatest(before(F.array(*(F.lit(r[0]) for r in rows))) - 1, F.lit(0))
    own = F.get(F.array(*(F.array(*map(F.lit, r)) for r in rows)), row)
    placed = df.select(key, *columns, row.alias("__row"), F.greatest(before(own) - 1, F.lit(0)).alias("__in"),
                       F.array_contains(own, F.col(key)).alias("__first"))
    bucket = F.col("__row") * width + F.col("__in")
    home = F.struct(bucket.alias("bucket"), F.lit(False).alias("is_guest"))
    guest = F.struct(F.pmod(bucket - 1, F.lit(len(starts))).alias("bucket"), F.lit(True).alias("is_guest"))
    return placed.withColumn("__at", F.explode(F.when(F.col("__first"), F.array(home, guest)).otherwise(F.array(home)))) \
        .select(key, *columns, "__at.*")


def edited_likeness(df: DataFrame) -> DataFrame:
    """Fingerprint every text (``doc_id``, ``text``) and a copy edited in its second half, which gives way to
    the beginning of the next document; and how like the text is to its copy and to the next
    document.  Null texts count as empty."""
    rows = with_next(df.select("doc_id", whole("text").alias("text")), "doc_id", ["text"])
    order = Window.partitionBy("bucket").orderBy("is_guest", "doc_id")
    half = F.floor(F.length("text") / 2)
    own = rows.withColumn("next_text", F.coalesce(F.lead("text").over(order), F.lit(""))).select(
        "doc_id", "bucket", "is_guest", "text", F.length("text").cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), (F.length("text") - half).cast("int")),
                 F.substring("next_text", F.lit(1), half.cast("int"))).alias("edited"))
    prints = own.select("doc_id", "bucket", "is_guest", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        marks("text").alias("own"), marks("edited").alias("changed"))
    return prints.withColumn("next", F.lead("own.hashes").over(order)).where(~F.col("is_guest")).select(
        "doc_id", "n_chars", "edited_sha256", F.col("own.print").alias("fingerprint"), F.col("changed.print").alias("edited_fingerprint"),
        likeness("own.hashes", "changed.hashes").alias("near_edited"), likeness("own.hashes", "next").alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are."""
    return edited_likeness(read(spark, root, "documents"))
