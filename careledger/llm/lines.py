"""Removal of repeated and nearly repeated lines across a corpus, in Spark expressions only.

The earliest occurrence of a line stays.  A later line goes when it is equal,
or when one word put in, left out or replaced turns it into an earlier line.
Such pairs are found by their deletion neighbourhoods: each line sends a hash
of itself and of what is left when any one of its words is deleted.  Lines
with a hash in common differ by one replaced word if they lack the same place,
and by one more word if the hash is that of a whole line, so the earliest line
of each kind tells whether a line has an earlier partner, however many share
the hash.

Only lines that can have a partner send those hashes: three quarters of a line
stay as they are when a word is edited, so a partner shares them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.llm.columns import written

LEAST_WORDS = 8  # shorter lines are compared for equality only
BROADCAST_ROWS = 1_000_000  # rows of a few numbers each
_WHOLE, _CUT = -1, -2  # in the role of a deleted word's place: a whole line, and a line without any one word


def without_repeated_lines(documents: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``documents`` with the repeated lines of their texts taken out, and ``lines_removed``.

    Lines are earlier in documents with a smaller id (rows without id come
    last), then higher up.  Blank lines always stay.  White space around a
    line does not matter.  Rows that repeat an id and its text keep the same
    lines.  A null text stays null with 0 removed, and a text may end up
    empty.  A column named ``lines_removed`` is replaced.
    """
    kept = documents.drop("lines_removed")
    document = F.xxhash64(F.col(id_column), F.col(text))
    numbered = kept.select(F.col(id_column).alias("id"), document.alias("document"), F.posexplode(F.split(text, "\n")).alias("place", "raw"))
    numbered = numbered.withColumn("line", F.btrim("raw", F.lit(" \t\r")))
    hashed = written(_hashed(numbered))
    place = F.struct("without_id", "id", "place", "document")
    lines = hashed.where("line is not null").groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("times"), F.first("parts").alias("parts"))
    lines = written(lines)
    texts = numbered.select(F.xxhash64("line").alias("line"), F.col("line").alias("text"))
    near = _near_earlier(_comparable(lines), texts)
    verdicts = lines.join(near.withColumn("near", F.lit(True)), "line", "left").where("times > 1 or near").select("line", "first", "near")
    judged = hashed.select("without_id", "id", "document", "place", "line").join(verdicts, "line", "left")
    gone = F.coalesce(F.col("near") | (place != F.col("first")), F.lit(False))
    flags = judged.groupBy("document").agg(F.max(gone).alias("any"), F.array_sort(F.collect_set(F.struct("place", gone.alias("gone")))).alias("flags"))
    flags = flags.where("any").select("document", F.transform("flags", lambda x: x["gone"]).alias("_gone"))
    left = F.filter(F.split(text, "\n"), lambda _, place: ~F.get("_gone", place))
    joined = kept.withColumn("document_", document).join(flags.withColumnRenamed("document", "document_"), "document_", "left")
    removed = F.coalesce(F.size(F.filter("_gone", lambda x: x)), F.lit(0))
    shortened = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))
    return joined.select(*[shortened.alias(c) if c == text else F.col(f"`{c}`") for c in kept.columns], F.greatest(removed, F.lit(0)).alias("lines_removed"))


def _hashed(numbered: DataFrame) -> DataFrame:
    """Every line's hash, number of words, and hashes of its parts.

    One edit touches at most one of the four quarters of a line, so a partner
    shares the three others.  A quarter has a power of two of words, and lines
    near the number of words at which quarters grow have parts of both sizes.
    """
    counted = numbered.withColumn("words", F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
    quarter = lambda words: F.pow(F.lit(2), F.floor(F.log2(words / 4) + 1e-9)).cast("int")
    counted = counted.withColumn("quarters", F.array_distinct(F.array(quarter(F.col("words") - 1), quarter(F.col("words") + 1))))
    parts = F.expr("""flatten(transform(quarters, n -> array(
        xxhash64(n, 1, substring_index(line, ' ', -3 * n)),
        xxhash64(n, 2, substring_index(line, ' ', n), substring_index(line, ' ', -2 * n)),
        xxhash64(n, 3, substring_index(line, ' ', 2 * n), substring_index(line, ' ', -n)),
        xxhash64(n, 4, substring_index(line, ' ', 3 * n)))))""")
    line = F.when(F.col("line") != "", F.xxhash64("line")).alias("line")
    return counted.select(F.col("id").isNull().alias("without_id"), "id", "document", "place", line, F.when(F.col("words") >= LEAST_WORDS, parts).alias("parts"))


def _small(frame: DataFrame) -> DataFrame:
    """``frame``, written once, and to be broadcast if it has few enough rows; a larger one is joined by shuffling."""
    frame = written(frame)
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def _comparable(lines: DataFrame) -> DataFrame:
    """The lines that may have a near partner, with where they first occur."""
    first = F.struct("first.without_id", "first.id", "first.place", "line").alias("first")
    parts = lines.select("line", F.explode("parts").alias("part"))
    shared = parts.groupBy("part").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("part")
    partnered = parts.join(_small(shared), "part", "left_semi").select("line").distinct()
    return lines.join(_small(partnered), "line").select("line", first)


def _near_earlier(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``line`` of candidates that one word's edit turns into an earlier one."""
    worded = texts.join(_small(candidates), "line").groupBy("line").agg(F.first("first").alias("first"), F.first("text").alias("text"))
    variants = _neighbourhoods(written(worded))
    shared = variants.groupBy("variant").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("variant")
    common = written(variants.join(_small(shared), "variant", "left_semi"))
    whole = F.col("place") == _WHOLE
    as_earlier = F.when(whole, F.array("place")).otherwise(F.array("place", F.lit(_CUT)))
    as_later = F.when(whole, F.array(F.lit(_CUT))).otherwise(F.array("place", F.lit(_WHOLE)))
    earliest = common.select("variant", "first", F.explode(as_earlier).alias("role")).groupBy("variant", "role").agg(F.min("first").alias("earliest"))
    later = common.select("variant", "first", "line", F.explode(as_later).alias("role"))
    return later.join(_small(earliest), ["variant", "role"]).where("earliest < first").select("line").distinct()


def _neighbourhoods(worded: DataFrame) -> DataFrame:
    """A row for the hash of each line and of what is left after deleting each of its words, with the deleted word's place.

    A hash combines those of all words with their places.  Deleting the next
    word instead of the one before it changes one word, so running totals of
    these changes give all hashes of a line.
    """
    hashed = worded.select("line", "first", F.split("text", " ").alias("words"))
    own = F.transform("words", lambda word, k: F.xxhash64(word, k))
    moved = F.transform("words", lambda word, k: F.xxhash64(word, k - 1))
    hashed = hashed.select("line", "first", own.alias("own"), moved.alias("moved"))
    zero = F.lit(0).cast("long")
    changes = F.transform("moved", lambda x, k: F.when(k == 0, zero).otherwise(x.bitwiseXOR(F.coalesce(F.get("own", k - 1), zero))))
    total = lambda values: F.aggregate(values, zero, lambda a, x: a.bitwiseXOR(x))
    without_first = total(F.slice("moved", 2, F.size("moved")))
    hashed = hashed.select("line", "first", total("own").alias("whole"), without_first.alias("without_first"), _running(changes).alias("changes"))
    cut = F.transform("changes", lambda x, k: F.struct(x.bitwiseXOR(F.col("without_first")).alias("variant"), k.alias("place")))
    every = F.concat(F.array(F.struct(F.col("whole").alias("variant"), F.lit(_WHOLE).alias("place"))), cut)
    return hashed.select("line", "first", F.inline(every))


def _running(values: Column) -> Column:
    """Each value combined with all before it by exclusive or, in a number of passes that grows with the logarithm of their count."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int"))

    def further(totals: Column, k: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(totals, lambda x, at: x.bitwiseXOR(F.coalesce(F.get(totals, at - back), F.lit(0).cast("long"))))

    return F.aggregate(passes, values, further)
