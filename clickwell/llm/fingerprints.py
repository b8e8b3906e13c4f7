"""Document fingerprints from closed syncmers, with DataFrame functions alone.

A run of characters is an anchor when the smallest hash of the pairs inside it stands
at its start or its end.  That depends on the run alone, not on what surrounds it, so
texts that share a passage share its anchors wherever it stands.  A fingerprint holds
every anchor of a text with its place, whatever the text's length.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwell.llm.columns import let, long_array

#: Characters in an anchor.
LENGTH = 10
#: Documents between two boundaries of the id order, and boundaries at most.
ROWS_PER_RANGE = 500
RANGES = 65_536


def _smaller(values: Column, distance: int) -> Column:
    """For each value that has another one ``distance`` places on, the smaller of the two."""
    kept = F.greatest(F.size(values) - distance, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), kept), F.slice(values, F.lit(distance + 1), kept), lambda a, b: F.least(a, b))


def _anchors(text: Column) -> Column:
    """The closed syncmers of ``LENGTH`` characters, whose inner substrings are pairs, as structs of place and hash."""
    last = LENGTH - 2  # the pairs of a run start at 0..last

    def choose(pairs: Column) -> Column:
        def among(neighbours: Column) -> Column:
            def anchor(edge: Column, i: Column) -> Column:
                # The smaller edge must not exceed any inner pair; these are compared two at a time.
                least = reduce(and_, [edge <= F.get(neighbours, i + min(j, last - 2)) for j in range(1, last, 2)])
                covering = [F.get(pairs, i + j) for j in range(0, last + 1, 2)]
                return F.when(least, F.struct(i.alias("place"), F.hash(*covering).alias("mark")))

            return F.array_compact(F.transform(_smaller(pairs, last), anchor))

        return let(_smaller(pairs, 1), among)

    def pair_up(characters: Column) -> Column:
        kept = F.greatest(F.size(characters) - 1, F.lit(0))
        pairs = F.zip_with(F.slice(characters, F.lit(1), kept), F.slice(characters, F.lit(2), kept), lambda a, b: F.hash(a, b))
        return let(pairs, choose)

    return let(F.split(text, ""), pair_up)


def anchors(text: Column) -> Column:
    """The anchors of a text in its order, as structs of ``place``, counted in characters from 0, and hash, ``mark``; none for NULL."""
    return let(F.coalesce(text, F.lit("")), _anchors)


def fingerprint(text: Column, found: Column | None = None) -> Column:
    """All anchors in text order: their ``places``, counted in characters from 0, and their hashes, ``marks``.

    Both are empty for an empty or NULL text.  A text too short for an anchor is one itself.  ``found`` are the
    text's anchors, if they are known.
    """

    def of(value: Column, known: Column) -> Column:
        whole = F.array(F.struct(F.lit(0).alias("place"), F.hash(value).alias("mark")))
        complete = F.when((F.size(known) > 0) | (value == ""), known).otherwise(whole)
        return let(complete, lambda a: F.struct(a["place"].alias("places"), a["mark"].alias("marks")))

    value = F.coalesce(text, F.lit(""))
    return let(_anchors(value) if found is None else found, lambda a: of(value, a))


def spliced_anchors(text: Column, start: Column, start_anchors: Column, end_anchors: Column) -> Column:
    """The anchors of ``text``, which begins with the first ``start`` characters of one text and goes on with the beginning of another.

    An anchor depends on its own characters alone, so those of both parts are taken over, and only the seam is read.
    """
    seam = F.greatest(start - (LENGTH - 1), F.lit(0))
    # Worked out once, not for each anchor.
    sizes = F.struct(start.alias("start"), (F.char_length(text) - start).alias("rest"), seam.alias("seam"))

    def join(at: Column) -> Column:
        moved = lambda found, by: F.transform(found, lambda a: F.struct((a["place"] + by).alias("place"), a["mark"].alias("mark")))
        before = F.filter(start_anchors, lambda a: a["place"] + LENGTH <= at["start"])
        across = anchors(F.substring(text, at["seam"] + 1, at["start"] - at["seam"] + LENGTH - 1))
        after = F.filter(end_anchors, lambda a: a["place"] + LENGTH <= at["rest"])
        return F.concat(before, moved(across, at["seam"]), moved(after, at["start"]))

    return let(sizes, join)


def as_text(found: Column) -> Column:
    """A fingerprint as text: one whole number for each anchor, its place in the high 32 bits and its hash in the low ones."""
    packed = F.zip_with(found["places"], found["marks"], lambda place, mark: F.shiftleft(place.cast("long"), 32).bitwiseOR(mark.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))))
    return packed.cast("string")


def likeness(a: Column, b: Column) -> Column:
    """The share of different anchors that two fingerprints have in common, 0 to 1; two empty texts are alike."""
    a, b = a["marks"], b["marks"]
    common = F.size(F.array_intersect(a, b))
    both = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(both == 0, F.lit(1.0)).otherwise(2 * common / both)


def _range_starts(ids: DataFrame) -> list[int]:
    """The first id of each range of about equally many documents, ascending; at most ``RANGES``."""
    rows = ids.agg(F.count("id")).first()[0]
    ranges = max(1, min(RANGES, rows // ROWS_PER_RANGE))
    shares = [i / ranges for i in range(ranges)]
    cuts = ids.agg(F.percentile_approx("id", shares, min(10 * ranges, 1_000_000))).first()[0] or []
    firsts = ids.where("id IS NOT NULL").groupBy(_range_of(F.col("id"), sorted({int(c) for c in cuts}))).agg(F.min("id").alias("first"))
    return sorted(r["first"] for r in firsts.collect())  # one row per range


def _range_of(key: Column, starts: list[int]) -> Column:
    """How many range starts after the first are at or below ``key``; found in two steps of about the
    square root of their number."""
    starts = starts[1:]
    width = int(len(starts) ** 0.5) + 1
    upto = lambda values: F.size(F.filter(values, lambda start: start <= key))
    row = F.greatest(upto(long_array(starts[::width])) - 1, F.lit(0))
    return let(row, lambda r: r * width + upto(F.slice(long_array(starts), r * width + 1, F.lit(width))))


def with_next_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` as ``id`` and ``text`` (NULL: empty) with their ``anchors``, and both of the next
    document by ascending id; the last is followed by the first.  Ids are whole numbers.

    The id order is cut into ranges, each sorted by one task; the first document of a
    range also goes to the range before it.  A NULL id comes first.  Rows that repeat an
    id follow each other in the order of their texts.
    """
    given = F.col(id_column).cast("long")
    rows = docs.select(F.coalesce(given, F.lit(-1 << 63)).alias("id"), given.alias("given"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    starts = _range_starts(rows.select("id"))
    own = F.coalesce(_range_of(F.col("id"), starts), F.lit(0))
    before = F.pmod(own - 1, F.lit(max(1, len(starts))))
    first = F.col("id") == F.get(long_array(starts), own)
    places = F.when(first, F.array(F.struct(own.alias("part"), F.lit(False).alias("guest")), F.struct(before.alias("part"), F.lit(True).alias("guest")))).otherwise(
        F.array(F.struct(own.alias("part"), F.lit(False).alias("guest")))
    )
    placed = rows.withColumn("place", F.explode(places)).select("id", "given", "text", "place.*")
    order = Window.partitionBy("part").orderBy("guest", "id", "given", "text")
    # Anchors are larger than texts, so they are made where the rows already lie in order.
    sorted_ = placed.repartition("part").sortWithinPartitions("part", "guest", "id", "given", "text")
    return (
        sorted_.withColumn("anchors", anchors(F.col("text"))).withColumns({"next_text": F.lead("text").over(order), "next_anchors": F.lead("anchors").over(order)})
        .where("NOT guest").drop("part", "guest", "id").withColumnRenamed("given", "id")
    )
