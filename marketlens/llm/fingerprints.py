"""Document fingerprints made of shingle hashes.

A sketch holds every hash of a text's word shingles that lies in the lowest
``1 / scale`` of the hash range. With a scale of 1 it holds them all, and the overlap
of two sketches says how much of a short text a long one contains. Larger scales save
space and give estimates, which are poor for texts of few shingles. The union of two
sketches is the sketch of both texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import filled


def with_sketch(df: DataFrame, text: str, name: str, shingle: int = 5, scale: int = 1) -> DataFrame:
    """Add ``name``: the sorted hashes that a text keeps, as an array of longs.

    Words are what stands between spaces, tabs and line breaks, however many; fewer words
    than a shingle holds make one shingle. A text none of whose hashes is low enough keeps its lowest one, so
    copies of short texts stay comparable; a text without words has an empty sketch.
    """
    limit = -(1 << 63) + (1 << 64) // scale - 1
    after = ", ".join(f"get({name}, i + {n})" for n in range(1, shingle))
    return (df.withColumn(name, F.array_remove(F.split(F.replace(F.replace(F.replace(
                text, F.lit("\n"), F.lit(" ")), F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")), " "), ""))
            .withColumn(name, F.expr(
                f"if(size({name}) = 0, array(), transform(if(size({name}) < {shingle}, array(array_join({name}, ' ')), {name}), "
                f"(w, i) -> if(i = 0 or i <= size({name}) - {shingle}, xxhash64({', '.join(filter(None, ['w', after]))}), null)))"))
            .withColumn(name, F.expr(f"struct(filter({name}, h -> h <= {limit}) as low, array_min({name}) as lowest)"))
            .withColumn(name, F.expr(
                f"if(size({name}.low) > 0 or {name}.lowest is null, sort_array(array_distinct({name}.low)), "
                f"array({name}.lowest))")))


def as_text(sketch: str) -> Column:
    """A sketch as hex digits, 16 for each hash, lowest hash first."""
    return F.expr(f"lower(array_join(transform({sketch}, h -> lpad(hex(h), 16, '0')), ''))")


def resemblance(a: str, b: str) -> Column:
    """The share of both texts' shingles that they have in common; 1 for two texts without words."""
    return F.expr(f"if(size({a}) + size({b}) = 0, 1D, size(array_intersect({a}, {b})) / size(array_union({a}, {b})))")


def containment(a: str, b: str) -> Column:
    """The share of the first text's shingles that the second one has; 1 for a text without words."""
    return F.expr(f"if(size({a}) = 0, 1D, size(array_intersect({a}, {b})) / size({a}))")


def with_next(df: DataFrame, id_col: str, columns: list[str], ranges: int) -> DataFrame:
    """Add ``next_<column>`` of the row that follows by descending identifier; the first follows the last.

    Identifiers are cut into ranges that end at rows of the table. The row at the end
    of a range also visits the range above it, where it follows the lowest row, so every
    range finds its successors alone and no task sees all rows. Rows of equal
    identifier follow each other in an arbitrary order; null counts as the lowest.
    """
    key = F.coalesce(F.col(id_col), F.lit(-(1 << 63)))
    shares = [i / ranges for i in range(1, ranges)] or [1.0]
    cuts = df.agg(F.percentile_approx(key, shares, 10 * ranges)).first()[0]
    # Percentiles are rounded to doubles, so they only say where to cut; each range ends at its largest identifier.
    cuts = F.array(*map(F.lit, sorted(set(cuts or [0]))))
    part = F.size(F.filter(cuts, lambda cut: cut < key))
    ends = sorted(row.end for row in df.groupBy(part.alias("part")).agg(F.max(key).alias("end")).collect())
    if not ends:
        return df.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    bounds = F.array(*map(F.lit, ends))
    at = F.size(F.filter(bounds, lambda end: end < key))
    visits = F.when(F.element_at(bounds, at + 1) == key, F.array(
        F.struct(at.alias("part"), F.lit(False).alias("guest")),
        F.struct(((at + 1) % len(ends)).alias("part"), F.lit(True).alias("guest")),
    )).otherwise(F.array(F.struct(at.alias("part"), F.lit(False).alias("guest"))))
    placed = df.select("*", F.explode(visits).alias("_at"))
    order = Window.partitionBy("_at.part").orderBy(F.col("_at.guest"), F.col(id_col).desc_nulls_last())
    ahead = placed.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return ahead.where("not _at.guest").drop("_at")


def edit_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle: int = 5, scale: int = 1, ranges: int | None = None) -> DataFrame:
    """Fingerprints of each text, of an edited version of it, and their likeness.

    The edited text has its last half (rounded down, in code points) replaced by as many
    first code points of the next document by descending identifier. Null texts are
    empty; a single row is its own successor; an empty table gives an empty result.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next (resemblance), edited_containment and next_containment (the share of the
    text's shingles found in the other one).
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), filled(text_col).alias("text"))
    # Sketches are larger than their texts, so they are made after the rows have moved.
    rows = (with_next(rows, "doc_id", ["text"], ranges)
            .withColumn("n_chars", F.char_length("text").cast("long"))
            .withColumn("edited", F.expr(
                "concat(left(text, cast(n_chars - n_chars div 2 as int)), left(next_text, cast(n_chars div 2 as int)))")))
    for text, sketch in (("text", "sketch"), ("next_text", "next_sketch"), ("edited", "edited_sketch")):
        rows = with_sketch(rows, text, sketch, shingle, scale)
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text("sketch").alias("fingerprint"), as_text("edited_sketch").alias("edited_fingerprint"),
        resemblance("sketch", "edited_sketch").alias("near_edited"),
        resemblance("sketch", "next_sketch").alias("near_next"),
        containment("sketch", "edited_sketch").alias("edited_containment"),
        containment("sketch", "next_sketch").alias("next_containment"))
