"""Dictionary lookups: the current translation, translation of lines and audits.

The dictionary lists products, not sales, so it is small beside the lines and
is broadcast to the line scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sesong.functions.text import empty_as_null, normal_form
from sesong.session import beside_lines, checkpointed


def read_dictionary(dictionary: DataFrame) -> DataFrame:
    """Dictionary rows with their file order; an empty string reads as null."""
    return dictionary.select(
        "row_no",
        empty_as_null("id").alias("ID"),
        empty_as_null("name_no").alias("NO"),
        empty_as_null("name_en").alias("EN"),
        empty_as_null("name_cz").alias("CZ"),
    )


def current_translation(dictionary: DataFrame) -> DataFrame:
    """One English name per Norwegian name; the row with the highest ``row_no`` wins.

    Columns NO, EN, entries.  The winner's English name is kept even when it
    is null or empty (read as null)."""
    latest = F.max(F.struct(F.col("row_no"), empty_as_null("name_en").alias("en")))
    return (dictionary.where(F.col("name_no").isNotNull())
            .groupBy(F.col("name_no").alias("NO"))
            .agg(latest.getField("en").alias("EN"), F.count(F.lit(1)).alias("entries")))


def translate(lines: DataFrame, dictionary: DataFrame, name_col: str = "name") -> DataFrame:
    """Add ``Product_en`` and ``translated`` by exact match of ``name_col`` on NO.

    A matched name becomes the current English name (even a null one); an
    unmatched name stays as it is.  Replacement happens once, so a translated
    name that equals another Norwegian name is not translated again, and a
    null name never matches."""
    lookup = current_translation(dictionary).select(
        F.col("NO").alias("_no"), F.col("EN").alias("_en"))
    joined = lines.join(beside_lines(lookup, dictionary), F.col(name_col) == F.col("_no"), "left")
    matched = F.col("_no").isNotNull()
    return (joined.withColumn("Product_en", F.when(matched, F.col("_en")).otherwise(F.col(name_col)))
            .withColumn("translated", matched)
            .drop("_no", "_en"))


def untranslated(lines: DataFrame, dictionary: DataFrame, name_col: str = "name") -> DataFrame:
    """Lines whose name no dictionary entry has.  Null matches null here: a null
    name is known when the dictionary holds a row without a Norwegian name."""
    names = dictionary.select(F.col("name_no").alias("_no")).distinct()
    return lines.join(beside_lines(names, dictionary), F.col(name_col).eqNullSafe(F.col("_no")), "left_anti")


def dictionary_conflicts(dictionary: DataFrame) -> DataFrame:
    """Rows of Norwegian names defined more than once, and which row wins."""
    d = dictionary.where(F.col("name_no").isNotNull())
    stats = d.groupBy("name_no").agg(F.count(F.lit(1)).alias("_n"), F.max("row_no").alias("_last"))
    return (d.join(stats.where(F.col("_n") > 1), "name_no")
            .select("row_no", "id", "name_no", "name_en", (F.col("row_no") == F.col("_last")).alias("wins")))


def product_dimension(dictionary: DataFrame) -> DataFrame:
    """The three-language product dimension, one row per dictionary row, no deduplication."""
    return dictionary.select(
        empty_as_null("name_no").alias("Product_no"),
        empty_as_null("name_en").alias("Product_en"),
        empty_as_null("name_cz").alias("Product_cz"),
    )


def product_lookup_by_english(dimension: DataFrame) -> DataFrame:
    """One row per English name: the smallest Czech name and the count of Norwegian names.

    Joining the fact with this instead of the raw dimension cannot multiply
    sales rows when several dictionary rows share an English name."""
    return (dimension.where(F.col("Product_en").isNotNull())
            .groupBy("Product_en")
            .agg(F.min("Product_cz").alias("Product_cz"),
                 F.count_distinct("Product_no").alias("no_names")))


def shared_english_names(dictionary: DataFrame) -> DataFrame:
    """English names carried by more than one dictionary row."""
    d = dictionary.where(F.col("name_en").isNotNull() & (F.col("name_en") != ""))
    return (d.groupBy("name_en")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("name_no").alias("no_names"),
                 F.count_distinct("name_cz").alias("cz_names"),
                 F.min(empty_as_null("name_cz")).alias("chosen_cz"))
            .where(F.col("rows") > 1))


def translation_by_form(dictionary: DataFrame) -> DataFrame:
    """``form`` and ``en``: the current English name for each normal form of a Norwegian name."""
    return (dictionary.where(F.col("name_no").isNotNull())
            .select(normal_form(F.col("name_no")).alias("form"), "row_no", empty_as_null("name_en").alias("en"))
            .groupBy("form").agg(F.max(F.struct("row_no", "en")).getField("en").alias("en")))


def normalized_translation(names: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Exact and normal-form translation of each distinct name.

    ``names`` has one column ``varegruppe``.  The normal form (NFC, trimmed,
    lower-cased) runs as a pandas UDF on distinct names only; matching is a
    join with the normal-form dictionary, the highest ``row_no`` winning."""
    distinct = names.where(F.col("varegruppe").isNotNull()).distinct()
    exact = current_translation(dictionary).select(
        F.col("NO").alias("varegruppe"), F.col("EN").alias("exact_en"), F.lit(True).alias("_exact"))
    by_form = translation_by_form(dictionary).select(
        F.col("form").alias("_form"), F.col("en").alias("normal_en"), F.lit(True).alias("_normal"))
    out = (distinct.withColumn("_form", normal_form(F.col("varegruppe")))
           .join(exact, "varegruppe", "left")
           .join(by_form, "_form", "left"))
    rescued = F.col("_exact").isNull() & F.col("_normal").isNotNull()
    return out.select("varegruppe", "exact_en", "normal_en", rescued.alias("rescued"))


# A dictionary row's number fits into so many bits, so a rank and the row share one long.
ROW_BITS = 40


def _segments(length: Column, edits: int) -> list[tuple[Column, Column]]:
    """Start and length of ``edits + 1`` nearly equal segments of a text of the given length."""
    cuts = [F.floor(length * i / (edits + 1)).cast("int") for i in range(edits + 2)]
    return [(start, end - start) for start, end in zip(cuts, cuts[1:])]


def near_entries(formed: DataFrame, entries: DataFrame, edits: int) -> DataFrame:
    """Pairs of a name (``_form``) and an entry (``_entry``) within ``edits`` edits, with their ``distance``.

    Cut into one segment more than there are edits, an entry keeps at least one
    segment unchanged, at most ``edits`` places away.  Names therefore meet only
    entries of a like length with such a segment in common."""
    def key(place, length, segment):
        return F.struct(F.lit(place).alias("place"), length.alias("length"), segment.alias("segment"))

    size = F.length("_entry")
    cut = [key(i, size, F.substring("_entry", start + 1, length)) for i, (start, length) in enumerate(_segments(size, edits))]
    own, size = F.length("_form"), F.col("_length")
    asked = formed.withColumn("_length", F.explode(F.sequence(F.greatest(own - edits, F.lit(1)), own + edits)))
    keys = [F.when((start + shift >= 0) & (start + shift + length <= own), key(i, size, F.substring("_form", start + shift + 1, length)))
            for i, (start, length) in enumerate(_segments(size, edits)) for shift in range(-edits, edits + 1)]
    met = (asked.withColumn("_key", F.explode(F.array_distinct(F.array_compact(F.array(*keys))))).drop("_length")
           .join(entries.withColumn("_key", F.explode(F.array(*cut))), "_key").drop("_key"))
    return met.withColumn("distance", F.levenshtein("_form", "_entry", edits)).where("distance >= 0")


def closest_entries(names: DataFrame, dictionary: DataFrame, name_col: str = "Category", edits: int = 3,
                    blocks: int = 16) -> DataFrame:
    """``names`` (one row per name) with the dictionary entry closest to each name.

    Names compare in their normal form.  The longest dictionary name that is the
    name, or its beginning up to a space, comes first; else the name with the
    smallest edit distance; of equals the last row.  Adds ``suggested_no``,
    ``suggested_en`` and ``distance``, null when the dictionary has no names.

    Beginnings are looked up as they are, and entries within ``edits`` edits by
    an index of their segments.  Only names without either, far from anything
    the dictionary has, are compared with all of it, block by block."""
    entries = (dictionary.where(F.col("name_no").isNotNull())
               .select("row_no", "name_no", empty_as_null("name_en").alias("name_en"),
                       normal_form(F.col("name_no")).alias("_entry")).where("_entry <> ''"))
    forms = entries.groupBy("_entry").agg(F.max("row_no").alias("row_no"))
    formed = checkpointed(names.withColumn("_form", normal_form(F.col(name_col))))
    asked = formed.select(name_col, "_form")

    def ranked(met: DataFrame, rank: Column) -> DataFrame:
        return met.select(name_col, (F.shiftleft(rank.cast("bigint"), ROW_BITS) - F.col("row_no")).alias("_rank"))

    words = F.split("_form", " ")
    beginnings = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, F.lit(1), n), " "))
    begun = asked.withColumn("_entry", F.explode(beginnings)).join(forms, "_entry")
    found = checkpointed(ranked(begun, -F.length("_entry")).union(ranked(near_entries(asked, forms, edits), F.col("distance"))))
    far = (asked.join(found, name_col, "left_anti").withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
           .join(forms.withColumn("_block", F.pmod("row_no", F.lit(blocks)).cast("int")), "_block"))
    best = (found.union(ranked(far, F.levenshtein("_form", "_entry"))).groupBy(name_col)
            .agg(F.pmod(-F.min("_rank"), F.lit(1 << ROW_BITS)).alias("row_no")))
    return formed.join(best.join(entries, "row_no"), name_col, "left").select(
        *names.columns, F.col("name_no").alias("suggested_no"), F.col("name_en").alias("suggested_en"),
        F.levenshtein("_form", "_entry").alias("distance"))


def translate_columns(df: DataFrame, dictionary: DataFrame, columns=None) -> DataFrame:
    """Replace whole cells by their current English name in each of ``columns``
    (default: every string column), each column matched once on its own
    original value; unmatched cells stay, null never matches."""
    lookup = current_translation(dictionary).select(
        F.col("NO").alias("_no"), F.col("EN").alias("_en"))
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    out = df
    for c in columns:
        hit = beside_lines(lookup.select(F.col("_no").alias(f"_no_{c}"), F.col("_en").alias(f"_en_{c}")), dictionary)
        out = out.join(hit, F.col(c) == F.col(f"_no_{c}"), "left")
        out = out.withColumn(c, F.when(F.col(f"_no_{c}").isNotNull(), F.col(f"_en_{c}")).otherwise(F.col(c)))
        out = out.drop(f"_no_{c}", f"_en_{c}")
    return out
