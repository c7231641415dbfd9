"""Personal data in a corpus: direct identifiers, and terms that give them away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their form.
Other words can reveal the same person: if a term hardly occurs in the corpus except
with one such identifier, reading the term tells the identifier.  What the term leaves
unknown of the identifier is the logarithm of how often it occurs without it.  Terms that
leave a bit at most are treated as identifiers too, wherever they occur.  Surroundings are
counted, not occurrences, so copies of a passage weigh as much as one, with the identifier
or without.  Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.decontaminate import with_length
from sluice.llm.frames import documents, sha256_hex, stored
from sluice.llm.quality_rules import given

#: Each kind of identifier by its form, written so that long texts take linear time.
#: Numbers look back only from their first digit, so other characters are passed over quickly.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character that every identifier of the kind has. Most texts lack it and need no search by form.
SIGNS = {"email": "@", "phone": "+"}
#: A number up to 255, with any leading zeros.
PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Characters on either side of an identifier in which terms count as beside it.
BESIDE = 60
#: Different surroundings in which a term and an identifier must meet at least.
MEETINGS = 3
#: Bits about the identifier that a disclosing term leaves unknown at most.
UNKNOWN_BITS = 1.0
TERM = r"\p{L}{4,}"
#: Elements that an array scan takes at once; long arrays are scanned in steps of these.
STEP = 128


def in_steps(values: Column) -> Column:
    """The array cut into arrays of ``STEP`` elements."""
    count = F.ceil(F.size(values) / STEP).cast("int")
    return F.transform(F.slice(F.sequence(F.lit(0), count), 1, count), lambda k: F.slice(values, k * STEP + 1, STEP))


def before_each(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each number, ``merge`` of 0 and all numbers before it.

    An array that grows by one element at a time is copied each time, so the scan runs over
    the steps first and then within each step.
    """

    def scan(numbers: Column, start: Column) -> Column:
        return F.aggregate(
            numbers, F.struct(start.cast("int").alias("now"), F.array().cast("array<int>").alias("all")),
            lambda done, x: F.struct(merge(done["now"], x).cast("int").alias("now"), F.concat(done["all"], F.array(done["now"])).alias("all")),
        )["all"]

    def within(steps: Column) -> Column:
        whole = F.transform(steps, lambda step: F.aggregate(step, F.lit(0), merge))
        return given(scan(whole, F.lit(0)), lambda starts: F.flatten(F.transform(steps, lambda step, k: scan(step, F.get(starts, k)))))

    return given(in_steps(values), within)


def searched(text: Column, kind: str) -> Column:
    """The text, or null if it lacks the sign of this kind of identifier."""
    return F.when(text.contains(SIGNS[kind]), text) if kind in SIGNS else text


def matched(text: Column, form: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` of all matches of a pattern and the pieces of text between them; null without a match."""
    return given(
        F.regexp_extract_all(text, form, F.lit(0)),
        lambda found: F.when(F.size(found) > 0, given(F.split(text, form), lambda pieces: use(found, pieces))),
    )


def located(text: Column, form: Column) -> Column:
    """All matches of a pattern as structs of start, stop (code points, end exclusive) and value."""

    def place(found: Column, pieces: Column) -> Column:
        sizes = F.transform(found, lambda value, i: F.length(F.get(pieces, i)) + F.length(value))

        def spans(before: Column) -> Column:
            return F.transform(
                found,
                lambda value, i: given(
                    F.get(before, i) + F.length(F.get(pieces, i)),
                    lambda start: F.struct(start.alias("start"), (start + F.length(value)).alias("stop"), value.alias("value")),
                ),
            )

        return given(before_each(sizes, lambda x, y: x + y), spans)

    return F.coalesce(matched(text, form, place), F.array().cast("array<struct<start:int,stop:int,value:string>>"))


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{PART}(?:\.{PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def with_identifiers(df: DataFrame) -> DataFrame:
    """Add ``found``: for each kind, the valid identifiers of the whole text in order; null: none."""
    text = F.coalesce("text", F.lit(""))

    def valid(kind: str) -> Column:
        return F.filter(located(searched(text, kind), F.lit(FORMS[kind])), lambda m: is_valid(kind, m["value"])).alias(kind)

    return df.withColumn("found", F.struct(*map(valid, FORMS)))


def mentioned(text: Column, kind: str) -> Column:
    """Valid identifiers of a kind as structs of identifier and terms, those within ``BESIDE`` characters."""

    def terms(side: Column) -> Column:
        return F.transform(F.regexp_extract_all(side, F.lit(TERM), F.lit(0)), lambda t: F.lower(t))

    def mentions(found: Column, pieces: Column) -> Column:
        # A match and the piece before it have at least 6 characters, so few parts reach far enough.
        parts = F.flatten(F.transform(pieces, lambda piece, i: F.array(piece, F.coalesce(F.get(found, i), F.lit("")))))
        near = BESIDE // 3

        def around(parts: Column) -> Column:
            def sides(value: Column, i: Column) -> Column:
                first = F.greatest(2 * i + 1 - near, F.lit(0))
                left = F.right(F.array_join(F.slice(parts, first + 1, 2 * i + 1 - first), ""), F.lit(BESIDE))
                right = F.left(F.array_join(F.slice(parts, 2 * i + 3, near), ""), F.lit(BESIDE))
                return F.struct(value.alias("identifier"), F.concat(terms(left), terms(right)).alias("terms"))

            return F.filter(F.transform(found, sides), lambda m: is_valid(kind, m["identifier"]))

        return given(parts, around)

    none = F.array().cast("array<struct<identifier:string,terms:array<string>>>")
    return F.coalesce(matched(searched(text, kind), F.lit(FORMS[kind]), mentions), none)


def occurrences(docs: DataFrame) -> DataFrame:
    """All terms outside e-mail addresses: ``row``, ``value``, ``written`` (its spelling) and ``around``.

    ``around`` tells the term's neighbours on both sides.
    """
    text = F.col("text")
    outside = F.when(text.contains(SIGNS["email"]), F.regexp_replace(text, FORMS["email"], "@")).otherwise(text)
    terms = docs.select("row", F.regexp_extract_all(outside, F.lit(TERM), F.lit(0)).alias("terms"))
    # Without outer, Spark would extract the terms twice, first to skip texts that have none.
    each = terms.select("row", "terms", F.posexplode_outer("terms").alias("i", "written")).where(F.col("written").isNotNull())
    around = F.xxhash64(F.get("terms", F.col("i") - 1), F.get("terms", F.col("i") + 1))
    return each.select("row", F.lower("written").alias("value"), "written", around.alias("around"))


def meetings(identified: DataFrame) -> DataFrame:
    """``value``, ``together`` and ``shared`` for terms and identifiers that meet often enough.

    ``together`` counts the different surroundings in which they meet: beside each other, or
    anywhere in documents if most documents with the identifier have the term.  ``shared``
    counts the term's surroundings in all documents with the identifier.  Identifiers that
    stand in the same documents, such as the addresses of one long list, form a family and
    meet the words of these documents once.
    """
    every = F.concat(*[F.col(f"found.{kind}") for kind in FORMS])
    known = stored(identified.where(F.size(every) > 0).select("row", "text").dropDuplicates(["row"]), "identified")
    mentions = known.select("row", F.explode(F.concat(*[mentioned(F.col("text"), kind) for kind in FORMS])).alias("mention"))
    mentions = stored(mentions.select("row", "mention.*"), "mentions")
    places = mentions.groupBy("identifier", "row").agg(F.count("*").alias("mentions"))
    rows = F.struct(F.count("*"), F.bit_xor("row"), F.sum(F.hash("row").cast("long")))
    repeated = places.groupBy("identifier").agg(F.sum("mentions").alias("mentions"), F.count("*").alias("documents"), F.xxhash64(rows).alias("family"))
    repeated = stored(repeated.where(F.col("mentions") >= MEETINGS), "repeated-identifiers")
    families = repeated.groupBy("family").agg(F.min("identifier").alias("identifier"), F.first("documents").alias("documents"))
    families = stored(places.join(families, "identifier").select("family", "documents", "row"), "identifier-families")

    near = mentions.join(repeated.select("identifier", "family"), "identifier")
    near = near.select("identifier", "family", F.xxhash64("terms").alias("surroundings"), F.explode("terms").alias("value"))
    near = near.groupBy("identifier", "family", "value").agg(F.count_distinct("surroundings").alias("together"))

    words = occurrences(known.join(families.select("row"), "row", "left_semi"))
    within = words.select("row", "value", "around").distinct().join(families, "row")
    apart = within.groupBy("family", "documents", "value", "row").agg(F.min("around").alias("around")).groupBy("family", "documents", "value")
    apart = apart.agg(F.count("*").alias("rows"), F.count_distinct("around").alias("together"))
    apart = apart.where(F.log2(F.col("documents") / F.col("rows")) <= UNKNOWN_BITS)
    shared = within.groupBy("family", "value").agg(F.count_distinct("around").alias("shared"))
    met = near.select("family", "value", "together").union(apart.select("family", "value", "together"))
    found = met.where(F.col("together") >= MEETINGS).join(shared, ["family", "value"])
    return stored(found.select("value", "together", "shared").distinct(), "meetings")


def disclosing_terms(docs: DataFrame, identified: DataFrame) -> DataFrame:
    """``row`` and ``written``, the spellings in it of terms that give away an identifier."""
    met = meetings(identified)

    def is_telling(times: Column) -> Column:
        alone = F.greatest(times - F.col("shared"), F.lit(0))
        return F.log2((F.col("together") + alone) / F.col("together")) <= UNKNOWN_BITS

    # Each surrounding sets one bit of 256, so a term has at least as many as it has bits.
    terms = occurrences(docs)
    bit = F.pmod("around", F.lit(256))
    bits = [F.bit_or(F.when(F.floor(bit / 64) == k, F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)).cast("int"))).otherwise(0)) for k in range(4)]
    least = terms.groupBy("value").agg(*[b.alias(f"bits{k}") for k, b in enumerate(bits)])
    least = least.select("value", sum((F.bit_count(f"bits{k}") for k in range(4)), F.lit(0)).alias("least"))
    likely = stored(met.join(least, "value").where(is_telling(F.col("least"))).select("value").distinct(), "likely-terms")
    places = stored(terms.join(likely, "value"), "likely-places")
    times = places.groupBy("value").agg(F.count_distinct("around").alias("times"))
    telling = met.join(times, "value").where(is_telling(F.col("times"))).select("value").distinct()
    return places.join(telling, "value").select("row", "written")


def with_private_spans(df: DataFrame) -> DataFrame:
    """Add ``found`` and ``terms``, the places of identifiers and of all terms that disclose one."""
    docs = df.select(F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("row"))
    terms = disclosing_terms(docs, with_identifiers(docs)).groupBy("row").agg(F.array_sort(F.collect_set("written")).alias("written"))
    terms = stored(terms, "disclosing-terms")
    found = with_identifiers(df.select("*", F.xxhash64("text").alias("row"))).join(terms, "row", "left").drop("row")
    form = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("written", "|"), F.lit(r")(?!\p{L})"))
    every = F.concat(*[F.col(f"found.{kind}") for kind in FORMS])
    outside = F.filter(located(F.col("text"), form), lambda t: ~F.exists(every, lambda m: (t["start"] < m["stop"]) & (m["start"] < t["stop"])))
    spans = F.transform(outside, lambda t: F.struct(t["start"].alias("start"), t["stop"].alias("stop")))
    return found.withColumn("terms", F.when(F.col("written").isNotNull(), spans)).drop("written")


def listed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["stop"].cast("string")))


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many identifiers of each kind every document has, and where they and disclosing terms are."""
    found = with_private_spans(documents(spark, folder))
    base = F.concat(*[listed(kind, F.col(f"found.{kind}")) for kind in FORMS])
    terms = F.coalesce(listed("term", F.col("terms")), F.array().cast("array<string>"))
    return found.select("doc_id", "found", base.alias("base"), terms.alias("terms")).select(
        "doc_id",
        *[F.size(f"found.{kind}").cast("long").alias(f"n_{kind}") for kind in FORMS],
        sha256_hex(F.array_join("base", ",")).alias("base_sha256"),
        F.array_join(F.concat("base", "terms"), ",").alias("spans"),
    )


def replaced(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its tag.

    Spans of two kinds may overlap: what an earlier one has covered is gone.
    """

    def rest(spans: Column, reach: Column) -> Column:
        def pieces(step: Column, k: Column) -> Column:
            base = F.get(reach, k * STEP)
            # One cut of the text serves all spans of the step.
            return given(
                F.substring(text, base + 1, F.greatest(F.element_at(step, -1)["start"] - base, F.lit(0))),
                lambda part: F.transform(
                    step,
                    lambda s, i: given(
                        F.get(reach, k * STEP + i),
                        lambda at: F.when(s["start"] >= at, F.concat(F.substring(part, at - base + 1, s["start"] - at), s["tag"])).otherwise(""),
                    ),
                ),
            )

        end = F.greatest(F.element_at(reach, -1), F.element_at(spans, -1)["stop"])
        parts = F.flatten(F.transform(in_steps(spans), pieces))
        return F.concat(F.array_join(parts, ""), F.substring(text, end + 1, F.length(text)))

    def clean(spans: Column) -> Column:
        stops = F.transform(spans, lambda s: s["stop"])
        return given(before_each(stops, lambda x, y: F.greatest(x, y)), lambda reach: rest(spans, reach))

    return F.when(F.size(spans) > 0, given(F.array_sort(spans), clean)).otherwise(text)


def without_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with identifiers and disclosing terms replaced by their kind, columns unchanged.

    Null texts stay null, empty ones empty.
    """
    others = F.struct(F.lit(0).alias("0"), *[F.col(c) for c in docs.columns if c != "text"])
    found = with_private_spans(docs.select("text", others.alias("document")))

    def tagged(spans: Column, tag: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.lit(f"[{tag}]").alias("tag")))

    none = F.array().cast("array<struct<start:int,stop:int,tag:string>>")
    spans = F.concat(*[tagged(F.col(f"found.{kind}"), kind.upper()) for kind in FORMS], F.coalesce(tagged(F.col("terms"), "TERM"), none))
    clean = replaced(F.col("text"), spans).alias("text")
    return with_length(found.select(*[clean if c == "text" else F.col("document")[c].alias(c) for c in docs.columns]))
