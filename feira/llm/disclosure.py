"""Finds personal data in texts, and the words that would give it away.

Emails, IP addresses, payment cards and phone numbers are found by patterns.
Masking them is not enough if the words around them point to the same person.
Following information-theoretic sanitisation, a term t discloses an entity c to
the degree

    PMI(t; c) / IC(c) = 1 - log p(c | t) / log p(c)

which is 1 if the term never occurs without the entity, and 0 if they are
independent. The probabilities are counted over all documents. Terms above a
threshold are masked wherever they stand in a document with the entity.

Everything here is built-in column functions and joins. Patterns use possessive
repeats, so long runs of digits or letters take linear time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.sources.workspace import staged

#: (kind, quick test that a text can hold one, pattern), in the order of the result.
PATTERNS = (
    (
        "email",
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    ("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9](?:[ -]?[0-9]){15}", r"[0-9](?:[ -]?[0-9])++"),
    ("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
)
KINDS = tuple(kind for kind, _, _ in PATTERNS)
TERM = r"\p{L}++"
CONTEXT_CHARS = 80
MIN_CONTEXTS = 3
MIN_DISCLOSURE = 0.9
BROADCAST_TERMS = 100_000
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def matches(text: Column, pattern: str | Column, kind: str = "") -> Column:
    """All matches of a pattern with their places, in characters from 0, end exclusive."""
    gaps, values = F.split(text, F.lit(pattern)), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(done: Column, pair: Column) -> Column:
        start = done["end"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), values.alias("value")), lambda p: p["value"].isNotNull())
    start = F.struct(F.lit(0).alias("end"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(pairs, start, place, lambda d: d["spans"])


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.char_length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(8, 15)
    return F.lit(True)


def personal_spans(text: Column) -> Column:
    """The emails, IP addresses, cards and phone numbers of a text, by kind and then by place."""
    nothing = F.array().cast(SPANS)
    found = []
    for kind, possible, pattern in PATTERNS:
        spans = F.filter(matches(text, pattern, kind), partial(_valid, kind))
        found.append(F.when(text.rlike(possible), spans).otherwise(nothing))
    return F.concat(*found)


def _nearby_terms(found: DataFrame) -> DataFrame:
    """(entity, term, context) for every term close to an entity."""
    entities = found.select("text", F.explode("spans").alias("span"))
    begin = F.greatest(F.col("span.start") - CONTEXT_CHARS, F.lit(0))
    sides = F.array(
        F.substring("text", begin + 1, F.col("span.start") - begin),
        F.substring("text", F.col("span.end") + 1, F.lit(CONTEXT_CHARS)),
    )
    near = entities.select(F.lower("span.value").alias("entity"), F.explode(sides).alias("words"))
    terms = F.explode(_distinct_terms(F.col("words"))).alias("term")
    return near.select("entity", terms, F.xxhash64("words").alias("context"))


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def disclosing_terms(near: DataFrame, found: DataFrame, texts: DataFrame) -> DataFrame:
    """(doc_key, term) for the terms of each document that disclose one of its entities to MIN_DISCLOSURE or more.

    Only terms seen near the entity in MIN_CONTEXTS different contexts count, so
    that copies of one document prove nothing. How often term and entity occur
    together is counted over whole documents.
    """
    holders = found.select("doc_key", F.explode("spans.value").alias("entity"))
    holders = staged(holders.select("doc_key", F.lower("entity").alias("entity")).distinct(), "entity-documents")
    joint = near.groupBy("entity", "term").agg(F.count_distinct("context").alias("contexts"))
    joint = staged(joint.where(F.col("contexts") >= MIN_CONTEXTS).select("entity", "term"), "joint-terms")
    terms = joint.select("term").distinct()
    if terms.count() <= BROADCAST_TERMS:
        terms = F.broadcast(terms)
    words = texts.select(F.explode(_distinct_terms(F.col("text"))).alias("term"))
    with_term = words.join(terms, "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    with_entity = holders.groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity"))
    total = texts.agg(F.count(F.lit(1)).alias("total"))

    def disclosure(together: Column) -> Column:
        given_term = F.least(F.lit(1.0), together / F.col("with_term"))
        information = F.ln(F.col("with_entity") / F.col("total"))
        return F.when(information < 0, 1 - F.ln(given_term) / information).otherwise(0.0)

    # Common words are too frequent to disclose an entity, even if they stood in all of its documents.
    counted = joint.join(with_term, "term").join(with_entity, "entity").crossJoin(F.broadcast(total))
    possible = staged(counted.where(disclosure(F.col("with_entity")) >= MIN_DISCLOSURE), "possible-terms")
    held = found.select("doc_key", F.explode(_distinct_terms(F.col("text"))).alias("term")).distinct()
    held = staged(held.join(possible.select("term", "entity"), "term").join(holders, ["doc_key", "entity"]), "held-terms")
    together = held.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together"))
    disclosing = possible.join(together, ["entity", "term"]).where(disclosure(F.col("together")) >= MIN_DISCLOSURE)
    return held.join(disclosing.select("entity", "term"), ["entity", "term"]).select("doc_key", "term").distinct()


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, doc_key, spans) for every row of `docs`: the pattern matches, then the terms that disclose them.

    A null text is empty. Repeated rows are separate documents with equal spans;
    ids may be null. doc_key identifies id and text. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(id_column, text_column).alias("doc_key"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    spans = texts.withColumn("spans", personal_spans(F.col("text")))
    # Only texts with a match are needed again.
    found = staged(spans.withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), "personal-data")
    holding = found.where("text is not null")
    disclosed = disclosing_terms(staged(_nearby_terms(holding), "nearby-terms"), holding, texts)
    whole_word = F.concat(F.lit(r"(?iu)(?<!\p{L})"), F.col("term"), F.lit(r"(?!\p{L})"))
    places = holding.dropDuplicates(["doc_key"]).join(disclosed, "doc_key")
    places = places.select("doc_key", "term", "spans", F.explode(matches(F.col("text"), whole_word)).alias("place"))
    # Words inside an email are masked with it.
    inside = F.exists("spans", lambda s: (s["start"] < F.col("place.end")) & (F.col("place.start") < s["end"]))
    added = places.where(~inside).groupBy("doc_key").agg(
        F.array_sort(
            F.collect_set(F.struct(F.lit("term").alias("kind"), "place.start", "place.end", F.col("term").alias("value")))
        ).alias("terms")
    )
    return found.join(added, "doc_key", "left").select(
        F.col("id").alias(id_column), "doc_key", F.concat("spans", F.coalesce("terms", F.array().cast(SPANS))).alias("spans")
    )


def sanitized_text(text: Column, spans: Column) -> Column:
    """The text with personal data generalised to its kind in brackets, and disclosing terms removed."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"].alias("kind"))))

    def cut(done: Column, span: Column) -> Column:
        mask = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text"))).otherwise(
            F.struct(span["end"].alias("at"), F.concat(done["text"], between, mask).alias("text"))
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(
        ordered, start, cut, lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.char_length(text)))
    )


def sanitize(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns of `docs` with the personal data and the terms that disclose it masked in the text."""
    spans = find_personal_data(docs, id_column, text_column).where(F.size("spans") > 0)
    keyed = docs.withColumn("_key", F.xxhash64(id_column, text_column))
    marked = keyed.join(spans.select(F.col("doc_key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_key"]), "_key", "left")
    masked = F.when(F.col("_spans").isNull(), F.col(text_column)).otherwise(sanitized_text(F.col(text_column), F.col("_spans")))
    return marked.withColumn(text_column, masked).drop("_key", "_spans")


def span_report(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts by kind and all spans as text, `kind:start:end` joined by commas."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select(id_column, *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
