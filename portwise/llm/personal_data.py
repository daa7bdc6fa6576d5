"""Personal data in whole texts: fixed patterns first, then identifiers known by their contexts.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern and check digit.
Many identifiers follow a label such as ``tel:`` or stand in a phrase such as ``call me on``. The values
found by pattern are the seeds: contexts that mostly introduce known values are trusted, what else they
introduce becomes known, and that may earn further contexts trust, until no more are trusted in the graph
of contexts and values. A context is a label with its mark, two words before, two words after, or one of each.
Everything runs as Spark SQL expressions and joins; only texts' spans are shuffled, never texts.

A NULL text counts as empty. Rows with a NULL id get the fixed patterns only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portwise.llm.components import stored
from portwise.llm.spans import SPANS, as_spans, pattern_matches

KINDS = ["email", "ip", "card", "phone"]
LABELLED = "labelled"

# A match begins where a run of its characters begins or where the last match ended, so no run is read
# again from each of its characters.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: A word with a digit or an at sign, and the groups of digits that follow it.
_VALUE = (
    r"(?<![^\s:=#,;(\[\"'<])[^\s0-9@,;:=#(\[\"'<]{0,40}[0-9@][^\s,;]{0,80}(?:[\x20-][0-9()]{2,10}+){0,5}"
)
_LABEL = r"(?<![^\s(])(\p{L}[\p{L}.'-]{0,30}+)\x20?[:=#]\x20?[\"'(]?$"
_CLOSING = r"[\"').]+$"
NEAR = 80

LEAST_KNOWN = 3
TRUST = 0.5

#: Values with fewer digits and no at sign are found by trusted contexts, but are too common to earn trust.
LEAST_DIGITS = 5


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))
    values = F.transform(places, lambda i: F.substr(digits, -i, F.lit(1)).cast("int") * (2 - i % 2))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _when_in(text: Column, part: Column, matches: Column) -> Column:
    return F.when(part, matches).otherwise(F.array().cast("array<struct<start: int, match: string>>"))


def fixed_spans(text: Column) -> Column:
    """Spans of ``KINDS`` in a text."""
    email = _when_in(text, F.contains(text, F.lit("@")), pattern_matches(text, _EMAIL))
    ip = _when_in(text, text.rlike(r"[0-9]\.[0-9]++\.[0-9]"), pattern_matches(text, _IP))
    card = _when_in(text, text.rlike(_CARD), pattern_matches(text, _CARD))
    phone = _when_in(text, text.rlike(r"\+[0-9]"), pattern_matches(text, _PHONE))
    ip = F.filter(ip, lambda m: m["match"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    number = lambda m: F.length(_digits(m["match"]))
    card = F.filter(card, lambda m: number(m).between(13, 19))
    card = F.filter(card, lambda m: _passes_luhn(_digits(m["match"])))
    phone = F.filter(phone, lambda m: number(m).between(9, 15))
    return F.concat(*[as_spans(m, k) for k, m in zip(KINDS, (email, ip, card, phone))])


def mentions_in_context(text: Column) -> Column:
    """Values that may be identifiers: ``value``, its ``start`` and ``end``, and its contexts as ``labels``."""
    found = _when_in(text, text.rlike("[0-9@]"), pattern_matches(text, _VALUE))
    gaps = F.when(text.rlike("[0-9@]"), F.split(text, _VALUE, -1)).otherwise(F.array(F.lit("")))
    words = lambda part: F.filter(F.split(F.lower(part), r"\s+"), lambda w: w != "")
    around = F.zip_with(
        F.slice(gaps, 1, F.size(found)), F.slice(gaps, 2, F.size(found)),
        lambda before, after: F.struct(
            F.regexp_extract(F.lower(F.right(before, F.lit(NEAR))), _LABEL, 1).alias("label"),
            F.reverse(words(F.right(before, F.lit(NEAR)))).alias("before"),
            words(F.regexp_replace(F.left(after, F.lit(NEAR)), r"^[\"').]+", "")).alias("after"),
        ),
    )
    word = lambda side, k: F.try_element_at(side, F.lit(k))
    contexts = lambda x: F.array(
        F.when(x["label"] != "", F.concat(x["label"], F.lit(": _"))),
        F.concat(word(x["before"], 2), F.lit(" "), word(x["before"], 1), F.lit(" _")),
        F.concat(word(x["before"], 1), F.lit(" _ "), word(x["after"], 1)),
        F.concat(F.lit("_ "), word(x["after"], 1), F.lit(" "), word(x["after"], 2)),
    )
    parts = F.zip_with(
        found, around,
        lambda m, x: F.struct(
            F.regexp_replace(m["match"], _CLOSING, "").alias("value"), m["start"].alias("start"),
            F.array_compact(contexts(x)).alias("labels"),
        ),
    )
    return F.transform(
        parts,
        lambda p: F.struct(
            p["value"].alias("value"), p["start"].alias("start"),
            (p["start"] + F.length(p["value"])).alias("end"), F.filter(p["labels"], lambda x: x.rlike(r"\p{L}")).alias("labels"),
        ),
    )


def trusted_labels(mentions: DataFrame) -> DataFrame:
    """Contexts that mostly introduce known values, from ``label``, ``value`` and ``known``."""
    graph = stored(mentions.groupBy("label", "value").agg(F.max("known").alias("known")), "labels")
    telling = (F.length(_digits(F.col("value"))) >= LEAST_DIGITS) | F.contains("value", F.lit("@"))
    trusted = 0
    while True:  # known values only grow, and so do the contexts trusted for them
        labels = graph.groupBy("label").agg(
            F.count_if("known").alias("seeds"), F.count("*").alias("values")
        ).where((F.col("seeds") >= LEAST_KNOWN) & (F.col("seeds") >= TRUST * F.col("values"))).select("label")
        labels, before = stored(labels, "trusted"), trusted
        trusted = labels.count()
        if trusted == before:
            return labels
        gained = graph.join(labels, "label").where(telling).select("value").distinct().withColumn("gained", F.lit(True))
        graph = stored(
            graph.join(gained, "value", "left").select("label", "value", (F.col("known") | F.col("gained").isNotNull()).alias("known")),
            "labels",
        )


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` of each text, those of kind ``labelled`` learnt from the corpus."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = stored(
        docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
            "id", fixed_spans(F.col("text")).alias("spans"), mentions_in_context(F.col("text")).alias("mentions")
        ),
        "personal",
    )
    inside = lambda m: F.exists("spans", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
    mentions = found.select("id", "spans", F.explode("mentions").alias("m")).select(
        "id", "m.start", "m.end", "m.value", inside(F.col("m")).alias("known"), F.explode("m.labels").alias("label")
    )
    more = (
        mentions.where("not known and id is not null").join(trusted_labels(mentions), "label")
        .select("id", F.struct(F.lit(LABELLED).alias("kind"), "start", "end").alias("span"))
        .distinct().groupBy("id").agg(F.collect_list("span").cast(SPANS).alias("more"))  # of one text
    )
    return found.join(more, "id", "left").select(
        F.col("id").alias(id_col), F.concat("spans", F.coalesce("more", F.array().cast(SPANS))).alias("spans")
    )
