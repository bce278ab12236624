"""Personal data in texts: fixed patterns, and contexts that the patterns' finds teach.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern and check.
They seed a search for identifiers of other forms: the one to three words before or after a
value are its contexts. A context such as ``contact:`` or ``call me on`` in which mostly known
values stand is trusted, and what else stands there is an identifier too. It counts as known in the
next round, where it can support contexts that no fixed pattern reaches.

Everything runs as Spark SQL expressions. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.llm.rows import carried, unpacked
from phreatic.llm.spans import count_kind, span_text
from phreatic.llm.storage import stored
from phreatic.sources.tables import table_path

#: Possessive and anchored forms of the plain patterns: they match the same text in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Text that every match of a pattern contains, where there is one.
HINTS = {"email": "@", "phone": "+"}
KINDS = list(PATTERNS)
#: Six characters or more with a digit, after white space or a label such as ``id=``.
VALUE = (
    r"(?<![^\s:=#])(?=[^\s,;0-9]*+[0-9])"
    r"(?:(?<=(?<!\S)\p{L}{2,30}\x20?[:=#]\x20?)|(?<!\S)(?!\p{L}{2,30}+\x20?[:=#]))"
    r"[^\s,;]{6,}(?<=[\p{L}0-9])"
)
CONTEXT_WORDS = 3
#: Characters on each side of a value in which its context words are looked for.
CONTEXT_CHARACTERS = 100

_SPAN = "struct<kind:string,start:int,end:int,value:string>"


@dataclass(frozen=True)
class Bootstrap:
    """Rounds of learning, known values a context needs, and the share of them it must reach."""

    rounds: int = 3
    least_known: int = 5
    confidence: float = 0.8


def _found(text: Column, pattern: str, hint: str | None) -> Column:
    """Matches of a pattern and the texts before, between and after them."""
    both = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"), F.split(text, pattern, -1).alias("gaps")
    )
    return F.when(text.contains(hint), both) if hint else both


def _spans(kind: str, found: Column) -> Column:
    """Matches with their positions, which follow from the lengths of all that lies before."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(done: Column, index: Column) -> Column:
        value = F.get(found["matches"], index)
        begin = done["at"] + F.length(F.get(found["gaps"], index))
        end = begin + F.length(value)
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    count = F.coalesce(F.size(found["matches"]), F.lit(0))
    indexes = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(indexes, start, add, lambda done: done["spans"])


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        digits = F.translate(value, " -", "")
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(F.translate(value, "+ ().-", "")).between(8, 15)
    return F.lit(True)


def _checked(kind: str, found: Column) -> Column:
    return F.filter(_spans(kind, found), lambda span: _valid(kind, span["value"]))


def find_entities(documents: DataFrame) -> DataFrame:
    """``row``, all columns but the text, with ``entities`` by pattern and other ``candidates``.

    A NULL text has none. Only numbers long enough for a card are located.
    """
    text = F.col("text")
    rows = carried(documents, F.coalesce(text, F.lit("")).alias("text"))
    # A text without 16 digits has no card; the check is cheaper than locating every number.
    rows = rows.withColumn("has_card", text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"))
    found = {kind: _found(text, pattern, HINTS.get(kind)) for kind, pattern in PATTERNS.items()}
    found["ip"] = F.when(text.rlike(PATTERNS["ip"]), found["ip"])
    found["card"] = F.when(F.col("has_card"), found["card"])
    found["value"] = F.when(text.rlike("[0-9]"), _found(text, VALUE, None))
    rows = rows.select("row", *(column.alias(f"found_{kind}") for kind, column in found.items()))
    valid = [_checked(kind, F.col(f"found_{kind}")) for kind in KINDS]
    others = _spans("labelled", F.col("found_value")).alias("candidates")
    return rows.select("row", F.concat(*valid).alias("entities"), others)


def _contexts(text: Column, span: Column) -> Column:
    """The one to three words before a value, and those after it, in lower case."""
    first = F.greatest(span["start"] - CONTEXT_CHARACTERS, F.lit(0))
    before = F.substring(text, first + 1, span["start"] - first)
    after = F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARACTERS))

    def runs(part: Column, side: str) -> Column:
        words = F.array_remove(F.split(F.lower(part), r"\s+"), "")

        def run(count: Column) -> Column:
            some = F.slice(words, -count if side == "before" else F.lit(1), count)
            return F.when(F.size(words) >= count, F.concat_ws(" ", F.lit(side), some))

        return F.transform(F.sequence(F.lit(1), F.lit(CONTEXT_WORDS)), run)

    return F.array_compact(F.concat(runs(before, "before"), runs(after, "after")))


def _values(text: Column) -> Column:
    """Entities and the candidates outside them: value, start, whether it is known, and its contexts."""

    def free(span: Column) -> Column:
        return ~F.exists("entities", lambda entity: (entity["start"] < span["end"]) & (entity["end"] > span["start"]))

    def describe(span: Column) -> Column:
        known = (span["kind"] != "labelled").alias("known")
        return F.struct(
            span["value"].alias("value"), span["start"].alias("start"), known, _contexts(text, span).alias("contexts")
        )

    return F.transform(F.concat("entities", F.filter("candidates", free)), describe)


def trusted_contexts(values: DataFrame, settings: Bootstrap) -> DataFrame:
    """Contexts in which mostly known values stand, one unknown value added.

    Values in trusted contexts are known from the next round on.
    """
    pairs = values.select(F.explode("contexts").alias("context"), "value", "known")
    pairs = pairs.groupBy("context", "value").agg(F.max("known").alias("known"))
    # A context of too few values can never be trusted, whatever is learned.
    wide = pairs.groupBy("context").agg(F.count("*").alias("n")).where(F.col("n") >= settings.least_known)
    edges = stored(pairs.join(wide, "context", "left_semi"))
    scored, trusted = edges, None
    for _ in range(settings.rounds):
        support = F.count_if("known")
        trusted = stored(
            scored.groupBy("context")
            .agg(support.alias("support"), (support / (F.count("*") + 1)).alias("confidence"))
            .where((F.col("support") >= settings.least_known) & (F.col("confidence") >= settings.confidence))
            .select("context")
        )
        learned = edges.join(trusted, "context", "left_semi").select("value", F.lit(True).alias("learned")).distinct()
        scored = edges.join(learned, "value", "left").withColumn("known", F.col("known") | F.coalesce("learned", F.lit(False)))
    return trusted


def personal_data(documents: DataFrame, settings: Bootstrap = Bootstrap()) -> DataFrame:
    """Rows without their text, with ``entities`` and the ``learned`` identifiers in trusted contexts.

    Learned identifiers have kind ``labelled``, a digit, and six characters or more. A caller's column
    with the name of a result is kept, and the result gets an underscore after its name.
    """
    own = carried(documents, "text", F.monotonically_increasing_id().alias("row_key"), F.col("text").alias("row_text"))
    found = find_entities(own).select("row.*", "entities", "candidates")
    found = stored(found.withColumn("row_values", _values(F.col("row_text"))).drop("row_text", "candidates"))
    values = found.select("row_key", F.inline("row_values"))
    span = F.struct(
        F.lit("labelled").alias("kind"), "start", (F.col("start") + F.length("value")).alias("end"), "value"
    )
    new = (
        values.where(~F.col("known"))
        .select("row_key", span.alias("span"), F.explode("contexts").alias("context"))
        .join(trusted_contexts(values, settings), "context", "left_semi")
        .groupBy(F.col("row_key").alias("new_key"))
        .agg(F.sort_array(F.collect_set("span")).alias("learned"))
    )
    joined = found.drop("row_values").join(new, F.col("row_key") == F.col("new_key"), "left")
    learned = F.coalesce("learned", F.array().cast(f"array<{_SPAN}>")).alias("learned")
    return unpacked(joined.select("row", "entities", learned))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per kind, all spans, and a digest of those by pattern."""
    found = personal_data(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))

    counts = [count_kind(F.col("entities"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_text(F.col("entities")), 256).alias("base_sha256"),
        span_text(F.concat("entities", "learned")).alias("spans"),
    )
