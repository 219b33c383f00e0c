"""Personal data in texts: pattern matches, and identifiers found by the contexts they appear in."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, stored, text_or_empty

#: Patterns by kind, in the order in which spans with one start are listed.  Possessive
#: quantifiers and look-behinds change no match; they keep very long runs from being tried
#: from each of their characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: A word with a digit or an at sign in it, which may be an identifier.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
CONTEXT_CHARACTERS = 64
MIN_SEEDS = 5  # different known identifiers that a context must have introduced
CONFIDENCE = 0.9
NO_IDENTIFIER = -1  # the kind of words that are known to be other numbers
PIECE = 128
SPAN = "array<struct<start:int,stop:int,value:string,before:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Running results of ``merge`` (a sum, a maximum) over an array of integers from 0 up.

    An aggregate copies the array that it grows at every element, so it goes through pieces
    of a fixed length, then through the last results of the pieces.
    """
    none = F.array().cast("array<int>")
    grow = lambda part: F.aggregate(part, none, lambda done, v: F.concat(done, F.array(merge(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)), v))))
    starts = lambda v: F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(PIECE))
    pieces = bound(values, lambda v: F.transform(starts(v), lambda at: grow(F.slice(v, at, F.lit(PIECE)))))
    joined = lambda parts, ends: F.flatten(F.transform(parts, lambda part, i: F.transform(part, lambda v: merge(F.coalesce(F.get(ends, i - 1), F.lit(0)), v))))
    return bound(pieces, lambda parts: bound(grow(F.transform(parts, lambda part: F.coalesce(F.get(part, F.size(part) - 1), F.lit(0)))), lambda ends: joined(parts, ends)))


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern from left to right, with their place and the characters before them.

    Splitting at the pattern gives the texts between the matches, whose lengths give the places.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(matches.alias("match"), F.split(text, pattern, -1).alias("gap"))
    length = lambda pair: F.length(pair["gap"]) + F.coalesce(F.length(pair["match"]), F.lit(0))

    def span(pair: Column, stop: Column) -> Column:
        return F.struct((stop - F.length(pair["match"])).alias("start"), stop.alias("stop"), pair["match"].alias("value"), F.right(pair["gap"], F.lit(CONTEXT_CHARACTERS)).alias("before"))

    placed = bound(pairs, lambda every: bound(running(F.transform(every, length), lambda x, y: x + y), lambda stops: F.transform(every, lambda pair, i: span(pair, F.get(stops, i)))))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.filter(placed, lambda x: x["value"].isNotNull())).otherwise(F.array().cast(SPAN))


def passes_luhn(digits: Column) -> Column:
    """The check digit rule of payment cards."""

    def total(back: Column) -> Column:
        def add(sum_: Column, i: Column) -> Column:
            digit = F.substr(back, i, F.lit(1)).cast("int")
            doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
            return sum_ + F.when(i % 2 == 0, doubled).otherwise(digit)

        return F.aggregate(F.sequence(F.lit(1), F.length(back)), F.lit(0), add)

    return bound(F.reverse(digits), total) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """What a match must fulfil besides its pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def may_identify(word: Column) -> Column:
    """Whether a word that no pattern matches may be an identifier in another format.

    Years, dates, prices, dotted numbers and numbers as long as a card's are something else.
    """
    digits = F.length(F.regexp_replace(word, "[^0-9]", ""))
    return word.contains("@") | (digits.between(6, 11) & ~word.rlike(r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]+\.[0-9]+\.[0-9]+\.[0-9]|[0-9],[0-9]{3}"))


def words_outside(words: Column, known: Column) -> Column:
    """Words that are no later part of a known span: ``start``, ``stop``, ``before``, ``value`` and ``kind``.

    A word in which a known span begins stands for the whole span; other words have a NULL
    kind.  Words and spans are put in one order, in which a word is in a span when the largest
    end before it lies behind its start.
    """
    event = lambda x, kind, before: F.struct(x["start"].alias("start"), kind.alias("kind"), x["stop"].alias("stop"), x["value"].alias("value"), before.alias("before"))
    events = F.sort_array(F.concat(F.transform(words, lambda w: event(w, F.lit(NO_IDENTIFIER), w["before"])), F.transform(known, lambda k: event(k, k["kind"], F.lit("")))))
    is_word = lambda e: e["kind"] == NO_IDENTIFIER

    def word(e: Column, after: Column, reached: Column) -> Column:
        begins = ~is_word(after) & (after["start"] < e["stop"])
        return F.when(is_word(e) & (F.coalesce(reached, F.lit(0)) <= e["start"]), F.struct(
            e["start"].alias("start"), e["stop"].alias("stop"), e["before"].alias("before"),
            F.when(begins, after["value"]).otherwise(e["value"]).alias("value"), F.when(begins, after["kind"]).alias("kind")))

    ends = lambda every: running(F.transform(every, lambda e: F.when(is_word(e), 0).otherwise(e["stop"])), F.greatest)
    found = bound(events, lambda every: bound(ends(every), lambda reached: F.transform(every, lambda e, i: word(e, F.get(every, i + 1), F.get(reached, i - 1)))))
    return F.filter(found, lambda w: w.isNotNull())


def learn_contexts(seen: DataFrame) -> DataFrame:
    """Contexts that introduce one kind of identifier, learnt from known ones: ``context``, ``kind`` and ``trust``.

    ``seen`` has ``context``, ``value`` and ``kind``, which is NULL where it is not known and
    ``NO_IDENTIFIER`` for other numbers.  Contexts and values form a graph.  A context is as reliable
    as the share of one kind in what is known of its values, and a value as its most reliable
    context.  Values found in one round count as known in the next, until a round adds no context.
    """
    edges = stored(seen.groupBy("context", "value").agg(F.max("kind").alias("kind")), "personal-data")
    other = stored(edges.where(F.col("kind") == NO_IDENTIFIER).groupBy("context").agg(F.count("*").alias("other")), "personal-data")
    edges = edges.where(F.col("kind").isNull() | (F.col("kind") != NO_IDENTIFIER))
    seeds = known = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    before = 0
    while True:
        best = known.groupBy("value").agg(F.max(F.struct("score", "kind")).alias("k")).select("value", "k.*")
        support = edges.select("context", "value").join(best, "value").groupBy("context", "kind").agg(F.sum("score").alias("score"), F.count("*").alias("seeds"))
        every = F.sum("score").over(Window.partitionBy("context")) + F.coalesce("other", F.lit(0))
        trusted = support.join(other, "context", "left").withColumn("trust", F.col("score") / every).where((F.col("seeds") >= MIN_SEEDS) & (F.col("trust") >= CONFIDENCE))
        contexts = stored(trusted.select("context", "kind", "trust"), "personal-data")
        number = contexts.count()
        if number <= before:
            return contexts
        before = number
        found = edges.where("kind is null").select("context", "value").join(contexts, "context").select("value", "kind", F.col("trust").alias("score"))
        known = seeds.union(found)


def find_personal_data(docs: DataFrame, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Spans of personal data in every text.

    Returns ``row`` (a struct of the columns in ``carry``, all of the input by default),
    ``base`` and ``spans``: arrays of ``start``, ``kind`` (its place in ``KINDS``) and ``stop``, in
    order, in characters with the end excluded.  ``base`` holds the matches of the patterns;
    ``spans`` adds identifiers that no pattern matches but whose context, the word or the two
    words before them, introduces one kind of personal data in these documents.

    A NULL text counts as empty and has no spans.  Rows are judged one by one, so repeated
    rows have equal results; an empty table gives an empty result.  The time a text takes
    grows with its length, however many matches it has.
    """
    text = text_or_empty(text_col)
    found = docs.select(F.struct(*(carry or ["*"])).alias("row"), *(located(text, p).alias(k) for k, p in PATTERNS.items()), located(text, IDENTIFIER).alias("words"))
    span = lambda x, kind: F.struct(x["start"].alias("start"), kind.alias("kind"), x["stop"].alias("stop"), x["value"].alias("value"))
    valid = lambda kind: F.transform(F.filter(kind, lambda x: is_valid(kind, x["value"])), lambda x: span(x, F.lit(KINDS.index(kind))))
    rows = found.select(F.monotonically_increasing_id().alias("rid"), "row", F.sort_array(F.concat(*map(valid, KINDS))).alias("known"), "words")
    base = F.transform("known", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop")))
    rows = stored(rows.select("rid", "row", base.alias("base"), words_outside(F.col("words"), F.col("known")).alias("words")), "personal-data")

    said = F.lower(F.trim(F.regexp_replace("before", r"\s+", " ")))
    contexts = F.array_distinct(F.array(F.substring_index(said, " ", -1), F.substring_index(said, " ", -2)))
    kind = F.coalesce("kind", F.when(~may_identify(F.col("value")), NO_IDENTIFIER))
    seen = rows.select("rid", F.inline("words")).select("rid", "start", "stop", "value", kind.alias("kind"), F.explode(contexts).alias("context")).where("context <> ''")
    trusted = learn_contexts(seen.select("context", "value", "kind"))
    placed = seen.where("kind is null").drop("kind").join(trusted, "context").groupBy("rid", "start", "stop").agg(F.max(F.struct("trust", "kind")).alias("by"))
    more = placed.groupBy("rid").agg(F.collect_list(F.struct("start", "by.kind", "stop")).alias("more"))
    return rows.join(stored(more, "personal-data"), "rid", "left").select(
        "row", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "more"))).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of e-mail addresses, IP addresses, payment cards and phone numbers in every document."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), carry=["doc_id"])
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("row.doc_id", *map(count, KINDS), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
