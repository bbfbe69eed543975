"""Benchmark passages in a corpus, also with other numbers, names or units.

Texts become templates: numbers, names and units of measurement turn into typed placeholders.  Windows of template words are
joined by hash.  A passage found that way is then compared word by word with the benchmark item: what stands for a placeholder may
differ, but one value of the item must always become the same value in the document.  Words may have been inserted or left out.
Where an item has too few words besides placeholders, its exact words are looked for.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.common import NO_ID, doc_key, free_name

WINDOW = 5
#: Items of fewer words than this count only if they match as a whole.
SHORT = 9
#: After an inserted or missing word, RUN words in a row must agree again at most REACH words away.
RUN, REACH = 3, 10
#: Units of measurement and currencies that may follow a number.
UNITS = ("mm cm m km g kg mg t l ml s ms min h hz khz mhz w kw kwh v a j kj c f k inch inches foot feet yard yards mile miles "
         "ounce ounces pound pounds gallon gallons second seconds minute minutes hour hours day days week weeks month months "
         "year years euro euros dollar dollars cent cents percent metre metres meter meters litre litres liter liters gram grams "
         "kilogram kilograms kilometre kilometres kilometer kilometers degree degrees")
_NAME, _JOIN = "\u0001", "\u0002"


def plain_words(text: Column) -> Column:
    """Lower-case words separated by single spaces; names carry a mark in front.

    A name is a capitalised word that doesn't begin a sentence.  Points and commas inside a number stay.
    """
    marked = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;:]\s)(?=\p{Lu})", _NAME)
    spaced = F.regexp_replace(marked, rf"(?:(?<!\p{{N}})[^\p{{L}}\p{{N}}{_NAME}]|[^\p{{L}}\p{{N}}{_NAME}](?!\p{{N}}))+", " ")
    return F.trim(F.lower(spaced))


def joined_names(words: Column) -> Column:
    """``plain_words`` with neighbouring names made one word, so that a name may have any number of parts."""
    return F.regexp_replace(words, rf" (?={_NAME})(?<={_NAME}[^ ]{{1,99}} )", _JOIN)


def template(words: Column) -> Column:
    """``plain_words`` with names, numbers and the units behind numbers replaced by placeholders, word for word."""
    named = F.regexp_replace(words, rf"{_NAME}[^ ]+", "<name>")
    measured = F.regexp_replace(named, rf"(?<![^ ])\p{{N}}[^ ]* (?:{'|'.join(UNITS.split())})(?![^ ])", "<number> <unit>")
    return F.regexp_replace(measured, r"(?<![^ ])\p{N}[^ ]*", "<number>")


def _exact(words: Column) -> Column:
    return F.translate(words, _NAME, "")


def _windows(words: Column, sizes: list[int]) -> Column:
    """(place, hash) of every window of each size."""
    def of(held: Column) -> Column:
        def sized(n: int) -> Column:
            window = lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice(held, i + 1, n)).alias("hash"))
            return F.when(F.size(held) >= n, F.transform(F.sequence(F.lit(0), F.size(held) - n), window)).otherwise(F.array())
        return F.concat(*map(sized, sizes)) if len(sizes) > 1 else sized(sizes[0])

    # The outer lambda holds the words, which would otherwise be worked out again for every window.
    return F.transform(F.array(words), of)[0]


def _aligned_pairs() -> Column:
    """What stands in the document for each word of the item, starting from ``shift`` and following inserted and missing words."""
    places = F.sequence(F.lit(0), F.size("item_words") - 1)
    steps = F.array(*[F.lit(d * sign) for d in range(1, REACH + 1) for sign in (1, -1)])

    def follow(shifts: Column, i: Column) -> Column:
        shift = F.get(shifts, i)
        wanted = F.slice("item_template", i + 1, RUN)
        agrees = lambda d: (i + shift + d >= 0) & (F.size(wanted) == RUN) & (
            F.slice("template", F.greatest(i + shift + d, F.lit(0)) + 1, RUN) == wanted)
        same = (i + shift >= 0) & F.coalesce(F.get("template", i + shift) == F.get("item_template", i), F.lit(False))
        moved = F.when(same, 0).otherwise(F.coalesce(F.get(F.filter(steps, agrees), F.lit(0)), F.lit(0)))
        return F.concat(shifts, F.array(shift + moved))

    def paired(shifts: Column) -> Column:
        def pair(i: Column) -> Column:
            at = i + F.get(shifts, i + 1)
            inside = at >= 0
            return F.struct(F.when(inside, F.get("words", at)).alias("word"), F.when(inside, F.get("template", at)).alias("kind"),
                            F.get("item_words", i).alias("item_word"), F.get("item_template", i).alias("item_kind"))
        return F.transform(places, pair)

    return F.aggregate(places, F.array(F.col("shift").cast("int")), follow, paired)


def _compared(texts: DataFrame, items: DataFrame, wanted: DataFrame, words: Callable[[Column], Column],
              kinds: Callable[[Column], Column], sizes: list[int]) -> DataFrame:
    """Every passage that shares a window with an item, compared with the item word by word.

    ``words`` and ``kinds`` turn plain words into the words to compare and what they must agree in.
    """
    plain = plain_words(F.col("text"))
    found = (texts.select("doc_id", F.explode(_windows(F.split(kinds(words(plain)), " "), sizes)).alias("w"))
             .select("doc_id", F.col("w.hash").alias("hash"), F.col("w.place").alias("place"))
             .join(wanted, "hash").select("doc_id", "item_hash", (F.col("place") - F.col("item_place")).alias("shift")).distinct())

    places = found.groupBy("doc_id").agg(F.collect_set(F.struct("item_hash", "shift")).alias("places"))
    passages = (texts.join(places, "doc_id").withColumn("plain", words(plain))
                .select("doc_id", F.split("plain", " ").alias("words"), F.split(kinds(F.col("plain")), " ").alias("template"), "places")
                .select("doc_id", "words", "template", F.explode("places").alias("p"))
                .select("doc_id", F.col("p.item_hash").alias("item_hash"), F.col("p.shift").alias("shift"), "words", "template")
                .join(items, "item_hash"))

    same = F.filter("pairs", lambda x: x.kind == x.item_kind)
    slots = F.filter("same", lambda x: x.kind.startswith("<"))
    changed = F.size(F.filter("slots", lambda x: x.word != x.item_word))
    mapped = F.size(F.array_distinct(F.transform("slots", lambda x: F.struct(x.item_word, x.word))))
    values = F.size(F.array_distinct(F.transform("slots", lambda x: x.item_word)))
    return (passages.select("doc_id", "item_id", "shift", F.size("item_words").alias("size"), _aligned_pairs().alias("pairs"))
            .select("doc_id", "item_id", "shift", "size", same.alias("same"))
            .select("doc_id", "item_id", "shift", "size", F.size("same").alias("matches"), slots.alias("slots"))
            .select("doc_id", "item_id", "shift", "size", "matches", F.size("slots").alias("slots"), changed.alias("changed"),
                    (mapped == values).alias("consistent")))


def contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5, broadcast_windows: int = 200_000) -> DataFrame:
    """One row for each benchmark item found in a document.

    Columns: doc_id, item_id, share (of the item's words that match), slots (matching placeholders), changed (those with
    another value than in the item), consistent (each value of the item always became the same one) and at (first word).
    Changed values count as matches only if they are consistent.  A pair is reported if the share is ``least_share`` or more,
    and for an item of fewer than nine words only if all of it matches.

    Every passage that shares five template words in a row with an item is compared, if two of them are no placeholders.  Items
    with other windows or fewer template words are also looked for by their exact words, in any case.  Null texts and items
    match nothing, nor do items without words.  Items that repeat an item_id are compared one by one, and the best match counts.
    A null doc_id stays null.
    """
    plain = (benchmark.select(F.col("item_id"), plain_words(F.col("text")).alias("plain")).where("plain <> ''").distinct())

    def items(words: Callable[[Column], Column], kinds: Callable[[Column], Column]) -> DataFrame:
        return (plain.withColumn("item_hash", F.xxhash64("plain")).withColumn("plain", words(F.col("plain")))
                .select("item_id", F.split("plain", " ").alias("item_words"), F.split(kinds(F.col("plain")), " ").alias("item_template"), "item_hash"))

    def known(windows: DataFrame) -> DataFrame:
        wanted = windows.select("item_hash", F.col("w.hash").alias("hash"), F.col("w.place").alias("item_place")).distinct()
        return F.broadcast(wanted) if wanted.count() <= broadcast_windows else wanted

    texts = docs.select(doc_key().alias("doc_id"), "text").where("text is not null")
    free = items(joined_names, template)
    literal = F.size(F.filter(F.slice("item_template", F.col("w.place") + 1, WINDOW), lambda x: ~x.startswith("<")))
    windows = free.withColumn("w", F.explode_outer(_windows(F.col("item_template"), [WINDOW]))).withColumn("literal", literal)
    compared = _compared(texts, free, known(windows.where("literal >= 2")), joined_names, template, [WINDOW])

    # Items that templates can't find, or only in part.
    fixed = items(_exact, lambda x: x).join(windows.where("w is null or literal < 2").select("item_hash").distinct(), "item_hash", "left_semi")
    length = F.least(F.size("item_words"), F.lit(WINDOW))
    sizes = sorted(r.n for r in fixed.select(length.alias("n")).distinct().collect())
    if sizes:
        exact = [fixed.where(length == n).withColumn("w", F.explode(_windows(F.col("item_words"), [n]))) for n in sizes]
        compared = compared.unionByName(_compared(texts, fixed, known(functools.reduce(DataFrame.unionByName, exact)), _exact, lambda x: x, sizes))

    share = (F.col("matches") - F.when(F.col("consistent"), 0).otherwise(F.col("changed"))) / F.col("size")
    enough = share >= F.when(F.col("size") < SHORT, 1.0).otherwise(least_share)
    best = F.max(F.struct(share.alias("share"), "slots", "changed", "consistent", F.greatest("shift", F.lit(0)).alias("at")))
    return (compared.where(enough).groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "item_id", "best.*"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    found = free_name(docs, "found")
    gone = contaminated(docs, benchmark, least_share).select(F.coalesce("doc_id", F.lit(NO_ID)).alias(found)).distinct()
    return docs.join(gone, doc_key() == F.col(found), "left_anti")
