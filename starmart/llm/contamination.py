"""Benchmark items in training documents, also with other numbers, names and units.

Texts are turned into templates: numbers, names and units become typed slots,
and everything else is lower-cased words. A document is a candidate for an
item if it has at least ``least_share`` of the item's template windows of five
words. Then both are laid side by side where most of their windows meet, and
the slots are compared: an item value must stand for one document value
throughout. Other numbers in the same question pass this check; a
coincidence of phrases with unrelated values does not.

All of it is SQL expressions and joins on window hashes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

WINDOW = 5
#: Marks in front of the value of a slot; private-use characters, which texts don't contain.
NAME, NUMBER, UNIT = "", "", ""
#: The same for a capitalised word that no small letter precedes: a name, or the first word of a sentence.
CAPITAL = "\uf8f0"
#: English number words; several in a row are one number.
NUMBER_WORDS = ("one|two|three|four|five|six|seven|eight|nine|ten|eleven|twelve|thirteen|fourteen|fifteen|sixteen|seventeen|"
                "eighteen|nineteen|twenty|thirty|forty|fifty|sixty|seventy|eighty|ninety|hundred|thousand|million")
WHOLE = r"(?![\p{L}\p{M}])"
#: (pattern, replacement), in this order. A number is digits with their separators or number words, and the word behind
#: it is its unit, which may be missing; number words are only looked for at their first letters. A name is a capitalised word after a small letter.
SLOTS = ((rf"((?=[efhmnost])(?<![\p{{L}}\p{{M}}\p{{N}}])(?:{NUMBER_WORDS}){WHOLE}(?:[ -](?:{NUMBER_WORDS}){WHOLE})*+|[0-9]++(?:[.,][0-9]++)*+)"
          r"(?:[ -]?(\p{L}[\p{L}\p{M}]*+))?", f" {NUMBER}$1 {UNIT}$2"),
         (r"\p{Lu}(?<=\p{Ll},? .)\p{Ll}+", f"{NAME}$0"),
         (rf"\p{{Lu}}(?<![\p{{L}}\p{{M}}\p{{N}}{NAME}].)\p{{L}}+", f"{CAPITAL}$0"))
IN_WORDS = rf"\p{{L}}\p{{M}}\p{{N}}{NAME}{NUMBER}{UNIT}{CAPITAL}"
BETWEEN_WORDS = rf"(?:[^{IN_WORDS}.,]|(?<![0-9])[.,]|[.,](?![0-9]))+"
#: Least part of a word's rows that have it in small letters, if it is a common word and no name.
COMMON_SHARE = 0.1
#: Most template windows of all items together that are sent to every task.
BROADCAST_WINDOWS = 1_000_000


def _words(text: str, keep_values: bool = True) -> Column:
    """Lower-cased words of a text column, slots behind their mark; numbers and units lose their value if not kept."""
    marked = F.coalesce(text, F.lit(""))
    for pattern, replacement in SLOTS:
        named = replacement[0] in (NAME, CAPITAL)
        marked = F.regexp_replace(marked, pattern, replacement if keep_values or named else re.sub(r"\$\d", "", replacement))
    return F.array_remove(F.split(F.lower(marked), BETWEEN_WORDS), "")


def _value(word: Column) -> Column:
    return F.substring(word, 2, 1 << 30)


def _with_names(words: Column, common: Collection[str], name: Callable[[Column], Column]) -> Column:
    """``words`` with each capital resolved: a name if it is one elsewhere in the text or no common word."""
    def once(value: Column, body: Callable[[Column], Column]) -> Column:
        """``body`` of a value that is computed once, not again for each word."""
        return F.get(F.transform(F.array(value), body), F.lit(0))

    def values(ws: Column, mark: str) -> Column:
        return F.transform(F.filter(ws, lambda w: w.startswith(mark)), _value)

    def resolve(ws: Column, names: Column) -> Column:
        return F.transform(ws, lambda w: F.when(w.startswith(NAME), name(w)).when(~w.startswith(CAPITAL), w)
                           .when(_value(w).isin(list(common)) & ~F.array_contains(names, _value(w)), _value(w))
                           .otherwise(name(F.concat(F.lit(NAME), _value(w)))))

    return once(words, lambda ws: once(F.array_intersect(values(ws, CAPITAL), values(ws, NAME)), lambda names: resolve(ws, names)))


def marked_words(text: str, common: Collection[str]) -> Column:
    """Lower-cased words of a text column; slots keep their value behind their mark."""
    return _with_names(_words(text), common, lambda w: w)


def template_words(text: str, common: Collection[str]) -> Column:
    """The same words, with nothing left of a slot but its mark."""
    return _with_names(_words(text, keep_values=False), common, lambda w: F.lit(NAME))


def common_words(docs: DataFrame, benchmark: DataFrame) -> set[str]:
    """Words of the benchmark that are no names at the start of a sentence, by how all texts write them."""
    words = {r.word for r in benchmark.select(F.explode(_words("text")).alias("word")).distinct().collect()}
    first = {w[1:] for w in words if w[0] == CAPITAL}
    plain = {w for w in words if w[0] not in (NAME, NUMBER, UNIT, CAPITAL)}
    if not first:
        return plain
    written = [*first, *(w[0].upper() + w[1:] for w in first)]
    texts = docs.select("text").union(benchmark.select("text"))
    rows = (texts.select(F.explode(F.array_distinct(F.filter(F.split("text", r"[^\p{L}\p{M}\p{N}]+"), lambda w: w.isin(written)))).alias("word"))
            .groupBy("word").count().collect())
    counts = {r["word"]: r["count"] for r in rows}
    small = {w for w in first if counts.get(w, 0) > COMMON_SHARE * (counts.get(w, 0) + counts.get(w[0].upper() + w[1:], 0))}
    return plain - first | small


def windows(words: str, length: int = WINDOW) -> Column:
    """Hash of every ``length`` words in a row; NULL if there are fewer."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    return F.when(F.size(words) >= length, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length))))


def _slots_agree(shift: Column, least_share: float) -> Column:
    """Whether each item value stands for one document value, but for a share of 1 - ``least_share``.

    An item of nothing but slots says too little without their values: these must be the same in the document.
    """
    def is_slot(word: Column) -> Column:
        return F.substring(word, 1, 1).isin(NAME, NUMBER, UNIT)

    both = F.transform("item_words", lambda w, i: F.struct(w.alias("item"), F.get("doc_words", i + shift).alias("doc")))
    slots = F.array_distinct(F.filter(both, lambda p: is_slot(p["item"]) & (F.substring(p["item"], 1, 1) == F.substring(p["doc"], 1, 1))))
    values = F.array_distinct(F.transform(slots, lambda p: p["item"]))
    same = F.forall(both, lambda p: (p["item"] == UNIT) | p["item"].eqNullSafe(p["doc"]))  # the item may end before a unit
    return F.when(F.forall("item_words", is_slot), same).otherwise(
        F.size(values) >= least_share * F.size(slots))


def contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8) -> DataFrame:
    """(doc_id, text_hash, item_id, share) for each benchmark item that a row of ``docs`` contains.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. ``share`` is the part of the item's template
    windows found in the document; an item of fewer than five words is a single window. NULL and empty texts match nothing. Repeated rows count once; ``text_hash``
    tells apart rows with the same or no doc_id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    common = common_words(docs, benchmark)
    items = (benchmark.select("item_id", F.xxhash64("text").alias("item"), marked_words("text", common).alias("item_words"),
                              template_words("text", common).alias("t"))
             .select("item_id", "item", "item_words", F.size("t").alias("length"),
                     F.coalesce(windows("t"), F.when(F.size("t") > 0, F.array(F.xxhash64("t")))).alias("windows")).where("windows is not null")
             .dropDuplicates(["item_id", "item"]).checkpoint())
    lengths = [WINDOW, *(r.length for r in items.where(F.col("length") < WINDOW).select("length").distinct().collect())]
    wanted = (items.select("item_id", "item", F.size(F.array_distinct("windows")).alias("n"), F.explode("windows").alias("window"))
              .distinct())
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    hits = (keyed.select("doc_id", "text_hash", template_words("text", common).alias("t"))
            .select("doc_id", "text_hash", F.explode(F.flatten(F.array_compact(F.array(*[windows("t", n) for n in lengths])))).alias("window"))
            .join(wanted, "window"))
    found = (hits.groupBy("doc_id", "text_hash", "item_id", "item", "n").agg(F.countDistinct("window").alias("hits"))
             .where(F.col("hits") >= least_share * F.col("n"))
             .withColumn("share", F.col("hits") / F.col("n")).checkpoint())
    texts = (keyed.join(found.select("text_hash").distinct(), "text_hash", "left_semi").dropDuplicates(["text_hash"])
             .select("text_hash", marked_words("text", common).alias("doc_words"), template_words("text", common).alias("t"))
             .select("text_hash", "doc_words", F.array(*[windows("t", n) for n in lengths]).alias("doc_windows")))
    pairs = found.select("text_hash", "item_id", "item").distinct()
    at_item = (pairs.join(items.select("item_id", "item", F.posexplode("windows").alias("i", "window")), ["item", "item_id"]))
    at_doc = (texts.select("text_hash", F.explode("doc_windows").alias("of_length"))
              .select("text_hash", F.posexplode("of_length").alias("j", "window")))
    best = (at_item.join(at_doc, ["text_hash", "window"])
            .groupBy("text_hash", "item_id", "item", (F.col("j") - F.col("i")).alias("shift")).agg(F.count(F.lit(1)).alias("hits"))
            .groupBy("text_hash", "item_id", "item")
            .agg(F.max("hits").alias("most"), F.collect_list(F.struct("hits", "shift")).alias("places")))
    agreeing = (best.join(texts.select("text_hash", "doc_words"), "text_hash")
                .join(items.select("item_id", "item", "item_words"), ["item_id", "item"])
                .where(F.exists("places", lambda p: (p["hits"] == F.col("most")) & _slots_agree(p["shift"], least_share)))
                .select("text_hash", "item_id", "item"))
    return (found.join(agreeing, ["text_hash", "item_id", "item"], "left_semi")
            .groupBy("doc_id", "text_hash", "item_id").agg(F.max("share").alias("share")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.8) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item."""
    leaks = contaminated(docs, benchmark, least_share).select(F.col("text_hash").alias("leak")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return rows.join(leaks, F.xxhash64(rows["doc.text"]) == leaks["leak"], "left_anti").select("doc.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and the share of it that was found."""
    return (contaminated(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
            .select("doc_id", "item_id", "share"))
