"""Find benchmark questions in documents, also with other numbers and names.

Texts become templates: numbers, names and units are replaced by typed
placeholders.  Windows of template words of the items are joined by hash with
those of the documents.  Wherever an item may lie in a document, its words are
compared in place, and what fills the placeholders must fit: equal values of
the item stand for equal values of the document.  Inserted and missing words
move the rest of an item, so its parts are also put together from nearby places.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.llm.store import written

WINDOW_WORDS = 6
MATCHED_SHARE = 0.6
# Words of a window that must not be placeholders.
PLAIN_WORDS = 2
# So many inserted or missing words may lie between the parts of an item.
DRIFT = 10
UNITS = ["%", "cm", "eur", "euros?", "ft", "g", "gb", "hours?", "inches", "kg", "km", "lb", "m", "mb", "miles?",
         "min", "minutes?", "ml", "mm", "seconds?", "usd", "€", "£", "$"]
# Marks of the three kinds of placeholder, put before the value; no text keeps them.
NUMBER, NAME, UNIT = "\ue000", "\ue001", "\ue002"
# Stands between the words of one name.
JOINT = "\ue003"


def template_words(text: Column) -> Column:
    """Lower-case words without punctuation; a placeholder's mark precedes its value.

    A name is a run of capitalized words that do not begin a sentence, and a
    unit follows a number.
    """
    text = F.translate(F.coalesce(text, F.lit("")), NUMBER + NAME + UNIT + JOINT, "")
    text = F.regexp_replace(text, r"(?<=[^.!?:\s]\s)(?=\p{Lu}\p{Ll})", NAME)
    text = F.regexp_replace(text, rf"({NAME}[\p{{L}}\p{{M}}]++)\s++(?={NAME})", f"$1{JOINT}")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}])(\p{N}+(?:[.,:/]\p{N}+)*)", f" {NUMBER}$1 ")
    units = "|".join(u.replace("$", r"\$") for u in UNITS)
    text = F.regexp_replace(text, rf"(?i)({NUMBER}\S+ +)({units})(?!\p{{L}})", f"$1{UNIT}$2 ")
    text = F.regexp_replace(F.lower(text), rf"[^ \p{{L}}\p{{M}}\p{{N}}%€£$.,:/{NUMBER}{NAME}{UNIT}{JOINT}]+|[.,:/](?!\p{{N}})", " ")
    return F.array_remove(F.split(text, " +"), "")


def _form(word: Column) -> Column:
    mark = F.substring(word, 1, 1)
    return F.when(mark.isin(NUMBER, NAME, UNIT), mark).otherwise(word)


def _windows(words: Column, size: int) -> Column:
    """One hash for every run of ``size`` template words; ``words`` must be a column.

    It is null for runs of hardly more than placeholders: those of any number
    series are alike.
    """
    def key(run: list[Column]) -> Column:
        plain = sum((~x.isin(NUMBER, NAME, UNIT)).cast("int") for x in run)
        return F.when(plain >= PLAIN_WORDS, F.xxhash64(*run))

    forms = F.transform(words, _form)
    return F.transform(F.array(forms), lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (size - 1), F.lit(0))),
        lambda x, i: key([x, *[F.get(w, i + k) for k in range(1, size)]])))[0]


def _consistent(pairs: Column) -> Column:
    """Whether values of the item and of the document stand for each other one to one."""
    slots = F.filter(pairs, lambda p: (_form(p["item"]) != p["item"]) & (_form(p["item"]) == _form(p["doc"])))
    count = F.size(F.array_distinct(F.transform(slots, lambda p: F.concat_ws(" ", p["item"], p["doc"]))))
    return ((count == F.size(F.array_distinct(F.transform(slots, lambda p: p["item"]))))
            & (count == F.size(F.array_distinct(F.transform(slots, lambda p: p["doc"])))))


def _pairs(place: Column, window: int) -> Column:
    """The item's words, each with the document's word at the shift whose common windows are nearest to it."""
    def shift(i: Column) -> Column:
        return F.array_min(F.transform(place["parts"], lambda p: F.struct(
            F.array_min(F.transform(p["ats"], lambda a: F.greatest(a - i, i - a - (window - 1), F.lit(0)))).alias("away"),
            F.abs(p["shift"] - place["shift"]).alias("drift"), p["shift"].alias("shift"))))["shift"]

    return F.transform("item_words", lambda x, i: F.struct(x.alias("item"), F.get("words", i + shift(i)).alias("doc")))


def leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
          share: float = MATCHED_SHARE) -> DataFrame:
    """``(id, item_id, matched, reworded)`` for every item found in a document.

    ``matched`` is the share of the item's template words found in place, at
    least ``share``; ``reworded`` says that placeholders hold other values.

    Every place with a common window is checked by itself and together with
    those at most ``DRIFT`` words off; the best one counts.

    Null, empty and shorter texts than a window hold nothing, and neither do
    rows with a null id.  An item that is only shorter because its names count
    as one word each is looked for as a whole.  Repeated rows count once.  The items' windows join
    by broadcast only if Spark finds their table small enough.
    """
    items = written(items.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).alias("item"), template_words(F.col(item_text_col)).alias("item_words")), "items")
    n_words = F.size(F.split(F.array_join("item_words", " "), f"[ {JOINT}]"))
    short = items.where((F.size("item_words") < window) & (n_words >= window))
    sizes = sorted(r[0] for r in short.select(F.size("item_words")).distinct().collect())
    keys = items.select("item", F.posexplode(_windows(F.col("item_words"), window)).alias("item_at", "key"))
    for size in sizes:
        whole = short.where(F.size("item_words") == size)
        keys = keys.union(whole.select("item", F.posexplode(_windows(F.col("item_words"), size)).alias("item_at", "key")))
    keys = written(keys.where("key is not null"), "item_windows")
    own = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    words = own.select("id", template_words(F.col("text")).alias("words"))
    found = words.select("id", F.posexplode_outer(_windows(F.col("words"), window)).alias("at", "key"))
    for size in sizes:
        found = found.union(words.select("id", F.posexplode_outer(_windows(F.col("words"), size)).alias("at", "key")))
    shifts = (found.where("key is not null").join(keys, "key")
              .groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
              .agg(F.collect_set("item_at").alias("ats")))
    part = F.struct("shift", "ats")
    near = Window.partitionBy("id", "item").orderBy("shift").rangeBetween(-DRIFT, DRIFT)
    alone = F.struct("shift", F.array(part).alias("parts"))
    joined = F.struct("shift", "parts")
    places = written(shifts.withColumn("parts", F.collect_list(part).over(near)).groupBy("id", "item").agg(F.flatten(
        F.collect_list(F.when(F.size("parts") > 1, F.array(alone, joined)).otherwise(F.array(alone)))).alias("places")),
        "places")
    both = (own.join(places, "id").select("id", "item", "places", template_words(F.col("text")).alias("words"))
            .join(items, "item"))
    both = both.select("id", "item", F.explode(F.transform("places", lambda p: _pairs(p, window))).alias("pairs"))
    same = F.filter("pairs", lambda p: _form(p["item"]) == _form(p["doc"]))
    changed = F.exists("pairs", lambda p: (_form(p["item"]) == _form(p["doc"])) & (p["item"] != p["doc"]))
    matched = F.size(same) / F.size("pairs")
    best = (both.where((matched >= share) & _consistent(F.col("pairs"))).groupBy("id", "item").agg(F.max(F.struct(
        matched.alias("matched"), (~F.coalesce(changed, F.lit(False))).alias("verbatim"))).alias("best")))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.matched",
                       (~F.col("best.verbatim")).alias("reworded"))
