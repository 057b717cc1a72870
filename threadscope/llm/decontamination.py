"""Finding documents that contain benchmark items, also with other numbers, names or units.

Names of any number of words, and numbers with their units, become typed placeholders, so a
question and its re-parameterised copy have the same template. Windows of template words are hashed
and joined: all of an item's with every fourth of a document's, so that a copied passage shares one
wherever it begins. Where placeholders and signs prevail, a short template says little: there the
words themselves are hashed, which finds exact copies, and a longer template, which finds changed
ones. At a shared window the item's template is laid over the document, and the values behind the
placeholders are compared: each must have been replaced by the same value throughout. Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.tables import chosen_keys, row_key, table, written

#: Units that follow a number.
UNITS = ("mm cm m km in ft yd mi miles meters metres kilometers kilometres g kg mg lb lbs oz grams kilograms pounds "
         "l ml liters litres s sec seconds min minutes h hours days weeks months years % percent dollars euros cents "
         "degrees mph kmh watts volts").split()
#: Benchmark windows up to which they are sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000


def _words(text: Column) -> Column:
    """The text with single spaces, so that it and its template split into as many words."""
    return F.trim(F.regexp_replace(text, r"[\t-\r\x{A0}][\s\x{A0}]*| [\s\x{A0}]+", " "))


def _joined(words: Column) -> Column:
    """The words of a name, and a number and its units, held together by no-break spaces."""
    unit = rf"(?:{'|'.join(UNITS)})(?![^ .,;:?!)])"
    numbers = F.regexp_replace(words, rf"([0-9][^ ]*|\G(?<= ){unit}) (?={unit})", "$1\u00a0")
    return F.regexp_replace(numbers, r"(?<![\p{L}\p{N}'’-])(\p{Lu}(?:\p{Ll}[\p{L}'’-]*)?) (?=\p{Lu}\p{Ll})", "$1\u00a0")


def template(joined: Column) -> Column:
    """Words in lower case without punctuation; names become @, numbers with their units #.

    What follows a digit belongs to the number. A name is a capitalised word that does not begin a
    sentence, or several capitalised words in a row.
    """
    named = F.regexp_replace(joined, r"(?<=[\p{L}\p{N},;] )\p{Lu}[\p{L}'’\x{A0}-]*|(?<![\p{L}\p{N}'’-])\p{Lu}[\p{L}'’-]*\x{A0}[\p{L}'’\x{A0}-]*", "@")
    return F.lower(F.regexp_replace(F.regexp_replace(named, r"[0-9][^ ]*", "#"), r"[^\p{L}@# ]+", ""))


def _hash(size: int | str, share: int) -> str:
    """Hash of the `size` template words from i on or, if not over 1/share of them are plain words, of the text's own words."""
    part = f"slice(words, i + 1, {size})"
    return f"if({_plain(size)} * {share} > {size}, xxhash64({part}), xxhash64('as written', slice(raw, i + 1, {size})))"


def _plain(size: int | str) -> str:
    return f"size(filter(slice(words, i + 1, {size}), w -> w not in ('#', '@', '')))"


def _windows(size: int, longer: int, step: int) -> str:
    """Structs (hash, at): `size` words at every `step`-th word, and `longer` ones wherever few of the first `size` are plain words."""
    return f"""concat(
        if(size(words) < {size}, array(), transform(sequence(0, size(words) - {size}, {step}), i -> struct({_hash(size, 2)} as hash, int(i) as at))),
        if(size(words) < {longer}, array(), transform(
            filter(sequence(0, size(words) - {longer}), i -> {_plain(size)} * 2 <= {size} and {_plain(longer)} * 5 > {longer}),
            i -> struct(xxhash64(slice(words, i + 1, {longer})) as hash, int(i) as at))))"""


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, step: int = 4, agreement: float = 0.6) -> DataFrame:
    """Rows doc_id, item_id, start, words, agreement and exact for each benchmark item in a document.

    `docs` has doc_id and text, `benchmark` item_id and text. An item is found where a window of
    it lies in the document, at least the share `agreement` of its template words are there in
    place and each value behind its placeholders has one value there. start is the word of the
    document at which the item begins, words its length, and exact tells whether all placeholder
    values are the item's own. Items of under window + step template words are also looked for as
    a whole. Items with hardly a plain word are found only with their own numbers and names, as
    any others would fit them. Null and empty texts match nothing; repeated rows give one result.
    """
    longer = window + step
    parts = lambda text: [F.split(_joined(_words(text)), " ").alias("raw"), F.split(template(_joined(_words(text))), " ").alias("words")]
    items = benchmark.where(F.trim("text") != "").select("item_id", *parts(F.col("text"))).distinct()
    short = [r[0] for r in items.where(F.size("words") < longer).select(F.size("words")).distinct().collect()]
    whole = f"if(size(words) < {longer}, transform(array(0), i -> struct({_hash('size(words)', 5)} as hash, int(i) as at)), array())"
    asked = items.select("item_id", F.explode(F.expr(f"concat({_windows(window, longer, 1)}, {whole})")).alias("w")).select(
        "item_id", F.col("w.at").alias("item_at"), "w.hash")
    few = asked.count() <= BROADCAST_WINDOWS
    texts = docs.where(F.col("text").isNotNull()).select(*row_key(), "doc_id", "text")
    wholes = [f"if(size(words) < {n}, array(), transform(sequence(0, size(words) - {n}), i -> struct({_hash(n, 5)} as hash, int(i) as at)))" for n in short]
    places = texts.select("k1", "k2", *parts(F.col("text"))).select(
        "k1", "k2", F.explode(F.expr(f"concat({', '.join([_windows(window, longer, step), *wholes])})")).alias("w")).select("k1", "k2", "w.hash", "w.at")
    hits = places.join(F.broadcast(asked) if few else asked, "hash").select("k1", "k2", "item_id", (F.col("at") - F.col("item_at")).alias("start"))
    hits = written(hits.distinct())
    hit = texts.join(chosen_keys(hits.select("k1", "k2").distinct()), ["k1", "k2"], "left_semi")
    laid = hits.join(hit.dropDuplicates(["k1", "k2"]), ["k1", "k2"]).select(
        "doc_id", "item_id", "start", *(c.alias(name) for c, name in zip(parts(F.col("text")), ("given", "there")))).join(items, "item_id")
    pairs = F.expr("""filter(transform(words, (w, i) -> if(start + i between 0 and size(there) - 1 and there[int(start + i)] = w,
        struct(w as kind, raw[i] as asked, given[int(start + i)] as given), null)), x -> x is not null)""")
    unit = rf"(?<=[0-9])\x{{A0}}?({'|'.join(UNITS)})(?!\p{{L}}).*"
    bare = lambda value: F.regexp_replace(value, r"[.,;:?!\x{A0}]+$|\x{A0}", "")
    number = lambda value: bare(F.regexp_replace(value, unit, ""))
    both = lambda kind, of, x: F.struct(F.lit(kind).alias("kind"), of(x.asked).alias("asked"), of(x.given).alias("given"))
    slots = F.flatten(F.transform("filled", lambda x: F.when(x.kind == "@", F.array(both("@", bare, x))).otherwise(
        F.array(both("#", number, x), both("~", lambda value: F.regexp_extract(value, unit, 1), x)))))
    long = lambda words: F.size(F.split(F.array_join(words, " "), r"[ \x{A0}]"))
    laid = laid.select("doc_id", "item_id", F.when(F.col("start") > 0, long(F.expr("slice(given, 1, int(start))"))).otherwise(F.col("start")).alias("start"),
                       long(F.col("raw")).alias("length"), F.size("words").alias("n"), pairs.alias("pairs")).withColumn(
        "filled", F.filter("pairs", lambda x: x.kind.isin("#", "@"))).withColumn(
        "slots", F.array_distinct(F.filter(slots, lambda s: (s.asked != "") & (s.given != ""))))
    consistent = F.size(F.array_distinct(F.transform("slots", lambda s: F.struct(s.kind, s.asked)))) == F.size("slots")
    share = F.size("pairs") / F.col("n")
    return laid.where(consistent & (share >= agreement)).select(
        "doc_id", "item_id", F.col("start").cast("int").alias("start"), F.col("length").alias("words"), share.alias("agreement"),
        F.forall("filled", lambda x: bare(x.asked) == bare(x.given)).alias("exact")).distinct()


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
