"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates: typed placeholders stand for numbers, units and names. Windows of template
words are matched by hash, and what filled the placeholders is then compared. Only column functions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.columns import let
from ticketlens.llm.tables import parked

WINDOW = 8
#: Share of a question's windows that a document must hold.
COVERED = 0.5
#: Words in a window that aren't placeholders, at least; fewer say nothing about a question.
LITERAL = 4
NO_WINDOWS = "cast(array() as array<struct<place:int,window:bigint>>)"
#: Units that may follow a number.
UNITS = "km/h|km|cm|mm|m|kg|mg|g|ml|l|ms|s|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|inches|pounds?|dollars?|euros?|cents?|usd|eur|percent|%|€|\\$"

_SPACE = r"[ \t\n\x0B\f\r]"
_MARKS = """.,;:!?"')"""


def _plain(text: Column) -> Column:
    """The text in lower case without the marks at its words' ends; a word of marks alone stays."""
    return F.lower(F.regexp_replace(text, rf"(?<=[^ \t\n\x0B\f\r{_MARKS}])[{_MARKS}]+(?={_SPACE}|$)", ""))


def template(text: Column) -> Column:
    """The text in lower case with placeholders, word for word.

    A capitalised word counts as a name unless it opens a sentence. Marks at a word's end are
    dropped, but no word vanishes, so the words keep their places.
    """
    named = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L}\d,;:][ \n].)\p{Ll}+", "<name>")
    counted = F.regexp_replace(named, r"\d+(?:[.,]\d+)*", "<number>")
    measured = F.regexp_replace(counted, rf"(?i)<number>( ?)(?:{UNITS})(?![\p{{L}}\d])", "<number>$1<unit>")
    return _plain(measured)


def words(text: Column) -> Column:
    return F.filter(F.split(text, f"{_SPACE}+"), lambda w: w != "")


def _windows(found: Column, size: int) -> Column:
    """Place and hash of each window of `size` words; texts with fewer words have none."""
    window = lambda w: lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice(w, i + 1, size)).alias("window"))
    return let(found, lambda w: F.when(F.size(w) >= size, F.transform(F.sequence(F.lit(0), F.size(w) - size), window(w))).otherwise(F.expr(NO_WINDOWS)))


def question_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Each window of each question: `item`, `at`, `window` (its hash), `n_windows`, the question's
    `n_words` and how many of them are `literal`, no placeholders, and the window's template words `form`
    with the plain words `asked` behind them.

    A question shorter than a window is one window, hashed by its plain words too, since its first word
    may look like a name where a text goes on before it. Where a question has no window with enough literal
    words, `typed` is false and its windows are hashed by their plain words, which must then be equal.
    """
    parts = benchmark.select(F.col(item).alias("item"), words(template(F.col(text))).alias("form"), words(F.col(text)).alias("asked"), words(_plain(F.col(text))).alias("plain"))
    parts = parts.select("*", F.size("form").alias("n_words"), F.size(F.filter("form", lambda w: ~w.startswith("<"))).alias("literal"))
    here = lambda column: F.slice(column, F.col("at") + 1, WINDOW).alias(column)
    placed = parts.where(F.size("form") > 0).select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.size("form") - WINDOW, F.lit(0)))).alias("at"))
    cut = placed.select("item", "at", "n_words", "literal", here("form"), here("asked"), here("plain")).withColumn("typed", F.size(F.filter("form", lambda w: ~w.startswith("<"))) >= LITERAL)
    usable = cut.join(cut.groupBy("item").agg(F.max("typed").alias("typed")), ["item", "typed"])
    both = F.when(F.col("typed") & (F.size("form") < WINDOW), F.array(F.lit(True), F.lit(False))).otherwise(F.array("typed"))
    hashed = usable.withColumn("typed", F.explode(both)).select("item", "at", "n_words", "literal", F.xxhash64(F.when(F.col("typed"), F.col("form")).otherwise(F.col("plain"))).alias("window"), "form", "asked", "typed")
    return hashed.join(hashed.groupBy("item").agg(F.countDistinct("at").alias("n_windows")), "item")


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold a benchmark question: key, item_id, `covered` (the share of the
    question's windows found), `exact`, false where placeholders are filled otherwise, `n_words` and
    `literal` of the question, and `text_hash`, the document text's xxhash64. Questions of a few common
    words are found in much ordinary text; `literal` tells them apart.

    Windows count along an alignment of question and document in which each value of the question
    always stands against the same value of the document. Null and empty texts match nothing; documents with equal key and text give one row. The questions' windows are
    stored first, so the planner knows their size: it broadcasts them when that is below its limit
    and shuffles both sides by hash otherwise.
    """
    questions = parked(question_windows(benchmark), "questions")
    same = [F.col(key).alias("k"), F.xxhash64(text).alias("t")]
    # One row for each window length in use, twice at most.
    kinds = questions.select(F.size("form"), "typed").distinct().collect()
    windows = [_windows(words((template if typed else _plain)(F.col(text))), size) for size, typed in sorted(kinds)]
    hashed = docs.where(F.col(text).isNotNull()).select(*same, F.inline(F.concat(*windows) if windows else F.expr(NO_WINDOWS)))
    hits = parked(hashed.join(questions.select("window").distinct(), "window", "left_semi").distinct(), "hits")
    # Only documents with a hit are read again, for the words behind the placeholders. A document's
    # hits are no more than its words.
    held = hits.groupBy("k", "t").agg(F.collect_list(F.struct("place", "window")).alias("hits")).withColumnsRenamed({"k": "held_k", "t": "held_t"})
    # The texts are first narrowed down by the keys alone, which are far smaller than the hits.
    keys = parked(hits.select(F.col("k").alias("key_k"), F.col("t").alias("key_t")).distinct(), "keys")
    shown = (
        docs.select(*same, F.col(text).alias("body"))
        .join(keys, F.col("k").eqNullSafe(F.col("key_k")) & (F.col("t") == F.col("key_t")), "left_semi")
        .join(held, F.col("k").eqNullSafe(F.col("held_k")) & (F.col("t") == F.col("held_t")))
        .select("k", "t", F.explode(let(words(F.col("body")), lambda own: F.transform("hits", lambda h: F.struct(h["place"].alias("place"), h["window"].alias("window"), F.slice(own, h["place"] + 1, WINDOW).alias("got"))))).alias("hit"))
        .select("k", "t", "hit.*")
    )
    bare = lambda word: F.regexp_replace(word, "[.,;:!?]+$", "")
    pairs = F.zip_with("asked", "got", lambda a, g: F.struct(bare(a).alias("asked"), bare(g).alias("got")))
    filled = F.filter(F.zip_with("form", pairs, lambda f, p: F.when(f.contains("<"), p)), lambda p: p.isNotNull())
    aligned = (
        shown.join(questions, "window")
        .groupBy("k", "t", "item", "n_windows", "n_words", "literal", (F.col("place") - F.col("at")).alias("shift"))
        .agg(F.collect_set("at").alias("ats"), F.array_distinct(F.flatten(F.collect_list(filled))).alias("slots"))
        .where(F.size("slots") == F.size(F.array_distinct(F.col("slots.asked"))))
    )
    exact = F.forall("slots", lambda s: s["asked"] == s["got"])
    share = F.size(F.array_distinct(F.flatten(F.collect_list("ats")))) / F.col("n_windows")
    return aligned.groupBy("k", "t", "item", "n_windows", "n_words", "literal").agg(share.alias("covered"), F.bool_and(exact).alias("exact")).where(F.col("covered") >= COVERED).select(F.col("k").alias(key), F.col("item").alias("item_id"), "covered", "exact", "n_words", "literal", F.col("t").alias("text_hash"))
