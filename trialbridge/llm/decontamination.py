"""Finding benchmark passages in a corpus with a positional inverted index.

Only the rarest words of each benchmark window are looked up: one more than may
be changed in a near match, so that one of them is still there. Their postings
(document, position) carry the neighbouring words, so that the lists of the other
words of a window need no further join: whether they agree, in place or a little
shifted, is read off in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialbridge.llm.text import documents_of, saved

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Most test words that are sent to every task; a larger vocabulary is joined by a shuffle.
BROADCAST_WORDS = 500_000


def words(text: F.Column) -> F.Column:
    """Words of digits, letters and characters beyond ASCII; A-Z count as a-z."""
    text = F.coalesce(text, F.lit(""))
    low = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(low, BETWEEN_WORDS), "")


def around(words: F.Column, at: F.Column, reach: int) -> tuple[F.Column, F.Column]:
    """The up to ``reach`` words before position ``at`` (0-based), nearest first, and those after it."""
    before = F.reverse(F.slice(words, F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach))))
    return before, F.slice(words, at + 2, F.lit(reach))


def agreeing(a: F.Column, b: F.Column) -> F.Column:
    """How many leading words of two lists are equal."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    first = F.array_position(same, False)
    return F.when(first == 0, F.size(same)).otherwise(first - 1).cast("int")


def kept(item: F.Column, doc: F.Column, shift: F.Column) -> F.Column:
    """For each word on one side of an item's word, whether the document has it at most ``shift`` places off."""
    return F.transform(item, lambda word, i: F.array_contains(
        F.slice(doc, F.greatest(i + 1 - shift, F.lit(1)), F.least(i + 1 + shift, 2 * shift + 1)), word))


def near_window(length: F.Column, changes: F.Column) -> F.Column:
    """How many words before the looked-up word a window starts of which all but ``changes`` words are kept; null if none."""
    left, right = (kept(F.col(f"item_{side}"), F.col(side), changes) for side in ("before", "after"))
    row = F.concat(F.reverse(left), F.array(F.lit(True)), right)
    size = F.size("item_before")
    starts = F.sequence(F.greatest(length - 1 - F.size("item_after"), F.lit(0)), F.least(length - 1, size))
    return F.get(F.filter(starts, lambda back: F.size(F.filter(F.slice(row, size - back + 1, length), lambda k: k))
                          >= length - changes), F.lit(0))


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_WORDS else df


def anchors(docs: DataFrame, items: DataFrame, window: int, changes: int) -> DataFrame:
    """Word places of the items such that every window holds one more than the ``changes`` allowed in it: ``term``,
    ``item_id``, ``length`` of the window, ``changes``, ``repeats`` (repeated words around the place), ``item_before``
    and ``item_after``. Of each window they are the words that are rarest in the corpus."""
    placed = items.select("item_id", F.posexplode("words").alias("at", "term"))
    terms = saved(placed.select("term").distinct())
    counts = (docs.select(F.explode(words(F.col("text"))).alias("term")).join(_small(terms, terms.count()), "term")
              .groupBy("term").agg(F.count("*").alias("n")))
    rated = (placed.join(counts, "term").groupBy("item_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("n")))
    length = F.least(F.size("words"), F.lit(window))
    windows = (items.join(rated, "item_id")
               .select("item_id", "words", "n", length.alias("length"),
                       F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("start")))
    # Items shorter than a window may differ in proportion.
    windows = windows.withColumn("changes", F.floor(F.col("length") * changes / window).cast("int"))
    rated = F.array_sort(F.transform(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1),
                                     lambda i: F.struct(F.coalesce(F.col("n")[i], F.lit(0)).alias("n"), i.alias("at"))))
    chosen = (windows.select("item_id", "words", "length", "changes",
                             F.explode(F.slice(rated, F.lit(1), F.col("changes") + 1)).alias("r")).where(F.col("r.n") > 0)
              .select("item_id", "words", "length", "changes", "r.at").dropDuplicates(["item_id", "at"]))
    before, after = around(F.col("words"), F.col("at"), window - 1)
    nearby = F.concat("item_before", "item_after")
    return (chosen.select(F.col("words")[F.col("at")].alias("term"), "item_id", "length", "changes",
                          before.alias("item_before"), after.alias("item_after"))
            .withColumn("repeats", F.size(nearby) - F.size(F.array_distinct(nearby))))


def postings(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """The index of ``terms``: ``term``, ``doc_id``, ``pos`` and the words ``before`` and ``after``."""
    before, after = around(F.col("words"), F.col("pos"), reach)
    return (docs.select("doc_id", words(F.col("text")).alias("words"))
            .select("doc_id", "words", F.posexplode("words").alias("pos", "term"))
            .join(terms, "term").select("term", "doc_id", "pos", before.alias("before"), after.alias("after")))


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10, changes: int = 1) -> DataFrame:
    """Every place where a document repeats ``window`` or more words of an item, exactly or nearly: ``doc_id``,
    ``item_id``, ``start`` and ``end`` (exclusive) in words, and ``exact``.

    Longer matches may come in overlapping parts. In a near match all but
    ``changes`` of ``window`` words are at most ``changes`` places off, so it may have
    so many words changed, inserted or left out; its place is the expected one.
    """
    keyed = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    places = saved(anchors(docs, keyed, window, changes))
    terms = places.select("term").distinct()
    index = postings(docs, _small(terms, terms.count()), window - 1 + changes)
    left, right = (agreeing(F.col(side), F.col(f"item_{side}")) for side in ("before", "after"))
    exact = left + 1 + right >= F.col("length")
    found = index.join(places, "term")
    if changes:
        # Few places have enough words in common at all; only those are compared word by word.
        common = F.size(F.array_intersect(F.concat("before", "after"), F.concat("item_before", "item_after")))
        found = found.where(common + F.col("repeats") + 1 >= F.col("length") - F.col("changes"))
    back = near_window(F.col("length"), F.col("changes")) if changes else F.lit(None).cast("int")
    found = found.select("doc_id", "item_id", "pos", "length", left.alias("left"), right.alias("right"),
                         exact.alias("exact"), F.when(~exact, back).alias("back")).where("exact or back is not null")
    start = F.when(F.col("exact"), F.col("pos") - F.col("left")).otherwise(F.greatest(F.col("pos") - F.col("back"), F.lit(0)))
    end = F.when(F.col("exact"), F.col("pos") + F.col("right") + 1).otherwise(F.col("pos") - F.col("back") + F.col("length"))
    return found.select("doc_id", "item_id", start.alias("start"), end.alias("end"), "exact")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, changes: int = 1) -> DataFrame:
    """Per document the benchmark passages in it: ``doc_id``, ``n_words``, ``n_hit`` (words inside an exact match),
    ``items`` (ids of the items that match exactly, as sorted strings) and ``near_items`` (also those of which a
    window matches with up to ``changes`` words changed, inserted or left out).

    An item of fewer than ``window`` words matches as a whole. Null and empty
    texts have no words; items without words or without an id are left out, and
    items that repeat an id each count.
    """
    rows = documents_of(docs)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string"))
    items = items.dropna().distinct().withColumn("name", F.col("item_id"))
    # Texts that share an id are separate items of one name.
    items = items.withColumn("item_id", F.concat_ws(":", F.xxhash64("text"), "name"))
    found = benchmark_matches(rows, items, window, changes)
    places = F.array_distinct(F.flatten(F.transform(F.collect_set(F.when(F.col("exact"), F.struct("start", "end"))),
                                                    lambda s: F.sequence(s["start"], s["end"] - 1))))
    name = F.regexp_replace("item_id", "^[^:]*:", "")
    hits = found.groupBy("doc_id").agg(F.size(places).cast("long").alias("n_hit"),
                                       F.array_sort(F.collect_set(F.when(F.col("exact"), name))).alias("items"),
                                       F.array_sort(F.collect_set(name)).alias("near_items"))
    return (rows.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words")).join(hits, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    *(F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("items", "near_items"))))
