"""Benchmark passages in a corpus, found through a positional inverted index.

Every test item is cut into windows of consecutive words. A first pass counts the
windows' terms over the whole corpus; the rarest term of each window then stands for
it. A second pass stores a posting for every occurrence of these terms, with its
position and as many words around it as the term's windows reach. Postings are matched
with the windows at the offset of the rarest term, then of the second rarest, then word
by word. All of it consists of Spark's own operators.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattrise.llm.common import stage_table

WINDOW_WORDS = 13
#: Share of a window's distinct terms that makes a proximity match: 12 of 13.
NEAR = 0.9
#: Terms broadcast at once; a larger vocabulary takes several passes over the corpus.
BLOCK_TERMS = 100_000
#: Postings of one term that are matched in one place; a more frequent term is dealt out.
PART_POSTINGS = 500

#: What stands between words: all ASCII but letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _fold(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def test_windows(items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``phrase, terms, item_id``: each window of each item; a shorter item is one window.

    Null texts and texts without words have none.
    """
    words = F.array_remove(F.split(_fold(F.col("text")), _BETWEEN), "")
    cut = items.select("item_id", words.alias("words")).where("size(words) > 0")
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1))))
    windows = cut.select("item_id", "words", first.alias("first"))
    terms = windows.select("item_id", F.slice("words", F.col("first"), width).alias("terms"))
    return terms.select(F.array_join("terms", " ").alias("phrase"), "terms", "item_id").distinct()


def _blocks(terms: DataFrame) -> list[DataFrame]:
    """The terms in parts that are small enough to broadcast."""
    n = -(-terms.count() // BLOCK_TERMS) or 1
    return [terms.where(F.pmod(F.xxhash64("term"), F.lit(n)) == k) for k in range(n)]


def _term_counts(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of the terms stands in the corpus: ``term, n``."""
    tokens = documents.select(F.explode(F.split("text", _BETWEEN)).alias("word")).select(F.lower("word").alias("term"))
    parts = [tokens.join(F.broadcast(block), "term", "left_semi").groupBy("term").count() for block in _blocks(terms)]
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("count", "n")


def _anchored(windows: DataFrame, counts: DataFrame, near: float | None = None) -> DataFrame:
    """The rarest term of each window that can occur, with its place and that of the second rarest.

    With ``near``, so many of a window's rarest terms are returned that any text with this
    share of its distinct terms holds one of them; ``second`` stands by the rarest alone.
    Terms are compared in full lower case here, which can only add candidates.
    """
    phrases = windows.select("phrase", "terms").distinct()
    places = phrases.select("phrase", F.size("terms").alias("size"), F.posexplode("terms").alias("place", "word"))
    ranked = places.withColumn("term", F.lower("word")).join(counts, "term", "left").groupBy("phrase", "size")
    term = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "place")
    ranked = ranked.agg(F.array_sort(F.collect_list(term)).alias("rank"))  # one window's terms
    distinct = F.expr("filter(rank, (r, i) -> i = 0 or r.term != rank[greatest(i - 1, 0)].term)")
    own = F.size(F.array_distinct(F.split("phrase", " ")))
    spare = F.lit(0) if near is None else (own - F.ceil(F.lit(float(near)) * own)).cast("int")
    anchors = ranked.select("phrase", "size", "rank", F.posexplode(F.slice(distinct, F.lit(1), spare + 1)).alias("k", "anchor"))
    return anchors.where("anchor.n > 0").select(
        "phrase",
        "size",
        "anchor.term",
        "anchor.place",
        "anchor.n",
        F.expr("if(k = 0, rank[least(1, size - 1)].term, null)").alias("second"),
        F.expr("rank[least(1, size - 1)].place - rank[0].place").alias("apart"),
    )


def anchor_terms(anchored: DataFrame, near: float | None = None) -> DataFrame:
    """``term, before, after, parts``: what the index needs to know of each anchor.

    ``before`` and ``after`` are how many words its windows reach to either side, and
    ``parts`` the number of places that its postings are dealt over.
    """
    left = F.col("place") if near is None else F.col("size") - 1
    right = F.col("size") - 1 - (F.col("place") if near is None else 0)
    parts = F.ceil(F.max("n") / PART_POSTINGS).cast("int")
    return anchored.groupBy("term").agg(F.max(left).alias("before"), F.max(right).alias("after"), parts.alias("parts"))


def build_postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index of the given :func:`anchor_terms`, and the word count of every document.

    A posting is ``doc_id, pos, term, part`` with ``around``, the term and the words that its
    windows can reach, and ``at``, the term's own place among these. The row at position 0
    also carries ``n_words``, and stands for every document, indexed term or not.
    """
    words = F.split(F.coalesce("text", F.lit("")), _BETWEEN)  # an empty word may stand at either end
    count = F.expr("size(words) - int(words[0] = '') - int(size(words) > 1 and words[size(words) - 1] = '')")
    tokens = documents.select("doc_id", words.alias("words")).select("doc_id", "words", F.posexplode("words").alias("pos", "word"))
    tokens = tokens.withColumn("lowered", F.lower("word"))
    before = F.least("pos", "before")
    parts = []
    for k, block in enumerate(_blocks(terms)):
        found = tokens.join(F.broadcast(block), F.col("lowered") == F.col("term"), "left")
        found = found.where("term is not null or pos = 0" if k == 0 else "term is not null")
        parts.append(
            found.select(
                "doc_id",
                "pos",
                "term",
                F.when(F.col("term").isNotNull(), F.slice("words", F.col("pos") - before + 1, before + 1 + F.col("after"))).alias("around"),
                F.pmod(F.xxhash64("doc_id", "pos"), "parts").cast("int").alias("part"),
                before.alias("at"),
                F.when((F.col("pos") == 0) & F.lit(k == 0), count).cast("bigint").alias("n_words"),
            )
        )
    return stage_table(reduce(DataFrame.unionByName, parts), "postings")


def match_windows(postings: DataFrame, anchored: DataFrame, near: float | None = None) -> DataFrame:
    """Where windows occur: ``doc_id, first, size, phrase, exact``.

    ``exact`` matches hold the window's words in succession from word ``first`` on. With
    ``near``, and windows anchored for it, proximity matches are returned too: places where
    at least that share of a window's distinct terms stands around one of its anchors, none
    further from it than the window is long.
    """
    parts = anchor_terms(anchored, near).select("term", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    # Dealt anew by part, or the join would take up the dealing by term alone.
    dealt = anchored.join(parts, "term").repartition("term", "part")
    pairs = postings.where("term is not null").join(dealt, ["term", "part"])
    candidate = F.expr("at >= place and lower(get(around, at + apart)) = second")
    whole = _fold(F.array_join(F.expr("slice(around, at - place + 1, size)"), " "))
    exact = F.when(candidate, whole == F.col("phrase")).otherwise(False)
    if near is None:
        return pairs.where(exact).select("doc_id", (F.col("pos") - F.col("place")).alias("first"), "size", "phrase", F.lit(True).alias("exact")).distinct()
    own = F.array_distinct(F.split("phrase", " "))
    around = F.expr("slice(around, greatest(at - size + 1, 0) + 1, least(at, size - 1) + size)")
    shared = F.size(F.array_intersect(own, F.split(_fold(F.array_join(around, " ")), " ")))
    pairs = pairs.withColumn("exact", exact).where(F.col("exact") | (shared >= near * F.size(own)))
    # A window that stands at a text's start or end only in part covers no words beyond.
    first = F.expr("pos - least(at, place)")
    end = F.expr("least(pos - place + size, pos - at + size(around))")
    return pairs.select("doc_id", first.alias("first"), (end - first).alias("size"), "phrase", "exact").distinct()


def covered_words(matches: DataFrame) -> DataFrame:
    """``doc_id, n_hit``: how many words of each document lie inside any match."""
    ordered = Window.partitionBy("doc_id").orderBy("first", "size").rowsBetween(Window.unboundedPreceding, -1)
    spans = matches.select("doc_id", "first", "size").distinct()
    spans = spans.withColumn("done", F.max(F.col("first") + F.col("size")).over(ordered))
    fresh = F.expr("greatest(0, first + size - greatest(first, coalesce(done, first)))")
    return spans.groupBy("doc_id").agg(F.sum(fresh).alias("n_hit"))


def _hits(matches: DataFrame, windows: DataFrame, n_hit: str, item_ids: str) -> DataFrame:
    """Words covered and items matched in each document that has a match."""
    names = matches.select("doc_id", "phrase").distinct().join(windows.select("phrase", "item_id"), "phrase")
    names = names.select("doc_id", F.col("item_id").cast("string").alias("item")).distinct()
    listed = names.groupBy("doc_id").agg(F.array_sort(F.collect_set("item")).alias(item_ids))
    return covered_words(matches).withColumnRenamed("n_hit", n_hit).join(listed, "doc_id", "left")


def find_contamination(
    documents: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, near: float | None = None
) -> DataFrame:
    """For every document, the words and test items that exact window matches cover.

    Returns ``doc_id, n_words, n_hit, item_ids`` (distinct, as strings in order) and
    ``contaminated``: at least one word in twenty is hit. With ``near``, a share of a
    window's terms, ``n_near, near_item_ids, nearly_contaminated`` say the same of exact
    and proximity matches together. Null texts have no words; documents that share a
    ``doc_id`` share what is found. A null ``item_id`` counts for hits but isn't listed.
    """
    windows = stage_table(test_windows(items, width), "windows")
    terms = windows.select(F.explode("terms").alias("term")).select(F.lower("term").alias("term")).distinct()
    anchored = stage_table(_anchored(windows, _term_counts(documents, stage_table(terms, "terms")), near), "anchors")
    postings = build_postings(documents, stage_table(anchor_terms(anchored, near), "anchor-terms"))
    matches = stage_table(match_windows(postings, anchored, near), "matches")
    found = postings.where("n_words is not null").select("doc_id", "n_words")
    columns = [F.col("doc_id"), F.col("n_words")]
    kinds = [(matches.where("exact"), "n_hit", "item_ids", "contaminated")]
    if near is not None:
        kinds.append((matches, "n_near", "near_item_ids", "nearly_contaminated"))
    for some, n_hit, item_ids, contaminated in kinds:
        found = found.join(_hits(some, windows, n_hit, item_ids), "doc_id", "left")
        n = F.least(F.coalesce(n_hit, F.lit(0)), "n_words").cast("bigint")
        columns += [
            n.alias(n_hit),
            F.coalesce(item_ids, F.array().cast("array<string>")).alias(item_ids),
            ((n > 0) & (20 * n >= F.col("n_words"))).alias(contaminated),
        ]
    return found.select(columns)
