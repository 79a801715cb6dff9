"""Lines that repeat, exactly or nearly, across a corpus.

A line is removed when a similar line stands earlier in the corpus, in order of
``doc_id``, row and place.  Lines are similar within ``max_edits`` edited
characters, or within one edited word for every ``WORDS_PER_EDIT`` words of the
shorter line.  Equal lines are reduced to the first of them.

For edited characters, a line is split into ``max_edits + 1`` segments:
of two lines within that many edits, one segment is the same in both, shifted
by a few characters at most.  Segments are indexed with their place and the
line's length, the substrings that could match them are looked up by an
equality join, and the pairs found are verified with a banded edit distance.

Where many lines share a segment, as texts made from one template do, pairs
would grow with the square of their number.  Such lines are split again into
more segments, of which all but ``max_edits`` must agree, until a lookup finds
few lines; none are left out.

An edited word changes at most ``GRAM`` of a line's runs of ``GRAM`` words.  So
if each line is indexed under its first runs in a common order, one more than
the edits can change, similar lines meet in one of them.  The order is by hash.
Lines that meet many others in a run are indexed once more among themselves, with
the runs that many of them have at the end of the order.  Lines that still meet
many others are mostly copies of one text: each is compared with the earliest
first, and with the others only if it differs from that.

Lines are compared without blanks at their ends.  Lines of fewer than
``min_chars`` characters, such as headings or brackets, recur by nature and
always stay.  Null texts stay null, repeated rows are copies like any other.
"""

from __future__ import annotations

import json
from itertools import combinations, product
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatnet.llm.common import BROADCAST_ROWS, ROW_KEY, with_row_key
from heatnet.plans.store import materialize

MIN_CHARS = 16
FEW_LINES = 64
FINER = 8
MOST_CHOICES = 2000
WORDS_PER_EDIT = 16
GRAM = 5
SAMPLE = 16
SALTS = 64
# a word ends at a blank, and after each character of the scripts without blanks
_UNSPACED = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff]"
_WORD_END = f" |(?<={_UNSPACED})"
_REMOVED = "__removed"
_WAYS = "array<struct<number:int,longer:int,indexed:boolean,runs:array<struct<start:int,end:int,shift:int>>>>"


def _ways_to_agree(parts: int, edits: int) -> list[dict]:
    """Ways in which a line can agree with an indexed one in all but ``edits`` of its ``parts`` segments.

    Each has a number for the choice of segments, how much longer the line is,
    whether the line itself is indexed like this, and the runs of equal
    segments: the first, the one after the last, and how far they are shifted.
    """
    ways = {}
    for number, changed in enumerate(combinations(range(parts), edits)):
        edges = [-1, *changed, parts]
        for *middle, longer in product(*[range(-edits, edits + 1)] * (edits - 1), range(edits + 1)):
            shifts = [0, *middle, longer]
            if sum(abs(b - a) for a, b in zip(shifts, shifts[1:])) <= edits:
                runs = tuple((a + 1, b, s) for a, b, s in zip(edges, edges[1:], shifts) if a + 1 < b)
                ways[number, longer, runs] = not longer and not any(s for *_, s in runs)
    return [
        {"number": n, "longer": d, "indexed": indexed, "runs": [dict(zip(("start", "end", "shift"), r)) for r in runs]}
        for (n, d, runs), indexed in ways.items()
    ]


def _keys(lines: DataFrame, parts: int, edits: int) -> DataFrame:
    """``(key, line, indexed)``: the hashes under which each line is looked up, and whether it is indexed there too."""

    def key(way: Column) -> Column:
        length = F.col("length") - way["longer"]

        def text(run: Column) -> Column:
            start, end = (F.floor(length * run[edge] / parts).cast("int") for edge in ("start", "end"))
            return F.col("content").substr(start + run["shift"] + 1, end - start)

        return F.struct(F.xxhash64(way["number"], length, F.transform(way["runs"], text)).alias("key"), way["indexed"].alias("indexed"))

    ways = F.from_json(F.lit(json.dumps(_ways_to_agree(parts, edits))), _WAYS)
    return lines.select("line", F.explode(F.transform(ways, key)).alias("k")).select("k.key", "line", "k.indexed")


def similar_lines(lines: DataFrame, max_edits: int = 1) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct ``lines`` (``line, content, length``) within ``max_edits`` edits."""
    waiting, parts, found = lines, max_edits + 1, None
    while True:
        keys = _keys(waiting, parts, max_edits)
        shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("indexed").alias("indexed"), F.min("line").alias("low"), F.max("line").alias("high"))
        shared = materialize(shared.where("indexed AND low < high").select("key", "n"), "shared-segments")
        hits = materialize(keys.join(shared, "key"), "segment-hits")
        last = comb(parts * FINER, max_edits) > MOST_CHOICES
        few = hits if last else hits.where(F.col("n") <= FEW_LINES)
        a = few.where("indexed").select("key", F.col("line").alias("a"))
        pairs = a.join(few.select("key", F.col("line").alias("b")), "key").where("a != b")
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        found = pairs if found is None else found.unionByName(pairs)
        many = hits.where(F.col("n") > FEW_LINES).select("line").distinct()
        if last or many.isEmpty():
            break
        waiting = materialize(_only(waiting, many), "lines-to-refine")
        parts *= FINER
    found = materialize(found.distinct(), "line-pairs")
    named = found.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    texts = materialize(_only(lines, named).select("line", "content"), "lines-to-compare")
    left, right = (texts.select(F.col("line").alias(c), F.col("content").alias(f"text_{c}")) for c in "ab")
    return found.join(left, "a").join(right, "b").where(F.levenshtein("text_a", "text_b", max_edits) >= 0).select("a", "b")


def _words() -> Column:
    """The words of ``content``; most lines have no script without blanks, for which a plain split is much faster."""
    return F.when(F.rlike("content", F.lit(_UNSPACED)), F.split("content", _WORD_END)).otherwise(F.split("content", " "))


def _grams(lines: DataFrame) -> DataFrame:
    """``(line, grams, most)``: hashed runs of words and how many to index, none of lines too short for an edited word.

    Take ``grams`` apart with ``explode_outer``: before a plain ``explode`` Spark
    tests whether there are any, and computes all words again for each run to do so.
    """
    hashed = lines.select("line", F.transform(_words(), lambda word: F.xxhash64(word)).alias("words"))
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - (GRAM - 1), F.lit(1)))
    runs = F.transform(starts, lambda word, at: F.xxhash64(word, *(F.get("words", at + n) for n in range(1, GRAM))))
    most = F.when(F.size("words") < WORDS_PER_EDIT, 0).otherwise(F.floor(F.size("words") / WORDS_PER_EDIT).cast("int") * GRAM + 1)
    return hashed.select("line", F.array_distinct(runs).alias("grams"), most.alias("most"))


def _small(rows: DataFrame) -> DataFrame:
    """Stored ``rows``, sent to every executor if they are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _common(grams: DataFrame, name: str) -> DataFrame:
    """``(gram, common)``: the runs that more than ``FEW_LINES`` of the lines have, by the count in one line of ``SAMPLE``."""
    sample = grams.where(F.pmod(F.xxhash64("line"), F.lit(SAMPLE)) == 0).select(F.explode_outer("grams").alias("gram"))
    counts = sample.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > FEW_LINES // SAMPLE)
    return materialize(counts.select("gram", F.lit(True).alias("common")), name)


def _meetings(lines: DataFrame) -> DataFrame:
    """``(gram, line)``: the runs of words under which two or more lines are indexed."""
    grams = _grams(lines)
    first = F.slice(F.sort_array("grams"), F.lit(1), F.col("most"))
    keys = grams.select("line", F.explode_outer(first).alias("gram")).where("gram IS NOT NULL")
    # lines with a common run are indexed again, so all that counts here is that they have one: they are dealt to many tasks
    keys = keys.join(_small(_common(grams, "common-grams")), "gram", "left")
    keys = keys.select(F.when(F.col("common"), F.pmod(F.xxhash64("line"), F.lit(SALTS))).otherwise(F.col("gram")).alias("gram"), "line")
    met = keys.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("gram")))
    crowded = F.col("gram").between(0, SALTS - 1) | (F.col("n") > FEW_LINES)
    met = materialize(met.where(crowded | (F.col("n") > 1)).select("gram", "line", crowded.alias("crowded")), "line-meetings")

    again = materialize(_grams(_only(lines, met.where("crowded").select("line").distinct())), "crowded-lines")
    late = again.select("line", F.explode_outer("grams").alias("gram")).join(_small(_common(again, "late-grams")), "gram")
    late = materialize(late.groupBy("line").agg(F.collect_list("gram").alias("late")), "late-grams-of-lines")
    ordered = again.join(late, "line", "left").withColumn("late", F.coalesce("late", F.array().cast("array<long>")))
    ordered = ordered.withColumn("grams", F.concat(F.sort_array(F.array_except("grams", "late")), F.sort_array("late")))
    moved = ordered.select("line", F.explode_outer(F.slice("grams", F.lit(1), F.col("most"))).alias("gram")).where("gram IS NOT NULL")
    moved = materialize(moved, "moved-grams")
    shared = materialize(moved.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"), "shared-grams")
    return met.where("NOT crowded").select("gram", "line").unionByName(moved.join(_small(shared), "gram").select("gram", "line"))


def _few_words_apart(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``b`` of those ``pairs`` (``a, b``) that are similar by their words.

    Each word becomes one character, by two hashes in turn, so that the edit
    distance of strings counts words.
    """
    pairs = materialize(pairs.distinct(), "word-pairs")

    def signs(seed: int) -> Column:
        def code(word: Column) -> Column:
            return F.lpad(F.hex(F.pmod(F.xxhash64(F.lit(seed), word), F.lit(50_000)) + 256), 4, "0")

        return F.decode(F.unhex(F.array_join(F.transform(_words(), code), "")), "UTF-16BE")

    named = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    texts = _only(lines, named).select("line", signs(0).alias("x"), signs(1).alias("y"))
    texts = materialize(texts, "words-to-compare")
    left, right = (texts.select(F.col("line").alias(c), F.col("x").alias(f"x_{c}"), F.col("y").alias(f"y_{c}")) for c in "ab")
    edits = f"cast(least(length(x_a), length(x_b)) div {WORDS_PER_EDIT} as int)"
    near = F.expr(f"levenshtein(x_a, x_b, {edits}) >= 0 AND levenshtein(y_a, y_b, {edits}) >= 0")
    return materialize(pairs.join(left, "a").join(right, "b").where(near).select("b").distinct(), "reworded-lines")


def reworded_lines(lines: DataFrame) -> DataFrame:
    """Those of the distinct ``lines`` (``line, content, first``) that are similar by their words to one with a smaller ``first``."""
    met = _meetings(lines)
    placed = _only(lines, met.select("line").distinct()).select("line", F.struct("first", "line", F.size(_words()).alias("words")).alias("at"))
    met = materialize(met.join(placed, "line").select("gram", "at"), "placed-meetings")

    def pairs(earlier: DataFrame, later: DataFrame) -> DataFrame:
        """The lines ``a`` and ``b`` that meet, less those whose numbers of words differ by too much."""
        both = earlier.select("gram", F.col("at").alias("a")).join(later.select("gram", F.col("at").alias("b")), "gram")
        edits = F.floor(F.least("a.words", "b.words") / WORDS_PER_EDIT)
        near = (F.col("a.first") < F.col("b.first")) & (F.abs(F.col("a.words") - F.col("b.words")) <= edits)
        return both.where(near).select(F.col("a.line").alias("a"), F.col("b.line").alias("b"))

    found = _few_words_apart(pairs(met.groupBy("gram").agg(F.min("at").alias("at")), met), lines)
    left = met.join(found.select(F.col("b").alias("found")), F.col("at.line") == F.col("found"), "left_anti")
    return found.unionByName(_few_words_apart(pairs(met, left), lines)).select(F.col("b").alias("line"))


def _only(lines: DataFrame, named: DataFrame) -> DataFrame:
    """``lines`` in ``named``; up to ``BROADCAST_ROWS`` names go to every executor, so that texts stay where they are."""
    named = materialize(named, "line-names")
    return lines.join(F.broadcast(named) if named.count() <= BROADCAST_ROWS else named, "line", "left_semi")


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\x0b\f\r"))


def _removed_places(docs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """``(row key, removed)``: the places, from 0, of the lines that each row of ``docs`` loses."""
    texts = docs.select(ROW_KEY, F.col("doc_id").cast("long"), F.split(F.col("text").cast("string"), "\n", -1).alias("lines"))
    places = texts.select(ROW_KEY, "doc_id", F.posexplode("lines").alias("place", "content")).withColumn("content", _trimmed(F.col("content")))
    hashes = F.xxhash64("content").alias("hash"), F.xxhash64(F.lit(1), "content").alias("hash2")
    places = places.where(F.char_length("content") >= min_chars).select(ROW_KEY, "doc_id", "place", *hashes)
    places = materialize(places, "line-places")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY, "place")
    origins = places.groupBy("hash", "hash2").agg(F.min(place).alias("first"))
    origins = materialize(origins.withColumn("line", F.monotonically_increasing_id()), "line-origins")
    # each text is read where it first stands, so that none need be moved to find equal ones
    new = origins.select(F.col("first").getField(ROW_KEY).alias(ROW_KEY), F.struct("line", "first.place").alias("new"))
    new = new.groupBy(ROW_KEY).agg(F.collect_list("new").alias("new"))
    new = F.broadcast(new) if origins.count() <= BROADCAST_ROWS else new
    distinct = texts.join(new, ROW_KEY).select(ROW_KEY, "doc_id", "lines", F.explode("new").alias("new")).withColumn("place", F.col("new.place"))
    distinct = distinct.select("new.line", place.alias("first"), _trimmed(F.get("lines", "place")).alias("content"))
    distinct = materialize(distinct.withColumn("length", F.char_length("content")), "distinct-lines")
    # an edited character changes two words at most, which longer lines may differ in anyway
    short = F.size(_words()) <= (2 * WORDS_PER_EDIT + 1) * max_edits
    pairs = materialize(similar_lines(distinct.where(short).select("line", "content", "length"), max_edits), "similar-lines")
    firsts = _only(distinct.select("line", "first"), pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct())
    a, b = (firsts.select(F.col("line").alias(c), F.col("first").alias(f"first_{c}")) for c in "ab")
    later = pairs.join(a, "a").join(b, "b").select(F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b")).alias("line"))
    later = materialize(later.unionByName(reworded_lines(distinct)).distinct(), "later-lines")
    known = origins.join(_small(later).withColumn("near", F.lit(True)), "line", "left")
    known = known.select("hash", "hash2", "near", F.col("first").getField(ROW_KEY).alias("row"), F.col("first.place").alias("at"))
    repeated = F.col("near") | (F.col(ROW_KEY) != F.col("row")) | (F.col("place") != F.col("at"))
    found = places.join(known, ["hash", "hash2"]).where(repeated)
    return materialize(found.groupBy(ROW_KEY).agg(F.collect_set("place").alias(_REMOVED)), "repeated-lines")


def without_repeated_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` (from ``with_row_key``) less their repeated lines, with one more column: how many each row lost."""
    removed = _removed_places(docs, max_edits, min_chars)
    if (removed.agg(F.sum(F.size(_REMOVED))).first()[0] or 0) <= BROADCAST_ROWS:
        removed = F.broadcast(removed)
    kept = F.filter(F.split(F.col("text").cast("string"), "\n", -1), lambda _, place: ~F.array_contains(_REMOVED, place))
    text = F.when(F.col(_REMOVED).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(removed, ROW_KEY, "left").withColumns({"text": text, _REMOVED: F.coalesce(F.size(_REMOVED), F.lit(0))})


def repeated_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per row ``doc_id``, how many lines it had and lost, and the text that is left."""
    rows = with_row_key(docs).select(ROW_KEY, "doc_id", "text")
    left = without_repeated_lines(rows, max_edits, min_chars)
    kept = F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0))
    # a text that lost all its lines is left empty, which is no line
    n_kept = F.when(F.col("text").isNull(), 0).when((F.col("text") == "") & (F.col(_REMOVED) > 0), 0).otherwise(kept)
    return left.select("doc_id", (n_kept + F.col(_REMOVED)).cast("long").alias("n_lines"), F.col(_REMOVED).cast("long").alias("n_removed"), "text")


def clean_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with its own columns, less repeated lines and less the rows that had nothing else.

    A column ``n_chars`` is brought up to date where lines were removed.
    """
    left = without_repeated_lines(with_row_key(docs), max_edits, min_chars)
    left = left.where((F.col(_REMOVED) == 0) | (F.trim("text", F.lit(" \t\n\x0b\f\r")) != ""))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col(_REMOVED) > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)
