"""Repeated lines across documents, also with small edits, in DataFrame operations only.

Two lines within ``EDITS`` edits of each other, cut into one segment more than that, share
at least one segment. So each distinct line is indexed by its segments, and looks up the
substrings of its own that could be such a segment of a line as long or slightly shorter.
Pairs that meet, and whose letter counts allow it, are verified by a banded edit distance that
keeps the band of the alignment in the bits of one number for each count of edits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isoterma.llm.grouping import saved, with_keys

#: Edits (a character inserted, deleted or replaced) between lines that count as the same.
EDITS = 2
#: Shorter lines can be a few edits apart by chance; of them only exact repeats count.
LEAST_CHARS = 30
#: Letters that are counted to rule out pairs early, and letters of which only odd or even is kept.
LETTERS, RARE_LETTERS = "enatirho", "sdlucmfywgpbvkxqjz"
#: Characters after the first difference that rule out most pairs.
FIRST_CHARS = 16

_BAND = (1 << (2 * EDITS + 1)) - 1
_LAST = (1 << 63) - 1


def _states(left: Column, right: Column) -> Column:
    """State of the automaton for ``EDITS`` edits after all characters of ``right``.

    Bit ``b`` says that the first ``i`` characters of ``right`` match the first
    ``i + b - EDITS`` of ``left`` with at most so many edits. Both are arrays of characters.
    """

    def matches(i: Column) -> Column:
        bits = [F.when(F.get(left, i + (k - EDITS)) == F.get(right, i), F.lit(1 << k)).otherwise(0) for k in range(2 * EDITS + 1)]
        return sum(bits[1:], bits[0])

    def step(state: Column, match: Column) -> Column:
        rows = [state["e0"].bitwiseAND(match)]
        for d in range(1, EDITS + 1):
            before = state[f"e{d - 1}"]
            kept = state[f"e{d}"].bitwiseAND(match)
            edited = before.bitwiseOR(F.shiftright(before, 1)).bitwiseOR(F.shiftleft(rows[-1], 1))
            rows.append(kept.bitwiseOR(edited).bitwiseAND(F.lit(_BAND)))
        return F.struct(*(r.alias(f"e{d}") for d, r in enumerate(rows)))

    start = F.struct(*(F.lit(sum(1 << (EDITS + j) for j in range(d + 1))).alias(f"e{d}") for d in range(EDITS + 1)))
    places = F.when(F.size(right) > 0, F.sequence(F.lit(0), F.size(right) - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(F.transform(places, matches), start, step, lambda s: s[f"e{EDITS}"])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once, not at each place that names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def within_edits(left: Column, right: Column) -> Column:
    """Whether two strings are at most ``EDITS`` edits apart.

    The automaton starts where the strings begin to differ. It first runs over a few
    characters, where most pairs that are further apart end already.
    """

    def end(s: Column) -> Column:
        apart = F.size(s["a"]) - F.size(s["b"])
        near = _once(F.struct(F.slice(s["a"], 1, FIRST_CHARS + EDITS).alias("a"), F.slice(s["b"], 1, FIRST_CHARS).alias("b")), lambda t: _states(t["a"], t["b"]))
        bit = F.call_function("shiftright", _states(s["a"], s["b"]), apart + EDITS).bitwiseAND(F.lit(1))
        return F.when(near == 0, F.lit(False)).otherwise(bit == 1)

    def differing(s: Column) -> Column:
        first = F.array_position(F.zip_with(s["a"], s["b"], lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")

        def rest(name: str, n: Column) -> Column:
            return F.slice(s[name], n, F.size(s[name])).alias(name)

        return _once(first, lambda n: F.when(n == 0, F.lit(True)).otherwise(_once(F.struct(rest("a", n), rest("b", n)), end)))

    characters = F.struct(F.split(left, "").alias("a"), F.split(right, "").alias("b"))
    return F.when(F.abs(F.length(left) - F.length(right)) <= EDITS, _once(characters, differing)).otherwise(F.lit(False))


def _letter_counts(line: Column) -> Column:
    """Counts of ``LETTERS``, modulo 32, and after them one bit for each of ``RARE_LETTERS``, in one number."""

    def count(letter: str) -> Column:
        return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter)))).cast("long")

    packed = F.lit(0).cast("long")
    for i, c in enumerate(LETTERS):
        packed = packed.bitwiseOR(F.shiftleft(count(c).bitwiseAND(F.lit(31)), 5 * i))
    for i, c in enumerate(RARE_LETTERS, 5 * len(LETTERS)):
        packed = packed.bitwiseOR(F.shiftleft(count(c).bitwiseAND(F.lit(1)), i))
    return packed


def _counts_apart(left: Column, right: Column) -> Column:
    """A lower bound on the differences between letter counts; each edit changes those by 2 at most."""
    total = F.bit_count(F.shiftright(left.bitwiseXOR(right), 5 * len(LETTERS)))
    for i in range(len(LETTERS)):
        difference = F.shiftright(left, 5 * i).bitwiseAND(F.lit(31)) - F.shiftright(right, 5 * i).bitwiseAND(F.lit(31))
        apart = F.abs(difference)
        total = total + F.least(apart, 32 - apart)
    return total


def _segments(size: Column, number: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a segment of a line of a given length; later segments take the remainder."""
    short = F.floor(size / (EDITS + 1)).cast("int")
    longer = size - short * (EDITS + 1)
    before = EDITS + 1 - longer
    return short * number + F.greatest(F.lit(0), number - before), short + (F.lit(number) >= before).cast("int")


def similar_lines(lines: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of keys of ``lines(key, line)`` whose different lines are within ``EDITS`` edits, ``a < b``.

    Lines with different digits are different lines, as in logs, tables and lists. A key stands for one line and may occur in many rows.
    """
    size = F.length("line")

    def entry(size: Column, number: int, start: Column) -> Column:
        _, length = _segments(size, number)
        return F.xxhash64(size, F.lit(number), F.substring(F.col("line"), start + 1, length))

    # A line's own segments come first, then substrings that may be segments of other lines, as long or shorter.
    entries = [entry(size, i, _segments(size, i)[0]) for i in range(EDITS + 1)]
    as_long = 0
    for shorter in range(EDITS + 1):
        for i in range(EDITS + 1):
            start, _ = _segments(size - shorter, i)
            for shift in range(max(-i, shorter - (EDITS - i)), min(i, shorter + (EDITS - i)) + 1):
                if shorter or shift:
                    entries.append(F.when((start + shift >= 0) & (size - shorter >= LEAST_CHARS), entry(size - shorter, i, start + shift)))
        as_long = as_long or len(entries)
    names = [f"entry_{i}" for i in range(len(entries))]
    hashed = saved(lines.select("key", *(e.alias(n) for e, n in zip(entries, names, strict=True))).distinct())
    entered = hashed.select("key", F.posexplode(F.array(*names)).alias("number", "segment")).where("segment is not null")
    own = F.col("number") <= EDITS
    # Most lines share no segment with another; only the others' texts are read again.
    shared = entered.groupBy("segment").agg(F.min("key").alias("least"), F.max("key").alias("most"), F.max(own).alias("own"))
    shared = saved(shared.where("own and least < most").select("segment"))
    members = saved(with_keys(entered, shared, "segment"))
    texts = saved(with_keys(lines.select("key", "line"), saved(members.select("key").distinct()), "key").distinct())
    members = members.join(texts.select("key", _letter_counts(F.col("line")).alias("counts")), "key")
    index = members.where(own).select("segment", F.col("key").alias("a"), F.col("counts").alias("counts_a"))
    probe = members.select("segment", F.col("key").alias("b"), F.col("counts").alias("counts_b"), (F.col("number") >= as_long).alias("shorter"))
    # Lines of one length would meet from both sides; one is enough.
    once = (F.col("a") < F.col("b")) | (F.col("shorter") & (F.col("a") != F.col("b")))
    met = index.join(probe, (index["segment"] == probe["segment"]) & once & (_counts_apart(F.col("counts_a"), F.col("counts_b")) <= 2 * EDITS))
    pairs = saved(met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    pairs = pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("line_a")), "a")
    pairs = pairs.join(texts.select(F.col("key").alias("b"), F.col("line").alias("line_b")), "b")
    same_digits = F.regexp_replace("line_a", "[^0-9]", "") == F.regexp_replace("line_b", "[^0-9]", "")
    return pairs.where(same_digits & within_edits(F.col("line_a"), F.col("line_b"))).select("a", "b")


def leaving_lines(pairs: DataFrame) -> DataFrame:
    """``(key)`` of the lines to drop, so that each has a similar line that stays and no two that stay are similar.

    Takes pairs ``a < b`` of similar lines. The smaller key of a pair is preferred; keys are hashes, so the order is
    random, and few rounds decide all lines. In each, a line without a better undecided neighbour stays, and its
    neighbours go.
    """
    undecided, gone = pairs, None
    while not undecided.isEmpty():
        worse = undecided.select(F.col("b").alias("a")).distinct()
        leaving = saved(undecided.join(worse, "a", "left_anti").select(F.col("b").alias("key")).distinct())
        gone = leaving if gone is None else gone.unionByName(leaving)
        left = undecided.join(leaving.withColumnRenamed("key", "a"), "a", "left_anti")
        undecided = saved(left.join(leaving.withColumnRenamed("key", "b"), "b", "left_anti").select("a", "b"))
    return pairs.select(F.col("a").alias("key")).limit(0) if gone is None else gone


def repeated_lines(docs: DataFrame) -> DataFrame:
    """For every document, the lines that stay elsewhere, in the same words or with small edits.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``text_hash``, ``n_lines`` and ``repeated``, the places (from 0) of the repeated lines in
    order. Documents are ordered by id, those without one last. A line stays in the first
    document that has it, there in its first place, unless it leaves for a similar line. A
    line only leaves for one that stays. Lines under ``LEAST_CHARS`` characters are similar to
    equal ones only, and blank lines always stay. Null texts have no lines. Rows that repeat an
    id count as one document.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    rows = docs.select(order.alias("id"), F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
    placed = rows.select("id", "text_hash", F.posexplode("lines").alias("place", "line")).where(F.col("line").rlike(r"\S"))
    placed = placed.withColumn("key", F.xxhash64("line"))
    distinct = saved(placed.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")))
    pairs = saved(similar_lines(placed.select("key", "line").where(F.length("line") >= LEAST_CHARS)))
    gone = leaving_lines(pairs).withColumn("stays_in", F.lit(None).cast("long"))
    several = distinct.where("n > 1").select("key", F.col("first").alias("stays_in"))
    known = several.unionByName(gone).groupBy("key").agg(F.min("stays_in").alias("stays_in"), F.count("stays_in").alias("x"), F.count("*").alias("y"))
    known = known.select("key", F.when(F.col("x") == F.col("y"), F.col("stays_in")).alias("stays_in"))
    found = placed.select("id", "text_hash", "place", "key").join(known, "key")
    by_line = found.groupBy("id", "text_hash", "key").agg(F.array_sort(F.collect_set("place")).alias("places"), F.min("stays_in").alias("stays_in"))
    leaving = F.when(F.col("stays_in") == F.col("id"), F.slice("places", F.lit(2), F.greatest(F.size("places"), F.lit(1)))).otherwise(F.col("places"))
    by_text = by_line.groupBy("id", "text_hash").agg(F.array_sort(F.flatten(F.collect_list(leaving))).alias("repeated"))
    every = rows.select("id", "text_hash", F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"))
    return every.join(by_text, ["id", "text_hash"], "left").select(
        F.nullif("id", F.lit(_LAST)).alias("doc_id"),
        "text_hash",
        F.greatest("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"),
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without their repeated lines; documents of nothing else go.

    All columns stay; ``n_chars`` is brought up to date where there is one.
    """
    found = repeated_lines(docs).where(F.size("repeated") > 0).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    joined = rows.join(found, rows["id"].eqNullSafe(found["doc_id"]) & (rows["hash"] == found["text_hash"]), "left")
    joined = joined.where("repeated is null or size(repeated) < n_lines")
    staying = F.array_except(F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1), "repeated")
    left = _once(F.split("row.text", "\n"), lambda lines: F.array_join(F.transform(staying, lambda i: F.get(lines, i)), "\n"))
    row = F.col("row").withField("text", F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(left))
    shortened = joined.select(row.alias("row")).select("row.*")
    if "n_chars" in docs.columns:
        shortened = shortened.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shortened.select(docs.columns)


def document_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated lines of every document of the ``documents`` table."""
    return repeated_lines(spark.read.parquet(f"{tables}/documents.parquet")).drop("text_hash")
