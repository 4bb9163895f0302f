"""Removing lines that other documents, or the same one, already hold up to a few edits.

The longer a line, the more edits it may differ by.  Of k + 1 segments of a line, counted from both ends,
one stands unchanged in any line within k edits, and has moved by no more places than there are segments before it
on its side.  Each line is indexed by its own segments and probes the index with the substrings that such
a segment can have become; lines with equal keys meet, and an edit distance confirms them.  Tables that may be broadcast are written first, so
that Spark knows their size.
Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpace.llm.components import connected_components
from roadpace.llm.words import WORD_CHARACTER, bind
from roadpace.session import reliable_checkpoint

#: A line may differ by one edit for every so many characters, up to a number: the keys of a line grow with its square.
CHARACTERS_PER_EDIT, MOST_EDITS, SHORTEST = 20, 5, 20
#: Up to so many characters Spark's own edit distance is faster; its time grows with the square of the length.
PLAIN_CHARACTERS = 4000
#: Frequent letters, by whose counts most unlike lines are told apart.
LETTERS = "eainrts"
#: From this length on, a segment that may have moved is known by most of it, from its first word on: the same words are then found wherever it is looked for.
LONG_SEGMENT = 32
#: Lines with so many exact copies are compared once, not once for each copy.
MANY_COPIES = 100


def allowed_edits(length: Column) -> Column:
    """How many edits a line of this length may differ by from a longer one."""
    return F.least(F.floor(length / CHARACTERS_PER_EDIT), F.lit(MOST_EDITS)).cast("int")


def least_length(length: Column) -> Column:
    """The length by which a line is cut: lines of similar length, which may differ by equally many edits, are cut alike."""
    return F.when(length < 2 * CHARACTERS_PER_EDIT, length).otherwise(length - length % CHARACTERS_PER_EDIT)


def letter_counts(line: Column) -> Column:
    """How often frequent letters occur, modulo eight, in four bits each.

    The bits are cut from a row of ones between zeros, so counts that differ by one differ in one bit.  An edit, or one more character at an end and one less at the other, thus
    changes at most two bits.
    """
    def with_count(codes: Column, letter: Column) -> Column:
        count = (F.octet_length(line) - F.octet_length(F.replace(line, letter, F.lit("")))) % 8
        return codes * 16 + F.call_function("shiftright", F.lit(0b11110000), count).bitwiseAND(15)

    return F.aggregate(F.array(*map(F.lit, LETTERS)), F.lit(0), with_count)


def with_segment_keys(lines: DataFrame) -> DataFrame:
    """``key``, ``id`` and ``traits`` of ``lines``: a row for each of a line's segments, and for each place where one of another line may be found.

    If each of the first i segments from one end holds an edit and the next one none, that one moves by at most i places; were there no such
    segment from either end, there would be more edits than allowed.  Two lines that are near enough thus have a key in common that is a segment of
    the shorter one's own.  Longer lines look for it as well by the cut of the next shorter ones.

    Of a long segment that may have moved, three quarters stand for it, from the first space on if that leaves enough.  Most places where it may be found then give
    the same text, which is written once.

    ``traits`` is odd for a line's own segment, and its second bit tells whether the segment is counted from the end.  Three more bits hold the allowed edits, the others the
    letter counts of the line's beginning and end, as far as segments are counted from there.
    """
    length = F.length("line")
    shorter = least_length(length - allowed_edits(length - allowed_edits(length)))
    size = lambda least: F.floor(least / (allowed_edits(least) + 1)).cast("int")
    cut = lambda least, own: F.struct(least.alias("least"), size(least).alias("size"), allowed_edits(least).alias("edits"), F.lit(own).alias("own"))
    cuts = F.array(cut(least_length(length), 1), F.when(shorter < least_length(length), cut(shorter, 0)))
    lines = lines.select("id", "line", F.explode(cuts).alias("cut")).filter("cut is not null").select("id", "line", "cut.*")
    lines = lines.select("*", F.expr("substr(line, 1, size * (edits div 2 + 1))").alias("beginning"), F.expr("right(line, size * ((edits + 1) div 2))").alias("end"))
    traits = (letter_counts(F.col("beginning")).cast("long") * (1 << 4 * len(LETTERS)) + letter_counts(F.col("end"))) * 32 + F.col("edits") * 4
    # A row for each segment, then for each place: one short expression for all of them runs much faster than a long one for each.
    lines = lines.select("id", "line", "least", "size", "edits", "own", traits.alias("traits"))
    lines = lines.select("*", F.explode(F.sequence(F.lit(0), "edits")).alias("segment"))
    lines = lines.withColumn("before", F.expr("int(segment div 2)")).withColumn("from_end", F.col("segment") % 2)
    begin = F.when(F.col("from_end") == 1, F.length("line") - F.col("size") * (F.col("before") + 1)).otherwise(F.col("size") * F.col("before"))
    around = F.col("line").substr(begin - F.col("before") + 1, F.col("size") + 2 * F.col("before"))
    spare = F.when((F.col("before") > 0) & (F.col("size") >= LONG_SEGMENT), F.expr("int(size div 4)")).otherwise(0)
    lines = lines.select("id", "least", "size", "own", "segment", "before", (F.col("traits") + 2 * F.col("from_end")).alias("traits"), around.alias("around"), spare.alias("spare"))
    lines = lines.select("*", F.explode(F.sequence(-F.col("before"), F.col("before"))).alias("shift"))

    first = F.col("shift") + F.col("before") + 1
    lines = lines.withColumn("first", first).withColumn("space", F.call_function("locate", F.lit(" "), F.col("around"), first))
    # The place before this one leads to the same space, unless it is one itself.
    known = (F.col("space") >= F.col("first")) & (F.col("space") <= F.col("first") + F.col("spare") - 2) & (F.col("around").substr(F.col("first") - 1, F.lit(1)) != " ")
    lines = lines.filter((F.col("shift") == -F.col("before")) | ~known)
    start = F.when((F.col("space") >= F.col("first")) & (F.col("space") < F.col("first") + F.col("spare")), F.col("space")).otherwise(F.col("first"))
    lines = lines.withColumn("start", start)
    found = F.xxhash64("least", "segment", F.col("around").substr(F.col("start"), F.col("size") - F.col("spare")))
    own = F.when((F.col("shift") <= 0) & (F.col("start") > F.col("before")), F.col("own")).otherwise(0)
    return lines.select(F.shiftright(found, 16).alias("key"), "id", (F.col("traits") + own).alias("traits"))


def is_own(traits: Column) -> Column:
    """Whether a key is a segment of the line's own."""
    return traits % 2 == 1


def may_be_near(a: Column, b: Column) -> Column:
    """False for lines with a common key whose letter counts differ by more than the allowed edits can change.

    They needn't be found by this key if there are more than half of the edits on the side from which the segment is counted: then one on the other side is unchanged.
    """
    bits, differ = 4 * len(LETTERS), F.shiftright(a.bitwiseXOR(b), 5)
    beginning, end = F.bit_count(F.shiftright(differ, bits)), F.bit_count(differ.bitwiseAND((1 << bits) - 1))
    edits, from_end = F.shiftright(a, 2).bitwiseAND(7), F.shiftright(a, 1) % 2 == 1
    near_side = F.when(from_end, end <= F.floor((edits - 1) / 2) * 2).otherwise(beginning <= F.floor(edits / 2) * 2)
    return near_side & (beginning + end <= edits * 2)


def common_start(a: Column, b: Column) -> Column:
    """How many characters two texts have in common from the start, by halving steps; texts over a billion characters may have more."""
    steps = F.transform(F.sequence(F.lit(29), F.lit(0)), lambda i: F.pow(F.lit(2), i).cast("int"))
    longer = lambda n, step: F.when((n + step <= F.length(a)) & (a.substr(F.lit(1), n + step) == b.substr(F.lit(1), n + step)), n + step).otherwise(n)
    return F.aggregate(steps, F.lit(0), longer)


def within_edits(a: Column, b: Column, allowed: Column | int, edits: int = MOST_EDITS) -> Column:
    """Whether at most ``allowed`` characters, ``edits`` or fewer, must be put in, left out or replaced to turn one text into the other.

    What both begin and end with is cut off first.  Of long texts, bit d of vector e tells whether the first j + d - ``edits`` characters of ``a`` become the first j of ``b``
    with e edits; each further character of ``b`` updates all diagonals at once.
    """
    band = (1 << (2 * edits + 1)) - 1
    bit = lambda d: F.lit(1 << d).cast("long")
    begin = F.array(*[F.lit(sum(1 << (edits + i) for i in range(e + 1))).cast("long") for e in range(edits + 1)])

    def compare(x: Column, y: Column) -> Column:
        def advance(state: Column, j: Column) -> Column:
            equal = sum((F.when(F.get(x, j + d - edits) == F.get(y, j), bit(d)).otherwise(0) for d in range(2 * edits + 1)), F.lit(0).cast("long"))

            def vectors(same: Column) -> Column:
                new = [F.get(state, F.lit(0)).bitwiseAND(same)]
                for e in range(1, edits + 1):
                    fewer = F.get(state, F.lit(e - 1))
                    new.append(F.get(state, F.lit(e)).bitwiseAND(same).bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1))
                               .bitwiseOR(F.shiftleft(new[e - 1], 1)).bitwiseAND(F.lit(band).cast("long")))
                return F.array(*new)

            return bind(equal, vectors)

        last = F.get(F.aggregate(F.sequence(F.lit(0), F.size(y) - 1), begin, advance), allowed)
        ends = [F.when(F.size(x) - F.size(y) + edits == d, bit(d)) for d in range(2 * edits + 1)]
        return last.bitwiseAND(F.coalesce(*ends)) != 0

    def middles(x: Column, y: Column) -> Column:
        most, least = F.greatest(F.length(x), F.length(y)), F.least(F.length(x), F.length(y))
        characters = lambda t: F.split(t, "")
        return (
            F.when(least == 0, most <= allowed).when(most <= PLAIN_CHARACTERS, F.levenshtein(x, y, edits).between(0, allowed))
            .otherwise(bind(characters(x), lambda x: bind(characters(y), lambda y: compare(x, y))))
        )

    def trimmed(x: Column, y: Column, then) -> Column:
        cut = lambda t, n: t.substr(n + 1, F.length(t))
        return bind(common_start(x, y), lambda n: bind(F.reverse(cut(x, n)), lambda x: bind(F.reverse(cut(y, n)), lambda y: then(x, y))))

    allowed = F.lit(allowed) if isinstance(allowed, int) else allowed
    near = F.abs(F.length(a) - F.length(b)) <= allowed
    return F.when(near, trimmed(a, b, lambda x, y: trimmed(x, y, middles))).otherwise(False)


def lines_of(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` (from 0 on) and ``line`` of every line with a word."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("n", "line"))
    return lines.filter((F.length("line") >= SHORTEST) & F.col("line").rlike(WORD_CHARACTER))


def may_have_id(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` with ``_met``, which is false only if ``doc_id`` is not in ``ids``.

    A bitmap with eight bits for each id is small enough to be sent to all tasks, so that only the texts which are likely to be needed are shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(8 * ids.count() + 1)) + 1
    bits = ids.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.col("_bits").substr(F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    met = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    return documents.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_bucket", "left").withColumn("_met", met).drop("_bucket", "_bits")


def near_lines(documents: DataFrame, lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``: ids in ``lines``) whose texts are within the allowed edits."""
    pairs = reliable_checkpoint(pairs.distinct(), "line-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = reliable_checkpoint(lines.join(ids, "id").groupBy("id").agg(F.min(F.struct("doc_id", "n")).alias("first")).select("id", "first.*"), "lines-to-compare")
    texts = lines_of(may_have_id(documents, wanted.select("doc_id").distinct()).filter("_met")).join(wanted, ["doc_id", "n"]).select("id", "line")
    texts = reliable_checkpoint(texts.dropDuplicates(["id"]), "line-texts")
    near = within_edits(F.col("line_a"), F.col("line_b"), allowed_edits(F.least(F.length("line_a"), F.length("line_b"))))
    return pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b").filter(near).select("a", "b")


def line_groups(documents: DataFrame, lines: DataFrame, keyed: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the lines that are linked to others by being within the allowed edits.

    ``lines`` has the place of every ``id``, ``keyed`` the rows of :func:`with_segment_keys`.  Each line is first compared with one other, the first of those that
    have one of its keys as a segment of their own.  That links most copies of a line, however many there are; lines with a common key that are still in different groups are then compared with each other.
    """
    same_key = Window.partitionBy("key")
    first = F.min(F.when(is_own(F.col("traits")), F.struct("id", "traits"))).over(same_key).alias("first")
    met = keyed.select("*", first, F.count("*").over(same_key).alias("members")).filter("members > 1 and first is not null")
    met = reliable_checkpoint(met.select("key", "id", "traits", F.col("first.id").alias("a"), F.col("first.traits").alias("first")), "lines-by-segment")
    likely = met.filter((F.col("id") != F.col("a")) & may_be_near(F.col("traits"), F.col("first")))
    near = near_lines(documents, lines, likely.groupBy(F.col("id").alias("b")).agg(F.min("a").alias("a")).select("a", "b"))
    groups = reliable_checkpoint(with_first(connected_components(near)), "line-groups")

    several = met.select("key", "id", "traits").distinct()
    grouped = several.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    a, b = grouped.alias("a"), grouped.alias("b")
    apart = (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component")) & (is_own(F.col("a.traits")) | is_own(F.col("b.traits")))
    others = a.join(b, apart & may_be_near(F.col("a.traits"), F.col("b.traits"))).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    return with_first(connected_components(groups.toDF("a", "b").union(near_lines(documents, lines, others))))


def with_first(components: DataFrame) -> DataFrame:
    """``components`` with a row for the smallest id of each as well."""
    return components.union(components.select("component", "component").distinct())


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``n`` of every line of at least 20 characters that repeats an earlier one up to a few edits.

    The shorter of two lines allows one edit for every 20 characters, up to five.  Lines linked by such steps form a group, of which the first by ``doc_id`` and place stays.
    """
    every = lines_of(documents).withColumn("id", F.xxhash64("line"))
    lines = reliable_checkpoint(every.select("doc_id", "n", "id"), "lines")
    copied = lines.groupBy("id").agg(F.min(F.struct("doc_id", "n")).alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    copied = reliable_checkpoint(copied, "copied-lines")
    many = reliable_checkpoint(copied.filter(F.col("copies") >= MANY_COPIES).select("id", "first"), "frequent-lines")
    compared = every.join(F.broadcast(many), "id", "left").filter(F.col("first").isNull() | (F.col("first") == F.struct("doc_id", "n")))
    groups = line_groups(documents, lines, with_segment_keys(compared))
    groups = reliable_checkpoint(groups.join(copied.select("id"), "id", "full").select("id", F.coalesce("component", "id").alias("component")), "groups")
    members = reliable_checkpoint(lines.join(groups, "id").select("doc_id", "n", "component"), "group-members")
    earliest = members.groupBy("component").agg(F.min(F.struct("doc_id", "n")).alias("stays"))
    return members.join(reliable_checkpoint(earliest, "lines-that-stay"), "component").filter(F.struct("doc_id", "n") != F.col("stays")).select("doc_id", "n")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the lines that :func:`repeated_lines` finds, and how many each lost as ``n_removed``.

    Shorter lines and lines without a word stay.  A document whose lines all occur earlier keeps its row,
    with an empty text; a null text stays null.  Rows that share a ``doc_id`` are read as one document's: what
    goes from one goes from all.  ``n_chars``, where there is one, is counted anew; a column named
    ``n_removed`` is replaced.
    """
    given = [c for c in documents.columns if c != "n_removed"]
    gone = reliable_checkpoint(repeated_lines(documents).groupBy("doc_id").agg(F.collect_set("n").alias("_gone")), "repeated-lines")
    lines = F.split("text", "\n")
    stays = bind(lines, lambda all_lines: F.array_join(F.transform(
        F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("_gone"))), lambda n: F.get(all_lines, n)), "\n"))
    marked = may_have_id(documents, gone.select("doc_id"))
    left = marked.filter("_met").join(gone.withColumnRenamed("doc_id", "_doc_id"), F.col("doc_id") == F.col("_doc_id"), "left")
    left = left.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(stays))
    left = left.unionByName(marked.filter("not _met"), allowMissingColumns=True)
    if "n_chars" in given:
        left = left.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return left.select(*[F.col(f"`{c}`") for c in given], F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier one up to a few edits, and how many it lost."""
    return without_repeated_lines(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
