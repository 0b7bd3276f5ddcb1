"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup sketch: a few cells, each with the number and the
exclusive-or of the paragraph digests hashed to it. Subtracting two sketches cancels what the
versions share. A cell left with a single digest gives it away; taking that digest out of its
other cells uncovers more, until all differing digests are known. All of it is column
expressions, so no row leaves the JVM and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lines, cut at ends of sentences, so that a long one-line text has several parts too.
PARAGRAPH_END = r"\n|(?<=[.!?])\s+"
DIGEST_BITS = 48  # the 16 bits above them check the digest
SHIFTS = (0, 16, 32)  # each table of cells looks at other bits of a digest, and holds it once
WIDTH = 8  # cells of a table in a fingerprint
WIDTHS = (8, 16, 32, 64, 128, 256, 512, 1024)  # tried in turn for a group of paragraphs
GROUP = 8  # paragraphs of both versions in a group, on average

CELL = "struct<n:int,digests:bigint>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def check_bits(digest: Column) -> Column:
    return F.shiftleft(F.pmod(F.hash(digest), F.lit(1 << 16)).cast("bigint"), DIGEST_BITS)


def paragraph_digests(text: Column) -> Column:
    """Different digests of a text's paragraphs; white space around them is ignored, and blank ones too."""
    paragraphs = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: F.trim(p)), lambda p: p != "")
    hashes = F.transform(paragraphs, lambda p: F.xxhash64(p).bitwiseAND(F.lit((1 << DIGEST_BITS) - 1)))
    return F.array_distinct(F.transform(hashes, lambda h: h.bitwiseOR(check_bits(h))))


def place_of(digest: Column, shift: Column | int, width: Column) -> Column:
    """Cell of a digest in the table that looks at its bits from ``shift`` on; widths are powers of 2."""
    return F.call_function("shiftright", digest, F.lit(shift)).bitwiseAND((width - 1).cast("bigint"))


def sketch(digests: Column, width: Column) -> Column:
    """Cells of a set of digests, table after table."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("digests")).cast(CELL)

    def cell(shift: Column, place: Column) -> Column:
        return F.aggregate(digests, empty, lambda c, d: F.when(place_of(d, shift, width) == place, F.struct(
            (c.n + 1).alias("n"), c.digests.bitwiseXOR(d).alias("digests"))).otherwise(c))

    places = F.sequence(F.lit(0).cast("bigint"), (width - 1).cast("bigint"))
    return F.flatten(F.transform(F.array(*map(F.lit, SHIFTS)), lambda shift: F.transform(places, lambda place: cell(shift, place))))


def subtracted(cells: Column, others: Column) -> Column:
    return F.zip_with(cells, others, lambda a, b: F.struct(
        (a.n - b.n).alias("n"), a.digests.bitwiseXOR(b.digests).alias("digests")))


def peeled(cells: Column, width: Column, most: Column) -> Column:
    """The digests left in subtracted sketches, ``most`` at most, or null if they can't all be told."""

    def is_single(c: Column) -> Column:
        digest = c.digests.bitwiseAND(F.lit((1 << DIGEST_BITS) - 1))
        return (F.abs(c.n) == 1) & (digest.bitwiseOR(check_bits(digest)) == c.digests)

    def step(state: Column, _: Column) -> Column:
        def without(single: Column) -> Column:
            return let(F.array(*[
                (place_of(single.digests, shift, width) + width * table).cast("int") for table, shift in enumerate(SHIFTS)]), lambda places: F.struct(
                F.transform(state.cells, lambda c, i: F.when(F.array_contains(places, i), F.struct(
                    (c.n - single.n).alias("n"), c.digests.bitwiseXOR(single.digests).alias("digests"))).otherwise(c)).alias("cells"),
                F.concat(state.found, F.array(single.digests)).alias("found")))

        return let(F.get(F.filter(state.cells, is_single), F.lit(0)),
                   lambda single: F.when(single.isNull(), state).otherwise(without(single)))

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(F.sequence(F.lit(0), most), start, step, lambda state: F.when(
        F.forall(state.cells, lambda c: (c.n == 0) & (c.digests == 0)), state.found))


def fixed_sketch(digests: Column) -> Column:
    """The sketch that a fingerprint writes, of the same size for every text."""
    return sketch(digests, F.lit(WIDTH))


def differing_digests(ours: Column, theirs: Column, our_cells: Column, their_cells: Column) -> Column:
    """Digests that only one of two sets has, from the sets and their fixed-size sketches.

    The fixed-size sketches are tried first. If too much differs for them, both sets are
    dealt into small groups by digest, and each group is sketched anew, larger after every
    failure. The work so grows with the number of paragraphs, also for very long texts. A group
    that fails in the largest sketch is compared as it is.
    """
    width = F.lit(WIDTH)
    small = peeled(subtracted(our_cells, their_cells), width, F.lit(WIDTH * len(SHIFTS) // 2))

    def dealt(pairs: Column, ways: Column, shift: int) -> Column:
        """Each pair of sets split ``ways`` ways by some bits of the digests."""
        def part(digests: Column, i: Column) -> Column:
            return F.filter(digests, lambda d: F.pmod(F.shiftright(d, shift), ways.cast("bigint")) == i)
        return F.flatten(F.transform(pairs, lambda p: F.transform(F.sequence(F.lit(0), ways - 1), lambda i: F.struct(
            part(p.ours, i).alias("ours"), part(p.theirs, i).alias("theirs")))))

    def group_digests(pair: Column) -> Column:
        found = F.aggregate(F.array(*map(F.lit, WIDTHS)), F.lit(None).cast("array<bigint>"), lambda found, w: F.coalesce(
            found, peeled(subtracted(sketch(pair.ours, w), sketch(pair.theirs, w)), w, F.size(pair.ours) + F.size(pair.theirs))))
        return F.coalesce(found, F.concat(F.array_except(pair.ours, pair.theirs), F.array_except(pair.theirs, pair.ours)))

    groups = F.sqrt((F.size(ours) + F.size(theirs)) / GROUP)  # two deals of so many ways
    whole = F.array(F.struct(ours.alias("ours"), theirs.alias("theirs")))
    large = let(F.ceil(groups).cast("int"), lambda ways: F.flatten(F.transform(dealt(dealt(whole, ways, 5), ways, 21), group_digests)))
    return F.coalesce(small, large)


def likeness(ours: Column, theirs: Column, our_cells: Column, their_cells: Column) -> Column:
    """Share of common paragraphs among all of two versions; 1 if both have none."""
    both = F.size(ours) + F.size(theirs)
    return let(F.size(differing_digests(ours, theirs, our_cells, their_cells)), lambda apart: F.when(both == 0, 1.0).otherwise((both - apart) / (both + apart)))


def fingerprint(cells: Column) -> Column:
    """A fixed-size sketch as hex text: for each cell its count (a byte) and digests."""
    return F.array_join(F.transform(cells, lambda c: F.concat(
        F.lpad(F.hex(F.pmod(c.n, F.lit(256))), 2, "0"), F.lpad(F.hex(c.digests), 16, "0"))), "")
