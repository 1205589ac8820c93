"""Document fingerprints as Merkle trees, in built-in functions only.

A document's sections end at blank lines. A section's paragraphs are its sentences or
lines, cut where they run over about a hundred characters. Each paragraph has a hash, a
section has the hash of its paragraphs' hashes, and the root is the hash of the sections'.
So equal roots mean equal texts, and where two trees differ, the paths down to the
differing hashes name the edited paragraphs.

A tree is a column of type array<array<bigint>>: the paragraph hashes of each section.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 96 characters without an end mark, then end marks or one more character, so that
# the paragraphs of a text always add up to the text.
_PARAGRAPH = r"(?s)[^.!?\n]{0,96}(?:[.!?\n]{1,32}|.)"


def merkle_tree(text) -> Column:
    """The tree of a text column; a null or empty text has no section."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    sections = F.when(text != "", F.split(text, r"(?<=\n\n)(?!\n)")).otherwise(F.array().cast("array<string>"))
    sections = F.filter(sections, lambda s: s != "")
    return F.transform(sections, lambda s: F.transform(F.regexp_extract_all(s, F.lit(_PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def section_hashes(tree) -> Column:
    return F.transform(tree, lambda s: F.xxhash64(s))


def root(tree) -> Column:
    """128 bits of hash over the sections, as 32 hexadecimal digits."""
    sections = section_hashes(tree)
    return F.concat(*[F.lower(F.lpad(F.hex(F.xxhash64(F.lit(seed), sections)), 16, "0")) for seed in (0, 1)])


def fingerprint(tree) -> Column:
    """A tree as text: the root, then each section's hash and its paragraphs' hashes."""
    branches = F.transform(tree, lambda s: F.concat(
        F.hex(F.xxhash64(s)), F.lit(":"), F.array_join(F.transform(s, F.hex), ".")))
    return F.concat_ws("/", root(tree), branches)


def likeness(a, b) -> Column:
    """How much two trees share, from 0 to 1: twice the number of common paragraphs over
    the number of both, repeats not counted. Two empty documents are alike."""
    a, b = F.array_distinct(F.flatten(a)), F.array_distinct(F.flatten(b))
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def edited_paragraphs(a, b) -> Column:
    """Where tree b holds text that tree a lacks: an array of (section, paragraph), counted
    from 0. Exchange the trees for what was removed.

    Sections with the same hash are skipped wherever they stand. A section is compared with
    one that a alone has and that shares a paragraph; if there is none it is new as a whole,
    and paragraph is null. Text that only moved or is repeated is no edit.
    """
    a, b = (F.col(t) if isinstance(t, str) else t for t in (a, b))
    known, kept = section_hashes(a), section_hashes(b)
    old = F.filter(a, lambda s: ~F.array_contains(kept, F.xxhash64(s)))
    place = lambda section, paragraph: F.struct(section.alias("section"), paragraph.cast("int").alias("paragraph"))

    def edits(section, at):
        before = F.get(F.filter(old, lambda s: F.arrays_overlap(s, section)), F.lit(0))
        new = F.filter(F.transform(section, lambda p, i: F.when(~F.array_contains(before, p), i)), lambda i: i.isNotNull())
        return F.when(F.array_contains(known, F.xxhash64(section)), F.array().cast("array<struct<section:int,paragraph:int>>")).when(
            before.isNull(), F.array(place(at, F.lit(None)))).otherwise(F.transform(new, lambda i: place(at, i)))

    return F.flatten(F.transform(b, edits))
