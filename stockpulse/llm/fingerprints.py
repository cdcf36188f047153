"""Document fingerprints: a hash tree over sections, paragraphs and sentences.

A section ends with a blank line, a paragraph with a line break, a sentence
with its closing marks or after 48 characters.  Together the sentences cover
every character, so two texts are equal exactly when their roots are.  Where
the roots differ, only branches with differing digests need a look.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.common import let, text_of

SECTION = r"(?s).+?(?:\n[ \t\r]*\n|\z)"
PARAGRAPH = r"[^\n]*\n|[^\n]+"
#: Short stretches, so that an edit of a few words leaves most of even a short text as it was.
SENTENCE = r"[^.!?\n]{1,48}[.!?]{0,8}\n?|[.!?]{1,32}\n?|\n"
LEAF_BYTES = 5  # of a sentence in a fingerprint: four of its digest, one for its length


def _pieces(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _node(level: str, children: Column) -> Column:
    """A branch: the digest of its children's digests, and the children."""
    return let(children, lambda c: F.struct(
        F.sha2(F.concat(F.lit(level), F.array_join(c["digest"], "")), 256).alias("digest"), c.alias("children")))


def text_tree(text: Column) -> Column:
    """The hash tree of a text: ``digest`` of the root and nested ``children``
    (sections, their paragraphs, their sentences with ``digest`` and ``n_chars``).

    Null and empty texts share one tree without children.
    """
    def sentence(s: Column) -> Column:
        return F.struct(F.sha2(s, 256).alias("digest"), F.length(s).alias("n_chars"))

    def paragraph(p: Column) -> Column:
        return _node("paragraph", F.transform(_pieces(p, SENTENCE), sentence))

    def section(s: Column) -> Column:
        return _node("section", F.transform(_pieces(s, PARAGRAPH), paragraph))

    return _node("text", F.transform(_pieces(text_of(text), SECTION), section))


def fingerprint(tree: Column) -> Column:
    """The tree as a string: the root's digest, a colon, and base64 of five bytes per sentence."""
    sentences = F.flatten(F.flatten(tree["children"]["children"])["children"])
    leaves = F.transform(sentences, lambda s: F.concat(
        F.substring(s["digest"], 1, 8), F.lpad(F.hex(s["n_chars"].cast("long")), 2, "0")))
    return F.concat(tree["digest"], F.lit(":"), F.base64(F.unhex(F.array_join(leaves, ""))))


def _leaves(print_: Column) -> Column:
    """The distinct leaves of a fingerprint, each a string with one character per byte."""
    data = F.decode(F.unbase64(F.substring_index(print_, ":", -1)), "ISO-8859-1")
    return F.array_distinct(F.regexp_extract_all(data, F.lit(f"(?s).{{{LEAF_BYTES}}}"), F.lit(0)))


def _weight(leaves: Column) -> Column:
    """The characters in the sentences of ``leaves``; the last byte of each is its sentence's length."""
    return F.aggregate(leaves, F.lit(0), lambda total, leaf: total + F.ascii(F.substring(leaf, LEAF_BYTES, 1)))


def likeness(one: Column, other: Column) -> Column:
    """How much of two texts is the same, from their fingerprints alone: 0 to 1.

    It is the length of the distinct sentences that both have, over the mean
    length of either's.  Equal texts score 1, also when both are empty.
    """
    def weights(pair: Column) -> Column:
        return F.struct(_weight(F.array_intersect(pair["a"], pair["b"])).alias("common"),
                        (_weight(pair["a"]) + _weight(pair["b"])).alias("total"))

    def share(found: Column) -> Column:
        return F.when(found["total"] == 0, 0.0).otherwise(2.0 * found["common"] / found["total"])

    return F.when(one == other, 1.0).otherwise(
        let(let(F.struct(_leaves(one).alias("a"), _leaves(other).alias("b")), weights), share))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Where ``new`` differs from ``old``: section and paragraph numbers, from 0.

    Sections whose digest ``old`` has as well are passed over whole.
    """
    def digests(branches: Column) -> Column:
        return branches["digest"]

    def in_section(section: Column, i: Column, fresh: Column) -> Column:
        places = F.transform(section["children"], lambda p, k: F.struct(
            i.alias("section"), k.alias("paragraph"), p["digest"].alias("digest")))
        return F.when(F.array_contains(fresh["sections"], section["digest"]), places).otherwise(F.slice(places, 1, 0))

    def places(fresh: Column) -> Column:
        return F.filter(F.flatten(F.transform(new["children"], lambda s, i: in_section(s, i, fresh))),
                        lambda p: F.array_contains(fresh["paragraphs"], p["digest"]))

    fresh = F.struct(
        F.array_except(digests(new["children"]), digests(old["children"])).alias("sections"),
        F.array_except(digests(F.flatten(new["children"]["children"])),
                       digests(F.flatten(old["children"]["children"]))).alias("paragraphs"))
    return let(fresh, places)


def with_fingerprints(docs: DataFrame, text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """Every row of ``docs`` with the fingerprint of its text; a column named ``out_col`` is replaced."""
    return docs.withColumn(out_col, let(text_tree(F.col(text_col)), fingerprint))
