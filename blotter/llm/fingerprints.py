"""Fingerprints that tell how alike texts are, from hashes of their telling words (I-Match)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import let
from blotter.session import materialize

#: A telling word is in between these shares of all documents: neither rare nor common.
#: At most 2,000 times as many words as a document has on average are that frequent.
LEAST_SHARE, MOST_SHARE = 1 / 2000, 1 / 20
#: A text with fewer different words keeps all of them.
SHORT_TEXT = 32
#: On each scale 64 random subsets of the lexicon are hashed. All hold a 64th of it on the
#: first scale, and halve so often on the others.
SCALES = (0, 3, 6)
#: Subsets are too large to compare texts when more of them have words.
MOST_FILLED = 57

_SLOTS = 1 << 16
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _terms(text: Column) -> Column:
    """The 64-bit hashes that name the different words of a text; case doesn't count."""
    words = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), _SEPARATORS)
    return F.array_distinct(F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w)))


def telling_words(docs: DataFrame) -> DataFrame:
    """One row, ``lexicon``: the words of ``docs`` (text) within the band of document frequencies, as a hash table.

    The table is an array of slots, each with the words whose hash leads to it.
    """
    n = docs.count()
    counts = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    band = counts.where(F.col("count").between(n * LEAST_SHARE, max(n * MOST_SHARE, 1)))
    slots = band.groupBy(F.col("term").bitwiseAND(F.lit(_SLOTS - 1)).alias("id")).agg(F.collect_list("term").alias("terms"))
    empty = F.expr("cast(array() as array<long>)")
    every = docs.sparkSession.range(_SLOTS).join(slots, "id", "left").select(F.struct("id", F.coalesce("terms", empty).alias("terms")).alias("slot"))
    return materialize(every.agg(F.sort_array(F.collect_list("slot"))["terms"].alias("lexicon")))


def _hashed(terms: Column) -> Column:
    """The fingerprint of sorted terms: a hash of all, then one for each subset that has some of them.

    The first six bits of a term name its subset, so that sorted terms of one subset stand together.
    A subset's hash has six digits, of which the first two name it.
    """
    def subset(t: Column) -> Column:
        return F.shiftrightunsigned(t, 58)

    def subsets(own: Column) -> Column:
        def hashed(starts: Column) -> Column:
            return F.transform(starts, lambda i, k: F.hex(F.shiftleft(subset(own[i]) + 64, 16).bitwiseOR(F.shiftrightunsigned(
                F.xxhash64(F.slice(own, i + 1, F.coalesce(F.get(starts, k + 1), F.size(own)) - i)), 48))))

        # F.sequence(0, -1) would count down, so an empty list is cut out of a longer one.
        places = F.slice(F.sequence(F.lit(0), F.size(own)), F.lit(1), F.size(own))
        return let(F.filter(places, lambda i: ~subset(own[i]).eqNullSafe(subset(F.get(own, i - 1)))), hashed)

    scales = [F.array_join(let(F.filter(terms, lambda t: F.shiftrightunsigned(F.shiftleft(t, 6), 64 - bits) == 0) if bits else terms, subsets), " ")
              for bits in SCALES]
    return F.concat_ws(",", F.lpad(F.hex(F.xxhash64(terms)), 16, "0"), *scales)


def with_fingerprints(texts: DataFrame, lexicon: DataFrame, **columns: str) -> DataFrame:
    """``texts`` with a fingerprint under each name in ``columns``, of the text column given for it.

    Of each text the different words that ``lexicon`` (from ``telling_words``) has
    are sorted and hashed: all together, and those in each of several random subsets
    of the lexicon. Equal texts have equal fingerprints. A null or empty text counts
    as one without words. Each row is judged by itself and nothing is shuffled.
    """
    # Functions of array elements take no subqueries, but columns.
    rows = texts.withColumn("_lexicon", lexicon.scalar())
    for name, text in columns.items():
        terms = let(_terms(F.col(text)), lambda found: F.when(F.size(found) < SHORT_TEXT, found).otherwise(
            F.filter(found, lambda t: F.array_contains(F.col("_lexicon")[t.bitwiseAND(F.lit(_SLOTS - 1)).cast("int")], t))))
        rows = rows.withColumn(name, let(F.sort_array(terms), _hashed))
    return rows.drop("_lexicon")


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of equal hashes among subsets that have words of either text.

    Small subsets tell long texts apart and larger ones short texts, so the
    largest that aren't nearly all filled are compared.
    """
    def compared(x: Column, y: Column) -> Column:
        named = F.array_union(F.transform(x, lambda h: F.substring(h, 1, 2)), F.transform(y, lambda h: F.substring(h, 1, 2)))
        return F.struct((F.size(named)).alias("filled"), F.size(F.array_intersect(x, y)).alias("same"))

    def subsets(fingerprint: Column, scale: int) -> Column:
        return F.array_remove(F.split(F.split_part(fingerprint, F.lit(","), F.lit(scale + 2)), " "), "")

    scales = F.array(*[compared(subsets(a, k), subsets(b, k)) for k in range(len(SCALES))])
    best = let(scales, lambda s: F.coalesce(F.get(F.filter(s, lambda c: c.filled <= MOST_FILLED), F.lit(0)), s[len(SCALES) - 1]))
    return F.when(a == b, 1.0).otherwise(let(best, lambda c: F.when(c.filled > 0, c.same / c.filled).otherwise(0.0)))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` for every row of ``docs`` (doc_id, text), repeated rows included; no other columns are read."""
    return with_fingerprints(docs.select("doc_id", "text"), telling_words(docs), fingerprint="text").select("doc_id", "fingerprint")
