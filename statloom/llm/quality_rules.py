"""Quality rules for texts: plain counts, and how far a text lies from its language.

Histograms of character classes and of a language's common words are compared
with those of the whole language by Jensen-Shannon distance. Short texts, whose
histograms say little, are judged by the plain counts alone. All of it is
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.staging import staged

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
# Texts with more symbols per word teach nothing about their language.
MOST_SYMBOLS = 0.1
# Classes of characters; all others are one more class.
CLASSES = [r"\p{Ll}+", r"\p{Lu}+", r"\p{Nd}+", WHITE, r"[.,;:!?'\"()-]+"]
# A common word makes up at least this share of its language, so there are 100 at most.
COMMON_SHARE = 0.01


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside the windows that a text has at least twice."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))

    def covered(windows: Column) -> Column:
        """Windows are sorted, so equal ones are neighbours."""
        again = F.transform(windows, lambda w, i: F.when(
            (w["words"] == F.get(windows, i - 1)["words"]) | (w["words"] == F.get(windows, i + 1)["words"]), w["at"]))
        return F.aggregate(F.sort_array(F.array_compact(again)),
                           F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
                           lambda s, at: F.struct(at.alias("last"),
                                                  (s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n")),
                           lambda s: s["n"])

    # Few texts repeat a window. Equal windows have equal hashes of four of their words, so
    # where all these hashes differ, no windows have to be compared.
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in (2, 5, WINDOW - 1)]))
    windows = F.sort_array(F.transform(starts, lambda i: F.struct(F.slice(words, i, WINDOW).alias("words"), i.alias("at"))))
    return F.when((F.size(words) < WINDOW) | (F.size(F.array_distinct(hashes)) == F.size(words)), 0).otherwise(
        _let(windows, covered))


def plain_counts(text: Column) -> Column:
    """Words, their characters, symbols, repeated lines and repeated words of a text, as a struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(F.array_remove(F.split(text, WHITE), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))


def class_counts(text: Column, classes: Sequence[str] = CLASSES) -> Column:
    """Characters of each class and all others, as an array; every class is looked for in what the last one left."""
    if not classes:
        return F.array(F.length(text))
    return _let(F.regexp_replace(text, classes[0], ""), lambda rest: F.concat(
        F.array(F.length(text) - F.length(rest)), class_counts(rest, classes[1:])))


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}]+"), "")


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms, given as arrays of counts; an empty one is like any other."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def shares(values: Column) -> Column:
        return _let(values, lambda found: _let(total(found), lambda size: F.transform(
            found, lambda n: F.try_divide(n.cast("double"), size))))

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    parts = F.zip_with(shares(counts), shares(reference), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), total(parts) / 2))


def languages(texts: DataFrame) -> DataFrame:
    """Per ``lang``: characters of each class, common words, and occurrences of these and of all others."""
    counted = texts.select("lang", class_counts(F.col("text")).alias("n"))
    classes = counted.groupBy("lang").agg(F.array(*[F.sum(F.col("n")[i]) for i in range(len(CLASSES) + 1)])
                                          .alias("classes"))
    words = (texts.select("lang", F.explode(plain_words(F.col("text"))).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")))
    total = words.groupBy("lang").agg(F.sum("n").alias("words"))
    common = (words.join(total, "lang").where(F.col("n") >= COMMON_SHARE * F.col("words"))
              .groupBy("lang", "words").agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("common")))
    rest = F.col("words") - F.aggregate("common", F.lit(0).cast("long"), lambda a, w: a + w["n"])
    return classes.join(common, "lang").select(
        "lang", "classes", "words", F.col("common.word").alias("common"),
        F.array_append("common.n", rest).alias("common_n"))


def judge(docs: DataFrame, least_words: int = 50, least_reference: int = 10_000, most_class: float = 0.15,
          most_common: float = 0.2, chance: float = 0.3) -> DataFrame:
    """The rows of ``docs`` without ``text``, each with its counts and whether to keep it.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``, replacing columns of these names. ``base_failed`` is true
    for texts of fewer than 20 words or with over 30 % of them in repeated windows.
    Of the others, ``kept`` is false where ``class_distance`` or ``word_distance``,
    the distances from the text's language, passes ``most_class`` or ``most_common``
    by more than ``chance`` * sqrt(classes / words), since short texts differ by
    chance. Texts of fewer than ``least_words`` words, or in a language of which
    fewer than ``least_reference`` words are known, are kept. References are counted
    over all texts with few symbols. Null texts are empty and null languages one
    language; repeated rows are judged each.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance",
             "word_distance", "kept", "text"]
    texts = docs.select(F.struct(*[c for c in docs.columns if c not in added]).alias("row"),
                        F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    few_symbols = (F.regexp_count(F.col("text"), F.lit(SYMBOLS))
                   <= MOST_SYMBOLS * F.regexp_count(F.col("text"), F.lit(WHITE)))
    known = staged(languages(texts.where(few_symbols)), "language-references")
    known = known.where(F.col("words") >= least_reference)

    def common_counts(words: Column) -> Column:
        found = F.transform("common", lambda w: F.size(words) - F.size(F.array_remove(words, w)))
        return _let(found, lambda n: F.array_append(n, F.size(words) - F.aggregate(n, F.lit(0), lambda a, x: a + x)))

    judged = texts.join(known, "lang", "left").select(
        "row", F.inline(F.array(plain_counts(F.col("text")))),
        divergence(class_counts(F.col("text")), F.col("classes")).alias("class_distance"),
        divergence(_let(plain_words(F.col("text")), common_counts), F.col("common_n")).alias("word_distance"),
        F.size("common_n").alias("common_words"))

    def far(distance: str, most: float, classes: Column) -> Column:
        return F.col(distance) > most + chance * F.sqrt(classes / F.greatest("n_words", F.lit(1)))

    unlike = (far("class_distance", most_class, F.lit(len(CLASSES) + 1))
              | far("word_distance", most_common, F.col("common_words")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    kept = ~failed & ~F.coalesce((F.col("n_words") >= least_words) & unlike, F.lit(False))
    return judged.withColumns({"base_failed": failed, "kept": kept}).select("row.*", *added[:-1])
