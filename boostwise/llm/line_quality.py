"""Line-first cleaning: judge every line, drop the failures, then reject documents that lose too much text.

Everything is a column expression, so one pass over the texts inside the JVM
does all of it, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boostwise.llm.shared import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A document must keep this share of the characters of its words.
MIN_KEPT_SHARE = 0.5
#: A line fails when symbols outnumber this share of its words.
MAX_SYMBOLS_PER_WORD = 0.3
#: A line without closing punctuation fails as navigation when it has fewer words than this.
MIN_OPEN_LINE_WORDS = 4
#: Lines that hold nothing but page furniture.
BOILERPLATE = (
    r"(?i)^\W*(?:all rights reserved|copyright (?:©|\(c\)|\d{4})|accept (?:all )?cookies|we use cookies|"
    r"(?:read|show|load|see) more|skip to (?:main )?content|click here|share (?:this|on)|sign (?:in|up)|log ?in|"
    r"subscribe(?: now)?|privacy policy|terms (?:of (?:use|service)|and conditions)|back to top)\b.{0,60}$"
)
#: One word four times or more in a row.
STUTTER = r"(?<!\S)(\S++)(?: \1(?!\S)){3,}"
#: A line fails as stammering when less than this share of it stands outside such runs.
MIN_FLUENT_SHARE = 0.7
CLOSING = r"""[.!?…:;。！？]["'”’»)\]]*\s*$"""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for each row and use it many times in ``body``."""
    return F.transform(F.array(value), body)[0]


def without_space(text: Column) -> Column:
    """Drop ASCII white space; plain replacements serve texts that have only spaces and line ends."""
    plain = F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("\n"), F.lit(""))
    return F.when(text.rlike("[\t\x0b\f\r]"), F.translate(text, WHITE_SPACE, "")).otherwise(plain)


def count_symbols(text: Column) -> Column:
    found = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.when(text.rlike(f"[{SYMBOLS}]"), found).otherwise(0)


def words_of(text: Column) -> Column:
    """Words are runs of characters other than ASCII white space."""
    spaced = F.when(
        text.rlike("[\t\x0b\f\r]"), F.translate(text, WHITE_SPACE[1:], " " * (len(WHITE_SPACE) - 1))
    ).otherwise(F.replace(text, F.lit("\n"), F.lit(" ")))
    return F.array_remove(F.split(spaced, " "), "")


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of eight words that occur at least twice in the text.

    Windows are compared by 64-bit hashes. Only a text whose windows are not
    all different is sorted for the places of the repeats.
    """
    def places(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(rows: Column) -> Column:
            same = lambda x, j: (F.get(rows, j - 1)["h"] == x["h"]) | (F.get(rows, j + 1)["h"] == x["h"])
            return F.filter(rows, lambda x, j: F.coalesce(same(x, j), F.lit(False)))

        return F.array_sort(F.transform(let(ordered, twice), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        gap = lambda at, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - at, F.lit(WINDOW)))
        return F.aggregate(F.transform(starts, gap), F.lit(0), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, let(places(hashes), covered)).otherwise(0)

    def joined(codes: Column, step: int) -> Column:
        return F.transform(codes, lambda h, i: F.xxhash64(h, F.get(codes, i + step)))

    # Hashes of two, four, then eight words from each place on.
    coded = F.transform(words, lambda w: F.xxhash64(w))
    eights = let(let(let(coded, lambda h: joined(h, 1)), lambda h: joined(h, 2)), lambda h: joined(h, 4))
    windows = F.slice(eights, 1, F.size(words) - (WINDOW - 1))
    return F.when(F.size(words) > WINDOW, let(windows, count)).otherwise(0).cast("long")


def line_fails(line: Column) -> Column:
    """True for a line of symbols, shouting, stammering, navigation or page furniture."""
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    fluent = F.length(F.regexp_replace(line, STUTTER, "")) >= MIN_FLUENT_SHARE * F.length(line)
    return (
        (line.rlike(f"[{SYMBOLS}]") & (count_symbols(line) > MAX_SYMBOLS_PER_WORD * (spaces + 1)))
        | (~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}") & (spaces >= 2))
        | (~F.substring(line, -8, 8).rlike(CLOSING) & (spaces < MIN_OPEN_LINE_WORDS - 1))
        | ((F.length(line) < 120) & line.rlike(BOILERPLATE))
        | (line.rlike(STUTTER) & ~fluent)
    )


def judge_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``quality``, a struct of counts and verdicts, and the ``clean`` text to ``docs``.

    A null text counts as empty and is rejected. A line without words stays; it
    parts paragraphs. A document is kept when it has at least 20 words, at most
    30 % of them in repeated windows, and its clean lines hold at least half of
    its text. All other columns stay as they are.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(whole, "\n")
    blank = lambda line: ~line.rlike(r"[^ \t-\r]")
    clean = F.array_join(F.filter(lines, lambda line: blank(line) | ~line_fails(line)), "\n")

    def measure(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words"))

    worded = let(F.filter(lines, lambda line: ~blank(line)),
                 lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))
    counted = docs.withColumns({
        "quality": F.struct(
            let(words_of(whole), measure).alias("words"),
            F.length(without_space(whole)).cast("long").alias("word_chars"),
            count_symbols(whole).cast("long").alias("n_symbols"),
            worded.cast("long").alias("n_dup_lines")),
        "clean": clean,
    })
    n_words, repeated = F.col("quality.words.n_words"), F.col("quality.words.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
    enough = F.length(without_space(F.col("clean"))) >= MIN_KEPT_SHARE * F.col("quality.word_chars")
    return counted.withColumn("quality", F.struct(
        n_words.alias("n_words"), "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
        repeated.alias("n_repeat_words"), failed.alias("base_failed"), (~failed & enough).alias("kept")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_lines(docs).select("doc_id", "quality.*")
