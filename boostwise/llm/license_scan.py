"""Licence detection by ordered signature rules, as column expressions over whole texts.

A text that holds none of the rules' keywords is only counted. In the others,
each word that can begin a signature opens a short window, the rules that begin
with that word are tried on it, and a detection inside another, longer one is
dropped: "gnu lesser general public license" is not also a mention of the GPL.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boostwise.llm.license_rules import KEYWORDS, Rule, signature_rules
from boostwise.llm.line_quality import let
from boostwise.llm.shared import read_table

#: Phrases whose places are all counted, wherever they stand, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
NOT_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words that a signature may span.
REACH = 32
RULE_TYPE = "array<struct<rank:int,label:string,strength:double,first:string,pattern:string>>"


def rule_table(rules: list[Rule]) -> Column:
    """The rules as one literal, so that their number doesn't lengthen the plan."""
    anchored = [r._replace(pattern=f"^(?:{r.pattern})(?![^ ])")._asdict() for r in rules]
    return F.from_json(F.lit(json.dumps(anchored)), RULE_TYPE)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, text: str = "text") -> DataFrame:
    """Add ``licenses`` to ``docs``: word count, places of ``phrases``, labels and a score from 0 to 1.

    Words are runs of letters and digits, with A-Z in lower case; places count
    from 0. ``base_labels`` are those of the phrases; ``labels`` adds those of
    the signature rules that no longer detection contains. The score is the
    strength of the best evidence. A null or empty text has no words, no
    labels and the score 0. All other columns stay as they are.
    """
    phrases = PHRASES if phrases is None else phrases
    rules = signature_rules()
    whole = F.coalesce(F.col(text), F.lit(""))
    spaced = F.trim(F.regexp_replace(whole, NOT_WORDS, " "))
    n_words = F.when(spaced == "", 0).otherwise(F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1)
    lowered = F.lower(spaced)
    searched = F.lit(False)
    for keyword in (*KEYWORDS, *phrases):
        searched = searched | F.contains(lowered, F.lit(keyword))
    words = F.split(F.translate(spaced, string.ascii_uppercase, string.ascii_lowercase), " ")

    based = [Rule(-1, label, 0.9, phrase.split(" ")[0], phrase) for phrase, label in phrases.items()]
    firsts = F.array(*[F.lit(first) for first in sorted({r.first for r in [*rules, *based]})])

    def found(texts: Column) -> Column:
        starts = F.filter(F.transform(texts, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                          lambda s: F.array_contains(firsts, s["word"]))

        def detected(start: Column, table: Column) -> Column:
            window = F.array_join(F.slice(texts, start["at"] + 1, REACH), " ")
            tried = F.filter(table, lambda r: r["first"] == start["word"])
            matched = lambda view: F.transform(tried, lambda r: F.struct(
                start["at"].alias("start"), F.regexp_substr(view, r["pattern"]).alias("match"),
                r["rank"].alias("rank"), r["label"].alias("label"), r["strength"].alias("strength")))
            return F.filter(let(window, matched), lambda d: d["match"].isNotNull())

        table = rule_table([*based, *rules])
        return F.flatten(F.transform(starts, lambda start: detected(start, table)))

    def judged(detections: Column) -> Column:
        n_match = lambda d: F.size(F.split(d["match"], " "))
        base = F.filter(detections, lambda d: d["rank"] == -1)
        places = F.transform(base, lambda d: d["start"])
        # Longer detections come first at each start, so one that ends no later than an earlier one lies inside it.
        ordered = F.array_sort(F.transform(
            F.filter(detections, lambda d: d["rank"] >= 0),
            lambda d: F.struct(d["start"].alias("start"), (-d["start"] - n_match(d)).alias("minus_end"), d["rank"], d["label"], d["strength"])))
        none = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
        kept = F.aggregate(ordered, none, lambda state, d: F.when(-d["minus_end"] <= state["end"], state).otherwise(
            F.struct((-d["minus_end"]).alias("end"), F.array_union(state["labels"], F.array(d["label"])).alias("labels"),
                     F.greatest(state["score"], d["strength"]).alias("score"))))
        base_labels = F.array_distinct(F.transform(base, lambda d: d["label"]))
        return let(kept, lambda k: F.struct(
            F.size(base).cast("long").alias("n_base"),
            F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
            F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union(base_labels, k["labels"])), ",").alias("labels"),
            F.greatest(k["score"], F.when(F.size(base) > 0, 0.9).otherwise(0.0)).alias("score")))

    nothing = F.struct(
        F.lit(0).cast("long").alias("n_base"), F.lit(None).cast("long").alias("first_word"),
        F.lit(None).cast("long").alias("last_word"), F.lit("").alias("base_labels"), F.lit("").alias("labels"), F.lit(0.0).alias("score"))
    scanned = F.when(searched, let(let(words, found), judged)).otherwise(nothing)
    return docs.withColumn("licenses", F.struct(n_words.cast("long").alias("n_words"), scanned.alias("found")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "licenses.n_words", "licenses.found.*")
