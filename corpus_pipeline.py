"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept, written as Parquet and read again:
quality rules clean and reject documents, toxic ones are dropped, one document
of each group of near copies stays, and the rest is packed into sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boostwise.llm.jaccard_join import similar_groups
from boostwise.llm.line_quality import judge_lines
from boostwise.llm.packing import pack_documents
from boostwise.llm.shared import Scratch, read_table
from boostwise.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity


def beside(docs: DataFrame, added: list[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a stage that adds columns; the table's own columns of these names step aside meanwhile, and only its own columns stay."""
    aside = {name: f"own {name}" for name in added if name in docs.columns}
    result = stage(docs.withColumnsRenamed(aside))
    return result.select(*[F.col(f"`{aside.get(name, name)}`").alias(name) for name in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line rules reject, and failed lines from the others."""

    def cleaned(rows: DataFrame) -> DataFrame:
        kept = judge_lines(rows).where("quality.kept").withColumn("text", F.col("clean"))
        return kept.withColumn("n_chars", F.length("text").cast("long"))

    return beside(docs, ["quality", "clean"], cleaned)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model marks."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return beside(docs, ["toxicity"], lambda rows: score_toxicity(rows, model).where(F.col("toxicity") < THRESHOLD))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by 80 % similar sets of five-word shingles, keep the one with the smallest doc_id.

    Rows with one doc_id are one document, of which one row stays; rows without
    a doc_id all stay.
    """
    groups = similar_groups(docs.select("doc_id", "text"), shingle=5, percent=80)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(
        kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    scratch, docs = Scratch(spark, "corpus-pipeline"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
