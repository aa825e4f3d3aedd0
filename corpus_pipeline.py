"""Turns raw documents into packed training sequences, one stage at a time.

Each stage takes (spark, docs, root) and returns a DataFrame; `run` writes
every result as Parquet under the shared checkpoint folder and hands the stored
table to the next stage, so a failed run loses one stage at most. All stages but
the last return the rows that they keep with all their columns unchanged, and
all of them turn an empty table into an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm import decontamination, packing, quality, similar_documents, toxicity
from castlake.llm.queries import labelled_documents
from castlake.llm.tokenizing import default_tokenizer
from castlake.sources.storage import fresh_dir, shared_dir


#: What the operators read; the other columns of documents are put aside in one.
READ = ("doc_id", "text", "source", "lang")


def _aside(docs: DataFrame) -> DataFrame:
    """The columns that operators read, and the others in one column `others`, where added columns cannot clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*[c for c in docs.columns if c in READ], F.struct(F.lit(0).alias("none"), *others).alias("others"))


def _back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` from rows that `_aside` has made of it."""
    return rows.select(*[F.col(c if c in READ else f"others.`{c}`") for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely of bad than of good quality; null texts are judged like empty ones."""
    model = quality.fit(labelled_documents(spark, root, "quality"))
    scored = quality.with_quality(_aside(docs), model, F.col("source"), F.col("lang"))
    return _back(scored.where("quality >= 0.5"), docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; null texts are judged like empty ones."""
    model = toxicity.fit(labelled_documents(spark, root, "toxic"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < 0.5)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows with the same id and text one stays, and of those without an id one
    per text. Documents without words are no duplicates of each other.
    """
    groups = similar_documents.group_similar(docs, size=5, percent=80)
    others = groups.where("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return kept
    several = kept.join(repeated, kept["doc_id"].eqNullSafe(repeated["doc_id"]), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, kept["doc_id"].eqNullSafe(repeated["doc_id"]), "left_anti").unionByName(several)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; null texts hold none."""
    found = decontamination.benchmark_passages(_aside(docs), spark.read.parquet(f"{root}/benchmark.parquet"))
    return _back(found.where(F.size("passages") == 0), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of all documents' pieces in training sequences of at most 2048 tokens."""
    return packing.pack(packing.cut_documents(docs, default_tokenizer()))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of `root` and return the last one's result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = fresh_dir(shared_dir(spark), "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
