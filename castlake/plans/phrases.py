"""Finding phrases in chat messages through a stored index of their words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_SCHEMA = "word string, message_id long, place int"


def words_of(text: Column) -> Column:
    """The words of a text, in order: longest runs of letters, marks and numbers, each character in simple lower case.

    Lower-casing a whole word would turn a capital sigma at its end and a dotted
    capital I into something else than it does to the single character.
    """
    return F.regexp_extract_all(F.lower(F.translate(text, "İΣ", "iσ")), F.lit(r"([\p{L}\p{M}\p{N}]+)"))


def write_index(messages: DataFrame, path: str) -> None:
    """Store where every word of all messages stands, as rows (word, message_id, place) in the order of words.

    Files and their row groups cover a range of words each, so a lookup reads
    few of them. A very frequent word is spread over files by message.
    """
    at = messages.select("message_id", F.posexplode(words_of(F.col("message_text"))).alias("place", "word"))
    at = at.select("word", "message_id", "place")
    at.repartitionByRange("word", "message_id").sortWithinPartitions("word", "message_id").write.parquet(path)


def find_phrases(spark: SparkSession, path: str, phrases: Sequence[str]) -> DataFrame:
    """(phrase, message_id, match_count) for every message that holds a phrase, from the stored index alone.

    `match_count` is the number of places at which the phrase starts. Repeated
    phrases and messages count once; a phrase without words is found nowhere.
    """
    given = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    wanted = given.select("phrase", words_of(F.col("phrase")).alias("words"))
    wanted = wanted.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("step", "word"))
    needed = sorted({r.word for r in wanted.select("word").collect()})  # only the words of the phrases
    places = spark.read.schema(INDEX_SCHEMA).parquet(path).where(F.col("word").isin(needed))
    starts = places.join(F.broadcast(wanted), "word").groupBy("phrase", "length", "message_id", (F.col("place") - F.col("step")).alias("start"))
    whole = starts.agg(F.count_distinct("step").alias("steps")).where("steps = length")
    return whole.groupBy("phrase", "message_id").agg(F.count(F.lit(1)).alias("match_count"))
