"""The corpus operators with their usual parameters, over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castlake.llm import (
    alignment,
    byte_pairs,
    chat,
    decontamination,
    html_text,
    language_model,
    packing,
    quality,
    ranked_search,
    similar_documents,
    token_files,
    topk_search,
    toxicity,
)
from castlake.llm.tokenizing import default_tokenizer
from castlake.sources.storage import fresh_dir, shared_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def labelled_documents(spark: SparkSession, root: str, label: str, max_labels: int = 10_000) -> DataFrame:
    """Rows (doc_id, text, label) of documents that people have labelled, for training.

    At most `max_labels` labels are used, picked by a hash of the id, so that
    they can be broadcast and no text is shuffled.
    """
    labels = _table(spark, root, "labels").select("doc_id", F.col(label).alias("label")).where("label is not null")
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labels)
    return _table(spark, root, "documents").select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def _remainder(n: int) -> Column:
    """Splits documents for held-out tests: the CRC-32 of the id as text, modulo n."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by sharing 85 in 100 of their runs of four words."""
    return similar_documents.group_similar(_table(spark, root, "documents"), size=4, percent=85)


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, under a model of six in seven of them."""
    return language_model.score_documents(_table(spark, root, "documents"), _remainder(7) == 2)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item that a document holds, with the passage's place and edits; clean documents have no row."""
    found = decontamination.benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("passages").alias("passage")).select("doc_id", "passage.*")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations (conv_id, turn, role, text) and read back digests of each."""
    parts = conversations.select("conv_id", "turn", "role", chat.text_parts("text").alias("parts"))
    return chat.read_back(chat.format_conversations(parts))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with its source as host and its source and language as path."""
    model = quality.fit(labelled_documents(spark, root, "quality"))
    docs = _table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    scored = quality.with_quality(docs, model, F.col("source"), F.col("lang"))
    return scored.drop("text").withColumn("keep", F.col("quality") >= 0.5)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = html_text.extract_text(_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    model = toxicity.fit(labelled_documents(spark, root, "toxic").where(_remainder(5) != 0))
    score = toxicity.toxicity_score(model, F.col("text")).alias("score")
    scored = _table(spark, root, "documents").select("doc_id", (_remainder(5) == 0).alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of at most 2048 tokens."""
    pieces = packing.cut_documents(_table(spark, root, "documents"), default_tokenizer())
    return packing.pack(pieces)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest inner products with every row, for each vector whose id is divisible by 20."""
    rows = topk_search.quantize(_table(spark, root, "embeddings"), "vec_id", "embedding")
    return topk_search.top_k(rows.where(F.col("id") % 20 == 0), rows)


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, written to a fresh folder and read back as sizes and checksums."""
    path = fresh_dir(shared_dir(spark), "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), path, default_tokenizer())
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def document_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    tokens = byte_pairs.encode_documents(_table(spark, root, "documents"), default_tokenizer())
    decoded = byte_pairs.decode_documents(tokens, default_tokenizer())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up on every document."""
    documents = _table(spark, root, "documents")
    return alignment.align_documents(documents, default_tokenizer(), default_tokenizer("piece_bpe_32k.model"))


def documents_for_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=20)
