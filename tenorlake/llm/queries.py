"""Queries that run the corpus operators on a folder of input tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorlake.llm import token_planes
from tenorlake.llm.chat import build_chat_segments, digest_chats, render_chats
from tenorlake.llm.collocations import mine_collocations
from tenorlake.llm.embedding_dedup import find_similar_vectors
from tenorlake.llm.exact_dedup import find_exact_duplicates
from tenorlake.llm.html_text import extract_main_text
from tenorlake.llm.jaccard import find_near_duplicates
from tenorlake.llm.language import fit_language_model
from tenorlake.llm.mixing import plan_mix
from tenorlake.llm.neighbours import build_index, search_index
from tenorlake.llm.packing import pack_documents
from tenorlake.llm.rows import read_corpus_table
from tenorlake.llm.tokens import TextEncoder, resolve_tokenizer_path
from tenorlake.llm.warc import assemble_captures, read_records
from tenorlake.llm.warc_writer import PAGE_ID_FIELD, write_warc
from tenorlake.runtime import new_scratch_path

# Weights are assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links and connected component at cosine similarity >= 0.9."""
    return find_similar_vectors(read_corpus_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in training sequences of up to 1,024 tokens."""
    return build_packing_layout(read_corpus_table(spark, folder, "documents"))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents with the byte-level tokenizer, replacing each piece's ids with a checksum."""
    encoder = TextEncoder(
        docs.sparkSession, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return pack_documents(docs, encoder).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "tier", "context", "step_id", "rank"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token planes and read back each one's offset, length and checksum."""
    path = new_scratch_path(spark, "token-planes")
    encoder = TextEncoder(spark, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2)
    token_planes.write_token_planes(
        read_corpus_table(spark, folder, "documents"), path, encoder
    )
    stored_docs = token_planes.read_documents(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def conversation_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Format all conversations and return digests of their turns and training target text."""
    return format_and_digest_chats(read_corpus_table(spark, folder, "conversations"))


def format_and_digest_chats(turns: DataFrame) -> DataFrame:
    return digest_chats(render_chats(build_chat_segments(turns)))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links at word 5-gram Jaccard >= 0.8."""
    return find_near_duplicates(read_corpus_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix of up to three epochs."""
    plan = plan_mix(read_corpus_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    predictions = docs.select("doc_id", is_held_out(), model.predict("text"))
    return predictions.toDF("doc_id", "held_out", "found").selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.bits_per_byte",
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, with the largest id as the one to keep."""
    return find_exact_duplicates(
        read_corpus_table(spark, folder, "documents"), keep="largest"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read back each capture's metadata."""
    path = new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, folder, "pages"), path)
    return assemble_captures(read_records(spark, path, payloads=False)).select(
        F.col("metadata.fields")[PAGE_ID_FIELD].cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        F.col("original.metadata.fields")[PAGE_ID_FIELD]
        .cast("long")
        .alias("refers_to"),
        "n_records",
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words with at least 100 occurrences."""
    return mine_collocations(read_corpus_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the five nearest other embeddings."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return search_index(build_index(embeddings), embeddings.filter("vec_id % 50 = 0"))
