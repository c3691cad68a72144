"""The subpackage's operators applied to the corpus tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import json_tokenizer
from tessera.llm.byte_bpe import decode_ids, encode_texts
from tessera.llm.chat_format import rotate_perspectives
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.grammar import read_token_files, write_token_files
from tessera.llm.html_extract import extract_text
from tessera.llm.language_id import held_out, identify_languages
from tessera.llm.packing import pack
from tessera.llm.phrases import collocations
from tessera.llm.repeats import cut_repeats
from tessera.llm.simhash import simhash_groups
from tessera.llm.url_filter import Rule, filter_urls
from tessera.llm.vector_dedup import near_duplicate_vectors
from tessera.session import new_run_dir
from tessera.sources.tables import read_table

URL_RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, from a model that a fifth of the documents is kept out of."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    labelled = docs.where(~held_out()).select("text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), labelled)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes that they decode to."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode_ids(encode_texts(docs, path), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to allow and which to block, by listed rules and learned path templates."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def mark_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of texts equal without white space."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_duplicates(docs, hash_all=True).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def write_and_read_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files; digests of what the files hold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = new_run_dir(spark, "token_files")
    write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def format_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the point of view of each of its participants."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more from earlier documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's token ids go in training sequences of 2048 ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pack(json_tokenizer.encode_texts(docs, tokenizer_file("word_bpe_49k.json"), end_id=1), capacity=2048)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by SimHash fingerprints of 3-word shingles that differ in at most 2 bits."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return simhash_groups(docs, words=3, max_bits=2)


def group_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.9 or more, and the one that stays of each group."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.9)


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language that belong together most."""
    return collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html")).drop("html")


EXACT_DUPLICATES_SQL = """
WITH n AS (SELECT doc_id, length(coalesce(text, '')) AS chars,
                  sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g')) AS text_sha256
           FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       first_value(doc_id) OVER w = doc_id AS kept, text_sha256
FROM n WINDOW w AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""
