"""Ready-to-run jobs over a folder of input tables, one function per job, with production settings."""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm import backoff, merkle, packing, pages, passages, privacy, quality, secrets, simhash, templates, tokens, vector_codes, warc
from ticketlens.llm.tables import table
from ticketlens.session import run_dir


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 2048, one row per piece."""
    return packing.pack(packing.token_pieces(table(spark, sf_dir, "documents"), tokens.read_spec()))


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one sequence of 2048."""
    return tokens.count_tokens(table(spark, sf_dir, "documents"), tokens.read_spec())


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to web archives and read back: type, length and digest of its record."""
    path = run_dir(spark, "archives")
    warc.write_archives(table(spark, sf_dir, "pages"), path)
    number = lambda column: F.regexp_extract(column, r"^<urn:page:(\d+|-\d+)>$", 1).try_cast("long")
    records = warc.read_archives(spark, path)
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "url", "reason")


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: known forms, and strings that character models hold for random."""
    docs = table(spark, sf_dir, "documents")
    return secrets.scan(docs, secrets.train(secrets.labelled_samples(docs)))


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and what its site repeats."""
    return pages.extract(table(spark, sf_dir, "pages"))


def link_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document: three-word shingles, three bits."""
    return simhash.link_documents(table(spark, sf_dir, "documents"), shingle=3, radius=3)


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold a benchmark question, as it is or with other numbers and names."""
    return templates.find_leaks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality ledger of every document with the verdicts of the base and the current policy."""
    entries = quality.ledger(table(spark, sf_dir, "documents"))
    return entries.select("*", (~quality.passes("base")).alias("base_failed"), (quality.passes("base") & quality.passes("v1")).alias("kept"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that occur elsewhere."""
    return passages.remove_repeats(table(spark, sf_dir, "documents"))


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: known forms, and what a trained tagger adds."""
    docs = table(spark, sf_dir, "documents")
    return privacy.find_personal_data(docs, privacy.train_tagger(privacy.ordinary_words(docs)))


def prove_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The hash-tree manifest of the documents, one tree per language, and a test of it: each row's
    proof is folded with the row as it is or, for one row in three, with its text in lower case."""
    docs = table(spark, sf_dir, "documents")
    leaf = lambda text: merkle.row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf(lowered))
    rows = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), tampered.alias("claim"))
    proofs = merkle.manifest(rows, tree="lang", key="doc_id")
    checked = proofs.withColumn("folded_root", merkle.folded(F.coalesce("claim", "leaf"), F.col("path")))
    siblings = F.transform("path", lambda level: F.concat(level["left"], level["right"]))
    return checked.select("doc_id", "leaf", "subroot", "root", merkle.digest(siblings).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def compress_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding as eight indexes into codebooks of sixteen entries, with the error made, the
    error of all embeddings with its label, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress(table(spark, sf_dir, "embeddings"), keep=("label",))
    books = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    met = coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
    return met.select("vec_id", code.alias("code"), "error", "label_error", F.lit(books).alias("codebooks_sha256"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log-probability of every document under a language model; one document in seven is held out
    from learning it."""
    docs = table(spark, sf_dir, "documents")
    return backoff.score_texts(docs, held_out=F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
