"""Jobs over a folder of tables: each applies one operator to the whole of its table."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.archives import RECORD, read_archives, write_archives
from tickstream.llm.batches import bound_batches
from tickstream.llm.embedding_links import vector_links
from tickstream.llm.language_model import score_texts
from tickstream.llm.licences import find_licences
from tickstream.llm.packing import pack_documents
from tickstream.llm.prefix_hashes import fingerprint, likeness, with_next
from tickstream.llm.quality import learn_quality, score_quality
from tickstream.llm.simhash import near_duplicates
from tickstream.llm.suffix_groups import remove_repeats
from tickstream.llm.token_counts import token_count
from tickstream.llm.trie_encoding import decode_words, encode_words
from tickstream.llm.vector_codes import compress_vectors
from tickstream.session import materialize, run_folder


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _remainder(parts: int) -> Column:
    """A fixed split of documents: the checksum of the id's digits, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def count_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = _documents(spark, data_dir)
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(docs["text"]).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > 1024)


def simhash_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates that it is in."""
    found = near_duplicates(_documents(spark, data_dir), words=3, distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pack_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of power-of-two length, with a checksum of their ids."""
    packed = pack_documents(_documents(spark, data_dir), longest=2048)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def encode_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's word-level token ids and of the text decoded from them."""
    docs = _documents(spark, data_dir)
    bound_batches(spark, rows=1000, size="4m")  # a word takes many times its size while it is looked up
    coded = docs.select("doc_id", encode_words(docs["text"]).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_words(F.col("ids")), 256).alias("decoded_sha256"),
    )


def remove_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 13 words or more that a document before it holds."""
    kept = remove_repeats(_documents(spark, data_dir).select("doc_id", "text"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def fingerprint_edits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document look.

    The copy's last third is replaced by as much of the beginning of the next
    document, in descending order of ids.
    """
    docs = _documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs.withColumn("fingerprint", fingerprint(F.col("text"))), "doc_id", ["text", "fingerprint"])
    size, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - third), F.substr("next_text", F.lit(1), third))
    docs = docs.withColumn("edited", edited).withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return docs.select(
        "doc_id",
        size.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fifth."""
    docs = _documents(spark, data_dir).select("doc_id", "text", (_remainder(5) == 0).alias("held_out"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(_remainder(5) != 0)
    return score_quality(docs, learn_quality(docs, labels)).select("doc_id", "held_out", "score", "predicted")


def language_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from all but the held-out seventh."""
    docs = _documents(spark, data_dir)
    bound_batches(spark, rows=1000, size="1m")  # every byte takes several numbers of its own
    docs = docs.select("doc_id", "text", F.coalesce(_remainder(7) != 2, F.lit(True)).alias("training"))
    scored = score_texts(docs, "training")
    return scored.withColumn("held_out", ~F.col("training")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def scan_licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its first confirmed or likeliest licence notice, and how many notices it holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    order = F.struct("confirmed", "probability", -F.col("paragraph"), "family", "paragraph")
    found = find_licences(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max(order).alias("best"), F.count("*").alias("n"))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["id"]), "left").select(
        "doc_id",
        F.coalesce("best.family", F.lit("none")).alias("licence"),
        "best.probability",
        F.coalesce("best.confirmed", F.lit(False)).alias("confirmed"),
        "best.paragraph",
        F.coalesce("n", F.lit(0)).alias("n_notices"),
    )


def embedding_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near-duplicate vectors of each vector, its group, and whether it stands for the group."""
    linked = vector_links(spark.read.parquet(f"{data_dir}/embeddings.parquet"), least=0.9)
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then list the records that the archives hold; a damaged one fails the job."""
    bound_batches(spark)
    path = run_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    records = read_archives(spark, path, payloads=False)
    damage = F.concat_ws(" ", F.lit("damaged record:"), "archive", F.col("position").cast("string"), "problem")

    def page(record_id: str) -> Column:
        return F.substring(record_id, len(RECORD) + 1, 20).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.when(F.col("problem").isNull(), F.col("record_type")).otherwise(F.raise_error(damage)).alias("record_type"),
        page("refers_to").alias("refers_to"),
    )


def compress_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for every vector, with its error and that of all vectors with the same label."""
    bound_batches(spark, rows=8192)
    coded, codebooks = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), keep=["label"])
    coded = materialize(coded, "codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()).alias("codebooks_sha256"),
    )
