"""The operators applied to a folder of tables: ``documents``, ``labels`` and ``embeddings``.

Each job takes ``(spark, tables_dir)`` and works on its whole table. Where an
operator returns texts, ids or spans, the job returns checksums of them, so that
results of two runs or two systems can be compared without moving the corpus.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privara.llm import license_scan, mixing, packing, personal_data, quality, secret_scan, simhash, substring_dedup, token_alignment, toxicity, vector_codes, vector_links


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def default_vocabulary() -> str:
    """The byte-level BPE ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _spans_text(spans) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str, plain=None) -> F.Column:
    own = F.filter(spans, lambda s: (s["kind"] == kind) & (plain(s) if plain else F.lit(True)))
    return F.size(own).cast("long").alias(f"n_{kind}")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the mix holds, how often and where: sources flattened until one would be repeated more than twice."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).select("doc_id", "source", "mix_epoch", "mix_place")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and spans of the known forms, and all spans with random-looking strings."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", F.explode(F.array("secrets")).alias("s"))
    known = F.filter("s", lambda s: s["rank"] < len(secret_scan.KINDS))
    counts = [_count("s", kind) for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(_spans_text(known), 256).alias("base_sha256"), _spans_text(F.col("s")).alias("spans"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in every document once 20-word passages that occur earlier are removed."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def link_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.95 or more."""
    return vector_links.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and the groups that are within 4 bits of each other."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 1,024 tokens."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), default_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a third of the documents, chosen by checksum, are held out from learning."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scores = toxicity.score(docs.select("doc_id", "text"), toxicity.fit(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and spans of plainly written identifiers, and all spans with disguised ones."""
    found = personal_data.find_identifiers(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    plain = lambda s: ~s["disguised"]
    counts = [_count("spans", kind, plain) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_spans_text(F.filter("spans", plain)), 256).alias("base_sha256"), _spans_text(F.col("spans")).alias("spans"))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document: places and labels of the sure phrases, all labels, and how far they restrict reuse."""
    found = license_scan.find_licenses(_table(spark, tables_dir, "documents"))
    sure = F.filter("notices", lambda n: n["phrase"])
    places = F.transform(sure, lambda n: n["start"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    columns = [F.size(sure).cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word")]
    return found.select("doc_id", "n_words", *columns, labels(sure).alias("base_labels"), labels(F.col("notices")).alias("labels"), "score")


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all vectors from 16 entries for each of 8 parts, with errors by vector and by label, and a digest of the codebooks."""
    codes, books = vector_codes.compress(_table(spark, tables_dir, "embeddings"), extra=("label",))
    codes = vector_codes.with_group_sums(codes, "label", "error", "label_error")
    digest = F.lit(None).cast("string")
    for size, book in books.items():
        digest = F.when(F.col("size") == size, F.lit(hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest())).otherwise(digest)
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary lie over each other in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = token_alignment.align(_table(spark, tables_dir, "documents"), default_vocabulary(), pieces)
    return found.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
