"""Jobs over a folder of corpus tables; each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmart.llm import (
    byte_bpe, exact_dedup, fingerprints, jaccard_join, language_id, mixing, periodic_runs, repeated_spans, secrets, token_alignment,
    token_files, toxicity, word_bpe,
)
from panelmart.llm.shared import new_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, with their places."""
    return secrets.find_secrets(_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another's text, apart from white space, and which one of them stays."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a training mix of one and a half times the corpus takes from each document."""
    quality = mixing.quality_weights(_table(spark, root, "labels"))
    return mixing.mix_sources(_table(spark, root, "documents"), quality)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def byte_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document in byte-level BPE, with the digest of what the tokens decode to.

    The rank file is read where the session starts, from ``tokenizer_dir`` or else TOKENIZER_DIR.
    """
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir).read_bytes()
    return byte_bpe.token_digests(_table(spark, root, "documents"), ranks)


#: The id that ends a document in token files.
END_OF_DOCUMENT = 1


def token_file_index(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read back where each one lies in the stream of ids."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir).read_text(encoding="utf-8")
    path = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), tokenizer, END_OF_DOCUMENT, path, ignores_case=True,
                                  parts_marks=True)
    return token_files.token_positions(spark, path)


def fingerprint_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents before and after half of the text is replaced, and how alike they are."""
    return fingerprints.compare_with_edits(_table(spark, root, "documents"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, predicted by a model that has not seen one fold of five."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(language_id.fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, scored by a model that has not seen one fold of four."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(language_id.fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = toxicity.train(docs.where(~held_out), _table(spark, root, "labels"))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic_spans")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that have at least 85 percent of their four-word sequences in common."""
    return jaccard_join.near_duplicates(_table(spark, root, "documents"), n=4, percent=85)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stays when all passages of 35 words or more that occur elsewhere go."""
    return repeated_spans.repeat_digests(_table(spark, root, "documents"), 35)


def word_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document in BPE with word ends, with the digest of what the tokens decode to."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir).read_text(encoding="utf-8")
    return word_bpe.encode_documents(_table(spark, root, "documents"), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document, and how usual their links are in the corpus."""
    aligned = token_alignment.align_tokens(
        _table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir).read_text(encoding="utf-8"),
        tokenizer_file("piece_bpe_32k.model", tokenizer_dir).read_bytes())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.link_counts(aligned.withColumn("groups", digest)).select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """For each document: how many runs repeat themselves, the longest of them, and digests of all runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], F.concat(r["period"].cast("string"), F.lit("\n"))))
    return periodic_runs.collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
