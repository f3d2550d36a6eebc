"""Runnable jobs over a folder of tables: each takes a Spark session and the folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm import bpe, contamination, hard_negatives, language, licenses, lines, neighbours, ngram_model, ranked_search, shards, simhash, token_counts, toxicity
from careledger.llm.columns import in_fold, written
from careledger.session import checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to.

    Comparing the digests between two runs, or with another tokenizer
    library, shows whether a corpus was encoded the same way.
    """
    ranks = bpe.read_ranks(bpe.ranks_path(tokenizer_folder))
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents, ranks, word_lists=bpe.lists_for(documents.count())).drop("text")
    shared = spark.sparkContext.broadcast(ranks)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = bpe.TokenBytes(shared.value)
        for batch in batches:
            rows = [x.values.to_numpy() for x in batch["token_ids"]]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array([len(x) for x in rows], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in rows]),
                "decoded_sha256": pa.array([hashlib.sha256(table.join(x)).hexdigest() for x in rows]),
            })

    return encoded.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_totals(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token totals of the corpus for every context limit."""
    ranks = bpe.read_ranks(bpe.ranks_path(tokenizer_folder))
    return token_counts.by_context_limit(token_counts.lengths(_table(spark, folder, "documents"), ranks))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    documents = _table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    prototypes = language.learn(documents.where(~held_out))
    return language.predict(documents.select("doc_id", held_out.alias("held_out"), "text"), prototypes).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near-duplicates."""
    grouped = simhash.near_duplicates(_table(spark, folder, "documents"), F.col("doc_id"), shingle=3, distance=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(F.col("key").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def _toxicity_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of a bounded sample of labelled documents."""
    return documents.select("doc_id", "text").join(F.broadcast(toxicity.sample_labels(labels)), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds of them."""
    documents = _table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = toxicity.learn(_toxicity_sample(documents, _table(spark, folder, "labels").where(~held_out)))
    scored = toxicity.score(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names."""
    found = licenses.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repeated lines taken out."""
    shortened = lines.without_repeated_lines(_table(spark, folder, "documents"))
    return shortened.select("doc_id", "text", "lines_removed")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return contamination.passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is by a word-pair model of six sevenths of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    model = ngram_model.learn(documents.where(~held_out), checkpoint_dir(spark))
    scored = ngram_model.score(documents.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def embedding_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding, scored on components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    # Rounding down would turn values that are not finite into numbers.
    kept = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return hard_negatives.mine(embeddings.where(kept).withColumn("embedding", steps), F.col("vec_id") % 100 == 0)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 10)


def balanced_shards(spark: SparkSession, folder: str, count: int = 16) -> DataFrame:
    """Where every document goes when the corpus is dealt into shards of nearly equal bytes.

    A document takes the bytes of its text and one for its end; equal texts
    stay together, a missing text being equal to an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    placed = shards.write(written(sizes), F.col("text_hash"), F.col("size"), count)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


# Stages of the corpus pipeline: each takes the documents kept so far.


def keep_clean(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that are not toxic, by a model learned from all labels."""
    return toxicity.without_toxic(documents, toxicity.learn(_toxicity_sample(documents, _table(spark, folder, "labels"))))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents without lines that an earlier document has; their length is counted anew."""
    shortened = lines.without_repeated_lines(documents).withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return shortened.select(documents.columns)


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(documents, shingle=3, distance=3)


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return contamination.without_passages(documents, _table(spark, folder, "benchmark"))


def encode_for_training(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents' ids and tokens, checked to decode to the text they came from."""
    ranks = bpe.read_ranks(bpe.ranks_path())
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    encoded = bpe.encode(documents.select("doc_id", "text", digest.alias("digest")), ranks, word_lists=bpe.lists_for(documents.count())).drop("text")
    # Written first: in one step, each task would need a Python worker for encoding and one for decoding.
    decoded = bpe.decode(written(encoded), ranks)
    same = F.sha2("decoded", 256) == F.col("digest")
    return decoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), same.alias("round_trip"))
