"""Queries that run each operator with its production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower, lpad

from fundtrail.llm import vector_search
from fundtrail.llm.domains import DomainClassifier
from fundtrail.llm.embedding_dedup import group_near_duplicate_vectors
from fundtrail.llm.gray_index import GrayIndex
from fundtrail.llm.grid_order import GridOrderJoin
from fundtrail.llm.language_model import LanguageModel
from fundtrail.llm.lexical_search import Bm25, LexicalIndex
from fundtrail.llm.licenses import scan_licenses
from fundtrail.llm.line_dedup import dedup_lines
from fundtrail.llm.mixing import fit_mixture
from fundtrail.llm.mtree import MTree
from fundtrail.llm.packing import pack_documents
from fundtrail.llm.product_codes import fit_codebooks
from fundtrail.llm.projection_forest import ProjectionForest
from fundtrail.llm.sharding import assign_shards
from fundtrail.llm.simhash import near_duplicate_groups
from fundtrail.llm.tokens import get_tokenizer_path
from fundtrail.llm.toxicity import fit_toxicity
from fundtrail.llm.vocabulary import Vocabulary
from fundtrail.operators.grouping import aggregate
from fundtrail.operators.joins import Lookup
from fundtrail.sources import files
from fundtrail.sources.scratch import materialize

SHINGLE_WORDS = 3
NEAR_DUPLICATES = GrayIndex(distance=2)
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
TOXICITY_THRESHOLD = 0.5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(files.require_path(spark, f"{data_dir}/{table}.parquet"))


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training."""
    return expr(f"coalesce(crc32(CAST(doc_id AS STRING)) % {num_folds} = 0, false)")


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours of every 50th vector by inner product, after quantizing to steps of 1/256."""
    vectors = vector_search.filter_valid_vectors(read(spark, data_dir, "embeddings"))
    quantized = vectors.selectExpr(
        "vec_id", "transform(embedding, x -> floor(256 * double(x))) AS embedding"
    )
    return MTree.build(quantized).search(quantized.filter("vec_id % 50 = 0"), k=5)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards with equal row counts, clustered by language, source and size."""
    doc_metadata = read(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "lang",
        "source",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "coalesce(crc32(text), 0) AS text_crc32",
    )
    return assign_shards(
        doc_metadata, ["lang", "source", "size"], shards=24
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read(spark, data_dir, "documents"), SHINGLE_WORDS, NEAR_DUPLICATES
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours of every 20th vector by inner product, at a measured recall of 0.95."""
    vectors = read(spark, data_dir, "embeddings")
    forest = ProjectionForest.build(vectors)
    queries = vectors.filter("vec_id % 20 = 0")
    return forest.search(
        queries, k=20, leaves=forest.leaves_for_recall(queries, k=20, recall=0.95)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one fifth of the labels from training."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity(docs, read(spark, data_dir, "labels").filter(~is_held_out(5)))
    scored = docs.select(
        "doc_id", is_held_out(5).alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and maximum-entropy models fit on 90% of the corpus."""
    docs = read(spark, data_dir, "documents")
    vocabulary = Vocabulary.count(docs.filter(~is_held_out(10)))
    encoded = vocabulary.encode(docs)
    model = LanguageModel.fit(vocabulary, encoded.filter(~is_held_out(10)))
    return model.score_encoded(encoded).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines within one character of an earlier line and return each document's text and dropped line numbers."""
    return dedup_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def pack_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with a checksum instead of its token ids."""
    pieces = pack_documents(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=1, word_by_word=True
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``pack_pieces`` on the full ``documents`` table."""
    return pack_pieces(read(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices in each document, with their coverage and span."""
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id", "licenses"
    )


def fit_language_classifier(docs: DataFrame) -> DomainClassifier:
    """Train a domain classifier using each document's ``lang`` as its domain label."""
    return DomainClassifier.fit(
        docs, docs.selectExpr("doc_id", "lang AS domain"), list(LANGUAGE_TARGETS)
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's posteriors, sampling rate and copy count for the target mix at the same corpus size."""
    docs = read(spark, data_dir, "documents")
    return fit_mixture(docs, fit_language_classifier(docs), LANGUAGE_TARGETS).rates


def lexical_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item by BM25 score (k1 = 0.8, b = 0.9)."""
    index = LexicalIndex.build(read(spark, data_dir, "documents"), Bm25(k1=8, b=90))
    return index.search(read(spark, data_dir, "benchmark"), k=10)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate group, linking same-label vectors at cosine >= 0.98."""
    return group_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), "label", GridOrderJoin(min_cosine=0.98)
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's hex-encoded 8-byte code, its quantization error and the total error for its label."""
    vectors = read(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors)
    # Wrap the label in a struct to make the join key null-safe.
    encoded = materialize(
        codebooks.encode(
            vectors.selectExpr("vec_id", "embedding", "struct(label) AS label")
        )
    )
    label_errors = Lookup(
        materialize(aggregate(encoded, ["label"], label_error="sum(error)")), ["label"]
    )
    return label_errors.attach(encoded, "vec_id").selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.sha256}' AS codebooks_sha256",
    )
