"""Corpus operators with their production settings, exposed as functions of ``(spark, folder)``.

The folder holds the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings``. Tokenizer files are loaded from the directory given by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    language_model,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    simhash,
    source_divergence,
    token_counts,
    token_store,
    toxicity,
    whitening,
)
from cardsift.llm.documents import in_fold
from cardsift.sources.filesystem import escape_glob
from cardsift.sources.scratch import materialize, create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
DOCUMENT_END_ID = 2
CONTEXT_LIMIT = 512
# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3
# The documents held out from each model's training set, as (fold count, fold) for ``in_fold``.
QUALITY_HELD_OUT = 5, 0
TOXICITY_HELD_OUT = 4, 2
LANGUAGE_MODEL_HELD_OUT = 7, 2
# Quantization steps per unit. Embeddings are rounded down so that near-duplicates count as one.
EMBEDDING_STEPS = 256
WHITENED_COMPONENTS = 4


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{escape_glob(folder)}/{name}.parquet")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    path = create_scratch_folder(spark, "tokens")
    docs = table(spark, folder, "documents")
    token_store.write_token_store(docs, path, WORD_TOKENIZER, DOCUMENT_END_ID)
    stored_tokens = token_store.read_token_store(spark, path)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def cached_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens using a new cache, and flag documents over the context limit."""
    docs = table(spark, folder, "documents")
    counts = token_counts.count_tokens(
        docs, BYTE_TOKENIZER, create_scratch_folder(spark, "counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def encode_pieces_with_digests(docs: DataFrame) -> DataFrame:
    """Return SentencePiece IDs, token counts, and SHA-256 digests of the IDs and decoded text."""
    return sentence_pieces.encode_and_decode(docs, PIECE_MODEL).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document."""
    return encode_pieces_with_digests(table(spark, folder, "documents")).drop("ids")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text and add its length in code points."""
    articles = html_extraction.extract_articles(table(spark, folder, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return quality_rules.evaluate_quality(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    docs, benchmark = (
        table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def _select_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training labels and return each document's probability of being high quality."""
    held_out = in_fold(*QUALITY_HELD_OUT)
    statistics = quality_classifier.compute_document_statistics(
        table(spark, folder, "documents")
    )
    labels = table(spark, folder, "labels").where(~held_out)
    model = quality_classifier.fit_quality(statistics, labels)
    return _select_predictions(
        quality_classifier.score_quality(statistics, model), held_out
    )


def train_toxicity_model(docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on ``docs``, excluding held-out labels."""
    labels = table(docs.sparkSession, folder, "labels")
    return toxicity.fit_toxicity(docs, labels.where(~in_fold(*TOXICITY_HELD_OUT)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = table(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, train_toxicity_model(docs, folder))
    return _select_predictions(scores, in_fold(*TOXICITY_HELD_OUT))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the attention model and the word baseline."""
    docs = table(spark, folder, "documents")
    held_out = in_fold(*LANGUAGE_MODEL_HELD_OUT)
    corpus = language_model.encode_corpus(docs, WORD_TOKENIZER, held_out)
    return language_model.score_corpus(
        corpus, language_model.fit_language_model(corpus)
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Fit whitening on the distinct quantized vectors and return each vector's top components."""
    vectors = whitening.prepare_valid_vectors(
        table(spark, folder, "embeddings"), EMBEDDING_STEPS
    )
    distinct_vectors = materialize(vectors.select("embedding").distinct())
    model = whitening.fit_whitening(distinct_vectors, WHITENED_COMPONENTS)
    with_deviation = whitening.with_exact_deviation(vectors, distinct_vectors, model)
    whitened = whitening.whiten(with_deviation, model, keep=["vec_id", "deviation"])
    explained_variance = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "value")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        explained_variance[F.col("at")].alias("explained"),
        F.lit(whitening.identity_error(distinct_vectors, model)).alias(
            "identity_error"
        ),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from others in its language and its overrepresented terms."""
    return source_divergence.compute_source_divergence(
        table(spark, folder, "documents")
    )


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and its group at Jaccard threshold 0.8."""
    return jaccard_join.find_similarity_groups(table(spark, folder, "documents"))
