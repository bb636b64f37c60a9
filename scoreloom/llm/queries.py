"""Queries that run each operator on a directory's Parquet tables: ``documents``, ``labels``, ``pages``, ``embeddings``."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
    when,
)

from scoreloom.functions.arrays import int_array_literal
from scoreloom.llm.bpe import encode_texts, load_vocabulary
from scoreloom.llm.clustering import cluster_vectors
from scoreloom.llm.exact_duplicates import (
    DedupSettings,
    find_duplicate_groups,
    fold_ascii_case,
)
from scoreloom.llm.fingerprints import with_fingerprints
from scoreloom.llm.html_extraction import BlockClassifier
from scoreloom.llm.jaccard_join import JaccardJoin
from scoreloom.llm.labelled_pages import generate_labelled_pages
from scoreloom.llm.language_id import LanguageIdentifier
from scoreloom.llm.language_model import LanguageModel
from scoreloom.llm.license_templates import BASE_PHRASES
from scoreloom.llm.licenses import LicenseIndex
from scoreloom.llm.link_counts import LinkCounts
from scoreloom.llm.packing import split_into_pieces, pack_pieces
from scoreloom.llm.quality_ranking import (
    QualityRanker,
    build_preference_pairs,
    threshold_by_quantile,
)
from scoreloom.llm.quality_rules import DecisionList
from scoreloom.llm.samples import is_held_out
from scoreloom.llm.text_statistics import COUNT_COLUMNS
from scoreloom.llm.token_alignment import TokenizerPair
from scoreloom.operators.partitioning import repartition_small_input


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"), "doc_id")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer_file)
    return encode_texts(
        read_documents(spark, data_dir), vocabulary, keep=["doc_id"], with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 6/7 of the documents and return every document's unigram and full-model log10 probabilities."""
    docs = read_documents(spark, data_dir)
    model = LanguageModel.fit(docs.filter(~is_held_out(7)))
    return model.score(docs).select(
        "doc_id",
        is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 4,096-token sequences, with a checksum replacing its token ids."""
    pieces = split_into_pieces(
        encode_texts(docs, load_vocabulary(tokenizer_file), keep=["doc_id"])
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize all documents and bin-pack them, aiming for as few sequences as possible."""
    return build_packing_layout(read_documents(spark, data_dir), tokenizer_file)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint per document for estimating pairwise similarity."""
    return with_fingerprints(read_documents(spark, data_dir), keep=["doc_id"])


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and the results of the fixed and learned rules."""
    docs = read_documents(spark, data_dir)
    rule_results = DecisionList.fit(docs, read_table(spark, data_dir, "labels")).apply(
        docs, keep=["doc_id"]
    )
    return rule_results.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least 0.8 on five-word shingles."""
    return JaccardJoin.of(read_documents(spark, data_dir)).components()


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page."""
    pages = repartition_small_input(read_table(spark, data_dir, "pages"), "page_id")
    return BlockClassifier.fit(generate_labelled_pages(spark)).extract(
        pages, keep=["page_id", "url"]
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 3/4 of the documents and predict every document's language."""
    docs = read_documents(spark, data_dir)
    predictions = LanguageIdentifier.fit(docs.filter(~is_held_out(4))).predict(
        docs, keep=["doc_id"]
    )
    return predictions.select(
        "doc_id", is_held_out(4).alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranker on 3/4 of the quality labels, then score and classify every document."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(4))
    ranker = QualityRanker.fit(
        docs, build_preference_pairs(labels.join(docs, "doc_id", "left_semi"))
    )
    scored = threshold_by_quantile(ranker.strengths(docs), labels=labels)
    return scored.select(
        "doc_id", is_held_out(4).alias("held_out"), "score", "predicted", "strength"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, the positions of the three base license phrases and the labels of all matched notices."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    base_matches = F.filter("matches", lambda match: match.template < len(BASE_PHRASES))

    def concat_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    return (
        LicenseIndex.fit(docs)
        .scan(docs)
        .withColumn("base", base_matches)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.word").cast("long").alias("first_word"),
            array_max("base.word").cast("long").alias("last_word"),
            concat_labels("base").alias("base_labels"),
            concat_labels("matches").alias("labels"),
            coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
        )
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid embedding to one of 16 clusters, with its distance, the inertias and a centroid hash."""
    clustering = cluster_vectors(
        repartition_small_input(read_table(spark, data_dir, "embeddings"), "vec_id")
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    return clustering.assignments.select(
        "*",
        get(int_array_literal(clustering.inertias), "cluster").alias("cluster_inertia"),
        lit(sum(clustering.inertias)).cast("long").alias("inertia"),
        get(lit(digests).cast("array<string>"), "cluster").alias("centroid_sha256"),
    )


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    a_file: str | None = None,
    b_file: str | None = None,
) -> DataFrame:
    """Align two tokenizations of each document and score its links by their frequency in the corpus."""
    docs = read_documents(spark, data_dir)
    aligned = LinkCounts.fit(docs, TokenizerPair.load(a_file, b_file)).align(
        docs, keep=["doc_id"]
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the largest id in each group as kept."""
    lowercase_text = fold_ascii_case(coalesce("text", lit(""))).alias("text")
    docs = (
        read_documents(spark, data_dir)
        .select("doc_id", lowercase_text)
        .withColumn("text_sha256", sha2("text", 256))
    )
    groups = find_duplicate_groups(
        docs, DedupSettings(keep_largest=True), keep=["doc_id", "text_sha256"]
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


ALL_QUERIES = (
    token_round_trip,
    language_model_scores,
    packed_pieces,
    document_fingerprints,
    rule_verdicts,
    near_duplicate_groups,
    main_texts,
    predicted_languages,
    quality_scores,
    license_findings,
    vector_clusters,
    token_alignments,
    exact_duplicate_groups,
)
