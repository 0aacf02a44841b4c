"""Predefined queries that apply the text operators to a folder of Parquet tables."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwalk.llm.clustering import cluster_embeddings
from linkwalk.llm.columns import in_fold, text_or_empty
from linkwalk.llm.decontamination import find_contamination
from linkwalk.llm.html.extraction import extract_main_text, train_extractor
from linkwalk.llm.language import identify_languages, train_languages
from linkwalk.llm.lm.attention import score_texts, train_attention_model
from linkwalk.llm.lm.encoding import encode_corpus
from linkwalk.llm.lm.subwords import SubwordVocabulary
from linkwalk.llm.lm.unigram import count_words, score_words
from linkwalk.llm.manifest import build_manifest, build_proofs, verify_proofs
from linkwalk.llm.mixing import OTHER, Domain, mix_sources
from linkwalk.llm.quality import score_quality, train_quality
from linkwalk.llm.repeats.removal import remove_repeats
from linkwalk.llm.sharding import shard_documents
from linkwalk.llm.simhash import near_duplicate_groups
from linkwalk.llm.syncmers import fingerprint_documents
from linkwalk.llm.toxicity import score_toxicity, train_toxicity
from linkwalk.operators.skew import ensure_min_partitions
from linkwalk.runtime.session import create_local_dataframe

N_SHARDS = 40

_LANGUAGES = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.14, OTHER: 0.02}
#: The target weights of the training mixture. Unlisted sources are treated as web text.
RECIPE = {
    "web": Domain(
        0.45, _LANGUAGES, {"src0": 3, **{f"src{n}": 1 for n in range(1, 10)}, OTHER: 1}
    ),
    "books": Domain(0.3, _LANGUAGES, {f"src{n}": 1 for n in range(10, 16)}),
    "science": Domain(
        0.25, _LANGUAGES, {"src16": 3, "src17": 2, "src18": 1, "src19": 1}
    ),
}

CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS owner, is_item, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
          UNION ALL BY NAME SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark)
), runs AS (
    SELECT *,
           list(word) OVER (PARTITION BY owner ORDER BY start
                            ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT owner, is_item, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS start
          FROM texts)
), windows AS (
    SELECT item_id, word, run FROM runs WHERE is_item AND (len(run) = 13 OR start = 1)
), hits AS (
    SELECT owner, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT owner, w.item_id, unnest(range(start, start + len(w.run))) AS place
          FROM runs d JOIN windows w USING (word) WHERE NOT is_item AND d.run[1:len(w.run)] = w.run)
    GROUP BY owner
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (owner) WHERE NOT is_item
"""

REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
    FROM words
), judged AS (
    SELECT *, len(run) = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and the smallest id in its near-duplicate group.

    Groups are connected components, linking documents within a Hamming distance of 3.
    """
    groups = near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=3, radius=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a corpus-sized mixture with one row per document and epoch, capped at two epochs."""
    mixture = mix_sources(
        _read_documents(spark, folder), RECIPE, budget_share=1.0, max_epochs=2
    )
    return mixture.documents.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each text's log10 probability under unigram and attention models, holding out a seventh."""
    docs = _read_documents(spark, folder).select("doc_id", "text", _held_out(7, 2))
    is_train = ~F.col("held_out")
    vocabulary = SubwordVocabulary.load()
    counts = count_words(docs.where(is_train))
    encoded = encode_corpus(docs, vocabulary, counts)
    model = train_attention_model(encoded.where(is_train), vocabulary)
    scored = score_words(score_texts(encoded, model), counts)
    train_tokens = F.lit(counts.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text for toxicity, holding out a fifth of the documents from training."""
    docs, labels = (
        read_table(spark, folder, name).where(~in_fold(5, 0))
        for name in ("documents", "labels")
    )
    scored = score_toxicity(
        _read_documents(spark, folder), train_toxicity(docs, labels), threshold=0.5
    )
    return scored.select("doc_id", _held_out(5, 0), "score", "predicted")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text for quality, holding out a fifth of the documents from training."""
    docs, labels = (
        read_table(spark, folder, name).where(~in_fold(5, 0))
        for name in ("documents", "labels")
    )
    scored = score_quality(
        _read_documents(spark, folder), train_quality(docs, labels), threshold=0.3
    )
    return scored.select("doc_id", _held_out(5, 0), "score", "predicted")


def document_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's six-word closed syncmers, their positions and the resulting fingerprint."""
    return fingerprint_documents(_read_documents(spark, folder)).select(
        "doc_id", "anchors", "fingerprint"
    )


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matching items."""
    overlap = find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's language, holding out a quarter of the documents from training."""
    model = train_languages(
        read_table(spark, folder, "documents").where(~in_fold(4, 2))
    )
    predictions = identify_languages(_read_documents(spark, folder), model)
    return predictions.select("doc_id", _held_out(4, 2), "lang_pred", "score")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of roughly equal byte size."""
    docs = read_table(spark, folder, "documents").withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shard_documents(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, folder, "pages")
    extracted = extract_main_text(ensure_min_partitions(pages), train_extractor(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def membership_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Build and verify each document's Merkle inclusion proof, using one tree per language."""
    return verify_proofs(
        build_proofs(build_manifest(read_table(spark, folder, "documents")))
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word windows, returning per-document word counts and a digest of the remaining text."""
    cleaned = remove_repeats(
        _read_documents(spark, folder).select("doc_id", "text"), window=20
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign embeddings to 8 clusters over 10 iterations, adding the inertia and a centroid digest."""
    result = cluster_embeddings(
        read_table(spark, folder, "embeddings"), 8, 64, rounds=10, scale=1024, seed=3
    )
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in result.centroids
    ]
    rows = [
        (i, result.inertia[i], sum(result.inertia), digest)
        for i, digest in enumerate(digests)
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    enriched = result.assignments.join(
        F.broadcast(create_local_dataframe(spark, rows, schema)), "cluster"
    )
    return enriched.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _held_out(n_folds: int, fold: int) -> Column:
    return in_fold(n_folds, fold).alias("held_out")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, folder, "documents"))
