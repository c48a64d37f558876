"""Predefined queries that run each text operator on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm import (
    exact_dedup,
    language_model,
    licenses,
    line_dedup,
    mixing,
    packing,
    quality,
    simhash,
    top_k,
    toxicity,
)
from salesloom.llm.license_templates import NAME_TEMPLATES
from salesloom.scratch import ScratchWorkspace, materialize


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a corpus directory, using its stored schema."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _is_in_fold(0)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's position in a tempered mix that downweights the largest sources."""
    return mixing.build_tempered_schedule(read_table(spark, corpus_dir, "documents"))


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 100th embedding by quantized inner product."""
    vectors = top_k.quantize_vectors(
        read_table(spark, corpus_dir, "embeddings"), "vec_id", "embedding", 1024
    )
    neighbors = top_k.top_k(vectors.filter(F.col("id") % 100 == 0), vectors, k=10)
    return neighbors.withColumnRenamed("id", "vec_id")


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact_dedup.exact_duplicates(
        read_table(spark, corpus_dir, "documents")
    ).drop("text_key")


EXACT_COPIES_SQL = r"""
WITH normalized AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM normalized
"""


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one of five folds from training."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _is_in_fold(0)
    model = quality.fit_quality_model(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    return quality.score_quality(docs, model).withColumns(
        {"kept": F.col("score") >= quality.MIN_SCORE, "held_out": held_out}
    )


def perplexities(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's perplexity under a trigram model trained on four of five folds."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _is_in_fold(1)
    with ScratchWorkspace(spark) as workspace:
        model = language_model.train(docs.filter(~held_out), workspace.new_folder())
        scores = materialize(language_model.score(docs, model))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def license_mentions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect each document's licenses and locate mentions of MIT, Apache or GPL."""
    scanned = licenses.scan_licenses(read_table(spark, corpus_dir, "documents"))
    template_names = [template.name for template in NAME_TEMPLATES]
    name_matches = F.filter(
        "matches", lambda match: match["template"].isin(template_names)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(name_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def texts_without_repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines already seen in an earlier document, within an edit distance of two or 5%."""
    return line_dedup.deduplicate_lines(read_table(spark, corpus_dir, "documents"))


def near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component.

    Documents are connected if their fingerprints are within a Hamming distance of three.
    """
    return simhash.find_near_duplicates(
        read_table(spark, corpus_dir, "documents")
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "kept",
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 2,048-token windows and return each piece's position and checksum."""
    return with_checksums(
        packing.pack(read_table(spark, corpus_dir, "documents"))
    ).drop("token_ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids so that readers can verify what they load."""
    leading_columns = ["doc_id", "start", "length"]
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        *leading_columns, checksum, *pieces.drop(*leading_columns).columns
    )


def _is_in_fold(fold: int) -> Column:
    """Check whether `doc_id` hashes to the given fold out of five. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)
