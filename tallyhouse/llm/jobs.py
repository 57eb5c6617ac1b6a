"""Ready-to-run jobs that each apply one operator, with production settings, to a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    boilerplate,
    decontamination,
    jaccard,
    language,
    mixing,
    pii,
    search,
    suffixes,
    toxicity,
)
from tallyhouse.session import apply_join_defaults

# Query the 5 nearest neighbours of every 50th vector, after quantising components to steps of 1/256.
QUERY_STRIDE = 50
NEIGHBOURS = 5
QUANTISATION_STEPS = 256

# Sources per domain (unlisted sources default to "web"), followed by the target mixture weights.
DOMAINS = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
RECIPE = mixing.MixtureConfig(
    levels=(
        mixing.MixtureLevel(
            "domain", {"web": 0.5, "books": 0.2, "news": 0.15, "science": 0.15}
        ),
        mixing.MixtureLevel(
            "lang", {"en": 0.46, "de": 0.18, "es": 0.18, "fr": 0.18}, default=0.02
        ),
        mixing.MixtureLevel("source"),
    ),
    max_epochs=3,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_join_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a boolean column marking the 20% of document IDs held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def fit_language_model(documents: DataFrame) -> language.LanguageModel:
    return language.fit(documents.where(~held_out()))


def sample_training_mixture(documents: DataFrame) -> DataFrame:
    """Sample documents according to ``RECIPE``, using the corpus word count as the token budget."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return mixing.sample_mixture(
        documents.withColumn("domain", domain), RECIPE, mixing.word_count(F.col("text"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query's top-k quantised embeddings by inner product, excluding the query itself."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * QUANTISATION_STEPS
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantise)
    )
    return search.top_k(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0),
        vectors,
        NEIGHBOURS,
        exclude_own=True,
    )


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a SHA-256 digest of the remaining bytes.

    Passages of at least 50 bytes that occur in an earlier document count as duplicates.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return suffixes.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def detect_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and redacted text, plus counts and a digest of the spans marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    return pii.redact(
        read_table(spark, data_dir, "documents"), pii.fit(pii.synthetic_examples(spark))
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        "redacted",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labelled documents outside the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit(
        toxicity.with_labels(
            documents.where(~held_out()), read_table(spark, data_dir, "labels")
        )
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score(documents, model).select(
        "doc_id", held_out(), "score", predicted, "log_ratio"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and list the benchmark items in each document, whether verbatim or with changed numbers, names or units."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contaminated(documents, benchmark)
    return flagged.select(
        "doc_id", "contaminated", "item_ids", "n_matched_terms", "reparameterised"
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated within a site, using ``source`` as the site key."""
    cleaned = boilerplate.remove_boilerplate(
        read_table(spark, data_dir, "documents"), F.col("source")
    )
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language proportions, excluding the holdout set from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language.identify(documents, fit_language_model(documents))
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "languages")


def build_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to the target domain, language and source weights, with one row per document and epoch."""
    return sample_training_mixture(read_table(spark, data_dir, "documents"))
