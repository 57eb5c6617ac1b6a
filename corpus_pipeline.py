"""Pipeline that builds a training mixture from raw documents. Each stage consumes the previous stage's full output.

Every stage evaluates the full text regardless of length, ignores columns outside ``DOCUMENT_COLUMNS`` regardless of
their names, and returns no rows for an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import boilerplate, decontamination, jaccard, jobs, language
from tallyhouse.llm.frames import stored

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one known language and set ``lang`` to the predicted language.

    The model is trained on the non-null labels, so an unlabeled corpus returns no rows. Texts that are null or contain
    no letters are dropped, duplicate rows are kept, and ties are broken alphabetically by language.
    """
    filtered = language.filter_by_language(docs, jobs.fit_language_model(docs))
    return filtered.withColumn("lang", F.col("lang_pred")).select(*DOCUMENT_COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source, and drop documents that contained only such lines.

    Null and empty texts are unchanged, duplicate rows count as separate pages, and null sources count as one site.
    """
    cleaned = boilerplate.remove_boilerplate(docs, F.col("source"))
    filtered = cleaned.where(
        (F.col("n_dropped_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null and empty texts and rows without an id never match other documents and are kept. Identical rows are kept once.
    """
    return jaccard.drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicate rows get the same result."""
    flagged = decontamination.flag_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )
    return flagged.where(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target weights, returning one row per document and epoch.

    Texts without words are never sampled, duplicate rows count once, and a null language or source is its own group.
    """
    return jobs.sample_training_mixture(docs.select(*DOCUMENT_COLUMNS))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mixture from the documents in ``sf_dir``, writing each stage's output to the shared folder."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
