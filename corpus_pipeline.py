"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages except the last preserve their input columns. Stages keyed on the document id drop rows
with a null id, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import recipe
from tillroll.llm.copies import replicate_documents
from tillroll.llm.personal_data import mask_personal_data
from tillroll.llm.quality import resample_by_quality
from tillroll.llm.support.scratch import discard, store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling. Drops null and empty texts but does not deduplicate."""
    decisions = resample_by_quality(docs, recipe.read_table(spark, sf_dir, "labels"))
    return replicate_documents(docs, decisions, F.col("keep"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate group. Texts without words form one group."""
    groups = recipe.group_near_duplicates(docs)
    canonical_ids = groups.select(F.col("component_id").alias("doc_id")).distinct()
    return replicate_documents(docs, canonical_ids, F.lit(1))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with type labels and recompute ``n_chars``. Preserves all rows and null values."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to meet its source's target. Copies keep the document id."""
    return replicate_documents(docs, recipe.plan_source_mix(docs), F.col("copies"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and their source pieces.

    All rows are packed, including duplicates. A null text is encoded as just the end token.
    """
    return recipe.build_training_sequences(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", hide_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        docs = store(name, stage(spark, docs, sf_dir))
        discard(*previous_outputs)
        previous_outputs = [docs]
    return docs
