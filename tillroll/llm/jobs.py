"""Jobs that run each corpus operator on a full table with production settings.

Every job takes ``(spark, folder)``. Jobs return sizes and checksums instead of full text, because
these are cheap to store and compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import recipe
from tillroll.llm.archives import read_archives, write_archives
from tillroll.llm.minhash import as_hex, with_fingerprints
from tillroll.llm.neighbours import PivotIndex, quantise
from tillroll.llm.personal_data import find_personal_data
from tillroll.llm.quality import resample_by_quality
from tillroll.llm.recipe import read_table
from tillroll.llm.repeats import remove_repeated_passages, remove_repeated_strings
from tillroll.sources.files import Location
from tillroll.sources.outputs import output_folder


def packed_pieces(spark: SparkSession, folder: Location) -> DataFrame:
    """Pack documents into sequences and return each piece's sequence and offset."""
    return recipe.pack_documents(read_table(spark, folder, "documents"))


def quality_selection(spark: SparkSession, folder: Location) -> DataFrame:
    """Return each document's importance weight and whether resampling selects it."""
    docs_df = read_table(spark, folder, "documents")
    labels_df = read_table(spark, folder, "labels")
    return resample_by_quality(docs_df, labels_df)


def nearest_vectors(
    spark: SparkSession,
    folder: Location,
    k: int = 20,
    query_every: int = 20,
    scale: float = 64,
) -> DataFrame:
    """Run top-k inner product search for embeddings whose id is divisible by ``query_every``."""
    embeddings_df = read_table(spark, folder, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantise("embedding", scale).alias("vector")
    )
    return PivotIndex(vectors_df).top_k(
        vectors_df.filter(F.col("vec_id") % query_every == 0), k
    )


def repeated_strings(
    spark: SparkSession, folder: Location, min_bytes: int = 50
) -> DataFrame:
    """Remove substrings seen in earlier documents; report byte counts and output checksums."""
    return remove_repeated_strings(
        read_table(spark, folder, "documents"), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(
    spark: SparkSession, folder: Location, window_words: int = 50
) -> DataFrame:
    """Remove passages seen in earlier documents; report word counts and output checksums."""
    return remove_repeated_passages(
        read_table(spark, folder, "documents"), window_words
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, folder: Location, output: Location | None = None
) -> DataFrame:
    """Archive all pages to ``output``, read them back and return each record's metadata."""

    def parse_page_id(record_id_column: str) -> Column:
        return F.substring_index(record_id_column, ":", -1).cast("long")

    pages_df = read_table(spark, folder, "pages")
    archives_df = write_archives(pages_df, output_folder(spark, output, "web-archives"))
    return read_archives(archives_df).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def personal_data_report(spark: SparkSession, folder: Location) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a checksum of its base spans."""

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: Location) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    plan_df = recipe.plan_source_mix(read_table(spark, folder, "documents"))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_fingerprints(spark: SparkSession, folder: Location) -> DataFrame:
    """Return each document's MinHash fingerprint as a hex string."""
    docs_df = with_fingerprints(read_table(spark, folder, "documents"))
    return docs_df.select("doc_id", as_hex("fingerprint").alias("fingerprint"))


def near_duplicates(spark: SparkSession, folder: Location) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    groups_df = recipe.group_near_duplicates(read_table(spark, folder, "documents"))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _total_span_length(spans_column: str) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans_column, zero, lambda acc, span: acc + span["end"] - span["start"]
    )


JOBS = (
    packed_pieces,
    quality_selection,
    nearest_vectors,
    repeated_strings,
    repeated_passages,
    archived_pages,
    personal_data_report,
    source_mix,
    document_fingerprints,
    near_duplicates,
)
