"""Production settings for the corpus operators, shared by the jobs and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.mixing import plan_mix
from tillroll.llm.packing import assemble_sequences, pack_pieces, token_pieces
from tillroll.llm.simhash import near_duplicate_groups
from tillroll.llm.support.scratch import discard, store
from tillroll.sources.files import Location, join_path

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0

SIMHASH_SHINGLE_WORDS = 4
SIMHASH_DISTANCE = 4

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2


def read_table(spark: SparkSession, corpus_dir: Location, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``pages`` from a corpus directory."""
    return spark.read.parquet(join_path(corpus_dir, f"{name}.parquet"))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    return near_duplicate_groups(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_DISTANCE)


def plan_source_mix(docs: DataFrame) -> DataFrame:
    return plan_mix(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_COPIES)


def pack_documents(docs: DataFrame, tokenizer_dir: Location | None = None) -> DataFrame:
    """Return the placement of every piece, with a CRC32 checksum instead of its token ids.

    The tokenizer is read from the local ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    pieces = _tokenize_documents(docs, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Return one row per sequence with its token ids, packed as in :func:`pack_documents`.

    The ids are staged in a table and joined back after packing, so ranking shuffles narrow rows.
    """
    # Copies of a document share its id, so each piece needs a surrogate join key.
    keyed = _tokenize_documents(docs, tokenizer_dir).withColumn(
        "number", F.monotonically_increasing_id()
    )
    pieces = store("tokens", keyed)
    placements = pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS).hint("shuffle_hash")
    packed_pieces = store(
        "placed-tokens", pieces.select("number", "ids").join(placements, "number")
    )
    discard(pieces)
    return assemble_sequences(packed_pieces)


def _tokenize_documents(docs: DataFrame, tokenizer_dir: Location | None) -> DataFrame:
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).absolute()
    return token_pieces(docs, f"file:{tokenizer_path}", SEQUENCE_TOKENS, END_ID)
