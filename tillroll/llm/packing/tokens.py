"""Tokenizing documents and splitting long ones into pieces."""

import json
import re
from array import array
from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillroll.llm.support.tasks import Batches, arrow_schema, map_batches
from tillroll.llm.support.texts import chunk_batches, encode_texts
from tillroll.sources.files import Location, SharedFile

ID_BYTES = 4

_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# A tokenizer with these settings drops whitespace, so a word's ids do not depend on its context.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters followed by common punctuation. The settings above only lowercase such words
# and split the letters from the punctuation.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD = f"^(?P<letters>{_LETTER}+)(?P<marks>[.,:;!?#$%&*)]*)$"


def token_pieces(
    docs: DataFrame,
    tokenizer_file: Location,
    max_tokens: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into pieces of ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's last piece can be shorter. An empty text
    yields just ``end_id``, and duplicate rows yield duplicate pieces. ``tokenizer_file`` is a
    ``tokenizers`` JSON file; it is broadcast, so executors need no local copy.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs room for at least one token")
    spark = docs.sparkSession
    settings = spark.sparkContext.broadcast(
        SharedFile(spark, tokenizer_file).read_text()
    )
    split_fn = partial(_split_into_pieces, settings, max_tokens, end_id)
    return map_batches(encode_texts(docs, id_column, text_column), split_fn, _SCHEMA)


def build_text_encoder(settings: str) -> Callable[[pa.BinaryArray], pa.BinaryArray]:
    """Build a function that encodes UTF-8 texts as packed token ids, given a tokenizer's JSON."""
    tokenizer = Tokenizer.from_str(settings)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _encodes_word_by_word(json.loads(settings)):
        return _WordEncoder(tokenizer)
    return partial(_encode_distinct, partial(_encode, tokenizer))


def _encode_distinct(
    encode: Callable[[bytes], bytes], texts: pa.Array
) -> pa.BinaryArray:
    distinct = texts.view(pa.binary()).dictionary_encode()
    ids = pa.array(
        [encode(text) for text in distinct.dictionary.to_pylist()], pa.binary()
    )
    return ids.take(distinct.indices)


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    encoding = tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
    return array("I", encoding.ids).tobytes()


def _encodes_word_by_word(settings: dict) -> bool:
    return (
        (settings["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (settings["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and not settings["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            for token in settings["added_tokens"]
        )
    )


class _WordEncoder:
    """Tokenizes each distinct word once per batch, since most words in a text are repeats."""

    def __init__(self, tokenizer: Tokenizer):
        self._encode = partial(_encode, tokenizer)
        self._merge = tokenizer.model.tokenize
        letters = re.findall(_LETTER, "".join(map(chr, range(256))))
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {ord(letter): pre_tokenize(letter)[0][0] for letter in letters}

    def __call__(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        distinct = words.flatten().dictionary_encode()
        letters, punctuation = pc.extract_regex(
            distinct.dictionary, _PLAIN_WORD
        ).flatten()
        ids = pc.binary_join_element_wise(
            _encode_distinct(
                self._encode_letters, pc.utf8_lower(letters.fill_null(""))
            ),
            _encode_distinct(
                self._encode, pc.coalesce(punctuation, distinct.dictionary)
            ),
            b"",
        )
        ids_per_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(distinct.indices)
        )
        return pc.binary_join(ids_per_text, b"")

    def _encode_letters(self, letters: bytes) -> bytes:
        word = letters.decode()
        byte_level_word = word if word.isascii() else word.translate(self._spelling)
        return array(
            "I", [token.id for token in self._merge(byte_level_word)]
        ).tobytes()


def _split_into_pieces(
    settings: Broadcast, max_tokens: int, end_id: int, batches: Batches
) -> Batches:
    encode = build_text_encoder(settings.value)
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    for chunk in chunk_batches(
        batch.append_column("ids", encode(batch["text"])) for batch in batches
    ):
        pieces = []
        for doc_id, ids in zip(chunk["doc_id"].to_pylist(), chunk["ids"].to_pylist()):
            ids += end_bytes
            for piece_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, max_tokens)
            ):
                token_bytes = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
                pieces.append(
                    (
                        doc_id,
                        piece_index,
                        start,
                        len(token_bytes) // ID_BYTES,
                        token_bytes,
                    )
                )
        yield pa.record_batch(
            list(map(list, zip(*pieces))), schema=arrow_schema(_SCHEMA)
        )
