"""Pack documents into fixed-length training sequences with little padding."""

from tillroll.llm.packing.sequences import assemble_sequences, pack_pieces
from tillroll.llm.packing.tokens import token_pieces

__all__ = ["assemble_sequences", "pack_pieces", "token_pieces"]
