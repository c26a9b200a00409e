"""One-permutation MinHash fingerprints implemented with native Spark SQL expressions.

Each shingle is hashed once and assigned to a bin by its leading bits (Li, Owen and Zhang, 2012).
Empty bins are filled by optimal densification: each uses the first non-empty bin in its own random
probe sequence (Shrivastava, 2017). Only the lowest b bits of each bin are stored, and the
similarity estimate is corrected for random collisions (Li and König, 2010).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.llm.support.expressions import let
from tillroll.llm.support.texts import WORD, text_or_empty

_PROBES = 8


@dataclass(frozen=True)
class MinHash:
    """A MinHash scheme with ``bins`` values of ``bits`` bits each, computed over word shingles."""

    bins: int = 256
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16) or self.shingle_words < 1:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and a shingle at least one word"
            )
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError("bins must be a power of two that fills at least 64 bits")

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the bit-packed fingerprint of the full text as an array of longs.

        A text with fewer than ``shingle_words`` words is treated as one shingle. Null, empty and
        blank texts therefore share a fingerprint, as do texts with the same word sequence.
        """
        words = F.regexp_extract_all(text_or_empty(text), F.lit(WORD), 0)
        minima = self._minima(let(words, self._shingle_hashes))
        return let(let(minima, self._densified), self._packed)

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity of two shingle sets from their fingerprints."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(left_packed: Column, right_packed: Column) -> Column:
            diff_bits = left_packed.bitwiseXOR(right_packed)
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(
                    F.shiftrightunsigned(diff_bits, 1 << step)
                )
            return F.bit_count(diff_bits.bitwiseAND(F.lit(low_bit_mask).cast("long")))

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda a, b: a + b
        )
        collision_prob = 2.0**-self.bits
        estimate = 1 - mismatches / (self.bins * (1 - collision_prob))
        return let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    @property
    def _bin_shift(self) -> int:
        return 64 - self.bins.bit_length()

    @property
    def _empty_bit(self) -> int:
        """Flag bit just below the bin index. Cleared in hashes so empty-bin sentinels sort last."""
        return 1 << (self._bin_shift - 1)

    def _bin(self, value: Column) -> Column:
        return F.shiftright(value, self._bin_shift)

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        hash_mask = 2**63 - 1 - self._empty_bit
        return F.transform(
            starts,
            lambda i: F.xxhash64(F.slice(words, i, self.shingle_words)).bitwiseAND(
                hash_mask
            ),
        )

    def _minima(self, hashes: Column) -> Column:
        """Return the minimum hash in each bin, or null for empty bins."""
        sentinels = F.sequence(
            F.lit(self._empty_bit), F.lit(2**63 - 1), F.lit(2 * self._empty_bit)
        )

        def take_first_per_bin(sorted_hashes: Column) -> Column:
            return F.filter(
                sorted_hashes,
                lambda value, i: (i == 0)
                | (self._bin(value) > self._bin(sorted_hashes[i - 1])),
            )

        minima = let(F.sort_array(F.concat(hashes, sentinels)), take_first_per_bin)
        return F.transform(
            minima, lambda h: F.when(h.bitwiseAND(self._empty_bit) == 0, h)
        )

    def _densified(self, minima: Column) -> Column:
        def fill_bin(value: Column, i: Column, non_empty: Column) -> Column:
            probes = [
                minima[F.xxhash64(i, F.lit(attempt)).bitwiseAND(self.bins - 1)]
                for attempt in range(_PROBES)
            ]
            # The probe sequence continues through all bins in random order. If the initial probes
            # all miss, the bins are sparse, so it is cheaper to rank the non-empty ones directly.
            ranked_candidates = F.transform(
                non_empty,
                lambda h: F.struct(F.xxhash64(i, self._bin(h)), h.alias("hash")),
            )
            donor_hash = F.coalesce(*probes, F.array_min(ranked_candidates)["hash"])
            # Rehash so that bins filled from the same donor do not have correlated collisions.
            return F.coalesce(value, F.xxhash64(donor_hash, i))

        return let(
            F.filter(minima, lambda value: value.isNotNull()),
            lambda non_empty: F.transform(
                minima, lambda value, i: fill_bin(value, i, non_empty)
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bits(acc: Column, value: Column) -> Column:
            return F.shiftleft(acc, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_long)),
            lambda i: F.aggregate(
                F.slice(values, i, bins_per_long), F.lit(0).cast("long"), append_bits
            ),
        )


def with_fingerprints(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    text_column: str = "text",
    output_column: str = "fingerprint",
) -> DataFrame:
    """Add a MinHash fingerprint column to ``docs``, preserving all rows including duplicates."""
    return docs.withColumn(output_column, minhash.fingerprint(text_column))


def as_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    hex_parts = F.transform(
        as_column(fingerprint), lambda part: F.format_string("%016x", part)
    )
    return F.array_join(hex_parts, "")
