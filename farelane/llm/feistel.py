"""A keyed permutation of mixed-radix digit strings, implemented as a column expression.

Uses an alternating Feistel network whose halves are the digits at even and odd positions. Each
round adds an offset, derived from the key and the other half, to each digit of one half modulo its
radix. Every round is invertible, so distinct inputs always produce distinct outputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.llm.columns import let

ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply the permutation, or its inverse, to an array of digits, each less than its radix."""
    first_round, last_round = (ROUNDS - 1, 0) if inverse else (0, ROUNDS - 1)
    sign = -1 if inverse else 1

    def apply_rounds(bases: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            fixed_half = F.filter(state, lambda _, pos: (pos + round_index) % 2 == 1)
            parts = (
                part.cast("string") for part in (key, round_index, bases, fixed_half)
            )
            seed = F.sha2(F.concat_ws(":", *parts), 256)

            def shift_digit(round_seed: Column, digit: Column, pos: Column) -> Column:
                offset = F.pmod(F.xxhash64(round_seed, pos), bases[pos])
                shifted = F.pmod(digit + sign * offset, bases[pos])
                return F.when((pos + round_index) % 2 == 0, shifted).otherwise(digit)

            return let(
                seed,
                lambda round_seed: F.transform(
                    state, lambda d, pos: shift_digit(round_seed, d, pos)
                ),
            )

        round_indices = F.sequence(F.lit(first_round), F.lit(last_round))
        return F.aggregate(round_indices, digits.cast("array<bigint>"), apply_round)

    return let(radices, apply_rounds)
