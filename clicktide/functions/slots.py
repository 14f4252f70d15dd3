"""Bitmap for approximate unique visitor counts: each user hashes to one of ``2 ** bits`` slots.

Counting set bits bounds the memory per window regardless of the number of users. Users whose hashes
collide are counted once, so the result can undercount but never overcount.
"""

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, shiftright

# Log2 of the bitmap size, and the multiplier of the polynomial hash.
SLOT_BITS = 29
SLOT_SEED = 61

_MAX_DIGITS = len(str(2**63))


def visitor_slot(column: str, bits: int = SLOT_BITS, seed: int = SLOT_SEED) -> Column:
    """Compute the base-``seed`` polynomial hash of an ID's decimal string, modulo ``2 ** bits``.

    Uses a closed form, as looping over the characters is several times slower. Evaluating the
    digits of ``n`` in base ``seed`` gives
    ``n + (seed - 10) * sum(seed ** (k - 1) * (n // 10 ** k))``. The offset added by the character
    codes and any minus sign depends only on the string length.
    """
    if not 0 < bits <= SLOT_BITS:
        raise ValueError(
            f"bits must lie between 1 and {SLOT_BITS}, or the sum could overflow"
        )
    num_slots = 2**bits
    id_expr = f"bigint(`{column}`)"
    weights = [1] + [
        (seed - 10) * seed**power % num_slots for power in range(_MAX_DIGITS - 1)
    ]
    digit_sum_expr = " + ".join(
        f"({id_expr} div {10**power}L & {num_slots - 1}) * {weight}"
        for power, weight in enumerate(weights)
    )

    def build_offset(first_char: str) -> str:
        """Build a SQL lookup for the hash of ``first_char`` right-padded with 0s to the ID's length."""
        padded = first_char + "0" * _MAX_DIGITS
        hashes = accumulate(
            map(ord, padded), lambda acc, code: (acc * seed + code) % num_slots
        )
        return f"element_at(array({', '.join(map(str, hashes))}), length(string({id_expr})))"

    signed_sum_expr = f"if({id_expr} < 0, -1, 1) * ({digit_sum_expr})"
    return expr(
        f"({signed_sum_expr} + if({id_expr} < 0, {build_offset('-')}, {build_offset('0')})) & {num_slots - 1}"
    )


def bitmap_word_index(slot: Column) -> Column:
    """Return the index of a slot's 64-bit word. Storing words keeps a sparse bitmap compact."""
    return shiftright(slot, 6)


def bitmap_bit_mask(slot: Column) -> Column:
    """Return a 64-bit mask with only this slot's bit set, for aggregation with ``bit_or``."""
    bit_position = slot.bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)
