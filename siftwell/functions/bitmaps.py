"""Extensions to Spark's bitmap functions. Each bitmap covers one block of numbers. Numbers and blocks are 1-based."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    conv,
    expr,
    getbit,
    lit,
    posexplode,
    regexp_extract_all,
    shiftright,
    substring,
    translate,
    unhex,
)

# Number of bits in a Spark bitmap.
BLOCK_BITS = 32768

_HEX_DIGITS = "0123456789ABCDEF"


def to_bitmaps(df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate each group's `number` values into one `bitmap` per `block`."""
    bitmap = bitmap_construct_agg(bitmap_bit_position("number")).alias("bitmap")
    return df.groupBy(*group_cols, bitmap_bucket_number("number").alias("block")).agg(
        bitmap
    )


def to_numbers(bitmaps_df: DataFrame) -> DataFrame:
    """Explode bitmaps into one row per `number`, keeping all columns except `bitmap`. Inverse of `to_bitmaps`."""
    other_cols = bitmaps_df.drop("bitmap").columns
    return (
        bitmaps_df.select(
            *other_cols,
            posexplode(regexp_extract_all(F.hex("bitmap"), lit(".."), 0)).alias(
                "_at", "_byte"
            ),
        )
        .where("_byte != '00'")
        .selectExpr("*", "explode(sequence(0, 7)) AS _bit")
        .where("getbit(int(conv(_byte, 16, 10)), _bit) = 1")
        .select(
            *other_cols,
            expr(f"(block - 1) * {BLOCK_BITS} + 8 * _at + _bit + 1 AS number"),
        )
    )


def bitmap_contains(bitmap: Column, number: Column) -> Column:
    """Check whether `number` is set in `bitmap`, which must be the bitmap for that number's block."""
    bit_position = bitmap_bit_position(number).cast("int")
    byte = conv(
        F.hex(substring(bitmap, shiftright(bit_position, 3) + 1, lit(1))), 16, 10
    ).cast("int")
    return getbit(byte, bit_position % 8) == 1


def complement(bitmap: Column) -> Column:
    """Invert every bit in the bitmap."""
    return unhex(translate(F.hex(bitmap), _HEX_DIGITS, _HEX_DIGITS[::-1]))
