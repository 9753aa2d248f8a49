"""Column expressions used by the operators."""

from weft.functions.text import (
    DIGITS_PATTERN,
    FLOAT_PATTERN,
    all_digit_fields,
    all_float_fields,
    element,
    fields_to_doubles,
    fields_to_longs,
    hash_fraction_key,
    in_hash_sample,
    is_digits_field,
    is_float_field,
    literal_pattern,
    python_slice,
    split_literal,
    to_double,
)
