"""SQL literals, strict parsing of numeric strings, and guards against floating-point error."""

from __future__ import annotations

from collections.abc import Iterable

DECIMAL_CHARACTERS = r"\A[0123456789.eE +-]++\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
COORDINATE_LIMIT = 10000
ROUNDING_TOLERANCE = 1e-13


def double(value: float) -> str:
    """Format a DOUBLE literal. Spark would parse a bare `0.01` as DECIMAL."""
    return f"({float(value)!r}D)"


def doubles(values: Iterable[float]) -> str:
    """Format an array of DOUBLE literals."""
    return f"array({', '.join(map(double, values))})"


def text(value: object) -> str:
    """Format an escaped SQL string literal."""
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_coordinate(raw: str) -> str:
    """Check that `raw` is a dot-decimal number with magnitude below `COORDINATE_LIMIT`.

    The cast validates the syntax, but on its own would also accept `1d`, `0x1p3` and trailing tabs.
    """
    in_range = f"abs(try_cast({raw} AS DOUBLE)) < {COORDINATE_LIMIT}"
    return f"({raw} RLIKE r'{DECIMAL_CHARACTERS}' AND {in_range})"


def as_double(raw: str) -> str:
    """Cast a string validated by `is_coordinate` to DOUBLE. Adding zero normalises -0 to 0."""
    return f"(try_cast({raw} AS DOUBLE) + 0D)"


def coordinate(raw: str) -> str:
    """Parse a coordinate string, returning null if it is invalid."""
    return f"CASE WHEN {is_coordinate(raw)} THEN {as_double(raw)} END"


def parse_integer(raw: str) -> str:
    """Parse an integer string, returning null if it is malformed or overflows BIGINT."""
    return (
        f"CASE WHEN {raw} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({raw} AS BIGINT) END"
    )


def subtract_with_tolerance(total: str, part: str) -> str:
    """Compute the non-negative difference `total - part`, clamping rounding error to exactly 0."""
    tolerance = f"({total}) * {double(ROUNDING_TOLERANCE)}"
    return f"IF(({total}) - ({part}) <= {tolerance}, 0D, ({total}) - ({part}))"


def variance(value: str) -> str:
    """Return a population variance aggregate that is exactly 0 when all values are equal."""
    return f"IF(min({value}) = max({value}), 0D, var_pop({value}))"


def is_valid_weight(value: str) -> str:
    """Check that `value` is finite and positive. Spark orders NaN above infinity."""
    return f"({value} > 0 AND {value} < double('Infinity'))"


def erfc(x: str) -> str:
    """Compute the complementary error function for `x` >= 0.

    Accurate to about twelve digits, even in the far tail. Uses a power series for `x` < 2 and a
    continued fraction otherwise (Abramowitz and Stegun, 7.1.6 and 7.1.14).
    """
    series = f"aggregate(sequence(35, 1), 1D, (rest, k) -> 1 + rest * 2 * {x} * {x} / (2 * k + 1))"
    fraction = f"aggregate(sequence(60, 1), {x}, (rest, k) -> {x} + k / 2 / rest)"
    density = f"exp(-{x} * {x}) / sqrt(pi())"
    return f"IF({x} < 2, 1 - 2 * {x} * {density} * {series}, {density} / {fraction})"
