"""The standard normal CDF, which Spark SQL does not provide."""

from __future__ import annotations

from functools import reduce

# Hart's rational approximation of the normal tail (Computer Approximations, 1968), highest power first.
TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
TAIL_UNDERFLOW_THRESHOLD = 40.0


def normal_cdf(z: str) -> str:
    """Approximate P(Z <= z) to within 1e-14."""
    abs_z = f"least(abs({z}), {TAIL_UNDERFLOW_THRESHOLD}D)"

    def build_polynomial(coefficients: tuple[float, ...]) -> str:
        return reduce(
            lambda acc, coeff: f"({acc} * {abs_z} + {coeff})",
            (f"{coeff}D" for coeff in coefficients),
        )

    tail = f"exp(-{abs_z} * {abs_z} / 2) * {build_polynomial(TAIL_NUMERATOR)} / {build_polynomial(TAIL_DENOMINATOR)}"
    return f"CASE WHEN {z} > 0 THEN 1 - {tail} WHEN {z} <= 0 THEN {tail} END"
