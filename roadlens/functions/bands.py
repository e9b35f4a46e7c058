"""Labelled buckets for measurements, usable as column expressions or in a view's SQL."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, pmod


@dataclass(frozen=True)
class BucketSpec:
    """Ordered ``(operator, bound, label)`` bucketing rules. A value gets the label of the first matching rule.

    The label is null if the value is null, no rule matches, or the matching rule is labelled ``None``.
    """

    steps: tuple[tuple[str, float, str | None], ...]

    @property
    def labels(self) -> list[str]:
        return [label for _, _, label in self.steps if label is not None]

    def sql(self, column: str) -> str:
        when_clauses = (
            f"WHEN {column} {operator} {float(bound)!r}D THEN {'NULL' if label is None else repr(label)}"
            for operator, bound, label in self.steps
        )
        return f"CASE {' '.join(when_clauses)} END"

    def of(self, column: str) -> Column:
        return expr(self.sql(column))


# Bounds and labels used in the published reports: precipitation in millimetres, ozone in parts per million.
# Negative precipitation is an invalid reading and gets a null label.
DRY_LABEL = "0mm"
PRECIPITATION_BUCKETS = BucketSpec(
    (
        ("<", 0, None),
        ("=", 0, DRY_LABEL),
        ("<", 2.5, "0mm-2.5mm"),
        ("<", 10, "2.5mm-10mm"),
        ("<", 20, "10mm-20mm"),
        (">=", 20, ">20mm"),
    )
)

HIGH_OZONE_PPM = 0.04
OZONE_BUCKETS = BucketSpec(
    (
        ("<", 0.02, "<0.02"),
        ("<", HIGH_OZONE_PPM, "0.02-0.04"),
        (">=", HIGH_OZONE_PPM, ">0.04"),
    )
)
# The same buckets with the ozone frequency view's labels. The middle label has a typo that downstream
# consumers depend on, so it is preserved in that view only.
OZONE_VIEW_BUCKETS = BucketSpec(
    (
        ("<", 0.02, "<0.02"),
        ("<", HIGH_OZONE_PPM, "0.1-0.04"),
        (">=", HIGH_OZONE_PPM, ">0.04"),
    )
)


def bucket_lower_bound(value: Column, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``, avoiding floating-point division error."""
    floored = floor(value)
    return floored - pmod(floored, lit(width))
