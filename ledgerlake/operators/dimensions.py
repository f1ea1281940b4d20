"""The category dimension as in-plan expressions.

The category list is small, since users write it by hand, so it is read
once and turned into literals: a set for membership tests, a map
for the category group, and an array that enumerates every category for
each household. No join against the dimension is needed anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import dimension_rows


@dataclass(frozen=True)
class CategoryDimension:
    """Known categories and their groups, in name order."""

    groups: tuple[tuple[str, str | None], ...]

    @classmethod
    def from_frame(cls, categories: DataFrame) -> "CategoryDimension":
        """Collect the dimension once per frame (repeated calls on the same frame reuse it)."""
        cached = getattr(categories, "_category_dimension", None)
        if cached is not None:
            return cached
        rows = dimension_rows(categories.select("category", "category_group").where(F.col("category").isNotNull()))
        first: dict[str, str | None] = {}
        for r in rows:
            first.setdefault(r["category"], r["category_group"])
        dim = cls(tuple(sorted(first.items())))
        try:
            categories._category_dimension = dim
        except AttributeError:
            pass
        return dim

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.groups]

    def names_except(self, excluded) -> list[str]:
        skip = set(excluded)
        return [c for c in self.names if c not in skip]

    def is_known(self, category: Column) -> Column:
        """Exact membership; NULL is never known."""
        if not self.groups:
            return F.lit(False)
        return F.coalesce(category.isin(self.names), F.lit(False))

    def group_of(self, category: Column) -> Column:
        """The category's group, NULL for an unknown or NULL category."""
        if not self.groups:
            return F.lit(None).cast("string")
        pairs = []
        for c, g in self.groups:
            pairs += [F.lit(c), F.lit(g).cast("string")]
        return F.try_element_at(F.create_map(*pairs), category)

    def explode_for(self, df: DataFrame, names: list[str] | None = None) -> DataFrame:
        """One row per input row and category (all, or ``names``), with its group."""
        chosen = self.names if names is None else names
        lookup = dict(self.groups)
        structs = [
            F.struct(F.lit(c).alias("category"), F.lit(lookup[c]).cast("string").alias("category_group"))
            for c in chosen
        ]
        arr = F.array(*structs) if structs else F.array().cast("array<struct<category:string,category_group:string>>")
        return df.select("*", F.inline(arr))
