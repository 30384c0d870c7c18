"""A catalogue session: the raw table and the star schema and wide view built on it.

Reports share one ``Catalog`` so the star models and the wide view are
declared once; Spark re-plans them per report, and ``persist_models`` can write
them and the weighted view out once when many reports run together.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.filters import filter_fact, keep_titles_in, with_year_added
from marquee.operators.star import StarSchema, build_star, weighted_wide, wide_view
from marquee.schema import STAR_TABLES
from marquee.sources.tables import read_input, read_table, write_table, write_tables


class Catalog:
    def __init__(self, raw: DataFrame | None = None, star: StarSchema | None = None, stored_view: DataFrame | None = None):
        if raw is None and star is None:
            raise ValueError("a raw table or a star schema is required")
        self.raw = raw
        self._star = star
        self._stored_view = stored_view

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> "Catalog":
        """Catalogue over ``base_dir/raw_titles.parquet``."""
        return cls(read_input(spark, base_dir, "raw_titles"))

    @cached_property
    def star(self) -> StarSchema:
        return self._star if self._star is not None else build_star(self.raw)

    @cached_property
    def wide(self) -> DataFrame:
        return wide_view(self.star)

    def weighted(self, with_titles: bool = False, with_rating: bool = False) -> DataFrame:
        """The wide view with row weights instead of repeated rows, for counting reports."""
        if self._stored_view is not None and not with_rating:
            return self._stored_view
        return weighted_wide(self.star, with_titles=with_titles, with_rating=with_rating)

    def fact_f(self, types=None, lo=None, hi=None) -> DataFrame:
        """The star report's filtered fact with its year added."""
        return with_year_added(filter_fact(self.star.fact, types, lo, hi))

    def kept(self, dim: DataFrame, fact_f: DataFrame | None = None) -> DataFrame:
        """Dimension rows whose show_id is in the filtered fact, once each."""
        return keep_titles_in(dim, self.fact_f() if fact_f is None else fact_f)

    def persist_models(self, root: str) -> "Catalog":
        """Write the six models and the weighted view once; later reads come from storage."""
        spark = self.star.fact.sparkSession
        write_tables(self.star.tables(), root)
        star = StarSchema(*[read_table(spark, root, name) for name in STAR_TABLES])
        write_table(weighted_wide(star, with_titles=True), root, "weighted_view")
        return Catalog(raw=self.raw, star=star, stored_view=read_table(spark, root, "weighted_view"))
