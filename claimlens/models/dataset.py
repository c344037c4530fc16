"""Named accessors for the tables in a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame

from claimlens.models import enrichment, staging
from claimlens.sources.tables import Tables


class Dataset(Tables):
    """Lazily loaded tables of a data directory. ``claims`` and ``shipments`` are staged facts."""

    @cached_property
    def raw_claims(self) -> DataFrame:
        return self.read("fact_deductions")

    @cached_property
    def raw_shipments(self) -> DataFrame:
        return self.read("fact_shipments")

    @cached_property
    def promotions(self) -> DataFrame:
        return self.read("fact_promotions")

    @cached_property
    def revisions(self) -> DataFrame:
        return self.read("deduction_revisions")

    @cached_property
    def retailers(self) -> DataFrame:
        return self.read("dim_retailers")

    @cached_property
    def warehouses(self) -> DataFrame:
        return self.read("dim_warehouses")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("dim_products")

    @cached_property
    def carriers(self) -> DataFrame:
        return self.read("dim_carriers")

    @cached_property
    def reason_codes(self) -> DataFrame:
        return self.read("dim_reason_codes")

    @cached_property
    def dimensions(self) -> enrichment.Dimensions:
        return enrichment.Dimensions(
            self.retailers, self.warehouses, self.products, self.carriers
        )

    @cached_property
    def claims(self) -> DataFrame:
        return staging.stage_deductions(self.raw_claims)

    @cached_property
    def shipments(self) -> DataFrame:
        return staging.stage_shipments(self.raw_shipments)
