"""Shared logic for incremental updates of an existing star schema.

Only tables downstream of a changed input are rebuilt. Dimension members keep their surrogate keys, so
stored facts stay valid unless one of their LSOAs was added, removed or reassigned. Readers see the previous
version until the new one passes all key checks, so an interrupted update can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cleansing.classify import classify_incidents
from blotter.operators.changes import compute_changes
from blotter.operators.dispositions import get_kept_rows
from blotter.operators.joins import lookup_join, null_safe_join, split_by_bloom_filter
from blotter.operators.reshape import blank_row, union_by_name
from blotter.operators.weights import is_empty
from blotter.plans.build import Build
from blotter.plans.catalog import CATALOG, CLEAN, MART, get_upstream_tables
from blotter.plans.runs import RunLog
from blotter.sources.scratch import materialise
from blotter.sources.zone import Zone
from blotter.star.dimensions import search_detail_keys
from blotter.star.fact import DIMENSION_JOINS, fact_incident

FACT = "fact_incident"
LOCATED_TABLES = ("located_street", "located_searches")

# Facts have no reference to their source incident, so they are replaced in groups keyed by year and these dimensions.
_GROUPING_DIMENSIONS = ("dim_date", "dim_geo")

Years = Collection[int | None]


class StarUpdate(Build):
    """An incremental build on top of the star schema `before`, with changed raw tables stored in the `staging` zone.

    Facts are rebuilt only for the months and LSOAs where an incident was added, removed or moved. After the update,
    `withdrawn_facts` holds the removed facts and `is_new_fact` is a predicate that selects their replacements.
    """

    def __init__(self, spark: SparkSession, mart_dir: str, staging_dir: str):
        self._mart_dir = mart_dir
        self._log = RunLog(Zone(spark, mart_dir))
        self.before = Build.open(spark, mart_dir)
        self.staging = Zone(spark, staging_dir)
        published = self.before.published
        if not self.before.is_published(FACT):
            raise FileNotFoundError(f"{mart_dir} holds no finished star")
        zones = {
            CLEAN: published.tables["located_street"][0],
            MART: published.tables[FACT][0],
        }
        if self.staging.root.qualified() in {
            published.raw_dir,
            *[zone.root.qualified() for zone in zones.values()],
        }:
            raise ValueError("staging needs a folder of its own")
        super().__init__(
            spark,
            published.raw_dir,
            zones,
            published.tables,
            published.as_of,
            published=published,
        )
        self.withdrawn_facts = self.before.table(FACT).limit(0)
        self.is_new_fact = F.lit(False)

    def reset_staged(self, table: str) -> bool:
        """Roll back unpublished changes to a staging table. Return False if the star does not read it from staging yet."""
        zone, manifest = self.before.published.tables.get(table, (None, None))
        is_staged = (
            zone is not None and zone.root.qualified() == self.staging.root.qualified()
        )
        if is_staged:
            self.staging.restore(table, manifest)
        return is_staged

    def finish(self, staged_tables: Collection[str], rebuild: bool = True) -> Build:
        """Rebuild the tables downstream of `staged_tables`, publish them all together, and return the new build."""
        previous = self.before.published.tables
        stale = [
            name
            for name in previous
            if rebuild
            and name in CATALOG
            and get_upstream_tables(name) & set(staged_tables)
        ]
        tables = {name: entry for name, entry in previous.items() if name not in stale}
        tables |= {
            name: (self.staging, self.staging.manifest(name)) for name in staged_tables
        }
        self.published = replace(self.published, tables=tables)
        self.tables(*stale)

        rebuilt = {
            name: (self._home(name), self._home(name).manifest(name)) for name in stale
        }
        self._log.finish(replace(self.published, tables=tables | rebuilt))
        return Build.open(self.spark, self._mart_dir)

    def _write(self, name: str, inputs: list) -> DataFrame:
        table = CATALOG[name]
        if name == FACT:
            return self._rewrite_facts(*inputs)
        df = table.make(*inputs)
        if table.id_column:
            natural_key = {column: F.col(column) for column in table.natural_key}
            key = search_detail_keys() if name == "dim_search_details" else natural_key
            df = keep_ids(df, self.before.table(name), key)
        return self._publish(name, df)

    def _reset(self, name: str) -> Zone:
        """Roll back any changes an interrupted update made to a catalog table, and return its zone."""
        self._home(name).restore(name, self.before.published.tables[name][1])
        return self._home(name)

    def _rewrite_years(
        self,
        name: str,
        years: Years,
        transform: Callable[[DataFrame], DataFrame],
        high_water_mark: int | None = None,
    ) -> DataFrame:
        """Rewrite the given year partitions by applying `transform`, leaving the files of other partitions untouched."""
        zone = self._reset(name)
        partitions = blank_row(self.spark).select(
            F.explode(F.lit(list(years)).cast("array<int>")).alias("year")
        )
        zone.rewrite_partitions(
            name, partitions, transform, high_water_mark, even_files=False
        )
        return zone.read(name)

    def _changed_incidents(self) -> list[DataFrame]:
        """Return the located crimes and searches that were added or removed."""
        return []

    def _rewrite_facts(self, incidents: DataFrame, *dimensions: DataFrame) -> DataFrame:
        builds = (self.before, self)
        changed_dfs = self._changed_incidents()
        geo_versions = [
            build.table("dim_geo").select("lsoa_code", "force_code", "region_code")
            for build in builds
        ]
        if not is_empty(
            changed_lsoas := materialise(
                compute_changes(*geo_versions).select("lsoa_code")
            )
        ):
            changed_dfs.append(
                lookup_join(incidents, changed_lsoas, ["lsoa_code"], "left_semi")
            )

        facts, years = self._reset(FACT).read(FACT), set()
        if changed_dfs:
            affected = union_by_name(
                _with_year_month(df).select("year", "month", "lsoa_code")
                for df in changed_dfs
            )
            groups = materialise(self._with_old_ids(affected.distinct()))
            if years := collect_years(groups):
                facts = self._replace_facts(groups, years, dimensions)
        # Facts in other years were validated when written, and all their ids are lower than the new ones.
        self._audit(
            FACT,
            facts if self._has_lost_members() else facts.filter(is_in_years(years)),
        )
        return facts

    def _replace_facts(
        self, groups: DataFrame, years: Years, dimensions: Sequence[DataFrame]
    ) -> DataFrame:
        """Rebuild the facts for the given groups. Other facts in the same year partitions are copied unchanged."""
        located = [
            _split_by_groups(self._with_old_ids(self._read_years(name, years)), groups)[
                0
            ]
            for name in LOCATED_TABLES
        ]
        incidents = materialise(
            get_kept_rows(classify_incidents(*located, self.table("crosswalks")))
        )
        last_id = self._last_fact_id()
        new_facts = materialise(
            fact_incident(incidents, *dimensions).withColumn(
                "fact_id", F.col("fact_id") + last_id
            )
        )
        self.withdrawn_facts = _split_by_groups(
            self.before.table(FACT).filter(is_in_years(years)), groups
        )[0]
        self.is_new_fact = is_in_years(years) & (F.col("fact_id") > last_id)

        def replace_groups(existing_facts: DataFrame) -> DataFrame:
            return _split_by_groups(existing_facts, groups)[1].unionByName(
                new_facts.hint("rebalance", "year")
            )

        return self._rewrite_years(
            FACT,
            years,
            replace_groups,
            max(last_id, _max_or_zero(new_facts, "fact_id")),
        )

    def _with_old_ids(self, incidents: DataFrame) -> DataFrame:
        """Add each incident's fact group keys, looked up in the dimensions of the previous build."""
        df = _with_year_month(incidents)
        for name in _GROUPING_DIMENSIONS:
            spec = DIMENSION_JOINS[name]
            dimension = self.before.table(name)
            df = lookup_join(
                df,
                dimension.selectExpr(*spec.on, f"id AS {spec.key}"),
                spec.on,
                part_of=dimension,
            )
        return df

    def _read_years(self, name: str, years: Years) -> DataFrame:
        zone, manifest = self.published.tables.get(name, (self._home(name), None))
        return get_kept_rows(zone.read_all(name, manifest, is_in_years(years)))

    def _last_fact_id(self) -> int:
        """Return the fact id high-water mark. Updates record it in the manifest; after a full build it must be computed."""
        high_water_mark = self.before.published.tables[FACT][1].mark
        return (
            high_water_mark
            if isinstance(high_water_mark, int)
            else _max_or_zero(self.before.table(FACT), "fact_id")
        )

    def _has_lost_members(self) -> bool:
        """Return whether an id was removed from a dimension, which could orphan facts in any year."""
        rebuilt = [name for name in DIMENSION_JOINS if not self.is_published(name)]
        removed_ids = [
            self.before.table(name)
            .select("id")
            .join(self.table(name), "id", "left_anti")
            for name in rebuilt
        ]
        return not union_by_name(removed_ids).isEmpty()


def keep_ids(
    dimension: DataFrame, previous: DataFrame, key: Mapping[str, Column]
) -> DataFrame:
    """Reuse the surrogate `id` of members that match `previous` on `key`, and give new members ids above its maximum."""
    old_ids = previous.withColumns(key).select(*key, F.col("id").alias("old_id"))
    joined = null_safe_join(dimension.withColumns(key), old_ids, list(key), "left")
    return joined.withColumn(
        "id", F.coalesce("old_id", F.col("id") + _max_or_zero(previous, "id"))
    ).select(dimension.columns)


def collect_years(df: DataFrame) -> Years:
    """Collect the distinct incident years to the driver. Years have four digits, so the result size is bounded."""
    return {year for (year,) in df.select(incident_year(df)).distinct().collect()}


def is_in_years(years: Years) -> Column:
    """Return a null-safe predicate for whether the `year` partition column is in `years`."""
    return F.coalesce(F.col("year").cast("int"), F.lit(-1)).isin(
        [-1 if year is None else year for year in years]
    )


def incident_year(df: DataFrame) -> Column:
    """Return the year expression for typed crimes or searches."""
    return F.col("year") if "year" in df.columns else F.year("searched_at")


def _with_year_month(df: DataFrame) -> DataFrame:
    if "year" in df.columns:
        return df
    return df.withColumns(
        {"year": F.year("searched_at"), "month": F.month("searched_at")}
    )


def _split_by_groups(df: DataFrame, groups: DataFrame) -> list[DataFrame]:
    """Split facts or incidents by membership in `groups`, using a Bloom filter.

    A false positive applies to facts and incidents alike, so it only causes that group's facts to be rebuilt.
    """
    group_hash = F.xxhash64(
        "year", *[DIMENSION_JOINS[name].key for name in _GROUPING_DIMENSIONS]
    ).alias("_group")
    return [
        part.drop("_group")
        for part in split_by_bloom_filter(
            df.select("*", group_hash), groups.select(group_hash), "_group"
        )
    ]


def _max_or_zero(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0
