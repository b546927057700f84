"""Asset and distribution metrics for the subsidiary register. Currencies are never converted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    isnotnull,
    lit,
    max_by,
    substring_index,
    when,
)

from lakestage.functions.text import lower_ascii, remove_spaces
from lakestage.operators.joins import lookup_join
from lakestage.operators.ranking import top_n_per_group
from lakestage.plans.reports.register import REPORT_KEY
from lakestage.workspace import checkpoint_eagerly

# Reports state assets in thousands or in millions.
UNIT_MULTIPLIERS = {"ribuan": 1_000, "jutaan": 1_000_000}

# Subtotal levels, indexed by `grouping_id` over business and region.
_GRAINS = ("both", "business", "region", "total")


def _assets_in_base_units() -> Column:
    """Return assets as an exact decimal in base currency units, or null if the unit is unknown."""
    unit = lower_ascii("satuan")
    multiplier = coalesce(
        *(when(unit == name, value) for name, value in UNIT_MULTIPLIERS.items())
    )
    return (col("jumlah_aset").cast("decimal(19,0)") * multiplier).cast("decimal(38,0)")


def compute_asset_totals(register_df: DataFrame) -> DataFrame:
    """Sum assets per report and currency, both gross and weighted by valid (0-100%) ownership."""
    ownership_pct = when(col("persentase").between(0, 100), col("persentase"))
    return (
        register_df.withColumn("assets", _assets_in_base_units())
        .groupBy(*REPORT_KEY, "mata_uang")
        .agg(
            count("*").alias("n_rows"),
            count("assets").alias("n_valued"),
            count_if(lower_ascii("status_operasi") == "aktif").alias("n_active"),
            F.sum("assets").alias("total_assets"),
            F.sum(col("assets") * ownership_pct / 100).alias("owned_assets"),
        )
    )


def get_largest_subsidiaries(register_df: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` subsidiaries by assets per report and currency; `row_pos` breaks ties."""
    assets_df = register_df.withColumn("assets", _assets_in_base_units()).dropna(
        subset=["assets", "mata_uang"]
    )
    group_keys = [*REPORT_KEY, "mata_uang"]
    largest_df = top_n_per_group(assets_df, group_keys, [desc("assets"), "row_pos"], n)
    return largest_df.select(*group_keys, "place", "nama", "row_pos", "assets")


def find_inconsistent_units(register_df: DataFrame) -> DataFrame:
    """Return rows whose unit differs from the strict majority unit of their report."""
    units_df = checkpoint_eagerly(
        register_df.filter(isnotnull("satuan")).select(
            *REPORT_KEY,
            "row_pos",
            "nama",
            "jumlah_aset",
            lower_ascii("satuan").alias("unit"),
        )
    )
    unit_stats_df = (
        units_df.groupBy(*REPORT_KEY, "unit")
        .count()
        .groupBy(*REPORT_KEY)
        .agg(
            max_by("unit", "count").alias("usual_unit"),
            F.max("count").alias("n_usual"),
            (F.sum("count") - F.max("count")).alias("n_other"),
        )
    )
    mixed_units_df = unit_stats_df.filter(
        (col("n_other") > 0) & (col("n_other") < col("n_usual"))
    )
    joined_df = lookup_join(units_df, mixed_units_df.drop("n_other"), REPORT_KEY)
    return joined_df.filter(col("unit") != col("usual_unit"))


def build_business_region_cube(register_df: DataFrame) -> DataFrame:
    """Aggregate subsidiaries per quarter by business and region, including all subtotals.

    Wrapped tables lose spaces in the business field and keep only the first line of the location,
    so both are normalized to a form that is comparable across reports.
    """
    facts_df = register_df.withColumns(
        {
            "business": lower_ascii(remove_spaces("kegiatan_usaha")),
            "region": lower_ascii(substring_index("lokasi", " ", 1)),
        }
    )
    grouping_sets = [["business", "region"], ["business"], ["region"], []]
    cube_df = facts_df.groupingSets(
        [["report_period", *dimensions] for dimensions in grouping_sets],
        "report_period",
        "business",
        "region",
    ).agg(
        grouping_id().cast("int").alias("level"),
        count("*").alias("n_rows"),
        count_distinct("company_key").alias("n_companies"),
        count_distinct("issuer_code").alias("n_issuers"),
        F.min("tahun_komersil").alias("first_year"),
    )
    grain = get(lit(list(_GRAINS)), "level").alias("grain")
    measures = ("n_rows", "n_companies", "n_issuers", "first_year")
    return cube_df.select("report_period", grain, "business", "region", *measures)
