"""Jobs that load landed files directly into stored or published tables.

Each job reads either the ``export_files`` archive or the ``landing_dir`` directory. Workbooks are read from
their first sheet unless ``sheet`` gives another sheet's name or position. With ``date_cells``, date cells are
read as timestamps instead of raw serial numbers. A file that fails to load is reported and does not block others.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.functions.labels import is_in, recode
from queuelight.functions.numbers import zero_if_null
from queuelight.functions.text import as_column, column_name, is_present
from queuelight.operators.dedup import LINEAGE_COLUMNS
from queuelight.plans.ingest import SALES_FOLDERS, STAFF_FOLDER, build_table_rows
from queuelight.plans.outputs import OUTPUTS, OutputTable
from queuelight.plans.refresh import SHARED_BY_SERVICE, refresh, report
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import DEFAULTS, Settings
from queuelight.sinks.publishing import Publisher
from queuelight.sinks.quarantine import quarantine
from queuelight.sinks.stored import replace_table
from queuelight.sources import footers, landing, schemas
from queuelight.sources.folders import read_landing_area
from queuelight.sources.inputs import read_input
from queuelight.sources.landing import ExportFolder, LandingArea
from queuelight.sources.widths import MAX_COLUMNS, plan_columns
from queuelight.tables.intervals import AGENT_INTERVAL_KEY
from queuelight.tables.sales import parse_sales, union_feeds
from queuelight.workspace import new_staging_path, stage

OTHER_COLUMNS = "other_columns"

_FEEDS = (
    (landing.CONTACT_FOLDER, OUTPUTS["fact_contacts"]),
    (landing.CASE_FOLDER, OUTPUTS["fact_cases"]),
    (landing.AGENT_FOLDER, OUTPUTS["fact_agent_states"]),
)


def refresh_from_files(
    spark: SparkSession,
    data_dir: str,
    destinations: Sequence[str] | None = None,
    as_of: date | None = None,
    *,
    landing_dir: str | None = None,
    sheet: str | int | None = None,
    date_cells: bool = False,
    settings: Settings = DEFAULTS,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the contact, case and agent tables from landed files, and report file and record counts."""
    settings = replace(settings, as_of=as_of or settings.as_of)
    publisher = Publisher(spark, destinations, run_id)
    inspected_df = _inspect_feeds(
        spark, data_dir, landing_dir, sheet, date_cells, settings
    )
    quarantine(
        landing.rejected_files(inspected_df),
        "rejected_files",
        f"{publisher.destinations[0]}/rejected",
    )

    def read_records(folder: ExportFolder) -> DataFrame:
        accepted_df = landing.filter_accepted_files(inspected_df, folder)
        if folder.table.holds_measures:
            return landing.records(
                accepted_df, AGENT_INTERVAL_KEY, others=schemas.MEASURES
            )
        return landing.records(accepted_df, folder.table.exported)

    def build_metrics(output: OutputTable, _df: DataFrame) -> list[Column]:
        return [
            F.count("roster_id").alias("with_roster"),
            footers.latest(output.date_column).alias("latest_date"),
        ]

    input_overrides = {folder.table.name: read_records(folder) for folder, _ in _FEEDS}
    warehouse = Warehouse(spark, data_dir, settings, SHARED_BY_SERVICE, input_overrides)
    output_stats_df = report(
        spark,
        refresh(warehouse, [output for _, output in _FEEDS], publisher),
        build_metrics,
    )
    source_folder = recode(
        F.col("output_name"), {output.name: folder.name for folder, output in _FEEDS}
    )

    is_loaded = F.col("status") == landing.ACCEPTED
    counts = {
        "files": F.count("*"),
        "loaded_files": F.count_if(is_loaded),
        "rejected_files": F.count_if(~is_loaded),
        "records": F.sum("data_rows"),
    }
    input_stats_df = (
        landing.summarize_file_status(inspected_df)
        .groupBy("folder")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    report_df = (
        output_stats_df.withColumn("folder", source_folder)
        .join(input_stats_df, "folder", "left")
        .fillna(0, list(counts))
    )
    return report_df.select(
        "folder", "output_name", *counts, "row_count", "with_roster", "latest_date"
    )


def keep_extra_columns(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    style: str = "snake",
    *,
    landing_dir: str | None = None,
    sheet: str | int | None = None,
    date_cells: bool = False,
    most_columns: int = MAX_COLUMNS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store each folder's records with all exported columns, declared or not, and profile those columns.

    Tables are named after their folders, with column names in ``snake``, ``lower`` or ``upper`` style.
    Columns beyond the ``most_columns`` limit are stored in the ``other_columns`` map and are still profiled;
    ``wide_<folder>_files.parquet`` lists the files they come from.
    """
    tables_dir = tables_dir or new_staging_path(spark, "inputs")
    inspected_df = _inspect_feeds(
        spark, data_dir, landing_dir, sheet, date_cells, settings
    )
    quarantine(landing.rejected_files(inspected_df), "rejected_files", tables_dir)
    profiles = (
        _write_all_columns(inspected_df, folder, tables_dir, style, most_columns)
        for folder, _ in _FEEDS
    )
    return reduce(DataFrame.union, profiles)


def load_staff_sheets(
    area: LandingArea,
    tables_dir: str,
    sheet: str | int | None = None,
    date_cells: bool = True,
) -> DataFrame:
    """Overwrite the ``roster`` table with a landing area's staff sheets, and return a per-file report.

    Only files with every staff sheet column are loaded, so an unrelated file cannot be mistaken for the latest sheet.
    """
    inspected_df = area.inspect([STAFF_FOLDER.read_with(sheet, date_cells)])
    quarantine(landing.rejected_files(inspected_df), "rejected_staff_files", tables_dir)
    roster_df = build_table_rows(
        schemas.ROSTER, landing.filter_accepted_files(inspected_df, STAFF_FOLDER)
    )
    login_count = F.count_distinct(
        F.when(is_present("vista_360"), F.col("vista_360"))
    ).alias("logins")
    by_file = replace_table(roster_df, tables_dir, schemas.ROSTER.name).groupBy(
        "source_file"
    )
    status_df = landing.summarize_file_status(inspected_df).select(
        "file_path", "status", "missing_columns", _source_file_column()
    )
    report_df = status_df.join(
        by_file.agg(F.count("*").alias("stored_rows"), login_count),
        "source_file",
        "left",
    )
    return report_df.drop("source_file").fillna(0, ["stored_rows", "logins"])


def load_sales_feeds(
    spark: SparkSession,
    landing_dir: str,
    tables_dir: str,
    extensions: Sequence[str] | None = None,
    sheet: str | int | None = None,
    date_cells: bool = True,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite ``sale_feeds`` from the four sales folders under ``landing_dir``, and return a per-file report.

    Each row has the file's ``feed``, ``file_path``, ``status`` and ``missing_columns``, plus metrics from the stored
    table: ``records``, ``dated`` (records with a sale date), ``first_sale``, ``last_sale`` and ``revenue``.
    """
    folders = [
        folder.read_with(sheet, date_cells, extensions) for folder in SALES_FOLDERS
    ]
    inspected_df = read_landing_area(
        spark, landing_dir, folders, settings.zone
    ).inspect(folders)
    quarantine(landing.rejected_files(inspected_df), "rejected_sales_files", tables_dir)
    sales_df = build_table_rows(
        schemas.SALES, inspected_df.filter(F.col("status") == landing.ACCEPTED)
    )
    stored_df = replace_table(sales_df, tables_dir, schemas.SALES.name)

    by_file = union_feeds(
        [parse_sales(stored_df, feed, settings) for feed in schemas.FEEDS]
    ).groupBy("feed", "source_file")
    metrics_df = by_file.agg(
        F.count("*").alias("records"),
        F.count("sold_at").alias("dated"),
        F.min("sold_at").alias("first_sale"),
        F.max("sold_at").alias("last_sale"),
        F.sum("amount").alias("revenue"),
    )
    feed = recode(
        F.col("folder"), {folder.name: folder.stamps["feed"] for folder in folders}
    ).alias("feed")
    status_df = landing.summarize_file_status(inspected_df).select(
        feed, "file_path", "status", "missing_columns", _source_file_column()
    )
    report_df = status_df.join(metrics_df, ["feed", "source_file"], "left").drop(
        "source_file"
    )
    return report_df.fillna(0, ["records", "dated", "revenue"])


def _source_file_column() -> Column:
    """Return the ``source_file`` value of a file's records, or null if the file was not accepted."""
    return F.when(F.col("status") == landing.ACCEPTED, landing.file_name()).alias(
        "source_file"
    )


def _inspect_feeds(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None,
    sheet: str | int | None,
    date_cells: bool,
    settings: Settings,
) -> DataFrame:
    folders = [folder.read_with(sheet, date_cells) for folder, _ in _FEEDS]
    if landing_dir is None:
        return LandingArea(read_input(spark, data_dir, schemas.EXPORT_FILES)).inspect(
            folders
        )
    return read_landing_area(spark, landing_dir, folders, settings.zone).inspect(
        folders
    )


def _write_all_columns(
    inspected_df: DataFrame,
    folder: ExportFolder,
    tables_dir: str,
    style: str,
    most_columns: int,
) -> DataFrame:
    accepted_df = landing.filter_accepted_files(inspected_df, folder)
    layout = plan_columns(
        accepted_df, folder.table.exported, OTHER_COLUMNS, most_columns
    )
    quarantine(layout.wide_files, f"wide_{folder.name}_files", tables_dir)
    headers_df = stage(_header_variants(accepted_df))
    name_col = F.col("column_name")

    styled_names = dict(
        headers_df.filter(is_in(name_col, layout.columns))
        .select(name_col, f"{style}_name")
        .collect()
    )
    overflow_columns = [OTHER_COLUMNS] if layout.has_surplus else []
    records_df = landing.records(accepted_df, layout.columns, *overflow_columns)
    stored_df = replace_table(
        records_df.toDF(
            *map(styled_names.get, layout.columns), *overflow_columns, *LINEAGE_COLUMNS
        ),
        tables_dir,
        folder.name,
    )

    values_by_name = F.create_map(
        *(
            expr
            for name in layout.columns
            for expr in (F.lit(name), as_column(styled_names[name]))
        )
    )
    all_values = F.map_concat(
        values_by_name.cast("map<string, string>"), *overflow_columns
    )
    values_df = stored_df.select(F.explode(all_values).alias("column_name", "value"))
    metrics_df = values_df.groupBy(name_col).agg(
        F.count("value"), F.count_distinct("value"), F.sum(F.length("value"))
    )

    metric_names = ("filled", "distinct_values", "characters")
    role = F.when(is_in(name_col, folder.table.required), "required").when(
        is_in(name_col, folder.table.exported), "optional"
    )
    return headers_df.join(
        metrics_df.toDF("column_name", *metric_names), "column_name", "left"
    ).select(
        F.lit(folder.name).alias("folder"),
        name_col,
        role.otherwise("extra").alias("role"),
        "lower_name",
        "upper_name",
        *(zero_if_null(metric).alias(metric) for metric in metric_names),
    )


def _header_variants(accepted_df: DataFrame) -> DataFrame:
    """Return each ``column_name`` in all three styles, taking the minimum of its leftmost header across files."""
    header_pairs = F.posexplode(F.arrays_zip("names", "header")).alias(
        "index", "column"
    )
    headers_df = (
        accepted_df.filter(F.col("rows_before") == 0)
        .select("file_path", header_pairs)
        .select("*", "column.*")
    )
    leftmost_df = headers_df.groupBy("file_path", "names").agg(
        F.min_by("header", "index").alias("header")
    )
    by_name = leftmost_df.filter(~F.col("names").isin("", *LINEAGE_COLUMNS)).groupBy(
        F.col("names").alias("column_name")
    )
    styles = ("snake", "lower", "upper")
    return by_name.agg(
        *(
            F.min(column_name("header", style)).alias(f"{style}_name")
            for style in styles
        )
    )
