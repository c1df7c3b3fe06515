"""The analysis' jobs, one function per report or load.

Each job takes a SparkSession and the folder holding the order tables and
returns a DataFrame.  Reports are lazy: nothing runs until the caller acts
on the result.  Loads and exports write to a fresh folder under the
cluster's shared folder (the session's checkpoint directory) and return
what they wrote, read back, so the caller sees exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etalens.operators import accuracy, cleaning, congestion, double_loads, eta_model, features, kpis, profiling, ranking, reports, scorecard, store_history
from etalens.plans import tables
from etalens.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, LOADED_SCHEMA, RAW_COLUMNS, WAREHOUSE_SCHEMA
from etalens.sources import feed, files, jdbc, loads, warehouse

# The notebook's hourly accuracy query, run over the cleaned table's view by default.
FACT_DELIVERIES_HOURLY_SQL = """
SELECT hour_of_day,
       COUNT(*) AS orders,
       AVG(abs_error) AS mae,
       AVG(actual_duration_mins) AS avg_delivery_mins
FROM fact_deliveries
GROUP BY hour_of_day
ORDER BY hour_of_day
"""

# ---------------------------------------------------------------- cleaning


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export and write it as a CSV dataset (header, overwrite); returns the file read back."""
    path = files.run_dir(spark, "clean_deliveries")
    files.csv_sink(tables.cleaned(spark, data_dir), path)
    return files.read_csv_dataset(spark, path, CLEAN_SCHEMA)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, dropped for a missing time, dropped as duration outliers, and kept."""
    return cleaning.cleaning_funnel(tables.raw_orders(spark, data_dir))


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value, values filled and nulls left per imputed column."""
    return cleaning.imputation_report(tables.raw_orders(spark, data_dir))


def clean_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and non-null count of each of the 28 cleaned columns."""
    return profiling.table_profile(tables.cleaned(spark, data_dir))


def negative_duration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows counted by whether their duration is negative."""
    return profiling.negative_duration_check(tables.cleaned(spark, data_dir))


def keep_top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders of the twelve commonest categories."""
    return reports.keep_top_groups(tables.cleaned(spark, data_dir))


def sql_over_view(spark: SparkSession, data_dir: str, sql: str = FACT_DELIVERIES_HOURLY_SQL) -> DataFrame:
    """Run ``sql`` against the cleaned table exposed as the view ``fact_deliveries``."""
    return accuracy.sql_over_view(tables.cleaned(spark, data_dir), sql, "fact_deliveries")


def kpi_summary(spark: SparkSession, data_dir: str, by: tuple[str, ...] = ("market_id",)) -> DataFrame:
    """The six-metric accuracy bundle of the platform estimate per ``by`` group, 1 dp."""
    out = kpis.kpi_summary(tables.cleaned(spark, data_dir), by=by)
    return out.orderBy(*by) if by else out


# ---------------------------------------------------------- raw profiling


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and non-null count of each raw column."""
    return profiling.table_profile(tables.raw_orders(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the 13 numeric raw columns."""
    return profiling.describe_numeric(tables.raw_orders(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column, with their percent of all rows."""
    return profiling.null_counts(tables.raw_orders(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw columns with missing values, most incomplete first."""
    return profiling.missing_report(tables.raw_orders(spark, data_dir))


def top_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve commonest raw store categories."""
    return profiling.top_value_counts(tables.raw_orders(spark, data_dir), "store_primary_category", 12)


def counts_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders per market."""
    return profiling.counts_by_key(tables.raw_orders(spark, data_dir), "market_id")


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last raw order time."""
    return profiling.date_range(tables.raw_orders(spark, data_dir))


def duration_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and median duration before outliers are removed."""
    return profiling.duration_range(tables.raw_orders(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with both time columns parsed strictly to timestamps."""
    return cleaning.parse_timestamps(tables.raw_orders(spark, data_dir)).select(*RAW_COLUMNS)


# ---------------------------------------------------- reports over clean


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duration_histogram(tables.cleaned(spark, data_dir))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.error_histogram(tables.cleaned(spark, data_dir))


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_by_hour(tables.cleaned(spark, data_dir))


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_by_weekday(tables.cleaned(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.correlation_matrix(tables.cleaned(spark, data_dir))


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_correlations(tables.cleaned(spark, data_dir))


def mae_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mae_by_hour(tables.cleaned(spark, data_dir))


def weekday_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_hour_pivot(tables.cleaned(spark, data_dir))


def load_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.load_band_stats(tables.cleaned(spark, data_dir))


def value_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.value_band_stats(tables.cleaned(spark, data_dir))


def top_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_category_stats(tables.cleaned(spark, data_dir))


def market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.market_stats(tables.cleaned(spark, data_dir))


def hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_summary(tables.cleaned(spark, data_dir))


def peak_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_share(tables.cleaned(spark, data_dir))


def extreme_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.extreme_hours(tables.cleaned(spark, data_dir))


def weekday_hour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_hour_volume(tables.cleaned(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_duration_quantiles(tables.cleaned(spark, data_dir))


def accuracy_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.accuracy_overall(tables.cleaned(spark, data_dir))


def accuracy_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.accuracy_by_hour(tables.cleaned(spark, data_dir))


def accuracy_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.accuracy_by_load(tables.cleaned(spark, data_dir))


def accuracy_by_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.accuracy_by_protocol(tables.cleaned(spark, data_dir))


def accuracy_by_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.accuracy_by_peak(tables.cleaned(spark, data_dir))


def accuracy_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.accuracy_cube(tables.cleaned(spark, data_dir))


# ------------------------------------------------------------- congestion


def overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return congestion.overload_episodes(tables.raw_orders(spark, data_dir))


def load_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return congestion.load_threshold(tables.raw_orders(spark, data_dir))


# ------------------------------------------------ ids, ranks and splits


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with a dense surrogate id in chronological order."""
    return tables.cleaned_with_ids(spark, data_dir)


def chronological_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global position of each cleaned order by order time, ties by id, and the row count."""
    ids = tables.cleaned_with_ids(spark, data_dir, ["created_at"])
    return ranking.rank_of_chronological_ids(ids).select("id", "created_at", "rn", "total")


def split_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre / post label of each cleaned order, split at the chronological midpoint."""
    ids = tables.cleaned_with_ids(spark, data_dir, [])
    return ranking.split_midpoint(ranking.rank_of_chronological_ids(ids)).select("id", "rn", "phase")


def split_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before / after label of each cleaned order by a 60/40 chronological split."""
    ids = tables.cleaned_with_ids(spark, data_dir, [])
    return ranking.split_fraction(ranking.rank_of_chronological_ids(ids)).select("id", "rn", "phase")


def train_eta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery times of the later orders as predicted by a model of the earlier ones."""
    ranked = ranking.rank_of_chronological_ids(tables.cleaned_with_ids(spark, data_dir))
    return eta_model.predict_delivery_times(ranking.split_fraction(ranked))


def store_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and past orders of each order's store when it was placed."""
    columns = ["store_id", "created_at", "actual_delivery_time", "actual_duration_mins", "eta_error_mins"]
    path = files.run_dir(spark, "store_history_features")
    tables.cleaned_with_ids(spark, data_dir, columns).write.parquet(path)
    return store_history.store_history(spark.read.parquet(path))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.score_eta_model(tables.cleaned_with_ids(spark, data_dir, scorecard.SCORED_COLUMNS))


def score_eta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate ETA rule's estimate and error for every cleaned order."""
    return _scored(spark, data_dir).select("id", "phase", "eta_model", "model_error")


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before / after scorecard of the candidate ETA rule."""
    return scorecard.kpi_scorecard(_scored(spark, data_dir))


def kpi_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the after phase over the before phase, from the rounded scorecard."""
    return scorecard.kpi_improvement(scorecard.kpi_scorecard(_scored(spark, data_dir)))


# ------------------------------------------------------------- warehouse


def build_warehouse_table(spark: SparkSession, data_dir: str, name: str = "deliveries") -> DataFrame:
    """Replace the catalog table ``name`` with the 27-column typed warehouse rows; returns the table."""
    path = files.run_dir(spark, "build_warehouse_table")
    return warehouse.table_replace(tables.built_warehouse(spark, data_dir), name, path, WAREHOUSE_SCHEMA)


def backfill_warehouse(spark: SparkSession, data_dir: str, name: str = "deliveries") -> DataFrame:
    """Replace the table ``name`` with the loaded rows, their ten stored columns computed anew; returns the table."""
    rows = features.recompute_stored_columns(tables.warehouse_rows(spark, data_dir))
    return warehouse.table_replace(rows, name, files.run_dir(spark, "backfill_warehouse"), LOADED_SCHEMA)


def merge_double_loads(spark: SparkSession, data_dir: str, name: str = "deliveries") -> DataFrame:
    """Replace the table ``name`` with the loaded rows, each order once; returns the table."""
    rows = double_loads.merge_double_loads(tables.warehouse_rows(spark, data_dir))
    return warehouse.table_replace(rows, name, files.run_dir(spark, "merge_double_loads"), LOADED_SCHEMA)


def feed_to_warehouse(spark: SparkSession, data_dir: str, name: str = "deliveries") -> DataFrame:
    """Load the export files into the table ``name``, which starts as the loaded rows; returns the table.

    The run folder keeps the quarantine of records that do not parse and the orders that were rejected.
    """
    base = files.run_dir(spark, "feed_to_warehouse")
    warehouse.table_replace(tables.warehouse_rows(spark, data_dir), name, f"{base}/table", LOADED_SCHEMA)
    loads.start_ledger(spark, name, f"{base}/ledger")
    feed.write_parsed(_parsed_feed(spark, data_dir), f"{base}/feed")
    return loads.load_orders(spark, feed.read_good(spark, f"{base}/feed"), name, f"{base}/load")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the warehouse table's declared constraints by the rows built from the export."""
    return warehouse.constraint_violations(tables.cleaned_with_ids(spark, data_dir, warehouse.AUDITED_COLUMNS))


def market_kpis_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export -> cleaning -> warehouse rows -> ETA KPIs per market."""
    return kpis.kpi_by_market(tables.built_warehouse_measures(spark, data_dir))


def layout_for_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the warehouse table laid out for lookups; returns the dataset read back."""
    path = files.run_dir(spark, "layout_for_lookup")
    warehouse.layout_for_lookup(tables.warehouse_rows(spark, data_dir), path)
    return warehouse.read_layout(spark, path)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight warehouse rows by id, with timing and SLA columns."""
    cols = [
        "id",
        "created_at",
        "actual_delivery_time",
        "actual_duration_min",
        "estimated_total_duration",
        "eta_error_min",
        "is_on_time",
        "is_eta_breach",
    ]
    return tables.warehouse_rows(spark, data_dir).select(*cols).orderBy("id").limit(8)


def kpi_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_overall(tables.warehouse_rows(spark, data_dir))


def kpi_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_market(tables.warehouse_rows(spark, data_dir))


def kpi_by_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_peak(tables.warehouse_rows(spark, data_dir))


def kpi_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_hour(tables.warehouse_rows(spark, data_dir))


def kpi_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_top_categories(tables.warehouse_rows(spark, data_dir))


def kpi_by_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_utilization(tables.warehouse_rows(spark, data_dir))


def kpi_by_market_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_market_hour(tables.warehouse_rows(spark, data_dir))


def category_hour_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.category_hour_breach(tables.warehouse_rows(spark, data_dir))


def store_sla_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.store_sla_outliers(tables.warehouse_rows(spark, data_dir))


def kpi_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_weekday(tables.warehouse_rows(spark, data_dir))


def kpi_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_by_load(tables.warehouse_rows(spark, data_dir))


def kpi_pre_post(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_pre_post(tables.warehouse_rows(spark, data_dir))


def kpi_top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_top_stores(tables.warehouse_rows(spark, data_dir))


def load_rider_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the database table rider_data with the cleaned rows; returns the table read back.

    The database is named by the session setting ``spark.etalens.rider_data.url``,
    which has to be set; user and password come from the environment, never
    from the URL.
    """
    url, props = jdbc.target(spark)
    jdbc.jdbc_replace_load(tables.cleaned(spark, data_dir), url, "rider_data", properties=props)
    return jdbc.jdbc_read(spark, url, "rider_data", properties=props)


# ------------------------------------------------------------ exports


def export_reports(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the workbook's four reports as separate datasets; returns each report's name and rows read back.

    The cleaned table is computed once and written to the run folder, so the
    four reports read it instead of re-cleaning the export four times, and a
    lost executor recomputes from the stored table, not from the export.
    """
    base = files.run_dir(spark, "export_reports")
    tables.cleaned(spark, data_dir).write.parquet(f"{base}/_cleaned")
    clean = spark.read.parquet(f"{base}/_cleaned")
    outputs = {
        "KPI_Scorecard": scorecard.kpi_scorecard(scorecard.score_eta_model(ranking.clean_with_ids(clean, keep=scorecard.SCORED_COLUMNS))),
        "Hourly_MAE": reports.hourly_summary(clean),
        "Market_Summary": reports.market_stats(clean),
        "Category_Summary": reports.top_category_stats(clean),
    }
    read_back = []
    for name, df in outputs.items():
        path = f"{base}/{name}"
        df.write.mode("overwrite").format(fmt).save(path)
        stored = spark.read.format(fmt).load(path)
        read_back.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    out = read_back[0]
    for df in read_back[1:]:
        out = out.unionByName(df)
    return out


# ------------------------------------------------------------------ feed


def _parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_feed(tables.feed_lines(spark, data_dir))


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export lines; write good rows and the quarantine in one pass; returns the good rows read back."""
    path = files.run_dir(spark, "feed_ingest")
    feed.write_parsed(_parsed_feed(spark, data_dir), path)
    return feed.read_good(spark, path)


def clean_feed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery cleaning applied to the orders parsed from the export feed.

    The parsed feed is stored first, as the ingest job stores it, and the
    cleaning reads the stored good rows: parsing and cleaning stay two
    stages with a table between them, instead of one plan whose generated
    code inlines every field parser into every cleaning expression.
    """
    path = files.run_dir(spark, "clean_feed_orders")
    feed.write_parsed(_parsed_feed(spark, data_dir), path)
    good = feed.read_good(spark, path).select(*RAW_COLUMNS)
    return cleaning.clean_deliveries(good).select(*CLEAN_COLUMNS)
