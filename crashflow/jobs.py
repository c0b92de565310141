"""Runnable jobs: each takes a Spark session and the folder of delivered tables.

The folder holds ``accident_features``, ``feature_lines``, ``camera_sites``
and ``site_history`` as Parquet.  Jobs that publish a table write it under the
session's ``spark.checkpoint.dir`` in a fresh folder and return what they
wrote; the others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashflow.config import layer_root, new_work_dir
from crashflow.operators.checks import column_profile, dangling_keys, null_rejections
from crashflow.operators.publish import RunStore, replace_table
from crashflow.operators.versions import latest_version_summary, latest_versions
from crashflow.plans import analytics as an
from crashflow.plans import approx as ap
from crashflow.plans import black_spots as bs
from crashflow.plans import camera_effect as ce
from crashflow.plans import circumstances as cc
from crashflow.plans import deliveries as dl
from crashflow.plans import forecast as fc
from crashflow.plans import history as hs
from crashflow.plans import linkage as lk
from crashflow.plans import placement as pl
from crashflow.plans import province as pv
from crashflow.plans import sites as st
from crashflow.plans import sketches as sk
from crashflow.plans import feeds as fd
from crashflow.plans.current_table import merge_files_in_order
from crashflow.plans import model as md
from crashflow.plans import model_selection as ms
from crashflow.plans import warehouse as wh
from crashflow.plans.refresh import publish_star
from crashflow.schemas import FACT_COLUMNS, ODS_CHECKED_COLUMNS
from crashflow.sources.relational import JDBC_TABLE_SETTING, JDBC_URL_SETTING, read_query, write_relational
from crashflow.sources.tables import accident_feed, files_version, feature_lines, read_table, road_sites, site_history

# ---------------------------------------------------------------- layers


def latest_accident_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of each accident with its delivery and revision counts."""
    return latest_version_summary(accident_feed(spark, tables_dir))


def staging_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging rows from the delivered feed table."""
    return wh.stage_accidents(accident_feed(spark, tables_dir))


def build_ods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the ODS; returns the published rows."""
    ods = wh.ods_text(wh.build_ods(staging_rows(spark, tables_dir)))
    return replace_table(spark, layer_root(spark, "ods"), "ods", ods)


def _published_star(spark: SparkSession, tables_dir: str) -> tuple[RunStore, str, DataFrame, DataFrame]:
    store = RunStore(spark, layer_root(spark, "star"))
    run_id = store.new_run()
    dim, fact = publish_star(store, run_id, wh.build_ods(staging_rows(spark, tables_dir)))
    return store, run_id, dim, fact


def build_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, check and publish dimension and fact together; returns the dimension."""
    store, run_id, dim, _ = _published_star(spark, tables_dir)
    store.commit(run_id, ["dimension", "fact"])
    return dim


def create_star_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load dimension and fact as declared; returns every column as stored, with its rows and values."""
    store, run_id, dim, fact = _published_star(spark, tables_dir)
    store.commit(run_id, ["dimension", "fact"])
    columns = [column_profile(t).withColumn("table_name", F.lit(name)) for name, t in (("dimension", dim), ("fact", fact))]
    return columns[0].union(columns[1]).select(
        "table_name", "position", "column_name", F.col("data_type").alias("column_type"), F.col("rows").alias("row_count"), "non_null"
    )


def accident_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the history of all accidents and replace it whole; returns the published rows."""
    return replace_table(spark, layer_root(spark, "history"), "accident_history", hs.accident_history(accident_feed(spark, tables_dir)))


def build_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star, then the mart joined from it; returns the mart."""
    store, run_id, dim, fact = _published_star(spark, tables_dir)
    mart = store.write(run_id, "mart", wh.build_mart(dim, fact))
    store.commit(run_id, ["dimension", "fact", "mart"])
    return mart


def mart_with_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows with properties_id kept, as the model jobs need them."""
    return wh.keyed_mart(wh.build_ods(staging_rows(spark, tables_dir)))


def foreign_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose non-null accident id is missing from the dimension."""
    dim, fact = wh.star_candidates(wh.build_ods(staging_rows(spark, tables_dir)))
    return dangling_keys(fact, dim, "properties_id").select(*FACT_COLUMNS)


def export_staging_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging as text columns for a relational store, replacing the exported table.

    With ``crashflow.export.jdbc.url`` set, the table is written to that
    database through JDBC; the published Parquet copy is always written.
    """
    out = replace_table(spark, layer_root(spark, "staging_text"), "staging_text", wh.export_text(staging_rows(spark, tables_dir)))
    url = spark.conf.get(JDBC_URL_SETTING, None)
    if url:
        write_relational(out, url, spark.conf.get(JDBC_TABLE_SETTING, "staging_accidents"))
    return out


def import_staging_text(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Replace the typed staging table with the result of a SQL query over a staging table of text columns.

    Text that cannot be read fails the run and leaves the previous staging table in place.
    """
    imported = wh.import_text(read_query(spark, query, **tables))
    return wh.staging_text(replace_table(spark, layer_root(spark, "imported_staging"), "staging", imported))


# ---------------------------------------------------------------- checks


def column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and each staging column's type and non-null count."""
    return column_profile(staging_rows(spark, tables_dir))


def ods_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the ODS filter rejects per checked column, and in all."""
    return null_rejections(staging_rows(spark, tables_dir), ODS_CHECKED_COLUMNS)


def array_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather and road-condition lists of current accidents as array text."""
    from crashflow.functions.text import array_text

    current = latest_versions(
        accident_feed(spark, tables_dir),
        [F.col("properties.weather").alias("weather"), F.col("properties.road_conditions").alias("road_conditions")],
    )
    return current.select(
        "properties_id",
        array_text("weather").alias("weather_text"),
        array_text("road_conditions").alias("road_conditions_text"),
    )


# ---------------------------------------------------------------- analyses


def _feed_job(fn, doc: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(accident_feed(spark, tables_dir))

    job.__name__ = fn.__name__
    job.__doc__ = doc
    return job


casualties_by_region = _feed_job(an.casualties_by_region, "Casualties per province and district.")
severity_by_light = _feed_job(an.severity_by_light, "Severity by lighting condition with shares.")
severity_by_weather = _feed_job(an.severity_by_weather, "Accidents per weather condition and severity.")
road_condition_risk = _feed_job(an.road_condition_risk, "Risk per road-surface condition.")
hour_weekday_profile = _feed_job(an.hour_weekday_profile, "Accidents by weekday and hour.")
vehicle_brand_stats = _feed_job(an.vehicle_brand_stats, "Vehicles in accidents per brand.")
vehicle_age_severity = _feed_job(an.vehicle_age_severity, "Vehicles per age band and severity.")
severity_by_vehicle_class = _feed_job(an.severity_by_vehicle_class, "Vehicles per class and severity.")
driver_experience_severity = _feed_job(an.driver_experience_severity, "Drivers per experience band and severity.")
violation_frequency = _feed_job(an.violation_frequency, "People per violation and role.")
participant_role_health = _feed_job(an.participant_role_health, "People per role and health outcome.")
pedestrian_accidents = _feed_job(an.pedestrian_accidents, "Accidents with people outside vehicles per district.")
nearby_object_counts = _feed_job(an.nearby_object_counts, "Accidents per nearby object kind.")
category_trend = _feed_job(an.category_trend, "Accident types year by year.")
top_addresses_per_region = _feed_job(an.top_addresses_per_region, "Top five addresses per district.")
accident_black_spots = _feed_job(bs.accident_black_spots, "Clusters of five or more accidents close together, per year.")
fatal_circumstances = _feed_job(cc.fatal_circumstances, "Combinations of circumstances by how deadly they are.")
hotspot_cells = _feed_job(an.hotspot_cells, "Accidents per 0.01-degree cell.")
region_severity_rank = _feed_job(an.region_severity_rank, "Districts ranked by fatal share.")
rolling_region_counts = _feed_job(an.rolling_region_counts, "Monthly and trailing-year accidents per district.")
region_month_severity_share = _feed_job(an.region_month_severity_share, "Months whose fatal share stands out per district.")
year_over_year_region = _feed_job(an.year_over_year_region, "District accidents and deaths against the year before.")
vehicle_count_severity = _feed_job(an.vehicle_count_severity, "Accidents by number of vehicles and severity.")
declared_participants_check = _feed_job(an.declared_participants_check, "Declared against listed participants.")
geometry_point_mismatch = _feed_job(an.geometry_point_mismatch, "Geometry and point more than 1 km apart.")


def dashboard_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dashboard table and replace it whole; returns the published rows."""
    out = an.dashboard_aggregates(accident_feed(spark, tables_dir))
    return replace_table(spark, layer_root(spark, "dashboard"), "dashboard", out)


# ---------------------------------------------------------------- model


def _model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return md.complete_mart_rows(mart_with_key(spark, tables_dir))


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code dictionaries of the mart's text features and label."""
    return md.code_dictionaries(_model_rows(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """properties_id and is_test for every complete mart row."""
    return md.train_test_split(_model_rows(spark, tables_dir)).select("properties_id", "is_test")


def model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded model input of the complete mart rows."""
    rows = _model_rows(spark, tables_dir)
    return md.model_input(rows, md.code_dictionaries(rows))


def _model_store(spark: SparkSession, tables_dir: str) -> RunStore:
    """Where models trained on exactly these feed files are published."""
    return RunStore(spark, layer_root(spark, f"severity_model/{files_version(accident_feed(spark, tables_dir))}"))


def train_severity_model(spark: SparkSession, tables_dir: str) -> md.SeverityModel:
    """Fit, score and publish the severity model."""
    # Checkpointed once, so dictionaries, split and scoring share the rows.
    rows = md.complete_mart_rows(mart_with_key(spark, tables_dir)).checkpoint()
    return md.publish_model(_model_store(spark, tables_dir), rows)


def saved_severity_model(spark: SparkSession, tables_dir: str) -> md.SeverityModel:
    """The model last trained on these feed files; trains it when there is none."""
    return md.load_model(_model_store(spark, tables_dir)) or train_severity_model(spark, tables_dir)


def severity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the severity model; returns its rows, test rows and correct predictions per label."""
    return train_severity_model(spark, tables_dir).per_label


def severity_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows per true and predicted severity label: where the classifier errs."""
    return saved_severity_model(spark, tables_dir).confusion


def severity_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of test rows with each severity label, by deciles of its predicted probability."""
    return md.calibration(saved_severity_model(spark, tables_dir))


def severity_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercepts and per-feature weights of the fitted model per label."""
    saved = saved_severity_model(spark, tables_dir)
    return md.coefficients(spark, saved.model, saved.labels)


def severity_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted severity of every scorable star row, using the saved model."""
    return md.predict_severity(saved_severity_model(spark, tables_dir).model, mart_with_key(spark, tables_dir))


def severity_model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated comparison of four severity classifiers; the best one is saved with its dictionaries."""
    rows = md.complete_mart_rows(mart_with_key(spark, tables_dir)).checkpoint()
    return ms.select_model(RunStore(spark, layer_root(spark, "chosen_severity_model")), rows)


# ---------------------------------------------------------------- feed quality

dedup_features = _feed_job(fd.dedup_features, "One row per group of fully equal delivered rows, with copies.")
unique_check = _feed_job(fd.unique_check, "Accident ids delivered in more than one row, or null.")
feed_changes = _feed_job(fd.feed_changes, "New, revised and re-delivered accidents per landed file.")
late_arrivals = _feed_job(fd.late_arrivals, "Accidents first delivered late.")
accident_revisions = _feed_job(fd.accident_revisions, "Severity and casualty changes between deliveries.")


def validate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rows breaking the feed's basic rules; returns violations per file and rule."""
    feed = accident_feed(spark, tables_dir)
    replace_table(spark, layer_root(spark, "feature_quarantine"), "quarantine", fd.quarantined_features(feed))
    return fd.validate_features(feed)


def feed_delivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of both feeds that are missing, incomplete, unannounced or overtaken by a later month's file."""
    feeds = [accident_feed(spark, tables_dir), feature_lines(spark, tables_dir)]
    return dl.feed_delivery_check(feeds, read_table(spark, tables_dir, "feed_landings"))


def cross_feed_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the province's accident register and the city accidents that they describe."""
    return lk.cross_feed_matches(accident_feed(spark, tables_dir), read_table(spark, tables_dir, "province_register"))


def upsert_current_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every landed file in landing order into a current-accidents table.

    Returns the final table as staging text columns plus the feed_file and
    feed_time of each version kept.
    """
    current = merge_files_in_order(spark, accident_feed(spark, tables_dir), new_work_dir(spark, "current_accidents"))
    return wh.staging_text(wh.flatten_features(current, keep=["feed_file", "feed_time"]), extra=["feed_file", "feed_time"])


# ---------------------------------------------------------------- road sites


def _feed_sites(fn, doc: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(accident_feed(spark, tables_dir), road_sites(spark, tables_dir))

    job.__name__ = fn.__name__
    job.__doc__ = doc
    return job


def camera_proximity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents assigned to their nearest road site within 100 m, per site."""
    per_site = st.camera_proximity(accident_feed(spark, tables_dir), road_sites(spark, tables_dir))
    return per_site.drop("speed_limit")


def _per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.camera_proximity(accident_feed(spark, tables_dir), road_sites(spark, tables_dir))


def camera_effect_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch test of camera-signed against speed-sign-only sites."""
    return st.camera_effect_test(_per_site(spark, tables_dir))


def speed_limit_accident_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites and assigned accidents per posted speed limit."""
    return st.speed_limit_accident_rate(_per_site(spark, tables_dir))


def site_accident_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty sites with most assigned accidents."""
    return st.site_accident_ranking(_per_site(spark, tables_dir))


nearest_site_distance = _feed_sites(st.nearest_site_distance, "Nearest road site of every positioned accident.")
sites_without_accidents = _feed_sites(st.sites_without_accidents, "Sites with no accident within 100 m.")
camera_placement_plan = _feed_sites(pl.camera_placement_plan, "Twenty sites where new cameras would watch most accidents.")
camera_coverage_share = _feed_sites(st.camera_coverage_share, "Share of accidents near a camera site per district.")
camera_before_after = _feed_sites(st.camera_before_after, "Accidents near camera sites before and after installation.")


def camera_sites_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents near each site before and after every change of its signs, per year."""
    return st.camera_sites_history(accident_feed(spark, tables_dir), road_sites(spark, tables_dir), site_history(spark, tables_dir))


def camera_effect_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents near new cameras, and those expected there without them; the overall ratio is published beside it."""
    store = RunStore(spark, layer_root(spark, "camera_effect"))
    return ce.camera_effect_adjusted(store, accident_feed(spark, tables_dir), road_sites(spark, tables_dir), site_history(spark, tables_dir))


def accident_location_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected accidents per grid cell in the last year and in the next; models and errors are published beside it."""
    return fc.accident_location_forecast(RunStore(spark, layer_root(spark, "forecast")), accident_feed(spark, tables_dir))


def validate_road_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated, conflicting or incomplete road-site rows."""
    return st.validate_road_sites(road_sites(spark, tables_dir))


# ---------------------------------------------------------------- estimates

approx_distinct_accidents = _feed_job(ap.approx_distinct_accidents, "Estimated distinct accident ids per district.")


def dashboard_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries of the ids delivered per district and month, and distinct accidents answered from them."""
    store = RunStore(spark, new_work_dir(spark, "sketches"))
    sk.add_deliveries(store, accident_feed(spark, tables_dir))
    return sk.distinct_accidents(store)


approx_experience_quantiles = _feed_job(ap.approx_experience_quantiles, "Estimated driver experience percentiles per district.")
approx_top_models = _feed_job(ap.top_models, "Vehicle models with at least 1% of all vehicles.")


# ---------------------------------------------------------------- province feed


def bad_feature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the province-feed lines that are not usable features."""
    bad = pv.bad_lines(feature_lines(spark, tables_dir))
    return replace_table(spark, layer_root(spark, "line_quarantine"), "quarantine", bad)


def stage_feature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the province feed: quarantine bad lines, count them per file, replace staging."""
    lines = feature_lines(spark, tables_dir)
    classified = pv.classify_lines(lines).persist()
    work = new_work_dir(spark, "province_staging")
    store = RunStore(spark, work)
    run_id = store.new_run()
    bad = store.write(run_id, "quarantine", pv.bad_lines(lines, classified))
    store.write(run_id, "bad_lines_per_file", pv.bad_lines_per_file(bad))
    staged = store.write(run_id, "staging", wh.staging_text(pv.stage_feature_lines(lines, classified)))
    store.commit(run_id, ["quarantine", "bad_lines_per_file", "staging"])
    classified.unpersist()
    return staged


def combined_feeds_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casualties of city and province feeds per province and district, each accident once."""
    city = staging_rows(spark, tables_dir)
    province = pv.stage_feature_lines(feature_lines(spark, tables_dir))
    return pv.combined_by_region(city, province)
