"""Ready-to-run jobs over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder holding the tables (``business``,
``review``, ``business_lines``, ``review_lines``, each a Parquet file or folder named
``<table>.parquet``) and returns the job's result as a DataFrame. Jobs that write outputs put them
in a fresh folder under the cluster's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizhours.operators import coolness as C
from bizhours.operators import counts as N
from bizhours.operators import filters as FL
from bizhours.operators import percentiles as P
from bizhours.operators import quality as Q
from bizhours.operators import reviews as RV
from bizhours.operators import schedule as SC
from bizhours.operators import suggestions as SG
from bizhours.plans import delivery as D
from bizhours.plans import ingest as I
from bizhours.plans import reports as R
from bizhours.plans import reviewer_months as RM
from bizhours.schemas import CITY_KEYS, DAYS, PERCENTILE_FRACTIONS, POSTAL_KEYS
from bizhours.sinks import csv as CSV
from bizhours.sinks.storage import fresh_dir
from bizhours.sources import json_lines as J
from bizhours.sources.tables import flatten_week, listings_from_table, load_listings, load_reviews, read_table
from bizhours.streaming import jobs as ST

LISTING_COLUMNS = ["business_id", "is_open", *POSTAL_KEYS]


# Sources and projections


def read_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid listing lines that have hours, bound to id, trading flag, keys and raw days."""
    listings = J.listings_with_hours_from_lines(read_table(spark, data_dir, "business_lines"))
    return flatten_week(listings, *LISTING_COLUMNS)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid review lines bound to review id, business id and cool votes."""
    return J.reviews_from_lines(read_table(spark, data_dir, "review_lines"))


def project_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row bound to id, trading flag, keys and raw days."""
    return flatten_week(load_listings(spark, data_dir), *LISTING_COLUMNS)


def project_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row bound to review id, business id and cool votes."""
    return load_reviews(spark, data_dir)


# Filters


def with_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose hours are present, with their raw days."""
    return flatten_week(FL.with_hours(load_listings(spark, data_dir)), "business_id")


def still_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that have not shut down."""
    return FL.still_trading(load_listings(spark, data_dir)).select("business_id", *POSTAL_KEYS)


def closed_on_day(spark: SparkSession, data_dir: str, day: str = "sunday") -> DataFrame:
    """Trading listings with hours and no entry for ``day``."""
    return FL.closed_on_day(load_listings(spark, data_dir), day).select("business_id", *POSTAL_KEYS)


def cool_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with at least one cool vote."""
    return FL.cool_reviews(load_reviews(spark, data_dir))


def empty_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing id with hours, whether no day has an entry."""
    return FL.empty_week(load_listings(spark, data_dir))


# Schedules


def normalize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct time text in the schedules with its cleaned ``HH:MM`` form."""
    return SC.normalize_times(load_listings(spark, data_dir))


def opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned opening time per listing and weekday."""
    return SC.opening_hours(load_listings(spark, data_dir))


def closing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned closing time per listing and weekday."""
    return SC.closing_hours(load_listings(spark, data_dir))


def weekday_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven rows per listing, Monday to Sunday, with the raw entry."""
    return SC.weekday_rows(load_listings(spark, data_dir))


def open_at(spark: SparkSession, data_dir: str, t: str = "21:00") -> DataFrame:
    """Per listing and weekday, whether it is open at ``t``."""
    return SC.open_at(load_listings(spark, data_dir), t)


def schedule_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing days whose schedule text cannot be fully used."""
    return SC.schedule_parse_errors(load_listings(spark, data_dir))


# Groups and percentiles


def by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading listings with hours per state, city and postal code."""
    return N.group_sizes(load_listings(spark, data_dir), POSTAL_KEYS)


def by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading listings with hours per state and city."""
    return N.group_sizes(load_listings(spark, data_dir), CITY_KEYS)


# Fractions of the useful-vote percentiles.
USEFUL_FRACTIONS = (0.05, 0.07, 0.3, 0.5, 0.95, 1.0)


def nearest_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank percentiles of useful votes per reviewed business."""
    reviews = read_table(spark, data_dir, "review").select("business_id", "useful")
    reviews = reviews.where(F.col("business_id").isNotNull())
    return P.values_percentiles(reviews, ["business_id"], "useful", USEFUL_FRACTIONS)


# Fractions of the general weekday-percentile job.
WEEKDAY_FRACTIONS = (0.07, 0.25, 0.5, 0.75, 1.0)


def weekday_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening-time percentiles per postal code at several fractions."""
    return P.report_percentiles(load_listings(spark, data_dir), POSTAL_KEYS, WEEKDAY_FRACTIONS, "opening")


def count_open_at(spark: SparkSession, data_dir: str, t: str = "07:30") -> DataFrame:
    """Listings open at ``t`` per postal code and weekday."""
    return N.count_open_at(load_listings(spark, data_dir), POSTAL_KEYS, t)


def opening_percentiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile opening time per state, city and weekday."""
    return P.report_percentiles(load_listings(spark, data_dir), CITY_KEYS, PERCENTILE_FRACTIONS, "opening")


def closing_percentiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile closing time per state, city and weekday."""
    return P.report_percentiles(load_listings(spark, data_dir), CITY_KEYS, PERCENTILE_FRACTIONS, "closing")


def approx_opening_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening percentiles per postal code within a rank error of 1% of each day's count."""
    listings = FL.trading_with_hours(load_listings(spark, data_dir))
    return P.weekday_percentiles(listings, POSTAL_KEYS, PERCENTILE_FRACTIONS, "opening", exact=False)


def approx_closing_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing percentiles per postal code within a rank error of 1% of each day's count."""
    listings = FL.trading_with_hours(load_listings(spark, data_dir))
    return P.weekday_percentiles(listings, POSTAL_KEYS, PERCENTILE_FRACTIONS, "closing", exact=False)


def percentiles_city_and_postal_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening percentiles per postal code and per city in one output."""
    listings = FL.trading_with_hours(load_listings(spark, data_dir))
    return P.percentiles_at_levels(listings, PERCENTILE_FRACTIONS, "opening")


# Open counts


def open_counts_half_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings open per state, city, half hour of the day and weekday."""
    return N.open_counts_half_hourly(load_listings(spark, data_dir), CITY_KEYS)


def open_counts_state_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings open at 21:00 per city, per state and overall."""
    return N.open_counts_rollup(load_listings(spark, data_dir), "21:00")


# Coolness


def coolness_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive cool votes per reviewed business id."""
    return C.coolness_totals(load_reviews(spark, data_dir))


def join_coolness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading listings with hours joined to their positive cool vote totals."""
    listings = FL.trading_with_hours(load_listings(spark, data_dir))
    joined = C.join_coolness(listings, C.coolness_totals(load_reviews(spark, data_dir)))
    return joined.select("business_id", *POSTAL_KEYS, "cool_total")


def _sunday_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.candidate_scores(FL.closed_on_day(load_listings(spark, data_dir), "sunday"), load_reviews(spark, data_dir))


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunday-closed trading listings with their positive cool vote totals."""
    return _sunday_candidates(spark, data_dir)


def top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer, the review with the most useful votes (ties to the smallest review id)."""
    reviews = read_table(spark, data_dir, "review").select("user_id", "review_id", "useful")
    reviews = reviews.where(F.col("user_id").isNotNull())
    return C.top_per_group(reviews, ["user_id"], "review_id", "useful")


def coolest_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per postal code, the coolest listing over every listing row."""
    return C.coolest_business(load_listings(spark, data_dir), load_reviews(spark, data_dir))


def coolest_business_all_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per postal code, the coolest trading listing with hours, whatever its Sunday hours."""
    listings = FL.trading_with_hours(load_listings(spark, data_dir))
    return C.coolest_business(listings, load_reviews(spark, data_dir))


def coolest_closed_each_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every weekday, per postal code, the coolest trading listing closed that day."""
    return C.coolest_closed_each_day(load_listings(spark, data_dir), load_reviews(spark, data_dir))


def coolest_closed_sunday_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and city, the coolest trading listing closed on Sundays."""
    return C.coolest_closed_on(load_listings(spark, data_dir), load_reviews(spark, data_dir), "sunday", CITY_KEYS)


def top3_coolest_per_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per postal code, the three coolest Sunday-closed trading listings, ranked."""
    return C.top_k_per_group(_sunday_candidates(spark, data_dir), POSTAL_KEYS, "business_id", "cool_count", 3)


def coolness_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal codes whose Sunday-closed winner shares its score, and how the tie was broken."""
    return C.coolness_ties(_sunday_candidates(spark, data_dir))


# Data quality


def duplicate_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids occurring in more than one listing row."""
    return Q.repeated_ids(read_table(spark, data_dir, "business").select("business_id"), "business_id")


def duplicate_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids occurring in more than one review row."""
    return Q.repeated_ids(read_table(spark, data_dir, "review").select("review_id"), "review_id")


def orphan_review_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed business ids no listing has, with the reviews and votes a join loses."""
    return Q.orphan_review_votes(load_listings(spark, data_dir), load_reviews(spark, data_dir))


def input_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One count per data-quality check over listings and reviews."""
    return Q.input_quality_summary(load_listings(spark, data_dir), load_reviews(spark, data_dir))


# Reports and outputs


def _read_percentile_outputs(spark: SparkSession, out: str, written, ps) -> DataFrame:
    parts = [R.read_output(spark, out, name).select(*POSTAL_KEYS, F.lit(float(p)).alias("p"), *DAYS) for name, p in zip(written, ps)]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def report_opening_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening percentiles per postal code: writes the two CSV outputs and returns their rows."""
    out = fresh_dir(spark, "opening")
    pct = R.report_opening_percentiles(load_listings(spark, data_dir))
    written = R.write_percentile_outputs(pct, "opening", PERCENTILE_FRACTIONS, out)
    return _read_percentile_outputs(spark, out, written, PERCENTILE_FRACTIONS)


def report_closing_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing percentiles per postal code: writes the two CSV outputs and returns their rows."""
    out = fresh_dir(spark, "closing")
    pct = R.report_closing_percentiles(load_listings(spark, data_dir))
    written = R.write_percentile_outputs(pct, "closing", PERCENTILE_FRACTIONS, out)
    return _read_percentile_outputs(spark, out, written, PERCENTILE_FRACTIONS)


def report_open_at_2100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings open at 21:00 per city and weekday: writes the CSV output and returns its rows."""
    out = fresh_dir(spark, "openpast")
    CSV.write_csv(R.report_open_at_2100(load_listings(spark, data_dir)), f"{out}/{R.OPEN_COUNTS_OUTPUT}")
    return R.read_output(spark, out, R.OPEN_COUNTS_OUTPUT)


def report_coolest_closed_sunday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coolest Sunday-closed listing per postal code: writes the CSV output and returns its rows."""
    out = fresh_dir(spark, "coolest")
    winners = R.report_coolest_closed_sunday(load_listings(spark, data_dir), load_reviews(spark, data_dir))
    CSV.write_csv(winners, f"{out}/{R.WINNERS_OUTPUT}")
    return R.read_output(spark, out, R.WINNERS_OUTPUT)


def write_percentiles_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the opening percentiles as one CSV per fraction and reads them back."""
    out = fresh_dir(spark, "percentiles-csv")
    pct = R.report_opening_percentiles(load_listings(spark, data_dir))
    names = list(R.write_percentile_outputs(pct, "opening", PERCENTILE_FRACTIONS, out))
    parts = [R.read_output(spark, out, n).select(F.lit(n).alias("file"), "*") for n in names]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def write_open_counts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the open-at-21:00 counts as CSV and reads them back."""
    out = fresh_dir(spark, "open-counts-csv")
    CSV.write_csv(R.report_open_at_2100(load_listings(spark, data_dir)), f"{out}/{R.OPEN_COUNTS_OUTPUT}")
    return R.read_output(spark, out, R.OPEN_COUNTS_OUTPUT)


def write_winners_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the Sunday-closed winners as CSV and reads them back."""
    out = fresh_dir(spark, "winners-csv")
    winners = R.report_coolest_closed_sunday(load_listings(spark, data_dir), load_reviews(spark, data_dir))
    CSV.write_csv(winners, f"{out}/{R.WINNERS_OUTPUT}")
    return R.read_output(spark, out, R.WINNERS_OUTPUT)


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job over the raw listing and review lines, writing six CSV outputs."""
    return R.run_reports(
        read_table(spark, data_dir, "business_lines"), read_table(spark, data_dir, "review_lines"), fresh_dir(spark, "reports")
    )


def write_reports_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job writing its six outputs as typed Parquet."""
    return R.run_reports(
        read_table(spark, data_dir, "business_lines"),
        read_table(spark, data_dir, "review_lines"),
        fresh_dir(spark, "reports-parquet"),
        fmt="parquet",
    )



# Ingest and quarantine


def _ingest(spark: SparkSession, data_dir: str, table: str, kind: str) -> DataFrame:
    out = fresh_dir(spark, f"ingest-{kind}")
    table_dir, quarantine_dir = f"{out}/table", f"{out}/quarantine"
    I.ingest_lines(read_table(spark, data_dir, table), kind, table_dir, quarantine_dir)
    return I.read_ingested(spark, kind, table_dir)


def ingest_business_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the raw listing lines into a typed table (broken lines quarantined); returns the table."""
    return _ingest(spark, data_dir, "business_lines", "listing")


def ingest_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the raw review lines into a typed table (broken lines quarantined); returns the table."""
    return _ingest(spark, data_dir, "review_lines", "review")


def _quarantine(spark: SparkSession, data_dir: str, table: str, kind: str) -> DataFrame:
    quarantine_dir = fresh_dir(spark, f"quarantine-{kind}")
    I.quarantine_lines(read_table(spark, data_dir, table), kind, quarantine_dir)
    return I.read_quarantine(spark, quarantine_dir)


def quarantine_business_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broken line of the raw listing lines with the reason it was rejected."""
    return _quarantine(spark, data_dir, "business_lines", "listing")


def quarantine_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broken line of the raw review lines with the reason it was rejected."""
    return _quarantine(spark, data_dir, "review_lines", "review")


# Streaming


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stored table ``name`` read as a file stream, whether it is one Parquet file or a folder."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return ST.stream_table(spark, data_dir, batch.schema, glob=f"{name}.parquet")
    return ST.stream_table(spark, path, batch.schema)


def stream_coolness_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the review table into running positive cool vote totals; returns the final table."""
    work = fresh_dir(spark, "stream-coolness")
    ST.stream_coolness_totals(table_stream(spark, data_dir, "review"), f"{work}/totals", f"{work}/checkpoint")
    return ST.read_totals(spark, f"{work}/totals")


def stream_coolest_closed_sunday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams reviews against the listing table, keeping Sunday-closed winners; returns them."""
    work = fresh_dir(spark, "stream-coolest")
    reviews = table_stream(spark, data_dir, "review").select("review_id", "business_id", "cool")
    ST.stream_coolest_closed_sunday(load_listings(spark, data_dir), reviews, f"{work}/tables", f"{work}/checkpoint")
    return ST.read_winners(spark, f"{work}/tables")


def stream_open_counts_2100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the listing table into per-city counts open at 21:00; returns the final table."""
    work = fresh_dir(spark, "stream-open-counts")
    ST.stream_open_counts(table_stream(spark, data_dir, "business"), f"{work}/counts", f"{work}/checkpoint", "21:00")
    return ST.read_open_counts(spark, f"{work}/counts")


def stream_review_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams raw review lines into a typed table and a quarantine; returns the table."""
    work = fresh_dir(spark, "stream-review-lines")
    ST.stream_review_lines_ingest(
        table_stream(spark, data_dir, "review_lines"), f"{work}/table", f"{work}/quarantine", f"{work}/checkpoint"
    )
    return ST.read_review_table(spark, f"{work}/table")


# Further schedule views


def weekly_open_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes each listing is open per weekday and over the week."""
    return SC.weekly_open_minutes(load_listings(spark, data_dir))


def schedule_error_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and city, how many present day entries cannot be used, and their share."""
    return SC.schedule_error_rate(load_listings(spark, data_dir), CITY_KEYS)


def open_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings open at 21:00 per category and weekday."""
    listings = listings_from_table(read_table(spark, data_dir, "business"), "categories")
    return N.open_counts_by_category(listings, "21:00")


# Reviews


def coolest_closed_sunday_trimmed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coolest Sunday-closed listing per postal code, its spellings in other case or with blanks joined."""
    listings = load_listings(spark, data_dir).withColumns({k: RV.clean_key(k) for k in POSTAL_KEYS})
    return C.coolest_closed_on(listings, load_reviews(spark, data_dir), "sunday")


def listing_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean stars of each listing's reviews per month, and up to that month."""
    return RV.rating_history(read_table(spark, data_dir, "review"))


def review_word_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reviews use each word, and their mean stars."""
    return RV.word_ratings(read_table(spark, data_dir, "review"))


def reviewers_over_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different reviewers of each city in the twelve months up to each, from stored monthly summaries."""
    store = fresh_dir(spark, "reviewer-months")
    RM.add_reviews(store, read_table(spark, data_dir, "business"), read_table(spark, data_dir, "review"), version=0)
    return RM.reviewers_over(RM.read_summaries(spark, store), months=12)


# Suggestions


def also_reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trading listing, the ten others that most of its reviewers also reviewed."""
    return SG.also_reviewed(load_listings(spark, data_dir), read_table(spark, data_dir, "review"))


def nearest_open_sunday_same_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trading listing closed on Sundays, the nearest one of a shared category that is open."""
    listings = listings_from_table(read_table(spark, data_dir, "business"), "categories", "latitude", "longitude")
    return SG.nearest_open_instead(listings)


# Deliveries


def refresh_reports_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the raw lines into copies of the stored tables, twice, and returns what the reports then hold."""
    store = fresh_dir(spark, "store")
    D.create_store(store, read_table(spark, data_dir, "business"), read_table(spark, data_dir, "review"))
    lines = read_table(spark, data_dir, "business_lines"), read_table(spark, data_dir, "review_lines")
    for name in ("first", "sent-again"):
        D.merge_delivery(store, name, *lines)
    return D.report_values(spark, store, D.refresh_reports(spark, store))
