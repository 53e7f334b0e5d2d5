"""Intake: versioned screening records to a current, cleaned cohort.

Records arrive as CSV batches and are re-sent when a pending biopsy result
comes in or a value is corrected; a batch may also be loaded twice.  The
current version of a record is the row with the latest ``received_at``; rows
equal in (record_id, received_at) are exact copies.

All jobs here key on ``record_id`` (a record has a handful of versions), so
their shuffles are balanced even when a site or a patient is hot.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.functions.parsing import clean_site, is_number_text, parse_label, parse_number, trim_spaces
from riskline.functions.quantiles import exact_median
from riskline.functions.time import days_from_date_to_ts
from riskline.spec import FEATURES, LABEL, MISSING_TOKEN

CLEAN_KEYS = ["record_id", "patient_id", "site_code", "visit_date", "received_at"]


def current_versions(screenings: DataFrame) -> DataFrame:
    """One row per record_id: its latest version, every column as received.

    A hash-partitioned aggregate on record_id with map-side partial
    aggregation; exact repeats collapse before the shuffle.
    """
    others = [c for c in screenings.columns if c != "record_id"]
    latest = F.max_by(F.struct(*others), F.col("received_at")).alias("_v")
    return (screenings.groupBy("record_id").agg(latest)
            .select("record_id", *[F.col(f"_v.{c}").alias(c) for c in others]))


def cleaned_projection(df: DataFrame, *also: Column) -> DataFrame:
    """Parse features to double and the label to int; tidy site codes.  Columns ``also`` follow."""
    return df.select(
        "record_id", "patient_id", clean_site("site_code").alias("site_code"),
        "visit_date", "received_at",
        *[parse_number(f).alias(f) for f in FEATURES],
        parse_label(LABEL).alias("label"), *also,
    )


def intake_clean(screenings: DataFrame) -> DataFrame:
    """Current cleaned version of every record whose current biopsy parses.

    Each task keeps one version per record before the shuffle, so a record with very
    many versions stays small, and texts are parsed after it, for current versions
    only.  A job that uses a few columns reads and shuffles only those.
    """
    latest = F.row_number().over(Window.partitionBy("record_id").orderBy(F.desc("received_at")))
    current = screenings.withColumn("_version", latest).where("_version = 1")
    return cleaned_projection(current).where(F.col("label").isNotNull())


def clean_from_current(cur: DataFrame) -> DataFrame:
    """Cleaned rows of a current-records table (one row per record) whose biopsy parses."""
    return cleaned_projection(cur.where(is_number_text(LABEL)))


def intake_quarantine(screenings: DataFrame) -> DataFrame:
    """Current versions that cannot train: biopsy pending (``?``) or unparseable.

    Only the columns that the quarantine has are shuffled.
    """
    return quarantine_from_current(current_versions(screenings.select("record_id", "site_code", "received_at", "batch_id", "line_no", LABEL)))


def merge_latest(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Upsert ``rows`` into a current-records table: per record, the version with the latest received_at.

    Taking the latest per record is associative, commutative and idempotent,
    so the result does not depend on batch sizes, batch order or a batch
    applied twice; equal received_at means an exact copy.
    """
    both = rows if current is None else current.unionByName(rows)
    return current_versions(both)


def quarantine_from_current(cur: DataFrame) -> DataFrame:
    """Rows of a current-records table that cannot train, with the reason."""
    return with_reason(cur).where(F.col("reason").isNotNull())


def with_reason(cur: DataFrame) -> DataFrame:
    """Each row as the quarantine has it; rows that can train have no ``reason``."""
    return cur.select(
        "record_id", clean_site("site_code").alias("site_code"), "received_at",
        "batch_id", "line_no", F.col(LABEL).alias("biopsy_raw"),
        F.when(is_number_text(LABEL), F.lit(None))
        .when(F.coalesce(trim_spaces(LABEL) == F.lit(MISSING_TOKEN), F.lit(False)), F.lit("pending"))
        .otherwise(F.lit("bad_label")).alias("reason"),
    )


def intake_counts(screenings: DataFrame) -> DataFrame:
    """One-row audit of a cleaning run.

    rows_read, repeats_removed (rows minus distinct versions),
    versions_superseded (distinct versions that are not current),
    labels_rejected (current versions routed to quarantine), clean_rows.
    """
    per_version = screenings.groupBy("record_id", "received_at").agg(
        F.count(F.lit(1)).alias("_copies"), F.first(LABEL).alias(LABEL))
    w = Window.partitionBy("record_id")
    flagged = per_version.withColumn("_current", F.col("received_at") == F.max("received_at").over(w))
    return flagged.agg(
        F.sum("_copies").alias("rows_read"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeats_removed"),
        F.count_if(~F.col("_current")).alias("versions_superseded"),
        F.count_if(F.col("_current") & ~is_number_text(LABEL)).alias("labels_rejected"),
        F.count_if(F.col("_current") & is_number_text(LABEL)).alias("clean_rows"),
    )


def feature_parse_failures(screenings: DataFrame) -> DataFrame:
    """Raw feature/label texts that are neither a number nor ``?``, counted per site."""
    cols = FEATURES + [LABEL]
    long = screenings.select(
        clean_site("site_code").alias("site"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                            for c in cols])).alias("_kv"),
    ).select("site", "_kv.column_name", "_kv.raw_value")
    bad = long.where(~is_number_text("raw_value") & ~F.coalesce(F.col("raw_value") == MISSING_TOKEN, F.lit(False)))
    return bad.groupBy("site", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def resend_duplicate_report(screenings: DataFrame) -> DataFrame:
    """Per batch file: rows received, exact repeat rows and superseded rows."""
    latest = screenings.groupBy("record_id").agg(F.max("received_at").alias("_latest"))
    versions = screenings.groupBy("batch_id", "record_id", "received_at").agg(F.count(F.lit(1)).alias("_n"))
    joined = versions.join(latest, "record_id")
    return joined.groupBy("batch_id").agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeats"),
        F.count_if(F.col("received_at") < F.col("_latest")).alias("superseded"),
    )


def correction_audit(screenings: DataFrame) -> DataFrame:
    """Feature values that changed between consecutive versions of a record.

    Exact repeats follow each other in order of receipt and are passed over there, so
    no task collects the versions of its whole input to find them.
    """
    versions = screenings.select("record_id", "received_at", *[parse_number(f).alias(f) for f in FEATURES])
    w = Window.partitionBy("record_id").orderBy("received_at")
    pairs = versions.select(
        "record_id", "received_at",
        F.lag("received_at").over(w).alias("_prev_at"),
        *[F.struct(F.lit(f).alias("feature"), F.lag(f).over(w).alias("old_value"), F.col(f).alias("new_value"))
          .alias(f"_c{i}") for i, f in enumerate(FEATURES)],
    ).where(F.col("_prev_at") < F.col("received_at"))
    changes = pairs.select("record_id", "received_at",
                           F.explode(F.array(*[F.col(f"_c{i}") for i in range(len(FEATURES))])).alias("_c"))
    return (changes.where(~F.col("_c.old_value").eqNullSafe(F.col("_c.new_value")))
            .select("record_id", "received_at", "_c.feature", "_c.old_value", "_c.new_value"))


def late_arrival_report(screenings: DataFrame, late_days: int = 30) -> DataFrame:
    """Per site and visit month: records, those first received over ``late_days`` after the visit."""
    first = screenings.groupBy("record_id").agg(
        F.min("received_at").alias("_first"),
        F.min_by(F.struct("site_code", "visit_date"), "received_at").alias("_row"))
    d = first.select(
        clean_site("_row.site_code").alias("site"),
        F.trunc("_row.visit_date", "month").alias("month"),
        F.floor(days_from_date_to_ts(F.col("_row.visit_date"), F.col("_first"))).cast("int").alias("_delay"),
    )
    return d.groupBy("site", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_delay") > late_days).alias("late"),
        F.max("_delay").alias("max_delay_days"),
    )


def pending_label_turnaround(screenings: DataFrame) -> DataFrame:
    """Per site: records with a pending receipt, those later labelled, and day statistics.

    A site whose records never were pending has a row with zero counts.
    """
    pend = F.coalesce(trim_spaces(LABEL) == F.lit(MISSING_TOKEN), F.lit(False))
    base = screenings.select("record_id", "received_at", "site_code",
                             pend.alias("_pending"), is_number_text(LABEL).alias("_labelled"))
    w = Window.partitionBy("record_id")
    with_pending = base.withColumn("_pending_at", F.min(F.when(F.col("_pending"), F.col("received_at"))).over(w))
    per_record = with_pending.groupBy("record_id").agg(
        F.first("_pending_at").alias("pending_at"),
        F.min(F.when(F.col("_labelled") & (F.col("received_at") > F.col("_pending_at")), F.col("received_at")))
        .alias("labelled_at"),
        F.min_by("site_code", "received_at").alias("_site"),
    ).select(
        clean_site("_site").alias("site"), "record_id", "pending_at",
        ((F.unix_micros("labelled_at") - F.unix_micros("pending_at")) / F.lit(86_400e6)).alias("turnaround"),
    )
    counts = per_record.groupBy("site").agg(
        F.count("pending_at").alias("pending"),
        F.count("turnaround").alias("resolved"),
        F.max("turnaround").alias("max_days"),
    )
    med = exact_median(per_record, ["site"], "turnaround", out="median_days").drop("present")
    return counts.join(med, "site", "left").select("site", "pending", "resolved", "median_days", "max_days")


def patient_history(clean: DataFrame) -> DataFrame:
    """Per patient over the cleaned cohort: visits, span, sites, positives, latest label."""
    return clean.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("visit_date").alias("first_visit"),
        F.max("visit_date").alias("last_visit"),
        F.sort_array(F.collect_set("site_code")).alias("sites"),
        F.max(F.col("label") == 1).alias("ever_positive"),
        F.max_by("label", F.struct("visit_date", "record_id")).alias("last_label"),
    )


def site_month_positive_rate(clean: DataFrame) -> DataFrame:
    """Biopsy-positive rate per site and visit month."""
    return (clean.groupBy("site_code", F.trunc("visit_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("label") == 1).alias("positives"))
            .withColumn("rate", F.col("positives") / F.col("records")))
