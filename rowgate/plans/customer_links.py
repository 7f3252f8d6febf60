"""Customer identity clusters and segment proposals for records with an unknown segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.operators import validate as V
from rowgate.operators.identity import cluster_profiles, cluster_size_distribution, identity_clusters
from rowgate.operators.segment_model import SegmentModel, predict_segments, train_segment_model
from rowgate.plans.customer_rules import bronze
from rowgate.sources.tables import read_parquet_table
from rowgate.workspace import scratch_path


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw records linked by shared trimmed ids or normalised valid emails."""
    return identity_clusters(bronze(spark, data_dir))


def identity_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many identity clusters have each number of records.

    A long tail of very large clusters points at placeholder ids or shared
    mailboxes that merge unrelated customers.
    """
    return cluster_size_distribution(identity_clusters(bronze(spark, data_dir)))


def largest_identity_clusters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` identity clusters with the most distinct customer ids, with their record and email counts.

    Ties are broken by more records, then the smaller cluster id.  The
    ranking is a top-k report: only the profile rows, one per cluster, are
    sorted.
    """
    raw = bronze(spark, data_dir)
    profiles = cluster_profiles(raw, identity_clusters(raw))
    order = [F.col("customer_ids").desc(), F.col("records").desc(), F.col("cluster_id").asc()]
    return profiles.orderBy(*order).limit(k)


def only_segment_unknown(raw: DataFrame) -> DataFrame:
    """Distinct records whose only audited failure is an unknown segment."""
    reasons = V.failure_string(V.rule_checks(raw))
    return raw.where(reasons == F.lit("segment_unknown")).dropDuplicates(["record_id"])


def segment_model(spark: SparkSession, data_dir: str) -> SegmentModel:
    """Train on current silver customers and keep the model under the checkpoint folder."""
    prior = read_parquet_table(spark, data_dir, "customers_silver_prior")
    return train_segment_model(prior, save_to=scratch_path(spark, "segment-model"))


def segment_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed segment for every distinct record that fails only on its segment."""
    trained = segment_model(spark, data_dir)
    scored = predict_segments(trained.model, only_segment_unknown(bronze(spark, data_dir)))
    return scored.select("record_id", "predicted_segment")
