"""Customer jobs: RFM, k-means segments and churn models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import churn, cohorts, segments
from tillroll.plans.lines import cleaned_lines, purchase_lines
from tillroll.plans.state import merge_metrics, shared
from tillroll.session import output_dir
from tillroll.sources.tables import publish_table


def rfm_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per purchasing customer."""
    return segments.rfm_table(purchase_lines(spark, source_dir))


def rfm_scaled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardised log RFM values per customer."""
    return segments.rfm_scaled(rfm_table(spark, source_dir))


def rfm_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of the RFM columns."""
    return segments.rfm_describe(rfm_table(spark, source_dir))


class Clustering:
    """One segmentation run: k chosen by silhouette, customers assigned and named."""

    def __init__(self, spark: SparkSession, source_dir: str):
        rfm = rfm_table(spark, source_dir).checkpoint()
        self.rfm = rfm
        self.scores, centres, points = segments.choose_k(segments.rfm_scaled(rfm))
        clusters = segments.assign_clusters(centres, points).checkpoint()
        self.names = segments.segment_names(rfm, clusters).checkpoint()
        table = segments.segment_table(rfm, clusters, self.names)
        self.segments = publish_table(table, output_dir(spark), "customer_segments")
        self.summary = publish_table(
            segments.segment_summary(self.segments), output_dir(spark), "customer_segment_summary")
        chosen = self.scores.where(F.col("chosen")).select(
            F.lit("segmentation_kmeans").alias("model"), F.lit("silhouette").alias("metric"),
            F.col("silhouette").alias("value"))
        merge_metrics(spark, source_dir, chosen)


def clustering(spark: SparkSession, source_dir: str) -> Clustering:
    return shared(spark, source_dir, "clustering", lambda: Clustering(spark, source_dir))


def segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer cluster and segment name."""
    return clustering(spark, source_dir).segments


def kmeans_silhouette(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silhouette of the best k-means for k = 2..6, the chosen k marked."""
    return clustering(spark, source_dir).scores.orderBy("k")


def segment_naming(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment name of each cluster."""
    return clustering(spark, source_dir).names.orderBy("cluster")


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, means and name of each cluster."""
    return clustering(spark, source_dir).summary.orderBy("cluster")


def segment_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers per named segment."""
    return segments.segment_share(clustering(spark, source_dir).summary)


def publish_churn_dataset(spark: SparkSession, features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features and label of each customer as one published table."""
    return publish_table(features.join(labels, "customer_id"), output_dir(spark), "churn_features_and_labels")


class ChurnRun:
    """Churn features, labels, split, both models and their scores for one log."""

    def __init__(self, spark: SparkSession, source_dir: str):
        purchases = purchase_lines(spark, source_dir)
        cleaned = cleaned_lines(spark, source_dir)
        dates = churn.cutoff_dates(purchases).checkpoint()
        features = churn.churn_features(purchases, cleaned, dates).checkpoint()
        labels = churn.churn_labels(purchases, features, dates).checkpoint()
        self.split = churn.stratified_split(labels).checkpoint()
        self.dataset = publish_churn_dataset(spark, features, labels)
        with_split = self.dataset.join(self.split.select("customer_id", "split"), "customer_id")
        predictions, self.logistic, _ = churn.fit_churn_models(with_split)
        self.predictions = predictions.checkpoint()
        self.metrics = churn.classification_metrics(self.predictions).checkpoint()
        self.coefficients = publish_table(
            churn.coefficients(spark, self.logistic), output_dir(spark), "churn_feature_importance")
        merge_metrics(spark, source_dir, self.metrics)


def churn_run(spark: SparkSession, source_dir: str) -> ChurnRun:
    return shared(spark, source_dir, "churn", lambda: ChurnRun(spark, source_dir))


def churn_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eleven behaviour features per customer before the cutoff."""
    purchases = purchase_lines(spark, source_dir)
    dates = churn.cutoff_dates(purchases)
    return churn.churn_features(purchases, cleaned_lines(spark, source_dir), dates)


def churn_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churned flag of each customer with history before the cutoff, published with the features."""
    purchases = purchase_lines(spark, source_dir)
    dates = churn.cutoff_dates(purchases)
    features = churn.churn_features(purchases, cleaned_lines(spark, source_dir), dates).checkpoint()
    labels = churn.churn_labels(purchases, features, dates)
    return publish_churn_dataset(spark, features, labels).select(*labels.columns)


def churn_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stratified 75/25 split of the churn customers."""
    return churn_run(spark, source_dir).split


def churn_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test precision, recall, F1 and ROC AUC of both churn models."""
    return churn_run(spark, source_dir).metrics


def churn_confusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion counts of both churn models on the test customers."""
    return churn.confusion(churn_run(spark, source_dir).predictions)


def churn_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistic coefficient of each standardised feature, ascending."""
    return churn_run(spark, source_dir).coefficients.orderBy("coefficient", "feature")


def churn_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficient and effect of each churn feature, and its mean for churned and retained customers."""
    run = churn_run(spark, source_dir)
    return churn.churn_drivers(run.dataset, run.coefficients)


def churn_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's probability of buying nothing in the 90 days after the data ends; published.

    The model is learned on the customers before the cutoff and stored beside
    the scores, so they can be explained and other tables scored with it.
    """
    purchases, cleaned = purchase_lines(spark, source_dir), cleaned_lines(spark, source_dir)
    dates = churn.cutoff_dates(purchases)
    known = churn.churn_features(purchases, cleaned, dates).checkpoint()
    model = churn.fit_risk_model(known.join(churn.churn_labels(purchases, known, dates), "customer_id").checkpoint())
    model = publish_table(model, output_dir(spark), "churn_risk_model")
    now = segments.reference_date(purchases).withColumnRenamed("ref", "cutoff")
    scored = churn.churn_risk(churn.churn_features(purchases, cleaned, now), model)
    return publish_table(scored, output_dir(spark), "churn_risk")


def segment_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's segment 90 days ago and now."""
    return segments.segment_moves(purchase_lines(spark, source_dir), segments_kmeans(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returning customers and revenue of each first-purchase month, month by month."""
    return cohorts.cohort_retention(purchase_lines(spark, source_dir))
