"""Customer segments for choosing a collection strategy."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, lit, log

from duebook.functions.money import ratio, total
from duebook.functions.numbers import clip
from duebook.operators.settlement import build_customer_entries, is_document
from duebook.sources.books import Source, open_books
from duebook.sources.workspace import materialize

# K-means stops once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.02


def customer_payment_segments(
    spark: SparkSession, source: Source, *, segments: int = 5
) -> DataFrame:
    """Cluster billed customers with k-means on billed amount, document count and paid share.

    Segments are numbered from 0 by ascending billed amount, so labels are comparable across runs.
    """
    books = open_books(spark, source)
    amount = col("entry_amount")
    is_charge = is_document() & (amount > 0)
    billed = total(amount, is_charge)
    paid = total(-amount, ~is_document())
    customers = materialize(
        build_customer_entries(books.documents, books.payments)
        .groupBy("account_id")
        .agg(
            count_if(is_charge).alias("document_count"),
            billed.alias("billed_amount"),
            clip(ratio(paid, billed), 0.0, 1.0).alias("paid_share"),
        )
        .filter(col("document_count") > 0)
    )
    if customers.isEmpty():
        return customers.withColumn("segment_no", lit(0))

    features = array(log("billed_amount"), log("document_count"), "paid_share")
    features_df = customers.withColumn("traits", array_to_vector(features))
    scaler = StandardScaler(withMean=True, inputCol="traits", outputCol="features")
    model = Pipeline(
        stages=[scaler, KMeans(k=segments, tol=CONVERGENCE_TOLERANCE, seed=1)]
    ).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.stages[-1].clusterCenters()]
    segment_by_cluster = lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return model.transform(features_df).select(
        *customers.columns, segment_by_cluster[col("prediction")].alias("segment_no")
    )
