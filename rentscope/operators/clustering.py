"""K-means clustering of embedding vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, forall, lit, size, sqrt, zip_with

from rentscope.functions.basics import array_sum, is_finite
from rentscope.scratch import materialise
from rentscope.sources.tables import create_literal_df

_NUM_RESTARTS = 5


def cluster_embeddings(
    df: DataFrame, dimensions: int, clusters: int, seed: int
) -> DataFrame:
    """Return the rows with a valid ``embedding``, adding ``cluster_no`` and the ``distance`` to the centroid.

    Vectors are deduplicated and weighted by count for fitting, so a repeated stock photo cannot seed several centroids.
    """
    embedding = col("embedding")
    valid_df = df.filter((size(embedding) == dimensions) & forall(embedding, is_finite))
    distinct_df = materialise(valid_df.groupBy("embedding").count()).withColumn(
        "features", array_to_vector(embedding)
    )
    k = min(clusters, distinct_df.count())
    if k < 2:
        return valid_df.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})

    # Initialisation can miss a rare vector, or a cluster can become empty during fitting; restart to fill all k.
    for attempt in range(_NUM_RESTARTS):
        kmeans = KMeans(
            k=k,
            weightCol="count",
            maxIter=100,
            initSteps=2 + 3 * attempt,
            seed=seed + attempt,
        )
        model = kmeans.fit(distinct_df)
        mean = vector_to_array(
            Summarizer.mean(col("features"), col("count").cast("double"))
        )
        centroids = (
            model.transform(distinct_df)
            .groupBy("prediction")
            .agg(mean.alias("mean"))
            .collect()
        )
        if len(centroids) == k:
            break

    records = [
        row.asDict() | {"cluster_no": number}
        for number, row in enumerate(sorted(centroids))
    ]
    centroids_df = create_literal_df(
        df.sparkSession, records, "prediction int, mean array<double>, cluster_no int"
    )
    distance = sqrt(
        array_sum(zip_with(embedding, "mean", lambda x, y: F.pow(x - y, 2)))
    )
    return (
        model.transform(valid_df.withColumn("features", array_to_vector(embedding)))
        .join(broadcast(centroids_df), "prediction")
        .select(*df.columns, "cluster_no", distance.alias("distance"))
    )
