"""Quality label cleaning shared by the rules and the classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_labels(labels_df: DataFrame) -> DataFrame:
    """Deduplicate labels to one binary ``quality`` value per ``doc_id``.

    Rows with a null ID or a label other than 0 or 1 are dropped, as are documents with
    conflicting labels.
    """
    valid_df = labels_df.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    return (
        valid_df.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter(F.col("quality") == F.col("highest"))
        .drop("highest")
    )
