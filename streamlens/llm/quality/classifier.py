"""Train a quality classifier on labelled documents and use it to score a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.columns import ColumnLike
from streamlens.llm.frames import bounded_sample, scratch_tables
from streamlens.llm.quality.labels import clean_labels
from streamlens.llm.quality.network import (
    CHUNK_SYMBOLS,
    ByteNetwork,
    sample_chunks,
    train,
)
from streamlens.llm.texts import map_texts


def fit_quality_network(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 4000,
    chunks_per_document: int = 12,
    steps: int = 800,
) -> ByteNetwork:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``quality`` in ``labels_df``.

    At most ``max_documents`` documents are sampled by hash, and ``chunks_per_document`` evenly
    spaced chunks are taken from each. Duplicate rows count once, and the result is deterministic
    regardless of row order. With no labels, the network scores every text 0.5.
    """

    def extract_chunks(texts: pa.Array) -> pa.Array:
        chunks = sample_chunks(texts, chunks_per_document)
        return pa.array([doc_chunks.tobytes() for doc_chunks in chunks], pa.binary())

    texts_df = documents_df.select("doc_id", "text")
    with scratch_tables(documents_df.sparkSession, "quality-sample") as materialise:
        labelled_df = materialise(
            clean_labels(labels_df).join(texts_df.select("doc_id").distinct(), "doc_id")
        )
        sampled_labels_df = F.broadcast(
            bounded_sample(labelled_df, max_documents, "doc_id")
        )
        examples_df = texts_df.join(sampled_labels_df, "doc_id").select(
            "doc_id",
            "quality",
            map_texts("text", extract_chunks, "binary").alias("chunks"),
        )
        # Reapply the limit because any number of rows may share a sampled doc_id.
        rows = bounded_sample(
            materialise(examples_df), max_documents, "doc_id", "chunks"
        ).collect()

    chunks = np.frombuffer(b"".join(row.chunks for row in rows), np.uint16)
    shape = len(rows), chunks_per_document, CHUNK_SYMBOLS
    return train(chunks.reshape(shape), np.array([row.quality for row in rows]), steps)


def quality_score(text: ColumnLike, network: ByteNetwork) -> Column:
    """Return the probability that a text is high quality, based only on its full byte sequence.

    The score is never null: null or empty text is scored as a single chunk of padding.
    """
    return map_texts(
        text, lambda texts: pa.array(network.probabilities(texts)), "double"
    )
