"""Rule-based and model-based document quality filtering."""
