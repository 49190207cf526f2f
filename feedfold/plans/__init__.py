"""The pandemic summary preset and the end-to-end jobs built from the operators."""
